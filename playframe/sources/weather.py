"""Daily weather for every venue: a job that fetches it, and a data source that reads landed answers.

Each venue row becomes one request to a daily-weather service; the call is a
caller-supplied function (so the job runs against any service, a mirror, or
files in tests) applied inside the executors with ``mapInPandas``.  Answers
land in the payload layout that :func:`playframe.plans.marts.daily_weather`
reads.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyarrow.dataset import dataset, field
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from playframe.sources import schemas
from playframe.sources.sinks import write_parquet

# One answer: the payload fields of schemas.WEATHER_PAYLOADS except team and city.
Fetcher = Callable[[float, float, str, str, list[str]], dict]


def _epoch(day: str) -> int:
    return int(datetime.combine(date.fromisoformat(day), datetime.min.time(), tzinfo=timezone.utc).timestamp())


def fetch_venue_weather(venues: DataFrame, fetch: Fetcher, start: str, end: str,
                        variables: list[str] | None = None) -> DataFrame:
    """One payload row per venue: ``fetch(lat, lon, start, end, variables)`` returns the answer.

    ``start`` and ``end`` are ISO dates (inclusive); requests run in parallel
    across venue partitions.
    """
    variables = variables or list(schemas.WEATHER_VARIABLES)

    def call(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                answer = dict(fetch(float(rec["Lat"]), float(rec["Lon"]), start, end, variables))
                answer.setdefault("daily_time", _epoch(start))
                answer.setdefault("daily_time_end", _epoch(end) + 86400)
                answer.setdefault("daily_interval", 86400)
                row = {"team": rec["Team"], "city": rec["City"]}
                for name in schemas.column_names(schemas.WEATHER_PAYLOADS):
                    if name not in row:
                        row[name] = answer.get(name)
                rows.append(row)
            yield pd.DataFrame(rows, columns=schemas.column_names(schemas.WEATHER_PAYLOADS))

    return venues.select("Team", "City", "Lat", "Lon").mapInPandas(call, schemas.WEATHER_PAYLOADS)


def land_venue_weather(venues: DataFrame, fetch: Fetcher, start: str, end: str, path: str) -> str:
    """Fetch and write the payloads as Parquet at ``path``."""
    return write_parquet(fetch_venue_weather(venues, fetch, start, end), path)


def _landed_answer(table: str, team: str, variables: list[str]) -> dict | None:
    """The landed payload of one venue; only its row and the wanted variables are read."""
    filesystem, path = None, table
    if table.startswith("file:"):
        path = "/" + table[len("file:"):].lstrip("/")
    elif "://" in table:
        filesystem, path = FileSystem.from_uri(table)
    rows = dataset(path, filesystem=filesystem, format="parquet").to_table(
        columns=["daily_time", "daily_time_end", "daily_interval", *variables], filter=field("team") == team)
    return rows.slice(0, 1).to_pylist()[0] if rows.num_rows else None


def _values_by_day(answer: dict | None, variables: list[str]) -> dict[date, list[float | None]]:
    """The variables' values for each UTC day that an answer holds."""
    days: dict[date, list[float | None]] = {}
    if answer and answer["daily_interval"] > 0:
        instants = range(answer["daily_time"], answer["daily_time_end"], answer["daily_interval"])
        for i, instant in enumerate(instants):
            day = date(1970, 1, 1) + timedelta(days=instant // 86400)
            days.setdefault(day, [answer[v][i] if answer[v] and i < len(answer[v]) else None for v in variables])
    return days


class VenueWeather(DataSource):
    """Daily weather per venue as ``spark.read.format("venue_weather")``, one partition per venue.

    Options: ``venues`` (JSON list of objects with Team and City), ``start`` and
    ``end`` (ISO dates, both included), ``answers`` (Parquet table of landed
    payloads, reachable from every executor) and ``variables`` (comma-separated,
    default all).  Every venue gets a row for every day; where no answer holds
    the day, ``answered`` is false and the variables are null.
    """

    @classmethod
    def name(cls) -> str:
        return "venue_weather"

    @property
    def variables(self) -> list[str]:
        asked = self.options.get("variables")
        names = [v.strip() for v in asked.split(",")] if asked else list(schemas.WEATHER_VARIABLES)
        unknown = set(names) - set(schemas.WEATHER_VARIABLES)
        if unknown:
            raise ValueError(f"unknown weather variables: {sorted(unknown)}")
        return names

    def schema(self) -> str:
        return ", ".join(["Team string", "gameDate date", "City string", "answered boolean",
                          *[f"{v} double" for v in self.variables]])

    def reader(self, schema) -> DataSourceReader:
        return VenueWeatherReader(json.loads(self.options["venues"]), date.fromisoformat(self.options["start"]),
                                  date.fromisoformat(self.options["end"]), self.options["answers"], self.variables)


class VenueWeatherReader(DataSourceReader):
    def __init__(self, venues: list[dict], start: date, end: date, answers: str, variables: list[str]):
        self.venues, self.start, self.end, self.answers, self.variables = venues, start, end, answers, variables

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(v) for v in self.venues]

    def read(self, partition: InputPartition):
        venue = partition.value
        known = _values_by_day(_landed_answer(self.answers, venue["Team"], self.variables), self.variables)
        for i in range((self.end - self.start).days + 1):
            day = self.start + timedelta(days=i)
            yield (venue["Team"], day, venue["City"], day in known, *known.get(day, [None] * len(self.variables)))


def pull_venue_weather(venues: DataFrame, answers: str, start: str, end: str,
                       variables: list[str] | None = None) -> DataFrame:
    """Read :class:`VenueWeather` for all ``venues``, a dimension table with one row per stadium tenant."""
    spark = venues.sparkSession
    spark.dataSource.register(VenueWeather)
    requests = [r.asDict() for r in venues.select("Team", "City").collect()]
    return (spark.read.format("venue_weather").option("venues", json.dumps(requests)).option("answers", answers)
            .option("start", start).option("end", end)
            .option("variables", ",".join(variables or schemas.WEATHER_VARIABLES)).load())
