"""Shared fixtures: one local Spark session, the test-data folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from playframe.session import build_session

TABLES = ["games", "plays", "pbp", "player_play", "players", "tracking", "venues", "weather_payloads",
          "events", "embeddings", "orders", "customer"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "playframe-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="playframe-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES + ["nation", "region", "supplier", "part", "lineitem"]:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        # Compare to `digits` decimals, or 9 significant digits for large magnitudes.
        return float(f"{v:.9g}") if abs(v) >= 1000 else round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def assert_same_rows(df, expected_cols: list[str], expected: list[tuple], digits: int = 6):
    """The DataFrame holds the expected rows as a multiset (doubles rounded)."""
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
