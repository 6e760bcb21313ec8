"""Linking the third-party play-by-play feed to official plays, and the features built on it.

* :func:`link_feed_to_plays` gives each playable feed row the official
  ``playId`` by matching game, quarter and game clock, and labels it with the
  next linked play's type.
* :func:`with_running_anya` adds running adjusted net yards per pass attempt
  (ANY/A) and its six components after every linked play.
* :func:`feed_link_audit` counts, per game, what linked and what was lost.
* :func:`play_type_labels` turns the linked play types into integer classes.

All ordered work is partitioned by game: one hash exchange on ``GameId`` feeds
every window, and the only cross-game step (carrying yards into the next
game) runs on a one-row-per-game table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playframe.functions.scalars import concat_key, guarded_ratio, zero_pad
from playframe.operators.encoding import encode_texts, fit_dictionary
from playframe.operators.windows import forward_fill_across_groups, running, running_sum

# Feed play types that are not scrimmage plays and never link to an official play.
NON_SCRIMMAGE_PLAY_TYPES = [
    "KICK OFF", "TIMEOUT", "NO PLAY", "EXTRA POINT", "TWO-POINT CONVERSION",
    "CLOCK STOP", "PENALTY", "EXCEPTION",
]

ANYA_COLUMNS = [
    "ANYA_PASSING_YARDS", "ANYA_SACK_YARDS", "ANYA_SACKS", "ANYA_TD_SUM",
    "ANYA_IT_SUM", "ANYA_PASS_ATTEMPTS", "ANYA",
]

# ANY/A weights: a touchdown pass is worth 20 yards, an interception costs 45,
# and an attempt-free start shows the league-average value of 6.0.
TOUCHDOWN_YARDS = 20
INTERCEPTION_YARDS = 45
ANYA_DEFAULT = 6.0


def playable_feed(pbp: DataFrame) -> DataFrame:
    """Feed rows that describe scrimmage plays; a null play type is dropped too."""
    return pbp.where(F.col("PlayType").isNotNull() & ~F.col("PlayType").isin(NON_SCRIMMAGE_PLAY_TYPES))


def with_clock_key(feed: DataFrame) -> DataFrame:
    """Add ``GameClock`` (``MM:SS``) and ``joinId`` (``game-quarter-MM:SS``) to feed rows."""
    clock = F.concat(zero_pad("Minute"), F.lit(":"), zero_pad("Second"))
    return (feed.withColumn("GameClock", clock)
            .withColumn("joinId", concat_key("GameId", "Quarter", "GameClock")))


def plays_clock_key(plays: DataFrame) -> Column:
    return concat_key("gameId", "quarter", "gameClock")


def with_next_play(df: DataFrame, game: str = "GameId", play: str = "playId",
                   kind: str = "PlayType", out: str = "NextPlay") -> DataFrame:
    """``out`` = the (smallest) ``kind`` of the next play id in the same game; null at the end.

    Rows sharing a play id see one value, the smallest text of their group
    (a zero-width range frame); a descending range frame ending one id before
    the current row finds the nearest later id.  Both windows are partitioned
    by game only, so they share one exchange.
    """
    same_play = Window.partitionBy(game).orderBy(play).rangeBetween(0, 0)
    later = (Window.partitionBy(game).orderBy(F.col(play).desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_play_kind", F.min(kind).over(same_play))
            .withColumn(out, F.last("_play_kind").over(later))
            .drop("_play_kind"))


def link_feed_to_plays(pbp: DataFrame, plays: DataFrame, ties: str = "all") -> DataFrame:
    """Feed rows with the official ``playId`` of every play sharing their game clock.

    An inner equi-join on ``joinId``: unmatched feed rows vanish, and with
    ``ties="all"`` repeated feed rows or shared clocks produce one row per
    pair.  ``ties="ordinal"`` instead pairs the k-th feed row of a clock with
    the k-th play of that clock (plays by ``playId``, feed rows by their
    content), so a shared clock links one-to-one.  Adds ``GameClock``,
    ``joinId``, ``playId`` and ``NextPlay``.
    """
    feed = with_clock_key(playable_feed(pbp))
    keys = (plays.select(plays_clock_key(plays).alias("_play_join_id"), F.col("playId"))
            .where(F.col("_play_join_id").isNotNull()))
    if ties == "ordinal":
        feed_cols = feed.columns
        feed = feed.withColumn("_k", F.row_number().over(
            Window.partitionBy("joinId").orderBy(F.xxhash64(*[F.col(c) for c in feed_cols]))))
        keys = keys.withColumn("_kp", F.row_number().over(Window.partitionBy("_play_join_id").orderBy("playId")))
        cond = (feed["joinId"] == keys["_play_join_id"]) & (feed["_k"] == keys["_kp"])
        linked = feed.join(keys, cond, "inner").drop("_play_join_id", "_k", "_kp")
    elif ties == "all":
        linked = feed.join(keys, feed["joinId"] == keys["_play_join_id"], "inner").drop("_play_join_id")
    else:
        raise ValueError("ties must be 'all' or 'ordinal'")
    return with_next_play(linked)


def _anya_order(df: DataFrame) -> list[Column]:
    """Order inside a game: play, then play type, yards and offence, then stable tie-breaks."""
    tie_breaks = [c for c in ("DefenseTeam", "IsSack", "IsPass", "IsTouchdown", "IsInterception")
                  if c in df.columns]
    keys = [F.col(c) for c in ("playId", "PlayType", "Yards", "OffenseTeam", *tie_breaks)]
    return keys + [F.xxhash64(*[F.col(c) for c in df.columns])]


def with_running_anya(linked: DataFrame, carry: str = "global", rows_per_bucket: int = 1_000_000,
                      order_out: str | None = None) -> DataFrame:
    """Append the six running ANY/A components and ANY/A itself to linked feed rows.

    Rows are ordered by game and play, then play type, yards and offence.  Sums
    include the current row.  Touchdowns, interceptions and attempts run per
    (game, offence); sacks per (game, defence).  Passing yards sum gaining
    passes (``PASS`` with positive yards) per (game, offence) and sack yards sum
    ``abs(Yards)`` of sacks per (game, defence).

    ``carry="global"`` gives rows that are not gaining passes (or sacks) the
    value of the nearest earlier such row anywhere in the ordered table, even
    of another team or game, else 0.  ``carry="team"`` keeps each yards column
    inside its own game and team.

    The first window numbers rows inside each game; every later window orders
    by that number alone and is partitioned by game (or a refinement of it),
    so the whole computation needs one exchange on ``GameId``.  ``order_out``
    names a column for that number.
    """
    if carry not in ("global", "team"):
        raise ValueError("carry must be 'global' or 'team'")
    seq = F.row_number().over(Window.partitionBy("GameId").orderBy(*_anya_order(linked)))
    df = linked.withColumn("_seq", seq)
    offence = running(["GameId", "OffenseTeam"], ["_seq"])
    defence = running(["GameId", "DefenseTeam"], ["_seq"])
    gaining_pass = (F.col("PlayType") == "PASS") & (F.col("Yards") > 0)
    sack = F.col("IsSack") == 1
    pass_yards = F.sum(F.when(gaining_pass, F.col("Yards"))).over(offence)
    sack_yards = F.sum(F.when(sack, F.abs(F.col("Yards")))).over(defence)
    if carry == "team":
        df = (df.withColumn("ANYA_PASSING_YARDS", F.coalesce(pass_yards, F.lit(0)).cast("bigint"))
                .withColumn("ANYA_SACK_YARDS", F.coalesce(sack_yards, F.lit(0)).cast("bigint")))
    else:
        df = (df.withColumn("_pass_run", F.when(gaining_pass, pass_yards))
                .withColumn("_sack_run", F.when(sack, sack_yards)))
        df = forward_fill_across_groups(df, "GameId", ["_seq"], ["_pass_run", "_sack_run"],
                                        ["_pass_fill", "_sack_fill"], rows_per_bucket=rows_per_bucket)
        df = (df.withColumn("ANYA_PASSING_YARDS", F.coalesce("_pass_fill", F.lit(0)).cast("bigint"))
                .withColumn("ANYA_SACK_YARDS", F.coalesce("_sack_fill", F.lit(0)).cast("bigint"))
                .drop("_pass_run", "_sack_run", "_pass_fill", "_sack_fill"))
    df = (df.withColumn("ANYA_SACKS", running_sum(F.col("IsSack").cast("bigint"), defence))
            .withColumn("ANYA_TD_SUM", running_sum(F.col("IsTouchdown").cast("bigint"), offence))
            .withColumn("ANYA_IT_SUM", running_sum(F.col("IsInterception").cast("bigint"), offence))
            .withColumn("ANYA_PASS_ATTEMPTS", running_sum(F.col("IsPass").cast("bigint"), offence)))
    numerator = (F.col("ANYA_PASSING_YARDS") + TOUCHDOWN_YARDS * F.col("ANYA_TD_SUM")
                 - INTERCEPTION_YARDS * F.col("ANYA_IT_SUM") - F.col("ANYA_SACK_YARDS"))
    denominator = F.col("ANYA_PASS_ATTEMPTS") + F.col("ANYA_SACKS")
    out = df.withColumn("ANYA", guarded_ratio(numerator, denominator, ANYA_DEFAULT))
    return out.withColumnRenamed("_seq", order_out) if order_out else out.drop("_seq")


ANYA_OUTPUT = ["GameId", "playId", "OffenseTeam", "DefenseTeam", "PlayType", *ANYA_COLUMNS]


def running_anya(pbp: DataFrame, plays: DataFrame, carry: str = "global") -> DataFrame:
    """Running ANY/A after every linked feed play (see :func:`with_running_anya`)."""
    return with_running_anya(link_feed_to_plays(pbp, plays), carry).select(*ANYA_OUTPUT)


def feed_link_audit(pbp: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game: feed rows, playable rows, linked rows, lost rows, plays, plays without feed,
    and plays whose clock is shared.  Counts are 0 where a game is missing on one side."""
    feed = with_clock_key(pbp).withColumn(
        "_playable", F.col("PlayType").isNotNull() & ~F.col("PlayType").isin(NON_SCRIMMAGE_PLAY_TYPES))
    play_keys = plays.select(F.col("gameId"), plays_clock_key(plays).alias("_join_id"),
                             F.col("quarter"), F.col("gameClock"))
    matches_per_key = (play_keys.where(F.col("_join_id").isNotNull())
                       .groupBy("_join_id").agg(F.count(F.lit(1)).alias("_matches")))
    feed_side = (feed.join(matches_per_key, feed["joinId"] == matches_per_key["_join_id"], "left")
                 .groupBy(F.col("GameId").alias("gameId"))
                 .agg(F.count(F.lit(1)).alias("feed_rows"),
                      F.sum(F.col("_playable").cast("long")).alias("playable_rows"),
                      F.sum(F.when(F.col("_playable"), F.coalesce("_matches", F.lit(0)))).alias("linked_rows"),
                      F.sum(F.when(F.col("_playable") & F.col("_matches").isNull(), 1)).alias("unlinked_playable_rows")))
    fed_keys = (feed.where(F.col("_playable") & F.col("joinId").isNotNull())
                .select(F.col("joinId").alias("_fed_id")).distinct())
    shared = F.count(F.lit(1)).over(Window.partitionBy("gameId", "quarter", "gameClock"))
    plays_side = (play_keys.withColumn("_shared", shared > 1)
                  .join(fed_keys, F.col("_join_id") == F.col("_fed_id"), "left")
                  .groupBy("gameId")
                  .agg(F.count(F.lit(1)).alias("plays"),
                       F.sum(F.when(F.col("_fed_id").isNull(), 1)).alias("plays_without_feed"),
                       F.sum(F.when(F.col("_shared"), 1)).alias("shared_clock_plays")))
    out = feed_side.join(plays_side, "gameId", "full")
    counts = ["feed_rows", "playable_rows", "linked_rows", "unlinked_playable_rows",
              "plays", "plays_without_feed", "shared_clock_plays"]
    return out.select("gameId", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


MISSING_LABEL = "0"


def play_type_labels(plays: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per plays row: the linked feed's play type ('0' if none) and its class code.

    A play linked to several feed rows takes the smallest type text.  Codes are
    0-based positions among the sorted distinct types of the result.
    """
    per_play = (linked.groupBy(F.col("GameId").alias("_g"), F.col("playId").alias("_p"))
                .agg(F.min("PlayType").alias("_type")))
    typed = (plays.select("gameId", "playId")
             .join(per_play, (F.col("gameId") == F.col("_g")) & (F.col("playId") == F.col("_p")), "left")
             .select("gameId", "playId", F.coalesce("_type", F.lit(MISSING_LABEL)).alias("PlayType")))
    coded = encode_texts(typed.withColumn("label", F.col("PlayType")), fit_dictionary(typed, ["PlayType"]),
                         {"label": "PlayType"})
    return coded.withColumn("label", F.col("label").cast("int"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def _inputs(spark, data_dir: str, *names: str) -> list[DataFrame]:
    from playframe.sources.tables import read_table

    return [read_table(spark, data_dir, n) for n in names]


def job_link_feed_to_plays(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return link_feed_to_plays(pbp, plays)


def job_running_anya(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return running_anya(pbp, plays, carry="global")


def job_running_anya_team_carry(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return running_anya(pbp, plays, carry="team")


def job_feed_link_audit(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return feed_link_audit(pbp, plays)


def job_play_type_labels(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return play_type_labels(plays, link_feed_to_plays(pbp, plays))


def job_anya_median(spark, data_dir: str) -> DataFrame:
    from playframe.operators.stats import exact_median

    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    median, n = exact_median(running_anya(pbp, plays), "ANYA")
    return spark.createDataFrame([(median, n)], "anya_median double, n bigint")


def job_anya_median_approx(spark, data_dir: str) -> DataFrame:
    from playframe.operators.stats import approx_median

    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    median, n = approx_median(running_anya(pbp, plays), "ANYA", rank_error=0.01)
    return spark.createDataFrame([(None if median is None else float(median), n)], "anya_median double, n bigint")


# Reference SQL (DuckDB) over views named like the input tables.
_CLOCK_SQL = ("lpad(CAST({c} AS VARCHAR), CAST(greatest(length(CAST({c} AS VARCHAR)), 2) AS INTEGER), '0')")
LINKED_FEED_SQL = f"""
linked AS (
  SELECT f.*, p.playId
  FROM (
    SELECT k.*, CAST(k.GameId AS VARCHAR) || '-' || CAST(k.Quarter AS VARCHAR) || '-' || k.GameClock AS joinId
    FROM (
      SELECT *, {_CLOCK_SQL.format(c='Minute')} || ':' || {_CLOCK_SQL.format(c='Second')} AS GameClock
      FROM pbp
      WHERE PlayType IS NOT NULL AND PlayType NOT IN ('KICK OFF', 'TIMEOUT', 'NO PLAY', 'EXTRA POINT',
        'TWO-POINT CONVERSION', 'CLOCK STOP', 'PENALTY', 'EXCEPTION')
    ) k
  ) f
  JOIN plays p
    ON f.joinId = CAST(p.gameId AS VARCHAR) || '-' || CAST(p.quarter AS VARCHAR) || '-' || p.gameClock
),
per_play AS (
  SELECT GameId, playId, min(PlayType) AS t FROM linked GROUP BY GameId, playId
),
next_play AS (
  SELECT GameId, playId, lead(t) OVER (PARTITION BY GameId ORDER BY playId NULLS FIRST) AS NextPlay FROM per_play
),
linked_next AS (
  SELECT l.*, n.NextPlay FROM linked l JOIN next_play n
    ON l.GameId IS NOT DISTINCT FROM n.GameId AND l.playId = n.playId
)"""

LINK_FEED_TO_PLAYS_SQL = f"WITH {LINKED_FEED_SQL}\nSELECT * FROM linked_next"

# Spark sorts nulls first in ascending order; the reference SQL says so explicitly.
_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in (
    "playId", "PlayType", "Yards", "OffenseTeam", "DefenseTeam", "IsSack", "IsPass", "IsTouchdown", "IsInterception"))
_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def anya_sql(carry: str, base_ctes: str = LINKED_FEED_SQL, base: str = "linked_next", keep_all: bool = False) -> str:
    """Reference SQL for running ANY/A over the relation ``base`` defined in ``base_ctes``."""
    # One row number per game fixes a single order for every window, as the Spark job does.
    off = f"PARTITION BY GameId, OffenseTeam ORDER BY seq {_RUN}"
    dfn = f"PARTITION BY GameId, DefenseTeam ORDER BY seq {_RUN}"
    gp = "PlayType = 'PASS' AND Yards > 0"
    if carry == "team":
        yards = (f"coalesce(sum(CASE WHEN {gp} THEN Yards END) OVER ({off}), 0) AS ANYA_PASSING_YARDS, "
                 f"coalesce(sum(CASE WHEN IsSack = 1 THEN abs(Yards) END) OVER ({dfn}), 0) AS ANYA_SACK_YARDS")
        inner = f"SELECT *, {yards} FROM ordered"
        fill = "ANYA_PASSING_YARDS, ANYA_SACK_YARDS"
    else:
        inner = (f"SELECT *, CASE WHEN {gp} THEN sum(CASE WHEN {gp} THEN Yards END) OVER ({off}) END AS pr, "
                 f"CASE WHEN IsSack = 1 THEN sum(CASE WHEN IsSack = 1 THEN abs(Yards) END) OVER ({dfn}) END AS sr "
                 "FROM ordered")
        glob = f"ORDER BY GameId NULLS FIRST, seq {_RUN}"
        fill = (f"coalesce(last_value(pr IGNORE NULLS) OVER ({glob}), 0) AS ANYA_PASSING_YARDS, "
                f"coalesce(last_value(sr IGNORE NULLS) OVER ({glob}), 0) AS ANYA_SACK_YARDS")
    return f"""WITH {base_ctes},
ordered AS (SELECT *, row_number() OVER (PARTITION BY GameId ORDER BY {_ORDER_SQL}) AS seq FROM {base}),
y AS ({inner}),
s AS (
  SELECT *, {fill},
    sum(IsSack) OVER ({dfn}) AS ANYA_SACKS,
    sum(IsTouchdown) OVER ({off}) AS ANYA_TD_SUM,
    sum(IsInterception) OVER ({off}) AS ANYA_IT_SUM,
    sum(IsPass) OVER ({off}) AS ANYA_PASS_ATTEMPTS
  FROM y
)
SELECT {"* EXCLUDE (seq, ANYA_PASSING_YARDS, ANYA_SACK_YARDS, ANYA_SACKS, ANYA_TD_SUM, ANYA_IT_SUM, ANYA_PASS_ATTEMPTS" + (", pr, sr)" if carry != "team" else ")") if keep_all else "GameId, playId, OffenseTeam, DefenseTeam, PlayType"},
  CAST(ANYA_PASSING_YARDS AS BIGINT) AS ANYA_PASSING_YARDS, CAST(ANYA_SACK_YARDS AS BIGINT) AS ANYA_SACK_YARDS,
  CAST(ANYA_SACKS AS BIGINT) AS ANYA_SACKS, CAST(ANYA_TD_SUM AS BIGINT) AS ANYA_TD_SUM,
  CAST(ANYA_IT_SUM AS BIGINT) AS ANYA_IT_SUM, CAST(ANYA_PASS_ATTEMPTS AS BIGINT) AS ANYA_PASS_ATTEMPTS,
  CASE WHEN ANYA_PASS_ATTEMPTS + ANYA_SACKS > 0
       THEN (ANYA_PASSING_YARDS + 20 * ANYA_TD_SUM - 45 * ANYA_IT_SUM - ANYA_SACK_YARDS)::DOUBLE
            / (ANYA_PASS_ATTEMPTS + ANYA_SACKS)
       ELSE 6.0 END AS ANYA
FROM s"""


RUNNING_ANYA_SQL = anya_sql("global")
RUNNING_ANYA_TEAM_CARRY_SQL = anya_sql("team")

ANYA_MEDIAN_SQL = f"""WITH a AS ({RUNNING_ANYA_SQL})
SELECT median(ANYA)::DOUBLE AS anya_median, count(ANYA)::BIGINT AS n FROM a"""

PLAY_TYPE_LABELS_SQL = f"""WITH {LINKED_FEED_SQL},
typed AS (
  SELECT p.gameId, p.playId, coalesce(m.t, '0') AS PlayType
  FROM plays p LEFT JOIN per_play m ON m.GameId = p.gameId AND m.playId = p.playId
),
vocab AS (SELECT PlayType, (row_number() OVER (ORDER BY PlayType) - 1)::INTEGER AS label
          FROM (SELECT DISTINCT PlayType FROM typed))
SELECT t.gameId, t.playId, t.PlayType, v.label FROM typed t JOIN vocab v USING (PlayType)"""

FEED_LINK_AUDIT_SQL = f"""WITH {LINKED_FEED_SQL},
playable AS (
  SELECT *, {_CLOCK_SQL.format(c='Minute')} || ':' || {_CLOCK_SQL.format(c='Second')} AS GameClock2
  FROM pbp WHERE PlayType IS NOT NULL AND PlayType NOT IN ('KICK OFF', 'TIMEOUT', 'NO PLAY', 'EXTRA POINT',
    'TWO-POINT CONVERSION', 'CLOCK STOP', 'PENALTY', 'EXCEPTION')
),
pk AS (SELECT gameId, quarter, gameClock,
              CAST(gameId AS VARCHAR) || '-' || CAST(quarter AS VARCHAR) || '-' || gameClock AS jid FROM plays),
pj AS (SELECT *, CAST(GameId AS VARCHAR) || '-' || CAST(Quarter AS VARCHAR) || '-' || GameClock2 AS jid FROM playable),
games_all AS (SELECT GameId AS gameId FROM pbp UNION SELECT gameId FROM plays),
f AS (SELECT GameId AS gameId, count(*) AS feed_rows FROM pbp GROUP BY 1),
pl AS (SELECT GameId AS gameId, count(*) AS playable_rows,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.jid = pj.jid)) AS unlinked
       FROM pj GROUP BY 1),
lk AS (SELECT GameId AS gameId, count(*) AS linked_rows FROM linked GROUP BY 1),
pp AS (SELECT gameId, count(*) AS plays,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM pj WHERE pj.jid = pk.jid)) AS without_feed,
              count(*) FILTER (WHERE (SELECT count(*) FROM pk p2 WHERE p2.gameId = pk.gameId
                                      AND p2.quarter = pk.quarter AND p2.gameClock = pk.gameClock) > 1) AS shared
       FROM pk GROUP BY 1)
SELECT g.gameId,
  coalesce(f.feed_rows, 0)::BIGINT AS feed_rows, coalesce(pl.playable_rows, 0)::BIGINT AS playable_rows,
  coalesce(lk.linked_rows, 0)::BIGINT AS linked_rows, coalesce(pl.unlinked, 0)::BIGINT AS unlinked_playable_rows,
  coalesce(pp.plays, 0)::BIGINT AS plays, coalesce(pp.without_feed, 0)::BIGINT AS plays_without_feed,
  coalesce(pp.shared, 0)::BIGINT AS shared_clock_plays
FROM games_all g LEFT JOIN f USING (gameId) LEFT JOIN pl USING (gameId) LEFT JOIN lk USING (gameId)
LEFT JOIN pp USING (gameId)"""


def team_game_anya(pbp: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game and offence: the ANY/A components after the offence's last linked play
    (team carry), i.e. the game totals an offence finished with."""
    linked = link_feed_to_plays(pbp, plays)
    rows = with_running_anya(linked, carry="team", order_out="_position")
    return rows.groupBy("GameId", "OffenseTeam").agg(
        F.count(F.lit(1)).alias("plays"),
        *[F.max_by(F.col(c), F.col("_position")).alias(c) for c in ("ANYA_PASSING_YARDS", "ANYA_TD_SUM", "ANYA_IT_SUM",
                                                          "ANYA_PASS_ATTEMPTS", "ANYA")])


def job_team_game_anya(spark, data_dir: str) -> DataFrame:
    pbp, plays = _inputs(spark, data_dir, "pbp", "plays")
    return team_game_anya(pbp, plays)
