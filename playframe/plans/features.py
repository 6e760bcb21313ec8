"""Feature jobs on the plays table: preparation variants, splits, folds, k-means
features, nearest-neighbour classification and column profiles for synthesis."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.learn.clustering import assign_clusters, elbow_curve, fit_kmeans
from playframe.learn.dataset import KEYS, assemble, play_type_table, split_rows
from playframe.learn.neighbors import knn_predict
from playframe.learn.prepare import FeaturePreparer, PreparedFeatures, encode_then_filter, one_hot_columns, to_long
from playframe.operators.splits import holdout_split, stratified_folds
from playframe.plans.feed import link_feed_to_plays, play_type_labels
from playframe.sources.tables import read_table

# Encoded columns always profiled as categories (levels, not a numeric range).
CATEGORICAL_OVERRIDES = [
    "possessionTeam", "defensiveTeam", "yardlineSide", "playNullifiedByPenalty", "receiverAlignment",
    "pff_runConceptPrimary", "pff_runConceptSecondary", "pff_passCoverage",
]


def prepared_plays(plays: DataFrame) -> tuple[DataFrame, PreparedFeatures]:
    """Preparation fitted on the whole plays table: wide rows (keys + features)."""
    features_in = plays.drop("playDescription")
    prepared = FeaturePreparer().fit(features_in)
    return prepared.transform(features_in, keep=KEYS), prepared


def column_metadata(wide: DataFrame, features: list[str], max_categories: int = 10,
                    overrides=CATEGORICAL_OVERRIDES) -> DataFrame:
    """(column_name, sdtype, n_distinct, null_count, min_value, max_value) per feature, one pass."""
    stats = wide.agg(*[x for i, f in enumerate(features) for x in (
        F.count_distinct(F.col(f"`{f}`")).alias(f"d{i}"), F.count(F.when(F.col(f"`{f}`").isNull(), 1)).alias(f"n{i}"),
        F.min(F.col(f"`{f}`")).cast("double").alias(f"lo{i}"), F.max(F.col(f"`{f}`")).cast("double").alias(f"hi{i}"))]
    ).first()
    forced = {f"cat__{c}" for c in overrides}
    rows = []
    for i, f in enumerate(features):
        categorical = f in forced or stats[f"d{i}"] <= max_categories
        rows.append((f, "categorical" if categorical else "numerical", int(stats[f"d{i}"]), int(stats[f"n{i}"]),
                     stats[f"lo{i}"], stats[f"hi{i}"]))
    return wide.sparkSession.createDataFrame(
        rows, "column_name string, sdtype string, n_distinct bigint, null_count bigint, min_value double, max_value double")


def _plays(spark, data_dir):
    return read_table(spark, data_dir, "plays")


def _labels(spark, data_dir):
    plays = _plays(spark, data_dir)
    pbp = read_table(spark, data_dir, "pbp")
    return plays, play_type_labels(plays, link_feed_to_plays(pbp, plays))


def job_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, prepared = prepared_plays(_plays(spark, data_dir))
    return to_long(wide, KEYS, prepared.feature_names)


def job_prepare_features_encode_first(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir).drop("playDescription")
    keyed = plays.select(F.col("gameId").alias("_key_game"), F.col("playId").alias("_key_play"), *plays.columns)
    wide, kept = encode_then_filter(keyed, exclude=["_key_game", "_key_play"])
    long = to_long(wide, ["_key_game", "_key_play"], kept)
    return long.select(F.col("_key_game").alias("gameId"), F.col("_key_play").alias("playId"), "feature", "value")


def job_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, prepared = prepared_plays(_plays(spark, data_dir))
    cols, names = one_hot_columns(wide, prepared.feature_names)
    return to_long(wide.select(*KEYS, *cols), KEYS, names)


def job_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir).select(*KEYS)
    return holdout_split(plays, KEYS, test_share=0.2, seed=42)


def job_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, labels = _labels(spark, data_dir)
    return split_rows(plays, labels, "stratified")


def job_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, labels = _labels(spark, data_dir)
    return split_rows(plays, labels, "three_way")


def job_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    _, labels = _labels(spark, data_dir)
    return stratified_folds(labels.select(*KEYS, "label"), "label", KEYS, k=5).select(*KEYS, "label", "fold")


def job_kmeans_cluster_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir)
    wide, prepared = prepared_plays(plays)
    rows = assemble(wide, prepared.sorted_feature_names, KEYS)
    train = rows.join(holdout_split(plays.select(*KEYS), KEYS, 0.2, 42).where(F.col("split") == "train"), KEYS)
    centres, _ = fit_kmeans(train, k=5, seed=35)
    return assign_clusters(rows, centres).select(*KEYS, "kmeans_clusters")


def job_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, prepared = prepared_plays(_plays(spark, data_dir))
    rows = assemble(wide, prepared.sorted_feature_names, KEYS).checkpoint()
    return spark.createDataFrame(elbow_curve(rows, range(3, 10), seed=35), "k int, cost double, is_elbow boolean")


def _knn(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    table = play_type_table(spark, data_dir, "holdout")
    vec = vector_to_array(F.col("features"))
    train = table.rows.where(F.col("split") == "train").select(*KEYS, "label", vec.alias("_v"))
    test = table.rows.where(F.col("split") == "test").select(*KEYS, "label", vec.alias("_v"))
    out = knn_predict(train, test, KEYS, KEYS, k=5, exact=exact)
    return out.select(*KEYS, F.col("label").cast("int"), F.col("prediction").cast("int"))


def job_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, exact=True)


def job_knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn(spark, data_dir, exact=False)


def job_detect_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, prepared = prepared_plays(_plays(spark, data_dir))
    return column_metadata(wide, prepared.feature_names)


# Reference SQL (DuckDB) over views named like the input tables.
def _prepare_sql(encode_first: bool = False) -> str:
    from playframe.sources import schemas

    fields = [p.strip().split(None, 1) for p in schemas.PLAYS.split(",") if not p.strip().startswith("playDescription")]
    numeric = [n for n, t in fields if t in ("BIGINT", "INT", "DOUBLE")]
    text = [n for n, t in fields if t in ("STRING", "BOOLEAN")]
    num_long = " UNION ALL ".join(f"SELECT gameId AS k1, playId AS k2, '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM plays"
                                  for c in numeric)
    cat_long = " UNION ALL ".join(
        f"SELECT gameId AS k1, playId AS k2, '{c}' AS col, coalesce(CAST({c} AS VARCHAR), '0') AS x FROM plays" for c in text)
    codes = ("SELECT col, x, CAST(dense_rank() OVER (PARTITION BY col ORDER BY x) - 1 AS DOUBLE) AS code "
             "FROM (SELECT DISTINCT col, x FROM cat_long)")
    if encode_first:
        return f"""WITH num_long AS ({num_long}), cat_long AS ({cat_long}), codes AS ({codes}),
all_long AS (SELECT k1, k2, col, x FROM num_long
             UNION ALL SELECT c.k1, c.k2, c.col, d.code FROM cat_long c JOIN codes d USING (col, x)),
kept AS (SELECT col FROM all_long GROUP BY col HAVING var_pop(x) > 0.8)
SELECT k1 AS gameId, k2 AS playId, col AS feature, x AS value FROM all_long WHERE col IN (SELECT col FROM kept)"""
    return f"""WITH num_long AS ({num_long}), cat_long AS ({cat_long}), codes AS ({codes}),
stats AS (SELECT col, var_pop(x) AS v, median(x) AS med, max(abs(x)) AS mx FROM num_long GROUP BY col)
SELECT l.k1 AS gameId, l.k2 AS playId, 'num__' || l.col AS feature,
  CASE WHEN s.mx = 0 THEN coalesce(l.x, s.med) ELSE coalesce(l.x, s.med) / s.mx END AS value
FROM num_long l JOIN stats s USING (col) WHERE s.v > 0.8
UNION ALL
SELECT c.k1, c.k2, 'cat__' || c.col, d.code FROM cat_long c JOIN codes d USING (col, x)"""


PREPARE_FEATURES_SQL = _prepare_sql()
PREPARE_FEATURES_ENCODE_FIRST_SQL = _prepare_sql(encode_first=True)

ONE_HOT_FEATURES_SQL = f"""WITH prep AS ({PREPARE_FEATURES_SQL}),
levels AS (SELECT DISTINCT feature, value AS code FROM prep WHERE feature LIKE 'cat\\_\\_%' ESCAPE '\\')
SELECT gameId, playId, feature, value FROM prep WHERE feature NOT LIKE 'cat\\_\\_%' ESCAPE '\\'
UNION ALL
SELECT p.gameId, p.playId, p.feature || '_' || CAST(CAST(l.code AS INTEGER) AS VARCHAR),
  CASE WHEN p.value = l.code THEN 1.0 ELSE 0.0 END
FROM prep p JOIN levels l USING (feature)"""

DETECT_COLUMN_METADATA_SQL = f"""WITH prep AS ({PREPARE_FEATURES_SQL})
SELECT feature AS column_name,
  CASE WHEN feature IN ({", ".join(f"'cat__{c}'" for c in CATEGORICAL_OVERRIDES)}) OR count(DISTINCT value) <= 10
       THEN 'categorical' ELSE 'numerical' END AS sdtype,
  count(DISTINCT value)::BIGINT AS n_distinct, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count,
  min(value) AS min_value, max(value) AS max_value
FROM prep GROUP BY feature"""


def _folds_sql() -> str:
    from playframe.plans.feed import PLAY_TYPE_LABELS_SQL

    return f"""WITH labels AS ({PLAY_TYPE_LABELS_SQL}),
r AS (SELECT gameId, playId, label,
        row_number() OVER (PARTITION BY label ORDER BY gameId, playId) - 1 AS rk,
        count(*) OVER (PARTITION BY label) AS c FROM labels)
SELECT gameId, playId, label,
  CAST(CASE WHEN rk < (c % 5) * (c // 5 + 1) THEN rk // (c // 5 + 1)
            ELSE (c % 5) + (rk - (c % 5) * (c // 5 + 1)) // greatest(c // 5, 1) END AS INTEGER) AS fold
FROM r"""


STRATIFIED_FOLDS_SQL = _folds_sql()
