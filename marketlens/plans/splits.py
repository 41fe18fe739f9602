"""Repeatable holdout split, ten training folds, and the training-statistics scaling.

The split is a seeded MD5 of each row's key, so membership depends only on
``(player_id, year)``: the same on every rerun, partitioning and row order,
with no window or sort over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import hash_fraction_key, key_digest
from marketlens.operators.ordering import cut_in_order
from marketlens.plans.features import KEY, LABEL, FeatureTable, build_feature_table, feature_rows
from marketlens.session import files_state, materialize
from marketlens.sources.tables import table_path

# Seed mixed into every split hash, the number of training folds, and the
# number of inner folds a tuned penalty is searched over.
SEED = 42
N_FOLDS = 10
N_INNER_FOLDS = 5
# A row is a test row when its split hash (32 bits) falls below this: a quarter.
TEST_THRESHOLD = 2 ** 30


def assign_holdout(df: DataFrame, seed: int = SEED, n_folds: int = N_FOLDS,
                   n_inner: int = N_INNER_FOLDS) -> DataFrame:
    """Add ``split`` ('train'/'test'), ``fold`` (0..n_folds-1, null for test) and ``inner_fold``.

    ``inner_fold`` (0..n_inner-1) splits training rows again for penalties
    tuned by an inner cross-validation.
    """
    split = F.when(hash_fraction_key("split", seed, *KEY) < TEST_THRESHOLD, F.lit("test")
                   ).otherwise(F.lit("train"))
    fold = F.when(split == "train", F.pmod(hash_fraction_key("fold", seed, *KEY), F.lit(n_folds))
                  ).cast("int")
    inner = F.when(split == "train", F.pmod(hash_fraction_key("inner", seed, *KEY),
                                            F.lit(n_inner))).cast("int")
    return df.withColumn("split", split).withColumn("fold", fold).withColumn("inner_fold", inner)


def assign_exact_holdout(df: DataFrame, seed: int = SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``split`` and ``fold`` with exact sizes: a quarter of the rows (rounded up) for testing, equal folds.

    The rows with the smallest split digests are the test rows. The others are cut into successive folds
    in the order of a second digest; sizes differ by one at most, the larger folds first. Unlike
    :func:`assign_holdout`, a new row can move others across a cut. ``df`` should be stored.
    """
    keyed = df.withColumn("_split", key_digest("split", seed, *KEY)).withColumn("_fold", key_digest("fold", seed, *KEY))
    n = df.count()
    n_test = -(-n // 4)
    parts = cut_in_order(keyed, "_split", [n_test, n - n_test])
    sizes = [(n - n_test + n_folds - 1 - fold) // n_folds for fold in range(n_folds)]
    train = cut_in_order(parts.where("part = 1").drop("part"), "_fold", sizes)
    return (parts.where("part = 0").withColumn("split", F.lit("test")).withColumn("fold", F.lit(None).cast("int"))
            .unionByName(train.withColumn("split", F.lit("train")).withColumn("fold", F.col("part").cast("int")))
            .drop("part", "_split", "_fold"))


def exact_size_split(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's split and fold when exactly a quarter is held out and the folds are equal."""
    keys = materialize(feature_rows(spark, root).select(*KEY), "feature-keys")
    return assign_exact_holdout(keys).select(*KEY, "split", "fold")


_SPLIT_TABLES: dict[tuple, tuple[FeatureTable, DataFrame]] = {}
MODEL_SOURCES = ("players", "clubs", "player_valuations", "appearances")


def sources_state(spark: SparkSession, root: str) -> tuple:
    """Changes with the Spark application and with any file of the source tables that models learn from."""
    return (spark.sparkContext.applicationId, root, *[files_state(spark, table_path(root, table)) for table in MODEL_SOURCES])


def split_feature_table(spark: SparkSession, root: str) -> tuple[FeatureTable, DataFrame]:
    """The feature table, and its rows stored with their split and folds.

    They are stored once for each state of the source files, and all split and model jobs read that copy.
    """
    state = sources_state(spark, root)
    if state not in _SPLIT_TABLES:
        ft = build_feature_table(spark, root)
        _SPLIT_TABLES[state] = ft, materialize(assign_holdout(ft.table), "feature-split")
    return _SPLIT_TABLES[state]


def forget_split_tables() -> None:
    """Have the next job store the split anew."""
    _SPLIT_TABLES.clear()


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's split and training fold, from the stored rows."""
    _, t = split_feature_table(spark, root)
    return t.select(*KEY, "split", "fold")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the test set and of each training fold, with their share of all rows."""
    _, t = split_feature_table(spark, root)
    counts = t.groupBy("split", "fold").agg(F.count(F.lit(1)).alias("rows"))
    total = t.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "split", "fold", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def train_test_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label distribution of training against test rows."""
    _, t = split_feature_table(spark, root)
    return t.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("player_id").alias("players"),
        F.avg(LABEL).alias("mean_label"), F.stddev_pop(LABEL).alias("std_label"),
        F.min(LABEL).alias("min_label"), F.max(LABEL).alias("max_label"))


def players_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Players, clubs, mean age and test share of the feature table per year."""
    ft = build_feature_table(spark, root)
    t = assign_holdout(ft.rows.select(*KEY, "age", "current_club_id"))
    return t.groupBy("year").agg(
        F.countDistinct("player_id").alias("players"),
        F.countDistinct("current_club_id").alias("clubs"), F.avg("age").alias("mean_age"),
        F.avg(F.when(F.col("split") == "test", 1.0).otherwise(0.0)).alias("share_test"))


def scaling_stats(df: DataFrame, features: list[str], where=None) -> DataFrame:
    """One row: mean and population deviation of every feature over the selected rows."""
    rows = df if where is None else df.where(where)
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    return rows.agg(*aggs)


def _long_stats(stats: DataFrame, features: list[str]) -> DataFrame:
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std")) for i, c in enumerate(features)])).alias("e")
    ).select("e.*")


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and population deviation of each feature, and whether it is constant."""
    ft, t = split_feature_table(spark, root)
    stats = _long_stats(scaling_stats(t, ft.features, F.col("split") == "train"), ft.features)
    return stats.select("feature", "mean", "std", (F.col("std") == 0).alias("constant"))


def _scaled(c: str, i: int) -> F.Column:
    std = F.col(f"s{i}")
    return F.when(std > 0, (F.col(c).cast("double") - F.col(f"m{i}")) / std).otherwise(F.lit(0.0))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Every row's features z-scored with the training statistics, in long form."""
    ft, t = split_feature_table(spark, root)
    stats = scaling_stats(t, ft.features, F.col("split") == "train")
    joined = t.crossJoin(F.broadcast(stats))
    return joined.select(*KEY, "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), _scaled(c, i).alias("value"))
        for i, c in enumerate(ft.features)])).alias("e")).select(*KEY, "split", "e.feature", "e.value")


def test_features_self_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Test rows z-scored with the test set's own statistics, beside training-statistics scaling."""
    ft, t = split_feature_table(spark, root)
    train = scaling_stats(t, ft.features, F.col("split") == "train")
    test = scaling_stats(t, ft.features, F.col("split") == "test")
    test = test.select(*[F.col(c).alias("t" + c) for c in test.columns])
    joined = t.where(F.col("split") == "test").crossJoin(F.broadcast(train)).crossJoin(
        F.broadcast(test))

    def self_scaled(c: str, i: int) -> F.Column:
        std = F.col(f"ts{i}")
        return F.when(std > 0, (F.col(c).cast("double") - F.col(f"tm{i}")) / std).otherwise(F.lit(0.0))

    return joined.select(*KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), self_scaled(c, i).alias("value"),
                 _scaled(c, i).alias("train_scaled_value"))
        for i, c in enumerate(ft.features)])).alias("e")).select(*KEY, "e.*")


# ---------------------------------------------------------------- reference SQL (DuckDB)

HASH_SQL = ("CAST(('0x' || substr(md5('{salt}:42:' || CAST(player_id AS VARCHAR) || ':' || "
            "CAST(year AS VARCHAR)), 1, 8)) AS BIGINT)")


def holdout_sql(feature_table_sql: str) -> str:
    """DuckDB form of :func:`assign_holdout` over a feature-table query."""
    h_split, h_fold = HASH_SQL.format(salt="split"), HASH_SQL.format(salt="fold")
    return f"""
SELECT *, CASE WHEN {h_split} < 1073741824 THEN 'test' ELSE 'train' END AS split,
  CAST(CASE WHEN {h_split} >= 1073741824 THEN {h_fold} % 10 END AS INT) AS fold
FROM ({feature_table_sql}) ft
"""


def _model_features() -> list[str]:
    from marketlens.plans.features import ENCODED_FEATURES
    return ENCODED_FEATURES


def _split_sqls() -> dict[str, str]:
    from marketlens.plans.features import FEATURE_ROWS_SQL, FEATURE_TABLE_SQL
    h = holdout_sql(FEATURE_TABLE_SQL)
    feats = _model_features()
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}"
                      for c in feats)
    digest = "md5('{}:42:' || CAST(player_id AS VARCHAR) || ':' || CAST(year AS VARCHAR))"
    out = {
        "exact": f"""
WITH r AS (SELECT player_id, year, row_number() OVER (ORDER BY {digest.format("split")}) <= ceil(count(*) OVER () / 4) AS test
  FROM ({FEATURE_ROWS_SQL}) f)
SELECT player_id, year, 'test' AS split, CAST(NULL AS INT) AS fold FROM r WHERE test
UNION ALL
SELECT player_id, year, 'train', CAST(ntile(10) OVER (ORDER BY {digest.format("fold")}) - 1 AS INT) FROM r WHERE NOT test""",
        "holdout": f"SELECT player_id, year, split, fold FROM ({h}) h",
        "sizes": f"""WITH h AS ({h})
SELECT split, fold, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM h) AS share
FROM h GROUP BY 1, 2""",
        "balance": f"""SELECT split, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT player_id) AS BIGINT) AS players, avg(market_value_in_eur) AS mean_label,
  stddev_pop(market_value_in_eur) AS std_label, min(market_value_in_eur) AS min_label,
  max(market_value_in_eur) AS max_label FROM ({h}) h GROUP BY 1""",
        "per_year": f"""SELECT year, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
  CAST(count(DISTINCT current_club_id) AS BIGINT) AS clubs, avg(age) AS mean_age,
  avg(CASE WHEN split = 'test' THEN 1.0 ELSE 0.0 END) AS share_test
FROM ({holdout_sql(FEATURE_ROWS_SQL)}) h GROUP BY 1""",
        "scaling": f"WITH s AS (SELECT {stats} FROM ({h}) h WHERE split = 'train')\n" + "\nUNION ALL\n".join(
            f"SELECT '{c}' AS feature, m_{c} AS mean, s_{c} AS std, s_{c} = 0 AS constant FROM s"
            for c in feats),
        "standardized": f"WITH h AS ({h}), s AS (SELECT {stats} FROM h WHERE split = 'train')\n"
        + "\nUNION ALL\n".join(
            f"SELECT player_id, year, split, '{c}' AS feature, CASE WHEN s_{c} > 0 THEN "
            f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} ELSE 0.0 END AS value FROM h, s" for c in feats),
    }
    return out


_SQL = _split_sqls()
HOLDOUT_SPLIT_SQL = _SQL["holdout"]
EXACT_SIZE_SPLIT_SQL = _SQL["exact"]
SPLIT_SIZES_SQL = _SQL["sizes"]
TRAIN_TEST_LABEL_BALANCE_SQL = _SQL["balance"]
PLAYERS_PER_YEAR_SQL = _SQL["per_year"]
FEATURE_SCALING_STATS_SQL = _SQL["scaling"]
STANDARDIZED_FEATURES_SQL = _SQL["standardized"]
