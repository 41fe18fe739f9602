"""Generic relational operators: column checks, filters, grouped totals, correlation, top-k.

All are DataFrame-to-DataFrame functions that take column names, so they apply
to any table; the football jobs in :mod:`marketlens.plans` compose them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Drop named columns; an unknown name raises instead of being ignored."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns {missing}")
    return df.drop(*cols)


# Rows that one task holds while it looks for repeats.
DISTINCT_ROWS_PER_TASK = 500_000


def distinct_rows(df: DataFrame, key: list[str] | None = None, rows_per_task: int = DISTINCT_ROWS_PER_TASK) -> DataFrame:
    """One row per ``key`` (by default, whole rows without repeats), in tasks that do not grow with the table.

    Few rows repeat, so removing repeats while reading would hold nearly all that a task reads.  Rows are
    dealt out by key first instead, to a number of tasks that follows from their count.
    """
    columns = key or df.columns
    tasks = -(-df.count() // rows_per_task)
    if tasks > 1:
        dealt = df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns)
    else:
        dealt = df.repartition(*columns)
    return dealt.dropDuplicates(key)


def year_range_filter(df: DataFrame, year_col: str, lo: int, hi: int) -> DataFrame:
    """Keep rows with ``lo < year < hi``, both bounds exclusive."""
    y = F.col(year_col)
    return df.where((y > lo) & (y < hi))


def group_mean(df: DataFrame, keys: list[str], value_col: str,
               count_col: str | None = None) -> DataFrame:
    """Mean of ``value_col`` per group, nulls skipped; null keys form no group.

    An all-null group gets a null mean.  With ``count_col`` the number of
    non-null values is added.  Aggregation is partial before the shuffle, so a
    hot key costs one row per map task.
    """
    aggs = [F.avg(value_col).alias(value_col)]
    if count_col:
        aggs.append(F.count(value_col).alias(count_col))
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(*aggs)


def _all_not_null(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_sum(df: DataFrame, keys: list[str], value_cols: list[str],
              count_col: str | None = None) -> DataFrame:
    """Sum each value column per group as bigint; nulls skipped, an all-null sum is 0.

    Null keys form no group.  With ``count_col`` the group's row count is added.
    """
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long").alias(c)
             for c in value_cols]
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(*aggs)


def distinct_values(df: DataFrame, col: str, count_col: str = "rows") -> DataFrame:
    """Distinct values of a column compared exactly, null included, with their counts."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


_PAIR_SCHEMA = ("col_a string, col_b string, n double, sa double, qa double, sb double, qb double, "
                "p double, mina double, maxa double, minb double, maxb double")


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` in long form.

    Each pair uses the rows where both values are non-null.  A pair with fewer
    than two such rows, or a side that is constant over them, gets null.

    Each task folds its Arrow batches into pairwise-complete moments with a few
    matrix products (counts, sums, sums of squares and cross products over the
    rows where both values are present, plus minima and maxima to detect
    constant sides), after subtracting the column means so nothing cancels.
    Spark sums the per-task moments; the correlation is a projection of them.
    Returns ``(col_a, col_b, corr)``.
    """
    p = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([0.0 if means[i] is None else means[i] for i in range(p)])

    def partial(batches):
        n = np.zeros((p, p))
        s = np.zeros((p, p))
        q = np.zeros((p, p))
        cross = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in cols]) - shift
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            x0 = np.where(present, x, 0.0)
            n += m.T @ m
            s += x0.T @ m
            q += (x0 * x0).T @ m
            cross += x0.T @ x0
            for b in range(p):
                rows = present[:, b]
                if rows.any():
                    sub = np.where(present[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), 0))
                        hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), 0))
        a_idx, b_idx = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        a_idx, b_idx = a_idx.ravel(), b_idx.ravel()
        yield pa.RecordBatch.from_arrays([
            pa.array([cols[a] for a in a_idx]), pa.array([cols[b] for b in b_idx]),
            pa.array(n[a_idx, b_idx]), pa.array(s[a_idx, b_idx]), pa.array(q[a_idx, b_idx]),
            pa.array(s[b_idx, a_idx]), pa.array(q[b_idx, a_idx]), pa.array(cross[a_idx, b_idx]),
            pa.array(lo[a_idx, b_idx]), pa.array(hi[a_idx, b_idx]),
            pa.array(lo[b_idx, a_idx]), pa.array(hi[b_idx, a_idx])],
            names=[f.split()[0] for f in _PAIR_SCHEMA.split(", ")])

    moments = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
               .mapInArrow(partial, _PAIR_SCHEMA)
               .groupBy("col_a", "col_b").agg(
                   *[F.sum(c).alias(c) for c in ("n", "sa", "qa", "sb", "qb", "p")],
                   F.min("mina").alias("mina"), F.max("maxa").alias("maxa"),
                   F.min("minb").alias("minb"), F.max("maxb").alias("maxb")))
    n_, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    va = F.col("qa") - sa * sa / n_
    vb = F.col("qb") - sb * sb / n_
    r = (F.col("p") - sa * sb / n_) / F.sqrt(va * vb)
    ok = (n_ >= 2) & (F.col("mina") < F.col("maxa")) & (F.col("minb") < F.col("maxb")) & (va > 0) & (vb > 0)
    r = F.when(ok, F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0))
               .otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))))
    return moments.select("col_a", "col_b", r.alias("corr"))


def correlation_with(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Pearson correlation of each of ``cols`` with ``target``, pairwise complete.

    Returns ``(feature, corr)``; null when fewer than two complete rows or a
    constant side.
    """
    pairs = pairwise_correlation(df, [target] + [c for c in cols if c != target])
    return pairs.where((F.col("col_a") == target) & (F.col("col_b") != target)).select(
        F.col("col_b").alias("feature"), "corr")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols`` (a total order), ranked 1..k.

    Spark plans a partial per-task limit before the shuffle (window group
    limit), so each group moves at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def argmax_row(df: DataFrame, value_col: str, tie_col: str) -> DataFrame:
    """The row with the largest non-null ``value_col``; ties go to the smallest ``tie_col``.

    A global top-1 is a per-task limit plus a merge of one row per task.
    """
    return (df.where(F.col(value_col).isNotNull())
            .orderBy(F.col(value_col).desc(), F.col(tie_col).asc()).limit(1))


def exact_median_by_group(df: DataFrame, group_col: str, value_col: str,
                          partitions: int | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values for even counts).

    Rows are first counted per (group, value), so a value that very many rows
    share is one row.  The counts are range-partitioned on (group, value): a
    large group spreads over many tasks, and that copy is written once to the
    shared folder.  Sums per task show which tasks hold a group's middle, and
    only those are ranked.  Nulls are skipped.  Returns ``(group_col, median)``.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.select(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull()).groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n")))
    ordered = materialize(
        counts.repartitionByRange(n_parts, F.col("_g").asc_nulls_first(), F.col("_v").asc())
        .withColumn("_pid", F.spark_partition_id()), "median-order")
    total = F.sum("_n").over(Window.partitionBy("_g"))
    holds = lambda rank: (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_start") + F.col("_n"))
    slices = (ordered.groupBy("_g", "_pid").agg(F.sum("_n").alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.partitionBy("_g").orderBy("_pid")) - F.col("_n"))
              .withColumn("_lo", F.floor((total - 1) / 2)).withColumn("_hi", F.ceil((total - 1) / 2))
              .where(holds("_lo") | holds("_hi"))
              .select(F.col("_g").alias("_sg"), F.col("_pid").alias("_spid"), F.col("_start").alias("_before"),
                      "_lo", "_hi"))
    upwards = Window.partitionBy("_g", "_pid").orderBy("_v")
    ranked = (ordered.join(slices, ordered["_g"].eqNullSafe(slices["_sg"]) & (ordered["_pid"] == slices["_spid"]))
              .withColumn("_start", F.col("_before") + F.sum("_n").over(upwards) - F.col("_n")))
    return (ranked.groupBy("_g")
            .agg(((F.max(F.when(holds("_lo"), F.col("_v"))) + F.max(F.when(holds("_hi"), F.col("_v")))) / 2)
                 .alias("median"))
            .withColumnRenamed("_g", group_col))
