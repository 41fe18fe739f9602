"""Places of rows in an order, and cuts of exact sizes, for tables of any size."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

# Rows are counted by this many leading hexadecimal digits: 65,536 buckets.
_PREFIX_DIGITS = 4
# monotonically_increasing_id() has the number of the task above this many bits.
_TASK_BITS = 33


def cut_in_order(rows: DataFrame, digest: str, sizes: list[int]) -> DataFrame:
    """``rows`` with the ``part`` (from 0) that each belongs to when they are cut into parts of these ``sizes``.

    The order is that of ``digest``, an evenly spread hexadecimal text such as an MD5. Counting rows by
    its first digits tells how many come before each bucket, and so the part of every bucket that no cut
    runs through. Only the few buckets with a cut, one 65,536th of the rows each, are sorted. ``rows``
    are read three times, so they should be stored.
    """
    ends = list(accumulate(sizes))[:-1]

    def part(place: Column) -> Column:
        return sum(((place >= end).cast("int") for end in ends), F.lit(0))

    bucket = F.substring(digest, 1, _PREFIX_DIGITS)
    upwards = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(upwards), F.lit(0)))
               .select("_bucket", "_before", part(F.col("_before")).alias("part"),
                       part(F.col("_before") + F.col("_rows") - 1).alias("_last")))
    # At most 65,536 rows, so they always fit every task.
    placed = rows.join(F.broadcast(buckets), bucket == F.col("_bucket"))
    within = Window.partitionBy("_bucket").orderBy(digest)
    split = placed.where(F.col("part") < F.col("_last")).withColumn(
        "part", part(F.col("_before") + F.row_number().over(within) - 1))
    return placed.where(F.col("part") == F.col("_last")).unionByName(split).drop("_bucket", "_before", "_last")


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their group, and the group's number of rows as ``width``.

    ``group`` must not be null. Rows are dealt out by ranges of (group, order) and stored, so a large
    group is spread over many tasks. Each task numbers its rows; what earlier tasks hold of a group is
    added from one count per task and group. Null comes first in the order.
    """
    dealt = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn("_row", F.monotonically_increasing_id()), name)
    task = F.shiftright("_row", _TASK_BITS)
    runs = dealt.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    runs = runs.select("_group", "_task", (before - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(Window.partitionBy("_group")).alias("width"))
    joined = dealt.join(runs, (F.col(group) == F.col("_group")) & (task == F.col("_task")))
    return joined.withColumn("position", F.col("_row") + F.col("_shift")).drop("_group", "_task", "_row", "_shift")
