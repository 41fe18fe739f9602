"""Exact split sizes, and cutting tables in the order of a digest."""

from collections import Counter

import pytest
from datasets import sf
from marketlens.operators.ordering import cut_in_order
from marketlens.plans import splits
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_against_sql(spark, duck, folder):
    found = [tuple(row) for row in splits.exact_size_split(spark, sf(folder)).collect()]
    assert sorted(found, key=str) == sorted(duck(sf(folder)).execute(splits.EXACT_SIZE_SPLIT_SQL).fetchall(), key=str)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1001])
def test_sizes(spark, n):
    """A quarter rounded up, then folds that differ by one at most; the keys are made up."""
    rows = spark.range(n).select(F.col("id").alias("player_id"), F.lit(2020).alias("year"))
    found = splits.assign_exact_holdout(rows.repartition(3)).collect()
    sizes = Counter(row.fold for row in found)
    assert len(found) == n and sizes.pop(None, 0) == -(-n // 4)
    left = n - -(-n // 4)
    assert [sizes[fold] for fold in range(10)] == [left // 10 + (fold < left % 10) for fold in range(10)]
    again = splits.assign_exact_holdout(rows.orderBy(F.desc("player_id")).coalesce(1)).collect()
    assert {(row.player_id, row.fold) for row in found} == {(row.player_id, row.fold) for row in again}


def test_cuts_within_a_bucket(spark):
    """Many digests that begin alike are cut exactly, too; they are made up."""
    rows = spark.range(500).select(F.format_string("%04x%04d", F.col("id") % 3, "id").alias("digest"))
    found = cut_in_order(rows, "digest", [10, 200, 0, 290]).orderBy("digest").collect()
    assert [row.part for row in found] == [0] * 10 + [1] * 200 + [3] * 290
