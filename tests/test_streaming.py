"""Streams over small made-up files: late and repeated rows, stop and restart."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from marketlens.plans.features import KEY, yearly_labels
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.keyed_table import KeyedTable
from marketlens.streaming.yearly import (read_stream_table,
                                         run_valuation_year_stream)


def _valuation(pid, day, value):
    return (pid, 2020, day.isoformat(), day, day, value, 10, "GB1")


def test_valuation_stream_with_late_and_repeated_rows(spark, tmp_path):
    # Made-up valuations; the third file carries a late 2019 row and a repeat.
    files = [
        [_valuation(1, dt.date(2019, 5, 1), 100), _valuation(1, dt.date(2020, 5, 1), 300)],
        [_valuation(2, dt.date(2020, 6, 1), None), _valuation(1, dt.date(2020, 7, 1), 500)],
        [_valuation(1, dt.date(2019, 2, 1), 200), _valuation(1, dt.date(2020, 5, 1), 300)],
    ]
    src, table, ck = (str(tmp_path / n) for n in ("src", "table", "ck"))
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["player_valuations"]).coalesce(1).write.mode(
            "append").parquet(src)
        if i == 1:
            run_valuation_year_stream(spark, src, table, ck)
    run_valuation_year_stream(spark, src, table, ck)
    got = {(r[0], r[1]): (r[2], r[3]) for r in read_stream_table(spark, table, KEY).collect()}
    assert got == {(1, 2019): (150.0, 2), (1, 2020): (400.0, 2), (2, 2020): (None, 0)}
    batch = yearly_labels(spark.read.parquet(src)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in batch} == got


def test_keyed_table_replay_changes_nothing(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    t.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    t.upsert(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    t.upsert(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "a"), (2, "c")]


def test_keyed_table_compaction_keeps_contents(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    t.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    t.upsert(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    before = sorted(tuple(r) for r in t.read().collect())
    t.compact(1)
    assert sorted(tuple(r) for r in t.read().collect()) == before
    t.upsert(spark.createDataFrame([(1, "d"), (3, "e")], "k int, v string"), 2)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "d"), (2, "c"), (3, "e")]
