"""Each relational job against its reference SQL run by DuckDB over the same Parquet files."""

import pytest

from frame_checks import assert_frames_match
from datasets import sf
from marketlens.plans import features


def test_sorted_table_is_in_key_order(spark, duck):
    root = sf("sf0.001")
    got = features.feature_table_sorted(spark, root).toPandas()
    want = duck(root).execute(features.FEATURE_TABLE_SORTED_SQL).df()
    assert_frames_match(got, want, ordered=True)
