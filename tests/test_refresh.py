"""The incremental refresh ends where a full rebuild does, whatever the batches hold."""

import pytest
from datasets import sf
from frame_checks import assert_frames_match
from marketlens.plans.features import encode_rows, feature_rows
from marketlens.sources.tables import read_sources
from marketlens.streaming.refresh import COMPACT_EVERY, FeatureStore


@pytest.mark.parametrize("first", ["valuations", "appearances"])
def test_one_sided_first_batch_rerun_and_restart(spark, tmp_path, first):
    feeds = read_sources(spark, sf("sf0.001"))
    players, clubs, vals, apps = (feeds[t] for t in ("players", "clubs", "player_valuations", "appearances"))
    no_vals, no_apps = vals.limit(0), apps.limit(0)
    early, late = "year(date) < 2016", "year(date) >= 2015"
    batches = [(vals.where(early), no_apps) if first == "valuations" else (no_vals, apps.where(early)),
               (no_vals, apps.where(early)) if first == "valuations" else (vals.where(early), no_apps),
               (no_vals, no_apps), (vals.where(late), no_apps), (no_vals, apps.where(late))]
    assert len(batches) == COMPACT_EVERY
    store = FeatureStore(spark, str(tmp_path / "store"))
    for i, batch in enumerate(batches):
        store.apply_batch(i, players, clubs, *batch)
        if i == 1:
            store = FeatureStore(spark, str(tmp_path / "store"))
            store.apply_batch(i, players, clubs, *batch)
    store.apply_batch(len(batches), players, clubs, vals.where(early), apps.where(late))
    want = encode_rows(feature_rows(spark, sf("sf0.001"))).toPandas()
    assert_frames_match(store.feature_table().select(*want.columns).toPandas(), want)
