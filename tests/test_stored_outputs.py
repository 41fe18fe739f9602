"""Jobs that store their result: the stored copy is read back and holds what the job returned."""

import os
import shutil

import pytest
from datasets import sf
from marketlens.plans import explore, features, models, splits
from marketlens.session import checkpoint_root, list_dir
from marketlens.sources.tables import encoded_feature_names
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["player_id", "year", "market_value_in_eur", *encoded_feature_names()]


def newest(spark, name):
    """The folder that the last job of this name wrote."""
    root = f"{checkpoint_root(spark)}/marketlens".removeprefix("file:")
    return max((f"{root}/{d}" for d in list_dir(spark, root) if d.rsplit("-", 1)[0] == name), key=os.path.getmtime)


@pytest.mark.parametrize("job,name", [
    (features.feature_table, "feature-table"), (features.feature_table_sorted, "feature-table-sorted"),
    (explore.clean_valuations, "clean-valuations"), (explore.clean_appearances, "clean-appearances"),
    (splits.holdout_split, "feature-split"), (features.category_vocabulary, "category-vocabulary"),
    ])
def test_result_is_read_from_the_stored_copy(spark, job, name):
    models.clear_model_cache()
    result = job(spark, sf("sf0.001"))
    assert result.count() >= 0 and result.inputFiles() or name == "scoring-requests"
    assert all(newest(spark, name) in path for path in result.inputFiles())


def test_jobs_share_the_stored_split(spark):
    root = sf("sf0.001")
    models.clear_model_cache()
    stored = set(splits.holdout_split(spark, root).inputFiles())
    assert stored and set(splits.standardized_features(spark, root).inputFiles()) == stored
    assert set(models.model_data(spark, root).table.inputFiles()) == stored


def copy_with_players(spark, folder, change):
    """The smallest tables with a changed player register."""
    for table in ("clubs", "player_valuations", "appearances", "new_players"):
        shutil.copyfile(f"{sf('sf0.001')}/{table}.parquet", folder / f"{table}.parquet")
    change(spark.read.parquet(f"{sf('sf0.001')}/players.parquet")).write.parquet(f"{folder}/players.parquet")
    return str(folder)


LEAGUE = "current_club_domestic_competition_id"
