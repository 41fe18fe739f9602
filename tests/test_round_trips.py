"""Stored artifacts read back exactly, and least squares agrees with MLlib."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from frame_checks import assert_frames_match
from datasets import sf
from marketlens.operators.encoding import CategoryVocabulary
from marketlens.plans import features, models


def test_feature_table_round_trip(spark, tmp_path):
    ft = features.build_feature_table(spark, sf("sf0.001"))
    ft.write(str(tmp_path / "ft"))
    back = features.read_feature_table(spark, str(tmp_path / "ft"))
    assert back.vocabulary == ft.vocabulary
    assert back.table.columns == ft.table.columns
    assert_frames_match(back.table.toPandas(), ft.table.toPandas())


def test_vocabulary_round_trip(spark, tmp_path):
    vocab = CategoryVocabulary({"b": ["x", "y"], "a": ["Z", "é"]})
    vocab.save(spark, str(tmp_path / "v"))
    assert CategoryVocabulary.load(spark, str(tmp_path / "v")).rows() == sorted(vocab.rows())


def test_least_squares_agrees_with_mllib(spark):
    root = sf("sf0.01")
    md = models.model_data(spark, root)
    # Drop one level per indicator group so MLlib's normal equations are full rank;
    # the column space, and so every prediction, stays the same.
    dropped = {"position_Midfield", "foot_Right", "current_club_domestic_competition_id_UKR1"}
    cols = [c for i, c in enumerate(md.features) if c not in dropped and md.std[i] > 0]
    inv, mean = md.inv_std, md.mean
    scaled = md.table.select("player_id", "year", "split", "market_value_in_eur",
                             *[((F.col(c) - float(mean[i])) * float(inv[i])).alias(c)
                               for i, c in enumerate(md.features) if c in cols])
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled)
    lr = LinearRegression(featuresCol="features", labelCol="market_value_in_eur", solver="normal",
                          regParam=0.0, standardization=False)
    fitted = lr.fit(data.where("split = 'train'"))
    theirs = fitted.transform(data.where("split = 'test'")).select("player_id", "year", "prediction")
    ours = models.ols_test_predictions(spark, root).select("player_id", "year", "prediction")
    # A row with no level set in a group lies outside the training design's span,
    # so its prediction depends on which level was dropped; compare the others.
    groups = ["position_", "foot_", "current_club_domestic_competition_id_"]
    complete = md.table.where("split = 'test'")
    for g in groups:
        total = sum(F.col(c) for c in md.features if c.startswith(g))
        complete = complete.where(total == 1)
    merged = (ours.join(theirs.withColumnRenamed("prediction", "mllib"), ["player_id", "year"])
              .join(complete.select("player_id", "year"), ["player_id", "year"]).toPandas())
    assert len(merged) >= 0.95 * md.test[0, 0]
    diff = np.abs(merged["prediction"] - merged["mllib"])
    assert diff.max() <= 1e-6 * merged["mllib"].abs().max(), diff.max()
    assert fitted.summary.r2 == pytest.approx(models.ols_train_r2(spark, root).first()["r2"], rel=1e-6)


def test_sorted_write_orders_rows_across_files(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    out = str(tmp_path / "sorted")
    table = features.feature_table(spark, sf("sf0.01"))
    features.write_sorted_feature_table(table.repartition(5), out)
    files = sorted(glob.glob(f"{out}/part-*.parquet"))
    keys = [tuple(k) for f in files
            for k in pq.read_table(f, columns=["player_id", "year"]).to_pandas().itertuples(index=False)]
    assert len(keys) == table.count()
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
