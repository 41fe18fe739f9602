"""The pyspark.ml estimators reproduce the comparison's fits inside a Pipeline."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from datasets import sf
from marketlens.operators.ml import CategoryIndicators, MomentRegression
from marketlens.plans import features, models
from marketlens.plans.features import CATEGORY_COLUMNS, KEY, LABEL, NUMERIC_FEATURES
from marketlens.plans.splits import assign_holdout


def test_pipeline_matches_least_squares_and_ridge(spark):
    root = sf("sf0.01")
    rows = assign_holdout(features.build_feature_table(spark, root).rows)
    md = models.model_data(spark, root)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    encoder = CategoryIndicators(inputCols=CATEGORY_COLUMNS)
    enc_model = encoder.fit(train)
    feats = NUMERIC_FEATURES + enc_model.vocabulary.features()
    assert feats == md.features
    for penalty, alpha, ours in (("none", 0.0, models.ols_test_predictions),
                                 ("ridge", models.ridge_train_fit(md)[0], models.ridge_test_predictions)):
        reg = MomentRegression(inputCols=feats, labelCol=LABEL, penalty=penalty, alpha=alpha)
        fitted = Pipeline(stages=[encoder, reg]).fit(train)
        theirs = fitted.transform(test).select(*KEY, F.col("prediction").alias("pipeline"))
        merged = ours(spark, root).join(theirs, KEY).toPandas()
        assert len(merged) == md.test[0, 0]
        assert np.allclose(merged["prediction"], merged["pipeline"], rtol=1e-7)
