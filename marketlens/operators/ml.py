"""``pyspark.ml`` estimators over the moment-based solvers, for use in a ``Pipeline``.

:class:`MomentRegression` fits least squares (minimum norm), ridge or lasso
from one distributed pass of second moments; its model scores rows with one
JVM-side projection.  :class:`CategoryIndicators` learns a vocabulary and
replaces category columns by 0/1 indicators.  Both take plain column names
rather than a vector column, as the feature table keeps its features as
columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import linear as la
from marketlens.operators.encoding import CategoryVocabulary, fit_vocabulary
from marketlens.operators.moments import grouped_moments, require_not_null


class _RegressionParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column",
                          TypeConverters.toString)
    penalty = Param(Params._dummy(), "penalty", "'none', 'ridge' or 'lasso'", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "penalty weight", TypeConverters.toFloat)
    standardize = Param(Params._dummy(), "standardize",
                        "z-score features with the fitting rows' mean and population deviation",
                        TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", penalty="none", alpha=0.0,
                         standardize=True)


class MomentRegression(Estimator, _RegressionParams):
    """Linear regression with an unpenalised intercept, fitted from grouped moments.

    * ``penalty='none'``: least squares, minimum-norm on a singular design;
    * ``penalty='ridge'``: minimise ``RSS + alpha * |w|^2``;
    * ``penalty='lasso'``: minimise ``RSS / (2n) + alpha * |w|_1``.

    With ``standardize`` the penalty applies to z-scored features (constant
    features score 0); coefficients are reported on the original scale.
    """

    def __init__(self, inputCols: list[str] | None = None, labelCol: str = "label",
                 predictionCol: str = "prediction", penalty: str = "none", alpha: float = 0.0,
                 standardize: bool = True):
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol, penalty=penalty, alpha=alpha,
                  standardize=standardize)
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> MomentRegressionModel:
        cols = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        data = require_not_null(dataset.select(*cols, label), cols + [label])
        means = data.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols + [label]]).first()
        shift = np.array([0.0 if means[c] is None else float(means[c]) for c in cols + [label]])
        M = grouped_moments(data.withColumn("_g", F.lit(0)), "_g", cols + [label], shift, 1)[0]
        n, mx, _, cxx, _, _ = la.centred(M)
        p = len(cols)
        std = np.sqrt(np.maximum(np.diag(cxx) / n, 0.0))
        inv = la.inverse_std(std) if self.getOrDefault(self.standardize) else np.ones(p)
        Ms = la.affine(M, la.scaling_map(p, mx, inv))
        penalty, alpha = self.getOrDefault(self.penalty), self.getOrDefault(self.alpha)
        if penalty == "none":
            fit = la.ols(Ms)
        elif penalty == "ridge":
            fit = la.ridge(Ms, alpha)
        elif penalty == "lasso":
            b0, W = la.lasso_path([Ms], np.array([alpha]))
            fit = la.Fit(float(b0[0, 0]), W[0, 0])
        else:
            raise ValueError(f"unknown penalty {penalty!r}")
        coef = fit.w * inv
        intercept = float(fit.b0 + shift[-1] - coef @ (shift[:-1] + mx))
        model = MomentRegressionModel(cols, coef, intercept)
        model._set(predictionCol=self.getOrDefault(self.predictionCol), labelCol=label)
        return model


class MomentRegressionModel(Model, _RegressionParams):
    """Coefficients on the original feature scale and an intercept."""

    def __init__(self, inputCols: list[str] | None = None, coefficients=None,
                 intercept: float = 0.0):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)
        self.coefficients = np.asarray(coefficients if coefficients is not None else [])
        self.intercept = float(intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred = F.lit(self.intercept)
        for c, w in zip(self.getOrDefault(self.inputCols), self.coefficients):
            if w != 0:
                pred = pred + F.lit(float(w)) * F.col(c).cast("double")
        return dataset.withColumn(self.getOrDefault(self.predictionCol), pred)


class CategoryIndicators(Estimator):
    """Learn the levels of category columns and replace them by 0/1 indicator columns."""

    inputCols = Param(Params._dummy(), "inputCols", "category columns", TypeConverters.toListString)

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> CategoryIndicatorsModel:
        vocab = fit_vocabulary(dataset, self.getOrDefault(self.inputCols))
        return CategoryIndicatorsModel(vocab)


class CategoryIndicatorsModel(Model):
    """Applies a learned :class:`CategoryVocabulary`."""

    def __init__(self, vocabulary: CategoryVocabulary | None = None):
        super().__init__()
        self.vocabulary = vocabulary or CategoryVocabulary()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.transform(dataset)
