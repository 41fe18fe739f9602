"""Ridge models learned from parts of the feature rows: per league, from the past, or without a player.

Rows get a group number, and every model learns from a set of groups.  One pass
gives the moments of all groups, a second the exact leave-one-out errors of
every model and penalty, so the number of models does not add passes.
"""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import hash_fraction_key
from marketlens.operators import linear as la
from marketlens.operators.moments import grouped_leverage_sums, grouped_moments
from marketlens.plans.features import LABEL
from marketlens.plans.models import (RIDGE_ALPHAS, ModelData, _frame, model_data, moment_stats,
                                     ridge_train_fit)
from marketlens.plans.splits import SEED

# Fewer rows than this give no model.
LEAST_ROWS = 3
PLAYER_GROUPS = 10
LEAGUE_PREFIX = "current_club_domestic_competition_id_"


@dataclass
class RidgeFit:
    """Penalty, weights on the features less their shift, and intercept less the label's shift."""

    alpha: float
    weights: np.ndarray
    intercept: float

    def rmse(self, M: np.ndarray) -> float:
        return la.rmse(M, la.Fit(self.intercept, self.weights))


def fit_sets(md: ModelData, table: DataFrame, n_groups: int, sets: dict[Hashable, list[int]]
             ) -> tuple[np.ndarray, dict[Hashable, RidgeFit]]:
    """Moments of each ``_group`` of ``table``, and a ridge model for each set of groups.

    Each model scales the features by its own rows and picks its penalty by its
    own exact leave-one-out error.  Sets of under three rows get no model.
    """
    cols = md.features + [LABEL]
    shift = np.append(md.shift, md.label_shift)
    moments = grouped_moments(table, "_group", cols, shift, n_groups)
    systems, tried = [], []
    for key, groups in sets.items():
        M = moments[groups].sum(axis=0)
        if M[0, 0] < LEAST_ROWS:
            continue
        mean, std = moment_stats(M, md.shift)
        to_scaled = la.scaling_map(md.p, mean - md.shift, la.inverse_std(std))
        rows = to_scaled[:-1, :-1]
        for alpha in RIDGE_ALPHAS:
            inverse, beta = la.ridge_system(la.affine(M, to_scaled), alpha)
            # The same system in coordinates that all sets share.
            systems.append((rows.T @ inverse @ rows, rows.T @ beta, groups))
            tried.append((key, alpha))
    if not systems:
        return moments, {}
    errors = grouped_leverage_sums(table, "_group", cols, shift, np.ones(md.p), systems)
    fits: dict[Hashable, RidgeFit] = {}
    best: dict[Hashable, float] = {}
    for (key, alpha), error, (_, beta, _) in zip(tried, errors, systems):
        if error < best.get(key, np.inf):
            best[key], fits[key] = error, RidgeFit(alpha, beta[1:], float(beta[0]))
    return moments, fits


def yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For every year but the first: the error of a model that learned from earlier years only."""
    md = model_data(spark, root)
    years = sorted(r["year"] for r in md.table.select("year").distinct().collect())
    number = F.create_map(*[F.lit(x) for i, year in enumerate(years) for x in (year, i)])
    table = md.table.withColumn("_group", number[F.col("year")])
    moments, fits = fit_sets(md, table, len(years), {i: list(range(i)) for i in range(1, len(years))})
    rows = []
    for i in range(1, len(years)):
        past, fit = moments[:i].sum(axis=0), fits.get(i)
        mean_label = la.Fit(past[0, -1] / past[0, 0], np.zeros(md.p))
        rows.append((years[i], int(past[0, 0]), int(moments[i][0, 0]), fit and fit.alpha,
                     fit and fit.rmse(moments[i]), la.rmse(moments[i], mean_label)))
    return _frame(spark, rows, "year int, train_rows bigint, test_rows bigint, alpha double, rmse double, "
                               "baseline_rmse double")


def league_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a model of each league's own beside that of the single model."""
    md = model_data(spark, root)
    leagues = [f[len(LEAGUE_PREFIX):] for f in md.features if f.startswith(LEAGUE_PREFIX)] + [None]
    own = F.coalesce(*[F.when(F.col(LEAGUE_PREFIX + code) == 1, i) for i, code in enumerate(leagues[:-1])],
                     F.lit(len(leagues) - 1))
    table = md.table.withColumn("_group", own * 2 + (F.col("split") == "test").cast("int"))
    moments, fits = fit_sets(md, table, 2 * len(leagues), {i: [2 * i] for i in range(len(leagues))})
    single = ridge_train_fit(md)[1]
    rows = []
    for i, league in enumerate(leagues):
        train, test = moments[2 * i], moments[2 * i + 1]
        fit, tested = fits.get(i), test[0, 0] > 0
        if train[0, 0] + test[0, 0]:
            rows.append((league, int(train[0, 0]), int(test[0, 0]), fit and fit.alpha,
                         fit.rmse(test) if fit and tested else None,
                         la.rmse(md.scaled(test), single) if tested else None))
    return _frame(spark, rows, "league string, train_rows bigint, test_rows bigint, alpha double, "
                               "league_rmse double, single_rmse double")


def fair_value_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each player's latest yearly value beside what a model that never saw the player expects."""
    md = model_data(spark, root)
    group = F.pmod(hash_fraction_key("player", SEED, "player_id"), F.lit(PLAYER_GROUPS)).cast("int")
    table = md.table.withColumn("_group", group)
    _, fits = fit_sets(md, table, PLAYER_GROUPS, {
        g: [other for other in range(PLAYER_GROUPS) if other != g] for g in range(PLAYER_GROUPS)})

    def expected(fit: RidgeFit) -> Column:
        value = F.lit(fit.intercept + md.label_shift)
        for name, weight, shift in zip(md.features, fit.weights, md.shift):
            value = value + F.lit(float(weight)) * (F.col(name) - F.lit(float(shift)))
        return value

    latest = table.groupBy("player_id").agg(
        F.max_by(F.struct("year", "_group", LABEL, *md.features), "year").alias("row")).select("player_id", "row.*")
    fair = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("_group") == g, expected(fit))
                                                    for g, fit in fits.items()])
    return latest.select("player_id", "year", F.col(LABEL).alias("value"), fair.alias("fair_value")).withColumn(
        "gap", F.col("fair_value") - F.col("value"))
