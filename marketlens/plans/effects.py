"""What moves a player's value: statistics within one career, and attributes the model can't do without."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import linear as la
from marketlens.operators.fixed_effects import products_within_groups, slopes
from marketlens.operators.moments import grouped_leverage_sums
from marketlens.plans.explore import main_clubs
from marketlens.plans.features import KEY, LABEL, MEASURES, player_year_labels, player_year_stats
from marketlens.plans.group_models import LEAST_ROWS
from marketlens.plans.models import RIDGE_ALPHAS, TEST_GROUP, model_data, ridge_train_fit
from marketlens.session import materialize
from marketlens.sources.tables import NUMERIC_FEATURES


def valued_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Player-years with games and a value: key, club_id (the main club), five totals and the mean value."""
    labels = player_year_labels(spark, root).where(F.col(LABEL).isNotNull())
    return (player_year_stats(spark, root).join(labels, KEY).join(main_clubs(spark, root), KEY, "left")
            .select(*KEY, "club_id", *MEASURES, LABEL))


def with_level_numbers(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``rows`` with the levels of ``column`` numbered from 0 in its place, null being a level; and their count."""
    levels = sorted((row[0] for row in rows.select(column).distinct().collect()), key=lambda x: (x is None, x))
    numbers = rows.sparkSession.createDataFrame([(x, i) for i, x in enumerate(levels)],
                                                f"_level {rows.schema[column].dataType.simpleString()}, _number int")
    joined = rows.join(F.broadcast(numbers), F.col(column).eqNullSafe(F.col("_level")))
    return joined.drop(column, "_level").withColumnRenamed("_number", column), len(levels)


def within_player_effects(spark: SparkSession, root: str) -> DataFrame:
    """Euros that a card, goal, assist or minute adds to a player's value, compared with the player's other years.

    Every player, year and main club has a constant of its own. Players are never collected; years and
    clubs are, as there are a few hundred.
    """
    rows = materialize(valued_seasons(spark, root), "valued-seasons")
    codes = {}
    for column in ("year", "club_id"):
        rows, codes[column] = with_level_numbers(rows, column)
    products = products_within_groups(rows, "player_id", codes, [*MEASURES, LABEL])
    found = slopes(products, sum(codes.values()))
    return spark.createDataFrame([(term, float(x)) for term, x in zip(MEASURES, found)], "term string, coefficient double")


def attribute_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much the held-out error of ridge grows when it has to do without an attribute.

    A category column counts as one attribute with all its indicators. One pass over the training rows gives
    the leave-one-out errors of all smaller models, each of which picks its own penalty.
    """
    md = model_data(spark, root)
    attributes = {name: [name] for name in NUMERIC_FEATURES} | {
        column: [f"{column}_{level}" for level in levels] for column, levels in md.vocabulary.levels.items()}
    schema = "attribute string, full_rmse double, rmse_without double, increase double"
    if not md.test[0, 0] or md.train[0, 0] < LEAST_ROWS:
        return spark.createDataFrame([(name, None, None, None) for name in attributes], schema)
    train, test = md.scaled(md.train), md.scaled(md.test)
    left = {name: [0, *(i for i, feature in enumerate(md.features, 1) if feature not in out)] for name, out in attributes.items()}
    systems, tried = [], []
    for name, kept in left.items():
        for alpha in RIDGE_ALPHAS:
            found = la.ridge_system(train[np.ix_([*kept, -1], [*kept, -1])], alpha)
            inverse, beta = np.zeros((md.p + 1, md.p + 1)), np.zeros(md.p + 1)
            inverse[np.ix_(kept, kept)], beta[kept] = found
            systems.append((inverse, beta, list(range(TEST_GROUP))))
            tried.append((name, beta))
    errors = grouped_leverage_sums(md.table.where("split = 'train'"), "_group", [*md.features, LABEL],
                                   np.append(md.mean, md.label_shift), md.inv_std, systems)
    best = {}
    for error, (name, beta) in zip(errors, tried):
        if name not in best or error < best[name][0]:
            best[name] = error, la.Fit(float(beta[0]), beta[1:])
    full = la.rmse(test, ridge_train_fit(md)[1])
    without = {name: la.rmse(test, fit) for name, (_, fit) in best.items()}
    return spark.createDataFrame([(name, full, error, error - full) for name, error in without.items()], schema)
