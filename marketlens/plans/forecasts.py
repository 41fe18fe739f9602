"""Values that nobody has seen yet: next year's value of every player, and ranges instead of single predictions."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.ml import MomentRegression
from marketlens.plans.features import KEY, LABEL
from marketlens.plans.models import model_data
from marketlens.plans.splits import SEED
from marketlens.plans.tree_models import LEAST_ROWS_PER_LEAF, TREES, forest_rows
from marketlens.session import materialize

#: What a forecast looks at besides the features: the value, how it came about, and how it counts at the player's age.
CAREER = ["year", "value", "last_value", "is_first_value", "value_by_age"]
NEXT_YEAR_ALPHA = 1.0

#: A range leaves out this share of the values at either end.
TAIL = 0.05
#: Training folds from this one on measure the errors of a forest that the others grew.
FIRST_MEASURED_FOLD = 5
#: Predictions are grouped by size, at most this finely, with at least so many measured errors in a group.
MOST_GROUPS, LEAST_IN_GROUP = 20, 200


def career_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with the player's value in the years before and after; ``next_value`` is null if there is none.

    A player has one row a year, so a career fits a task.
    """
    career = Window.partitionBy("player_id").orderBy("year")
    before = F.when(F.lag("year").over(career) == F.col("year") - 1, F.lag(LABEL).over(career))
    after = F.when(F.lead("year").over(career) == F.col("year") + 1, F.lead(LABEL).over(career))
    return (rows.withColumns({"value": F.col(LABEL).cast("double"), "before": before, "next_value": after.cast("double")})
            .withColumns({"last_value": F.coalesce("before", "value"), "is_first_value": F.col("before").isNull().cast("int"),
                          "value_by_age": F.col("value") * F.col("age")}).drop("before", LABEL))


def forecast(rows: DataFrame, inputs: list[str], year: int) -> DataFrame:
    """The rows of ``year`` with the value expected for the year after.

    Learned from what followed the values of earlier years, so nothing after ``year`` is known. Where there
    are no such years, values are expected to stay as they are.
    """
    known = rows.where((F.col("year") < year) & F.col("next_value").isNotNull())
    now = rows.where(F.col("year") == year)
    if known.isEmpty():
        return now.withColumn("prediction", F.col("value"))
    model = MomentRegression(inputs, "next_value", penalty="ridge", alpha=NEXT_YEAR_ALPHA).fit(known)
    return model.transform(now).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))


def next_year_values(spark: SparkSession, root: str) -> DataFrame:
    """The latest year's players with their value expected for the coming year, and last year's forecasts beside the outcome."""
    md = model_data(spark, root)
    rows = materialize(career_rows(md.table.select(*KEY, LABEL, *md.features)), "careers")
    latest = rows.agg(F.max("year")).first()[0] or 0
    inputs = [*md.features, *CAREER]
    both = forecast(rows, inputs, latest - 1).unionByName(forecast(rows, inputs, latest))
    return materialize(both.select(*KEY, "value", "next_value", "prediction"), "next-year-values")


def value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """For each test row a range that should hold its value nine times in ten.

    A forest predicts the logarithm of the value. Training rows that it has not seen show how far off it is,
    which differs between cheap and dear players, so errors are measured by the size of the prediction.
    """
    md = model_data(spark, root)
    rows = forest_rows(md).withColumn("log_value", F.log1p("label"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    seen, unseen = train.where(F.col("fold") < FIRST_MEASURED_FOLD), train.where(F.col("fold") >= FIRST_MEASURED_FOLD)
    if seen.isEmpty() or unseen.isEmpty():
        low, high = train.agg(F.min("label"), F.max("label")).first()
        return test.select(*KEY, "label", F.lit(low or 0.0).alias("low"), F.lit(high or 0.0).alias("high"))
    forest = RandomForestRegressor(featuresCol="_features", labelCol="log_value", numTrees=TREES, maxDepth=10,
                                   minInstancesPerNode=LEAST_ROWS_PER_LEAF, featureSubsetStrategy="onethird", seed=SEED).fit(seen)
    errors = materialize(forest.transform(unseen).select("prediction", (F.col("log_value") - F.col("prediction")).alias("error")),
                         "range-errors")
    groups = max(1, min(MOST_GROUPS, errors.count() // LEAST_IN_GROUP))
    cuts = sorted(set(errors.approxQuantile("prediction", [i / groups for i in range(1, groups)], 0.001))) if groups > 1 else []
    size = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="prediction", outputCol="size")
    ends = size.transform(errors).groupBy("size").agg(
        F.percentile_approx("error", TAIL, 10_000).alias("lowest"), (-F.percentile_approx(-F.col("error"), TAIL, 10_000)).alias("highest"))
    found = size.transform(forest.transform(test)).join(F.broadcast(ends), "size", "left")
    low, high = (F.expm1(F.col("prediction") + F.coalesce(end, F.lit(0.0))) for end in ("lowest", "highest"))
    return found.select(*KEY, "label", low.alias("low"), high.alias("high"))
