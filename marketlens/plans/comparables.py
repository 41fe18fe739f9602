"""Known players like the ones to be scored, to explain and check a predicted value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.moments import require_not_null
from marketlens.operators.nearest import nearest_owners
from marketlens.plans.features import KEY, LABEL
from marketlens.plans.models import model_data
from marketlens.plans.scoring import read_requests
from marketlens.sources.tables import NUMERIC_FEATURES

#: Players are compared with those of the same position and league only.
MATCHED = ("position_", "current_club_domestic_competition_id_")
COMPARABLES = 10


def comparable_players(spark: SparkSession, root: str) -> DataFrame:
    """For each scoring request the ten most similar players of its position and league, with their value at the time.

    Differences count in deviations of the feature over all player-years; a feature that never varies is left out.
    """
    md = model_data(spark, root)
    matched = [name for name in md.features if name.startswith(MATCHED)]
    spread = md.table.agg(*[F.stddev_pop(name).alias(name) for name in NUMERIC_FEATURES]).first()
    scale = {name: spread[name] for name in NUMERIC_FEATURES if spread[name]}
    requests = require_not_null(read_requests(spark, root), [*matched, *NUMERIC_FEATURES]).dropDuplicates(["request_id"])
    found = nearest_owners(requests, md.table, F.concat_ws(",", *matched), scale, count=COMPARABLES)
    return found.join(md.table.select(*KEY, LABEL), KEY).select(
        "request_id", "rank", *KEY, "distance", F.col(LABEL).cast("double").alias(LABEL))
