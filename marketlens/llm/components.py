"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("lower").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))).alias("end"))
    odd = (ends.groupBy("end.node").agg(F.sum("end.above").alias("above"), F.max("end.below").alias("below"))
           .where((F.col("above") > 1) | ((F.col("above") == 1) & (F.col("below") == 1))))
    return odd.isEmpty()


def _lowest(edges: DataFrame, name: str) -> DataFrame:
    """The lowest neighbour of each node, stored so that a join can split a crowded node's rows."""
    return materialize(edges.groupBy("node").agg(F.min("lower").alias("lowest")), name)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component), without the smallest nodes.

    ``edges`` has two long columns, node and lower, with lower < node. Every round hangs a node's
    neighbours on its lowest neighbour, then on that one's own lowest neighbour, so paths shorten by
    half. Each round is written to the shared folder. No component is ever gathered in one place.
    """
    edges = materialize(edges.distinct(), "component-edges")
    while not _is_settled(edges):
        lowest = _lowest(edges, "component-lowest")
        hooked = (edges.join(lowest, "node")
                  .select(F.explode(F.array(
                      F.struct(F.col("node"), F.col("lowest").alias("lower")),
                      F.struct(F.col("lower").alias("node"), F.col("lowest").alias("lower")))).alias("edge"))
                  .select("edge.*").where("node > lower").distinct())
        hooked = materialize(hooked, "component-hooked")
        above = _lowest(hooked, "component-above").select(F.col("node").alias("lower"), "lowest")
        edges = materialize(hooked.join(above, "lower", "left")
                            .select("node", F.coalesce("lowest", "lower").alias("lower")).distinct(),
                            "component-edges")
    return edges.select("node", F.col("lower").alias("component"))
