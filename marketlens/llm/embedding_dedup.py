"""Near-duplicate embeddings by quantised tile products.

Vectors of a large label are shared out among pivots: each belongs to the cell of its nearest pivot, and
visits every other cell that can hold a vector within the threshold's angle. Cells are cut into tiles of a
few thousand, and those that may hold links meet in one task. There the unit vectors are rounded to 8-bit
integers and multiplied tile by tile. Each vector's rounding error is measured, which bounds how far any
product can be off. Pairs whose bound lies below the threshold are done with; only the others are computed
in double precision. A task returns counts and a forest of links, never pairs, so dense groups stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.simhash_dedup import smallest_in_group
from marketlens.session import materialize

TILE_ROWS = 4096
#: About this many pivots at most for all labels together, as every task holds them. Beyond that, cells have more tiles.
MOST_PIVOTS = 1024
_ROWS_AT_ONCE = 512
_EXACT_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale and the length of the rounding error of each row."""
    scale = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / scale[:, None]).astype(np.int8)
    return steps, scale, np.linalg.norm(unit - steps * scale[:, None], axis=1)


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Positions (i, j) of unit rows with a cosine of at least ``threshold``, a block of left rows at a time.

    With u = q + e (the quantised vector and its error), u.v differs from q.q' by at most
    |q||e'| + |e||q'| + |e||e'|, and |q| is at most 1 + |e|. Products of 8-bit integers are whole
    numbers that single precision holds exactly up to a thousand dimensions; beyond, double is used.
    """
    number = np.float32 if left.shape[1] <= 1000 else np.float64
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(left), quantise(right)
    b_columns = b.T.astype(number)
    for start in range(0, len(left), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        e, f = a_error[rows, None], b_error[None, :]
        about = (a[rows].astype(number) @ b_columns) * (a_scale[rows, None] * b_scale[None, :])
        i, j = np.nonzero(about + (e * (1 + f) + f * (1 + e) + e * f) >= threshold - 1e-9)
        exact = np.concatenate([np.empty(0)] + [
            np.einsum("ij,ij->i", left[start + i[k:k + _EXACT_AT_ONCE]], right[j[k:k + _EXACT_AT_ONCE]])
            for k in range(0, len(i), _EXACT_AT_ONCE)])
        near = exact >= threshold
        yield start + i[near], j[near]


def visited_cells(unit: np.ndarray, pivots: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit row, and for every pivot whether its cell can hold a row linked with it.

    Cells are divided by the planes halfway between two pivots. A row further from the plane than the chord
    of the threshold's angle links with nothing behind it.
    """
    near = unit @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    chord = np.sqrt(max(2 - 2 * threshold, 0))
    return home, near[np.arange(len(unit)), home][:, None] - near <= chord * apart[home] + 1e-7


def choose_pivots(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Some vectors of each group (``part``) of more than one tile, about one for every tile, as unit rows."""
    large = nodes.where("tiles > 1")
    total = large.select("part", "tiles").distinct().agg(F.sum("tiles")).first()[0] or 0
    chosen = (large.where(F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.col("vectors"))
                          < F.floor(F.col("tiles") * min(1.0, MOST_PIVOTS / max(total, 1))))
              .select("part", "embedding").toPandas())
    return {part: _unit_rows(rows["embedding"]) for part, rows in chosen.groupby("part")}


def place_in_cells(nodes: DataFrame, pivots: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """``nodes`` once for each cell they visit: (part, cell, is_home, node, copies, embedding)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch.groupby("part"):
                for start in range(0, len(rows), _ROWS_AT_ONCE):
                    some = rows.iloc[start:start + _ROWS_AT_ONCE]
                    if part in pivots:
                        home, visits = visited_cells(_unit_rows(some["embedding"]), pivots[part], threshold)
                    else:
                        home, visits = np.zeros(len(some), int), np.ones((len(some), 1), bool)
                    row, cell = np.nonzero(visits)
                    yield some.iloc[row].assign(cell=cell, is_home=home[row] == cell)

    columns = ["part", "node", "copies", "embedding"]
    kinds = ", ".join(f"{name} {nodes.schema[name].dataType.simpleString()}" for name in columns)
    return nodes.select(columns).mapInPandas(run, f"{kinds}, cell int, is_home boolean")


def deal_tiles(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Rows of ``placed`` once for each task (part, cell, tiles) they are needed in.

    Every tile of a cell's own vectors meets every tile of its visitors, themselves included. ``asks`` marks
    the rows whose links the task counts, ``answers`` those that it looks for links among.
    """
    sizes = placed.groupBy("part", "cell").agg(F.ceil(F.count_if("is_home") / tile_rows).alias("own"),
                                               F.ceil(F.count("*") / tile_rows).alias("all")).where("own > 0")
    asking, answering = F.pmod(F.xxhash64("node"), F.col("own")), F.pmod(F.xxhash64("node"), F.col("all"))
    asks = F.when(F.col("is_home"), F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda i: i * F.col("own") + asking))
    answers = F.transform(F.sequence(F.lit(0), F.col("own") - 1), lambda i: answering * F.col("own") + i)
    return (placed.join(sizes, ["part", "cell"])
            .withColumn("tiles", F.explode(F.array_union(F.coalesce(asks, F.array().cast("array<bigint>")), answers)))
            .withColumn("asks", F.col("is_home") & (F.col("tiles") % F.col("own") == asking))
            .withColumn("answers", F.floor(F.col("tiles") / F.col("own")) == answering)
            .select("part", "cell", "tiles", "node", "copies", "embedding", "asks", "answers"))


def _link_tiles(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two tiles of a task: (node, lower, links).

    ``links`` counts the vectors, copies included, that an asking node links with here; ``lower`` is the
    smallest node of its group here.
    """
    rows = rows.sort_values("node").reset_index(drop=True)
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    unit = _unit_rows(rows["embedding"])
    left, right = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["answers"])
    links, root, every = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.arange(len(rows))
    for i, j in linked_pairs(unit[left], unit[right], threshold):
        i, j = left[i], right[j]
        i, j = i[i != j], j[i != j]
        links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
        root = smallest_in_group(len(rows), np.concatenate([every, i]), np.concatenate([root, j]))
    keep = (links > 0) | (root != every)
    return pd.DataFrame({"node": nodes[keep], "lower": nodes[root[keep]], "links": links[keep]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links between vectors of the same label: one row per row of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that
    links reach) and kept (whether that is the row itself). Only vectors of equal length are
    compared. Vectors that are null, empty, zero or hold a null or non-finite number, and rows without
    a label or vec_id, link with nothing. Equal vectors are compared once and counted as often as they occur.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(wide, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label",
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    nodes = materialize(rows.where("sound").groupBy("label", "embedding")
                        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    groups = materialize(nodes.groupBy("label", F.size("embedding").alias("length")).agg(
        F.count("*").alias("vectors"), F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .withColumn("part", F.monotonically_increasing_id()), "vector-groups")
    parts = nodes.withColumn("length", F.size("embedding")).join(groups, ["label", "length"])
    placed = materialize(place_in_cells(parts, choose_pivots(parts), threshold), "vector-cells")
    links = materialize(deal_tiles(placed, tile_rows).groupBy("part", "cell", "tiles").applyInPandas(
        lambda rows: _link_tiles(rows, threshold), "node long, lower long, links long"), "vector-links")
    components = connected_components(links.where("lower < node").select("node", "lower"))
    found = materialize(
        nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select("label", "embedding", F.coalesce("component", "node").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-components")
    linked = rows.where("sound").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings, at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
