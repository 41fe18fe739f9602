"""The nearest known rows of every query row, within groups that must agree.

Known rows of a large group are cut into cells of near rows. A query first meets the rows of its own cell; the
distance found there bounds its search, and it then meets only the cells that can hold a nearer row. Queries of
a cell are cut into blocks and known rows into tiles of bounded size, and every block meets every tile of its
cell in one task. A task returns a few rows for each query, however many it compares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

BLOCK_ROWS = 10_000
TILE_ROWS = 50_000
#: Groups with more known rows are cut into cells of about so many.
CELL_ROWS = 5_000
#: Cells are cut by a sample of known rows, so many for each cell. Every row is then put into its cell.
SAMPLE_ROWS = 50
MOST_CELLS = 5_000
#: Distances are compared after rounding to so many places.
PLACES = 6
#: Distances that a task holds at a time.
DISTANCES = 250_000


def _distance(steps: Iterator[np.ndarray]) -> np.ndarray:
    return np.round(np.sqrt(sum(step * step for step in steps)), PLACES)


def _nearest_in_tile(queries: pd.DataFrame, known: pd.DataFrame, query: str, owner: str, order: str,
                     scale: dict[str, float], count: int) -> pd.DataFrame:
    """For each query the ``count`` nearest owners in ``known`` within its reach, each with the first of its nearest rows."""
    columns = ["_query", "_owner", "_order", "distance"]
    if queries.empty or known.empty:
        return pd.DataFrame(columns=columns)
    known = known.sort_values([owner, order], kind="stable")
    points, asked = ([rows[name].to_numpy(float) for name in scale] for rows in (known, queries))
    owners, keys, reach = known[owner].to_numpy(), queries[query].to_numpy(), queries["_reach"].to_numpy(float)
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    found, at_once = [], max(1, DISTANCES // len(known))
    for start in range(0, len(queries), at_once):
        part = slice(start, start + at_once)
        distance = _distance((point - at[part, None]) / unit for point, at, unit in zip(points, asked, scale.values()))
        least = np.minimum.reduceat(distance, first, axis=1)
        limit = reach[part]
        if len(first) > count:
            limit = np.minimum(limit, np.partition(least, count - 1, axis=1)[:, count - 1])
        row, one = np.nonzero(least <= limit[:, None])
        best = np.lexsort((one, least[row, one], row))
        row, one = row[best], one[best]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < count
        row, one = row[kept], one[kept]
        nearest = least[row, one]
        # An owner's rows are in order: step on to the first that is as near as its nearest.
        at = first[one]
        while (further := distance[row, at] > nearest).any():
            at = at + further
        found.append(pd.DataFrame({"_query": keys[part][row], "_owner": owners[at], "_order": known[order].to_numpy()[at],
                                   "distance": nearest}))
    return pd.concat(found)[columns]


def _cuts(points: np.ndarray, cells: int) -> list[tuple[int, float, int]]:
    """Cut ``points`` in halves across their widest measure, into at most ``cells`` cells.

    A node is (measure, greatest value of the lower half, steps to the upper half's node); the lower half's node comes next.
    Measure -1 marks a cell.
    """
    wide = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
    values = np.unique(points[:, wide])
    if cells < 2 or len(values) < 2:
        return [(-1, 0.0, 0)]
    cut = min(float(np.quantile(points[:, wide], 0.5, method="lower")), float(values[-2]))
    low = points[:, wide] <= cut
    lower, upper = _cuts(points[low], cells // 2), _cuts(points[~low], cells - cells // 2)
    return [(wide, cut, len(lower) + 1), *lower, *upper]


def _cell_of(points: np.ndarray, cuts: list[tuple[int, float, int]]) -> np.ndarray:
    """The node of the cell that each point falls into."""
    measure, cut, upper = (np.array(column) for column in zip(*cuts))
    node = np.zeros(len(points), int)
    while (inner := measure[node] >= 0).any():
        above = points[np.arange(len(points)), measure[node]] > cut[node]
        node = np.where(inner, node + np.where(above, upper[node], 1), node)
    return node


def _fit_cells(known: DataFrame, scale: dict[str, float], cell_rows: int) -> dict:
    """The cuts of every group with more than ``cell_rows`` known rows."""
    large = known.groupBy("_group").count().where(F.col("count") > cell_rows)
    rows = large.agg(F.sum("count")).first()[0]
    if not rows:
        return {}
    cell_rows = max(cell_rows, rows / MOST_CELLS)
    sample = (known.join(large.where(F.col("count") > cell_rows), "_group", "left_semi")
              .sample(min(1.0, SAMPLE_ROWS / cell_rows), seed=0).select("_group", *scale).toPandas())
    share = max(1.0, cell_rows * min(1.0, SAMPLE_ROWS / cell_rows))
    return {group: _cuts(points[list(scale)].to_numpy(float) / list(scale.values()), int(np.ceil(len(points) / share)))
            for group, points in sample.groupby("_group")}


def _in_cells(cuts: dict, scale: dict[str, float]) -> Callable:
    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["_cell"] = 0
            for group, index in rows.groupby("_group").indices.items():
                if group in cuts:
                    points = rows[list(scale)].to_numpy(float)[index] / list(scale.values())
                    rows.iloc[index, rows.columns.get_loc("_cell")] = _cell_of(points, cuts[group])
            yield rows
    return located


def _other_cells(boxes: dict, scale: dict[str, float]) -> Callable:
    """Each query once for every cell but its own that has room for a row within the query's reach."""
    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for group, index in rows.groupby("_group").indices.items():
                if group not in boxes:
                    continue
                cells, low, high = boxes[group]
                asked = rows.iloc[index]
                gaps = 0.0
                for i, (name, unit) in enumerate(scale.items()):
                    at = asked[name].to_numpy(float)[:, None]
                    gaps = gaps + (np.maximum(np.maximum(low[:, i] - at, at - high[:, i]), 0) / unit) ** 2
                near = np.sqrt(gaps) <= asked["_reach"].to_numpy(float)[:, None] + 10.0 ** -PLACES
                row, cell = np.nonzero(near & (cells != asked["_cell"].to_numpy()[:, None]))
                yield asked.iloc[row].assign(_cell=cells[cell])
    return visits


def nearest_owners(queries: DataFrame, known: DataFrame, group: Column, scale: dict[str, float], query: str = "request_id",
                   owner: str = "player_id", order: str = "year", count: int = 10, block_rows: int = BLOCK_ROWS,
                   tile_rows: int = TILE_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``count`` owners of ``known`` rows nearest to each query row, ranked: (query, rank, owner, order, distance).

    ``scale`` names the measures, each with the length that counts as 1; distances are Euclidean. Rows are
    compared where ``group`` is equal. An owner counts once, with its nearest row, or the first of these by
    ``order``. Equal distances rank by owner. A query with fewer owners in its group has fewer rows.
    Queries need distinct keys, and no measure may be null. Key, owner and order are whole numbers.
    """
    order_type = known.schema[order].dataType
    measures = [F.col(name).cast("double").alias(name) for name in scale]
    queries = queries.select(F.col(query).cast("long").alias(query), group.alias("_group"), *measures).where("_group is not null")
    known = known.select(F.col(owner).cast("long").alias(owner), F.col(order).cast("long").alias(order),
                         group.alias("_group"), *measures).where("_group is not null")
    cuts = _fit_cells(known, scale, cell_rows)

    def located(rows: DataFrame, name: str) -> DataFrame:
        schema = rows.withColumn("_cell", F.lit(0).cast("long")).schema
        return materialize(rows.mapInPandas(_in_cells(cuts, scale), schema), name) if cuts else rows.withColumn("_cell", F.lit(0))

    queries, known = located(queries, "nearest-queries"), located(known, "nearest-known")
    place = ["_group", "_cell"]

    def compared(asked: DataFrame) -> DataFrame:
        sizes = (asked.groupBy(*place).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("_blocks"))
                 .join(known.groupBy(*place).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("_tiles")), place))

        def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
            return (rows.join(sizes, place).withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("_blocks", "_tiles"))

        cell = [*place, "_block", "_tile"]
        # All rows of an owner in a cell are in one tile, so that owners are distinct among its tiles.
        return (dealt(asked, query, "_block", "_tile").groupBy(*cell)
                .cogroup(dealt(known, owner, "_tile", "_block").groupBy(*cell))
                .applyInPandas(lambda a, b: _nearest_in_tile(a, b, query, owner, order, scale, count),
                               "_query long, _owner long, _order long, distance double"))

    near = compared(queries.withColumn("_reach", F.lit(float("inf"))))
    if cuts:
        near = materialize(near, "nearest-own-cell")
        edges = known.where(F.col("_group").isin(list(cuts))).groupBy(*place).agg(
            F.array(*[F.min(name) for name in scale]).alias("low"), F.array(*[F.max(name) for name in scale]).alias("high"))
        boxes = {name: (cells["_cell"].to_numpy(), np.stack(cells["low"]), np.stack(cells["high"]))
                 for name, cells in edges.toPandas().groupby("_group")}
        reach = near.groupBy(F.col("_query").alias(query)).agg(
            F.try_element_at(F.sort_array(F.collect_list("distance")), F.lit(count)).alias("_reach"))
        asked = queries.join(reach, query, "left").withColumn("_reach", F.coalesce("_reach", F.lit(float("inf"))))
        visits = materialize(asked.mapInPandas(_other_cells(boxes, scale), asked.schema), "nearest-visits")
        near = near.unionByName(compared(visits)).groupBy("_query", "_owner").agg(
            F.min(F.struct("distance", "_order")).alias("_best")).select("_query", "_owner", "_best.*")
    rank = F.row_number().over(Window.partitionBy("_query").orderBy("distance", "_owner"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select(
        F.col("_query").alias(query), "rank", F.col("_owner").alias(owner), F.col("_order").cast(order_type).alias(order), "distance")
