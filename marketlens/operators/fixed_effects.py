"""Least squares with a constant for every level of several columns, one of them of any size.

The column with the most levels (players, say) is never encoded. Taking each of its groups' means off
all other columns removes its constants exactly, so its levels stay on the executors. The levels of the
other columns become indicators, and one pass sums their products with each other and the measures.
Memory grows with the square of those indicators: 1,000 take 8 MB in a task and on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GROUPS_AT_ONCE = 256
# Directions whose share of the variance is below this hold nothing but rounding errors.
_NOTHING = 1e-10


def products_within_groups(rows: DataFrame, group: str, codes: dict[str, int], measures: list[str]) -> np.ndarray:
    """Sums of products of [indicators, measures] after taking off each group's means.

    ``codes`` names columns of level numbers, each with its count of levels. The rows of one group are
    gathered in one task, so a group must be small: one row a year, for example.
    """
    starts = np.cumsum([0, *codes.values()])
    width = int(starts[-1]) + len(measures)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUPS_AT_ONCE):
                lists = batch.column(0).slice(at, _GROUPS_AT_ONCE)
                owner, held = lists.value_parent_indices().to_numpy(), lists.flatten()
                z = np.zeros((len(held), width))
                for start, name in zip(starts, codes):
                    z[np.arange(len(held)), start + held.field(name).to_numpy()] = 1
                for i, name in enumerate(measures, starts[-1]):
                    z[:, i] = held.field(name).to_numpy()
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sizes = np.diff(first, append=len(owner))
                z -= np.repeat(np.add.reduceat(z, first) / sizes[:, None], sizes, axis=0)
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "products"])

    measured = [F.col(name).cast("double").alias(name) for name in measures]
    groups = (rows.groupBy(group).agg(F.collect_list(F.struct(*codes, *measured)).alias("rows"))
              .where(F.size("rows") > 1).select("rows"))
    sums = (groups.mapInArrow(run, "i int, products array<double>").groupBy("i")
            .agg(Summarizer.sum(array_to_vector("products")).alias("products")).collect())
    out = np.zeros((width, width))
    for row in sums:
        out[row["i"]] = row["products"].toArray()
    return out


def slopes(products: np.ndarray, indicators: int) -> np.ndarray:
    """Coefficients of the measures but the last, which is the label, beside the constants of all levels.

    Where several sets of coefficients fit equally well, the one with the smallest sum of squares counts.
    """
    def scaled(square: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inverse = np.divide(1, np.sqrt(size), out=np.zeros(len(size)), where=size > 0)
        values, vectors = np.linalg.eigh(square * np.outer(inverse, inverse))
        return inverse, values, vectors

    levels, measures = slice(0, indicators), slice(indicators, None)
    inverse, values, vectors = scaled(products[levels, levels], np.diag(products)[levels])
    kept = values > _NOTHING
    shared = (vectors[:, kept] / np.sqrt(values[kept])).T @ (inverse[:, None] * products[levels, measures])
    left = products[measures, measures] - shared.T @ shared

    inverse, values, vectors = scaled(left[:-1, :-1], np.diag(products)[measures][:-1])
    kept = values > _NOTHING
    found = inverse * (vectors[:, kept] @ ((vectors[:, kept].T @ (inverse * left[:-1, -1])) / values[kept]))
    free = inverse[:, None] * vectors[:, ~kept]
    return found - free @ np.linalg.lstsq(free, found)[0] if free.size else found
