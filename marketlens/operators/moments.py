"""Grouped second moments: the one distributed pass every linear model here needs.

For each group ``g`` the executors compute ``S_g = sum z z^T`` with
``z = [1, x - shift, y - y_shift]``.  Each task folds all its Arrow batches
into one small matrix per group with a BLAS product, emits the upper triangle
in long form, and Spark sums the cells with partial aggregation.  The driver
receives ``groups x d(d+1)/2`` numbers whatever the row count.

The task functions use only NumPy and PyArrow, so executors need nothing
else installed.  Subtracting a shift close to the means (say, the means of a
bounded sample) before accumulating keeps the sums of squares from losing
digits; values near 2,000 (years) and labels near 10^7 would otherwise cancel
badly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELL_SCHEMA = "g long, i int, j int, v double"


def require_not_null(df: DataFrame, cols: list[str], what: str = "feature") -> DataFrame:
    """Fail the job naming the column when any of ``cols`` holds a null.

    The check is an inline expression, so it costs no extra pass.
    """
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{what} column {c!r} holds a null"))
                      ).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
               for c in df.columns]
    return df.select(*checked)


def grouped_moments(df: DataFrame, group_col: str, cols: list[str], shift: np.ndarray,
                    n_groups: int) -> np.ndarray:
    """Moment matrices ``S[g]`` of ``z = [1, cols - shift]`` for groups ``0 .. n_groups-1``.

    ``group_col`` must hold integers in that range.  Returns an array of shape
    ``(n_groups, d, d)`` with ``d = len(cols) + 1``.
    """
    d = len(cols) + 1
    shift = np.asarray(shift, dtype=np.float64)
    iu, ju = np.triu_indices(d)

    def partial_moments(batches):
        acc = np.zeros((n_groups, d, d))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column(group_col).to_numpy(zero_copy_only=False).astype(np.int64)
            z = np.empty((batch.num_rows, d))
            z[:, 0] = 1.0
            for k, c in enumerate(cols):
                z[:, k + 1] = batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) - shift[k]
            for gv in np.unique(g):
                zg = z[g == gv]
                acc[gv] += zg.T @ zg
        for gv in range(n_groups):
            if acc[gv, 0, 0] == 0:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(iu), gv, dtype=np.int64)), pa.array(iu.astype(np.int32)),
                 pa.array(ju.astype(np.int32)), pa.array(acc[gv][iu, ju])],
                names=["g", "i", "j", "v"])

    cells = (df.select(F.col(group_col).cast("long").alias(group_col), *cols)
             .mapInArrow(partial_moments, _CELL_SCHEMA)
             .groupBy("g", "i", "j").agg(F.sum("v").alias("v")).collect())
    out = np.zeros((n_groups, d, d))
    for r in cells:
        out[r["g"], r["i"], r["j"]] = r["v"]
        out[r["g"], r["j"], r["i"]] = r["v"]
    return out


def grouped_leverage_sums(df: DataFrame, group_col: str, cols: list[str], shift: np.ndarray,
                          scale: np.ndarray, systems: list[tuple[np.ndarray, np.ndarray, list[int]]]
                          ) -> np.ndarray:
    """Exact leave-one-out squared errors of penalised least squares, summed per system.

    Each system is ``(A_inv, beta, groups)``: the inverse of ``Z^T Z + P`` and
    the coefficients ``beta`` for ``z = [1, scale * (x - shift)]`` fitted on
    the rows of ``groups``.  For a row ``i`` in those groups the leave-one-out
    residual is ``e_i / (1 - h_i)`` with ``h_i = z_i^T A_inv z_i`` (exact for a
    quadratic penalty).  Returns the sum of squared leave-one-out residuals per
    system.  The last column of ``cols`` is the label.
    """
    feats, label = cols[:-1], cols[-1]
    shift = np.asarray(shift, dtype=np.float64)
    scale = np.asarray(scale, dtype=np.float64)
    n_sys = len(systems)
    member = {}
    for s, (_, _, groups) in enumerate(systems):
        for g in groups:
            member.setdefault(g, []).append(s)

    def partial_sums(batches):
        acc = np.zeros(n_sys)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column(group_col).to_numpy(zero_copy_only=False).astype(np.int64)
            z = np.empty((batch.num_rows, len(feats) + 1))
            z[:, 0] = 1.0
            for k, c in enumerate(feats):
                z[:, k + 1] = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                               - shift[k]) * scale[k]
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64) - shift[-1]
            for gv in np.unique(g):
                rows = g == gv
                zg, yg = z[rows], y[rows]
                for s in member.get(int(gv), []):
                    a_inv, beta, _ = systems[s]
                    h = ((zg @ a_inv) * zg).sum(axis=1)
                    e = (yg - zg @ beta) / (1.0 - h)
                    acc[s] += float(e @ e)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_sys, dtype=np.int64)),
                                          pa.array(acc)], names=["s", "v"])

    sums = (df.select(F.col(group_col).cast("long").alias(group_col), *cols)
            .mapInArrow(partial_sums, "s long, v double")
            .groupBy("s").agg(F.sum("v").alias("v")).collect())
    out = np.zeros(n_sys)
    for r in sums:
        out[r["s"]] = r["v"]
    return out
