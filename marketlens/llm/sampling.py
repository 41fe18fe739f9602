"""Bounded, repeatable samples of labelled rows for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def position(key: str, seed: int) -> Column:
    """A number from 0 up to 1 that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_STEPS)) / F.lit(float(_STEPS))


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int,
                     seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of the key.

    The driver receives one count per label. Labels with fewer rows keep them all. Rows whose
    label is null are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    keep = F.lit(False)
    for value, count in counts:
        keep = keep | ((F.col(label) == F.lit(value)) & (position(key, seed) < per_label / count))
    return rows.where(keep)
