"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a date, as int (not the football season)."""
    return F.year(c).cast("int")


def age_at_year(year: Column | str, date_of_birth: Column | str) -> Column:
    """Panel year minus birth year; month and day are ignored."""
    return (F.col(year) if isinstance(year, str) else year).cast("int") - calendar_year(date_of_birth)


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round to ``places`` decimals with ties to even (Spark's ``round`` goes half-up)."""
    return F.bround(c, places)


def strict_date(text: Column | str, pattern: str = "yyyy-MM-dd", what: str = "date") -> Column:
    """Parse ``text`` with ``pattern``; text that does not parse fails the job naming it.

    The check is inline, so it costs no extra pass over the data.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(t, pattern)
    return (F.when(t.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what}: text does not parse as {pattern}: '"),
                                         t, F.lit("'"))).cast("date"))
            .otherwise(parsed))


def key_digest(salt: str, seed: int, *cols: str) -> Column:
    """md5('salt:seed:c1:c2...') as 32 hexadecimal digits.

    Depends only on the row's values, so assignments built on it are the same
    whatever the row order or partitioning.
    """
    return F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def hash_fraction_key(salt: str, seed: int, *cols: str) -> Column:
    """First 8 digits of :func:`key_digest` as an unsigned integer."""
    return F.conv(F.substring(key_digest(salt, seed, *cols), 1, 8), 16, 10).cast("long")
