"""Valuation and appearance rows that can't be true, set apart before they distort yearly values and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.features import LABEL, MEASURES
from marketlens.session import materialize
from marketlens.sources.tables import SCHEMAS, read_table


def first_reason(reasons: dict[str, Column]) -> Column:
    """The name of the first condition that holds, null if none does; a condition that is null doesn't hold."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in reasons.items()])


def with_reasons(rows: DataFrame, players: DataFrame, single: str, reasons: dict[str, Column]) -> DataFrame:
    """``rows`` with the ``reason`` why each can't be true, null for sound ones.

    A player has one value of ``single`` a day; all rows of a day with several are in conflict. Days with a
    conflict are found by a partial aggregation, so a player with very many rows isn't gathered in one task.
    """
    conflicts = (rows.groupBy("player_id", "date").agg(F.min(single).alias("_least"), F.max(single).alias("_most"))
                 .where("_least < _most").select("player_id", "date", F.lit(True).alias("_conflict")))
    born = players.select("player_id", F.col("date_of_birth").alias("_born"))
    checked = rows.join(born, "player_id", "left").join(conflicts, ["player_id", "date"], "left")
    reason = first_reason(reasons | {"before_birth": F.col("date") < F.col("_born"),
                                     "conflict": F.col("_conflict") & F.col(single).isNotNull()})
    return checked.select(*rows.columns, reason.alias("reason"))


def checked_valuations(spark: SparkSession, root: str) -> DataFrame:
    """All valuations with their ``reason``; ``datetime`` has to name the day in ``date`` as yyyy-MM-dd."""
    day = F.when(F.col("datetime").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("datetime", "yyyy-MM-dd"))
    other_day = F.col("datetime").isNotNull() & (day.isNull() | F.coalesce(day != F.col("date"), F.lit(False)))
    return with_reasons(read_table(spark, root, "player_valuations"), read_table(spark, root, "players"), LABEL,
                        {"date_text": other_day, "negative": F.col(LABEL) < 0})


def checked_appearances(spark: SparkSession, root: str) -> DataFrame:
    """All appearances with their ``reason``."""
    negative = F.array_min(F.array(*MEASURES)) < 0
    return with_reasons(read_table(spark, root, "appearances"), read_table(spark, root, "players"), "game_id",
                        {"negative": negative})


def split_sources(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each of the two sources its sound rows, unchanged, and the quarantine table of the others.

    Both are stored. The quarantine table has each different row once, with its ``reason`` and number of ``rows``.
    """
    parts = {}
    for source, checked in (("player_valuations", checked_valuations(spark, root)),
                            ("appearances", checked_appearances(spark, root))):
        rows = materialize(checked, f"checked-{source}")
        bad = rows.where(F.col("reason").isNotNull()).groupBy(*rows.columns).agg(F.count("*").alias("rows"))
        parts[source] = rows.where(F.col("reason").isNull()).drop("reason"), materialize(bad, f"quarantine-{source}")
    return parts


def source_row_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every valuation and appearance that can't be true, with the first reason that applies."""
    parts = split_sources(spark, root)
    types = {field.name: field.dataType for table in parts for field in SCHEMAS[table].fields}
    found = [bad.select(F.lit(source).alias("source"), "player_id", "date",
                        *[F.col(name) if name in bad.columns else F.lit(None).cast(types[name]).alias(name)
                          for name in (LABEL, "appearance_id")], "reason", "rows")
             for source, (_, bad) in parts.items()]
    return found[0].unionByName(found[1])


SOURCE_ROW_CHECKS_SQL = """
WITH v AS (SELECT *, count(*) AS rows FROM player_valuations GROUP BY ALL),
a AS (SELECT *, count(*) AS rows FROM appearances GROUP BY ALL),
found AS (
  SELECT 'player_valuations' AS source, v.player_id, v.date, v.market_value_in_eur, NULL AS appearance_id, CASE
      WHEN NOT regexp_full_match(v.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR
        (v.datetime IS NOT NULL AND try_cast(v.datetime AS DATE) IS NULL) OR try_cast(v.datetime AS DATE) <> v.date THEN 'date_text'
      WHEN v.market_value_in_eur < 0 THEN 'negative'
      WHEN v.date < p.date_of_birth THEN 'before_birth'
      WHEN EXISTS (SELECT 1 FROM v o WHERE o.player_id = v.player_id AND o.date = v.date
                   AND o.market_value_in_eur <> v.market_value_in_eur) THEN 'conflict' END AS reason, v.rows
  FROM v LEFT JOIN players p ON p.player_id = v.player_id
  UNION ALL
  SELECT 'appearances', a.player_id, a.date, NULL, a.appearance_id, CASE
      WHEN least(a.yellow_cards, a.red_cards, a.goals, a.assists, a.minutes_played) < 0 THEN 'negative'
      WHEN a.date < p.date_of_birth THEN 'before_birth'
      WHEN EXISTS (SELECT 1 FROM a o WHERE o.player_id = a.player_id AND o.date = a.date
                   AND o.game_id <> a.game_id) THEN 'conflict' END, a.rows
  FROM a LEFT JOIN players p ON p.player_id = a.player_id)
SELECT * FROM found WHERE reason IS NOT NULL
"""
