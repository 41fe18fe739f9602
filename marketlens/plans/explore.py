"""Views over the raw feeds: value over time, feed quality and register lookups.

Year windows are written as date bounds, so Parquet row groups outside the
window are skipped by the scan (the filter shows under ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import age_at_year, calendar_year, strict_date
from marketlens.operators.ordering import numbered
from marketlens.operators.relational import argmax_row, distinct_values, top_k_per_group
from marketlens.plans.features import MEASURES, distinct_appearances, distinct_valuations, yearly_labels
from marketlens.session import materialize
from marketlens.sources.tables import SCHEMAS, read_table

# The value-over-time window: years strictly between these bounds.
YEAR_LO, YEAR_HI = 2004, 2023
HIGH_VALUE_EUR = 40_000_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def in_year_window(date_col: str, lo: int, hi: int) -> Column:
    """``lo < year(date) < hi`` written as date bounds the Parquet scan can use."""
    c = F.col(date_col)
    return (c >= F.lit(dt.date(lo + 1, 1, 1))) & (c < F.lit(dt.date(hi, 1, 1)))


def _valuations(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "player_valuations", cols)


def valuations_in_year_range(spark: SparkSession, root: str, lo: int = YEAR_LO,
                             hi: int = YEAR_HI) -> DataFrame:
    """Valuation rows dated strictly between ``lo`` and ``hi`` (years), repeats kept."""
    v = _valuations(spark, root, ["player_id", "date", "market_value_in_eur"])
    return v.where(in_year_window("date", lo, hi)).select(
        "player_id", "date", "market_value_in_eur",
        (F.col("market_value_in_eur") / 1_000_000).alias("value_millions"))


def high_value_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Valuations above forty million euros inside the value-over-time window."""
    return valuations_in_year_range(spark, root).where(F.col("market_value_in_eur") > HIGH_VALUE_EUR)


def value_density_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Valuation counts per year and one-million-euro band inside the window."""
    v = _valuations(spark, root, ["date", "market_value_in_eur"])
    return (v.where(in_year_window("date", YEAR_LO, YEAR_HI) & F.col("market_value_in_eur").isNotNull())
            .groupBy(calendar_year("date").alias("year"),
                     F.floor(F.col("market_value_in_eur") / 1_000_000).cast("long").alias("band"))
            .agg(F.count(F.lit(1)).alias("valuations")))


def distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recorded positions (null included) with their player counts."""
    return distinct_values(read_table(spark, root, "players", ["position"]), "position", "players")


MOST_VALUABLE_COLUMNS = ["player_id", "name", "position", "current_club_id", "current_club_name",
                         "current_club_domestic_competition_id", "date_of_birth",
                         "market_value_in_eur", "highest_market_value_in_eur"]


def most_valuable_player(spark: SparkSession, root: str) -> DataFrame:
    """The register row of the player with the highest current value; ties to the lowest id."""
    p = read_table(spark, root, "players", MOST_VALUABLE_COLUMNS)
    return argmax_row(p, "market_value_in_eur", "player_id")


QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def value_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles, median and upper tail of distinct valuations per year.

    ``percentile_approx`` merges fixed-size sketches, so a year never gathers
    its rows in one task; the rank error is at most rows / accuracy.
    """
    v = distinct_valuations(_valuations(spark, root)).where(F.col("market_value_in_eur").isNotNull())
    q = F.percentile_approx(F.col("market_value_in_eur").cast("double"), QUANTILE_PROBS,
                            QUANTILE_ACCURACY)
    out = v.groupBy(calendar_year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("year", "rows", *[F.col("_q")[i].alias(f"q{int(p * 100)}")
                                        for i, p in enumerate(QUANTILE_PROBS)])


def distinct_players_by_league_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players valued and valuation rows per league and year.

    The player count must be within 5% of the exact count even for groups of a
    handful of players, where a HyperLogLog sketch is off by one; so it is the
    exact count, planned as two aggregations (distinct triples, then counts)
    that need no group to fit in one task.
    """
    v = _valuations(spark, root, ["player_id", "date", "player_club_domestic_competition_id"])
    return v.groupBy(F.col("player_club_domestic_competition_id").alias("league"),
                     calendar_year("date").alias("year")).agg(
        F.countDistinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("rows"))


def valuation_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of window valuations: each row kept by a seeded hash of its values.

    Identical rows hash alike, so repeats are kept or dropped together, and the
    choice ignores partitioning and row order.
    """
    v = _valuations(spark, root)
    cols = [F.col(c) for c in v.columns]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000))
    return (v.where(in_year_window("date", YEAR_LO, YEAR_HI) & (bucket < int(fraction * 1_000_000)))
            .select("player_id", "date",
                    (F.col("market_value_in_eur") / 1_000_000).alias("value_millions")))


def clean_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct valuation rows with the date parsed from its text; bad text fails naming it."""
    v = distinct_valuations(_valuations(spark, root))
    parsed = strict_date(F.col("datetime"), "yyyy-MM-dd", "player_valuations.datetime")
    return materialize(v.select("player_id", parsed.alias("valuation_date"), "market_value_in_eur",
                                "current_club_id").select(
        "player_id", "valuation_date", calendar_year("valuation_date").alias("year"),
        "market_value_in_eur", "current_club_id"), "clean-valuations")


def clean_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Write one row per appearance id with the calendar year of the game."""
    cols = ["appearance_id", "game_id", "player_id", "player_club_id", "date", *MEASURES]
    a = distinct_appearances(read_table(spark, root, "appearances", cols), cols)
    return materialize(a.select("appearance_id", "game_id", "player_id", "player_club_id", "date",
                                calendar_year("date").alias("year"), *MEASURES), "clean-appearances")


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries: whole-row repeats of valuations, id repeats of appearances."""
    v = _valuations(spark, root)
    a = read_table(spark, root, "appearances", ["appearance_id"])

    def summary(name: str, grouped: DataFrame) -> DataFrame:
        return grouped.agg(
            F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("repeated_keys")
        ).select(F.lit(name).alias("table"), F.coalesce("rows", F.lit(0)).alias("rows"),
                 "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias(
                     "repeated_rows"), F.coalesce("repeated_keys", F.lit(0)).alias("repeated_keys"))

    vs = summary("player_valuations", v.groupBy(*v.columns).agg(F.count(F.lit(1)).alias("_n")))
    as_ = summary("appearances", a.groupBy("appearance_id").agg(F.count(F.lit(1)).alias("_n")))
    return vs.unionByName(as_)


ORPHAN_REFERENCES = [
    ("players.current_club_id", "players", "current_club_id", "clubs", "club_id"),
    ("player_valuations.player_id", "player_valuations", "player_id", "players", "player_id"),
    ("player_valuations.current_club_id", "player_valuations", "current_club_id", "clubs", "club_id"),
    ("appearances.player_id", "appearances", "player_id", "players", "player_id"),
    ("appearances.player_club_id", "appearances", "player_club_id", "clubs", "club_id"),
]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose player or club reference finds no register row.

    Each referring column is first reduced to (value, rows) with partial
    aggregation, so only distinct values meet the register in the join.
    """
    parts = []
    for name, table, col, target, key in ORPHAN_REFERENCES:
        refs = read_table(spark, root, table, [col]).groupBy(F.col(col).alias("_ref")).agg(
            F.count(F.lit(1)).alias("_n"))
        keys = read_table(spark, root, target, [key]).select(F.col(key).alias("_key")).distinct()
        joined = refs.join(keys, refs["_ref"] == keys["_key"], "left")
        orphan = F.col("_ref").isNotNull() & F.col("_key").isNull()
        parts.append(joined.agg(
            F.sum("_n").cast("long").alias("rows"),
            F.sum(F.when(F.col("_ref").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_refs"),
            F.sum(F.when(orphan, F.col("_n")).otherwise(0)).cast("long").alias("orphan_refs"),
            F.count(F.when(orphan, 1)).alias("orphan_values"),
        ).select(F.lit(name).alias("reference"), F.coalesce("rows", F.lit(0)).alias("rows"),
                 F.coalesce("null_refs", F.lit(0)).alias("null_refs"),
                 F.coalesce("orphan_refs", F.lit(0)).alias("orphan_refs"), "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def club_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Games, players, appearances and measure totals per club played for and year."""
    cols = ["appearance_id", "game_id", "player_id", "player_club_id", "date", *MEASURES]
    a = distinct_appearances(read_table(spark, root, "appearances", cols), cols)
    totals = a.where(F.col("player_club_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        F.col("player_club_id").alias("club_id"), calendar_year("date").alias("year")).agg(
        F.countDistinct("game_id").alias("games"), F.countDistinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("appearances"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ["yellow_cards", "red_cards", "goals", "minutes_played"]])
    names = read_table(spark, root, "clubs", ["club_id", "name"])
    return totals.join(names, "club_id", "left").select(
        "club_id", "year", F.col("name").alias("club_name"), "games", "players", "appearances",
        "yellow_cards", "red_cards", "goals", "minutes_played")


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-career appearance totals beside peak and latest yearly mean valuation; each feed is read once."""
    a = read_table(spark, root, "appearances", ["appearance_id", "player_id", "date", *MEASURES])
    dated = lambda c: F.when(F.col("date").isNotNull(), c)
    games = (distinct_appearances(a.where(F.col("player_id").isNotNull()), a.columns).groupBy("player_id")
             .agg(F.count("date").alias("games"),
                  *[F.sum(dated(F.col(c))).alias(c) for c in ["goals", "assists", "minutes_played"]]))
    years = (distinct_valuations(_valuations(spark, root)).where(F.col("player_id").isNotNull())
             .groupBy("player_id", calendar_year("date").alias("year"))
             .agg(F.avg("market_value_in_eur").alias("value")))
    valued = lambda c: F.when(F.col("year").isNotNull() & F.col("value").isNotNull(), F.col(c))
    peaks = years.groupBy("player_id").agg(
        F.max(valued("value")).alias("peak_value"), F.max(valued("year")).alias("latest_year"),
        F.max_by("value", valued("year")).alias("latest_value"))
    return games.join(peaks, "player_id", "full_outer").select(
        "player_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ["games", "goals", "assists", "minutes_played"]],
        "peak_value", F.col("latest_year").cast("int"), "latest_value")


def top_players_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest yearly mean valuation in each year."""
    labels = yearly_labels(_valuations(spark, root)).where(F.col("market_value_in_eur").isNotNull())
    top = top_k_per_group(labels, ["year"], [F.col("market_value_in_eur").desc(),
                                             F.col("player_id").asc()], k)
    names = read_table(spark, root, "players", ["player_id", "name"])
    return top.join(names, "player_id", "left").select(
        "year", F.col("rank").cast("int"), "player_id", "name", "market_value_in_eur")


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALUATIONS_IN_YEAR_RANGE_SQL = """
SELECT player_id, date, market_value_in_eur, market_value_in_eur / 1000000 AS value_millions
FROM player_valuations WHERE year(date) > 2004 AND year(date) < 2023
"""

HIGH_VALUE_VALUATIONS_SQL = """
SELECT player_id, date, market_value_in_eur, market_value_in_eur / 1000000 AS value_millions
FROM player_valuations
WHERE year(date) > 2004 AND year(date) < 2023 AND market_value_in_eur > 40000000
"""

VALUE_DENSITY_BY_YEAR_SQL = """
SELECT CAST(year(date) AS INT) AS year, CAST(floor(market_value_in_eur / 1000000) AS BIGINT) AS band,
  CAST(count(*) AS BIGINT) AS valuations
FROM player_valuations
WHERE year(date) > 2004 AND year(date) < 2023 AND market_value_in_eur IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_POSITIONS_SQL = """
SELECT position, CAST(count(*) AS BIGINT) AS players FROM players GROUP BY 1
"""

MOST_VALUABLE_PLAYER_SQL = """
SELECT player_id, name, position, current_club_id, current_club_name,
  current_club_domestic_competition_id, date_of_birth, market_value_in_eur, highest_market_value_in_eur
FROM players WHERE market_value_in_eur IS NOT NULL
ORDER BY market_value_in_eur DESC, player_id ASC LIMIT 1
"""

CLEAN_VALUATIONS_SQL = """
SELECT player_id, CAST(strptime(datetime, '%Y-%m-%d') AS DATE) AS valuation_date,
  CAST(year(strptime(datetime, '%Y-%m-%d')) AS INT) AS year, market_value_in_eur, current_club_id
FROM (SELECT DISTINCT * FROM player_valuations) v
"""

CLEAN_APPEARANCES_SQL = """
SELECT appearance_id, game_id, player_id, player_club_id, date, CAST(year(date) AS INT) AS year,
  yellow_cards, red_cards, goals, assists, minutes_played
FROM (SELECT DISTINCT ON (appearance_id) * FROM appearances) a
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH v AS (SELECT count(*) AS n FROM player_valuations GROUP BY ALL_COLUMNS_PLACEHOLDER),
a AS (SELECT count(*) AS n FROM appearances GROUP BY appearance_id)
SELECT 'player_valuations' AS "table", CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys FROM v
UNION ALL
SELECT 'appearances', CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) FROM a
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f.name for f in SCHEMAS["player_valuations"].fields))


def _orphan_sql(name: str, table: str, col: str, target: str, key: str) -> str:
    return f"""
SELECT '{name}' AS reference, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE r.{col} IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE r.{col} IS NOT NULL AND t.{key} IS NULL) AS BIGINT) AS orphan_refs,
  CAST(count(DISTINCT CASE WHEN r.{col} IS NOT NULL AND t.{key} IS NULL THEN r.{col} END) AS BIGINT)
    AS orphan_values
FROM {table} r LEFT JOIN (SELECT DISTINCT {key} FROM {target}) t ON r.{col} = t.{key}"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in ORPHAN_REFERENCES)

CLUB_YEAR_TOTALS_SQL = """
SELECT a.player_club_id AS club_id, CAST(year(a.date) AS INT) AS year, c.name AS club_name,
  CAST(count(DISTINCT game_id) AS BIGINT) AS games, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
  CAST(count(*) AS BIGINT) AS appearances,
  CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards,
  CAST(coalesce(sum(red_cards), 0) AS BIGINT) AS red_cards,
  CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
  CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played
FROM (SELECT DISTINCT ON (appearance_id) * FROM appearances) a
LEFT JOIN clubs c ON c.club_id = a.player_club_id
WHERE a.player_club_id IS NOT NULL AND a.date IS NOT NULL
GROUP BY a.player_club_id, year(a.date), c.name
"""

PLAYER_CAREER_TOTALS_SQL = """
WITH a AS (SELECT DISTINCT ON (appearance_id) * FROM appearances WHERE player_id IS NOT NULL AND date IS NOT NULL),
g AS (SELECT player_id, count(*) AS games, coalesce(sum(goals), 0) AS goals,
        coalesce(sum(assists), 0) AS assists, coalesce(sum(minutes_played), 0) AS minutes_played
      FROM a GROUP BY 1),
l AS (SELECT player_id, CAST(year(date) AS INT) AS year, avg(market_value_in_eur) AS m
      FROM (SELECT DISTINCT * FROM player_valuations) v WHERE player_id IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2 HAVING avg(market_value_in_eur) IS NOT NULL),
p AS (SELECT player_id, max(m) AS peak_value, max(year) AS latest_year, arg_max(m, year) AS latest_value
      FROM l GROUP BY 1),
ids AS (SELECT player_id FROM appearances WHERE player_id IS NOT NULL
        UNION SELECT player_id FROM player_valuations WHERE player_id IS NOT NULL)
SELECT ids.player_id, CAST(coalesce(g.games, 0) AS BIGINT) AS games, CAST(coalesce(g.goals, 0) AS BIGINT) AS goals,
  CAST(coalesce(g.assists, 0) AS BIGINT) AS assists,
  CAST(coalesce(g.minutes_played, 0) AS BIGINT) AS minutes_played,
  p.peak_value, CAST(p.latest_year AS INT) AS latest_year, p.latest_value
FROM ids LEFT JOIN g ON g.player_id = ids.player_id LEFT JOIN p ON p.player_id = ids.player_id
"""

TOP_PLAYERS_BY_YEAR_SQL = """
WITH l AS (SELECT player_id, CAST(year(date) AS INT) AS year, avg(market_value_in_eur) AS market_value_in_eur
      FROM (SELECT DISTINCT * FROM player_valuations) v WHERE player_id IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2 HAVING avg(market_value_in_eur) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY market_value_in_eur DESC, player_id) AS rank FROM l)
SELECT r.year, CAST(r.rank AS INT) AS rank, r.player_id, p.name, r.market_value_in_eur
FROM r LEFT JOIN players p ON p.player_id = r.player_id WHERE r.rank <= 10
"""

DISTINCT_PLAYERS_BY_LEAGUE_YEAR_SQL = """
SELECT player_club_domestic_competition_id AS league, CAST(year(date) AS INT) AS year,
  CAST(count(DISTINCT player_id) AS BIGINT) AS players, CAST(count(*) AS BIGINT) AS rows
FROM player_valuations GROUP BY 1, 2
"""


def player_value_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each player's yearly mean value beside the previous valued year's, with the change.

    The window runs per player over that player's yearly means (at most one row
    per calendar year), so even the most valued player's partition stays small.
    """
    labels = yearly_labels(_valuations(spark, root)).where(F.col("market_value_in_eur").isNotNull())
    w = Window.partitionBy("player_id").orderBy("year")
    prev_value = F.lag("market_value_in_eur").over(w)
    prev_year = F.lag("year").over(w)
    return labels.select(
        "player_id", "year", "market_value_in_eur", prev_year.alias("previous_year"),
        prev_value.alias("previous_value"),
        (F.col("market_value_in_eur") - prev_value).alias("change"),
        F.when(prev_value > 0, F.col("market_value_in_eur") / prev_value - 1).alias("growth"))


PLAYER_VALUE_TRAJECTORY_SQL = """
WITH l AS (SELECT player_id, CAST(year(date) AS INT) AS year, avg(market_value_in_eur) AS market_value_in_eur
      FROM (SELECT DISTINCT * FROM player_valuations) v WHERE player_id IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2 HAVING avg(market_value_in_eur) IS NOT NULL)
SELECT player_id, year, market_value_in_eur,
  lag(year) OVER (PARTITION BY player_id ORDER BY year) AS previous_year,
  lag(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY year) AS previous_value,
  market_value_in_eur - lag(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY year) AS change,
  CASE WHEN lag(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY year) > 0
    THEN market_value_in_eur / lag(market_value_in_eur) OVER (PARTITION BY player_id ORDER BY year) - 1
  END AS growth
FROM l
"""


def club_value_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per club named in the valuation and calendar year: valued players and their values.

    Identical repeated valuation rows count once.  The aggregate is partial
    before its shuffle; the club names come from the register.
    """
    v = distinct_valuations(_valuations(spark, root)).where(
        F.col("current_club_id").isNotNull() & F.col("date").isNotNull())
    totals = v.groupBy(F.col("current_club_id").alias("club_id"),
                       calendar_year("date").alias("year")).agg(
        F.countDistinct("player_id").alias("players"),
        F.count("market_value_in_eur").alias("valuations"),
        F.avg("market_value_in_eur").alias("mean_value"),
        F.max("market_value_in_eur").cast("double").alias("max_value"))
    names = read_table(spark, root, "clubs", ["club_id", "name"])
    return totals.join(names, "club_id", "left").select(
        "club_id", "year", F.col("name").alias("club_name"), "players", "valuations",
        "mean_value", "max_value")


CLUB_VALUE_BY_YEAR_SQL = """
SELECT v.current_club_id AS club_id, CAST(year(v.date) AS INT) AS year, c.name AS club_name,
  CAST(count(DISTINCT v.player_id) AS BIGINT) AS players,
  CAST(count(v.market_value_in_eur) AS BIGINT) AS valuations,
  avg(v.market_value_in_eur) AS mean_value, CAST(max(v.market_value_in_eur) AS DOUBLE) AS max_value
FROM (SELECT DISTINCT * FROM player_valuations) v LEFT JOIN clubs c ON c.club_id = v.current_club_id
WHERE v.current_club_id IS NOT NULL AND v.date IS NOT NULL
GROUP BY v.current_club_id, year(v.date), c.name
"""


def minutes_by_club(spark: SparkSession, root: str) -> DataFrame:
    """Games and minutes per (club played for, year, player); appearances sharing an id count once."""
    cols = ["appearance_id", "player_id", "player_club_id", "date", "minutes_played"]
    a = distinct_appearances(read_table(spark, root, "appearances", cols), cols)
    return (a.where(F.col("player_club_id").isNotNull() & F.col("player_id").isNotNull()
                    & F.col("date").isNotNull())
            .groupBy(F.col("player_club_id").alias("club_id"), calendar_year("date").alias("year"), "player_id")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.coalesce(F.sum(F.col("minutes_played").cast("long")), F.lit(0)).alias("minutes")))


def player_minutes_share(spark: SparkSession, root: str) -> DataFrame:
    """Each player's minutes for a club in a year and their share of that club's minutes.

    The clubs' totals are partial sums joined back, so no squad is gathered in one task.
    """
    per_player = materialize(minutes_by_club(spark, root), "club-minutes")
    totals = materialize(per_player.groupBy("club_id", "year").agg(F.sum("minutes").alias("club_minutes")),
                         "club-minutes-total")
    return per_player.join(totals, ["club_id", "year"]).select(
        "club_id", "year", "player_id", "games", "minutes", "club_minutes",
        F.when(F.col("club_minutes") > 0, F.col("minutes") / F.col("club_minutes")).alias("share"))


PLAYER_MINUTES_SHARE_SQL = """
WITH p AS (
  SELECT player_club_id AS club_id, CAST(year(date) AS INT) AS year, player_id,
    CAST(count(*) AS BIGINT) AS games, CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes
  FROM (SELECT DISTINCT ON (appearance_id) * FROM appearances) a
  WHERE player_club_id IS NOT NULL AND player_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT club_id, year, player_id, games, minutes,
  CAST(sum(minutes) OVER (PARTITION BY club_id, year) AS BIGINT) AS club_minutes,
  CASE WHEN sum(minutes) OVER (PARTITION BY club_id, year) > 0
    THEN minutes / sum(minutes) OVER (PARTITION BY club_id, year) END AS share
FROM p
"""


def value_vs_minutes_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean value beside the minutes share at the club the player played for most.

    The main club of a player-year is the one with the most minutes (ties to
    the lower club id).  Only player-years with a non-null yearly mean value
    and at least one game take part.
    """
    shares = player_minutes_share(spark, root)
    main = Window.partitionBy("player_id", "year").orderBy(F.col("minutes").desc(), F.col("club_id"))
    top = (shares.withColumn("_rn", F.row_number().over(main)).where(F.col("_rn") == 1)
           .select("player_id", "year", F.col("club_id").alias("main_club_id"), "games", "minutes",
                   F.col("share").alias("minutes_share")))
    labels = yearly_labels(_valuations(spark, root)).where(F.col("market_value_in_eur").isNotNull())
    return labels.join(top, ["player_id", "year"], "inner").select(
        "player_id", "year", "market_value_in_eur", "main_club_id", "games", "minutes",
        "minutes_share")


VALUE_VS_MINUTES_SHARE_SQL = f"""
WITH s AS ({PLAYER_MINUTES_SHARE_SQL}),
t AS (SELECT *, row_number() OVER (PARTITION BY player_id, year ORDER BY minutes DESC, club_id) AS rn
      FROM s),
l AS (SELECT player_id, CAST(year(date) AS INT) AS year, avg(market_value_in_eur) AS market_value_in_eur
      FROM (SELECT DISTINCT * FROM player_valuations) v WHERE player_id IS NOT NULL AND date IS NOT NULL
      GROUP BY 1, 2 HAVING avg(market_value_in_eur) IS NOT NULL)
SELECT l.player_id, l.year, l.market_value_in_eur, t.club_id AS main_club_id, t.games, t.minutes,
  t.share AS minutes_share
FROM l JOIN t ON t.player_id = l.player_id AND t.year = l.year AND t.rn = 1
"""


def main_clubs(spark: SparkSession, root: str) -> DataFrame:
    """The club of each player-year with the most minutes, ties going to the lower club id."""
    return minutes_by_club(spark, root).groupBy("player_id", "year").agg(
        F.max_by("club_id", F.struct("minutes", -F.col("club_id"))).alias("club_id"))


def value_change_by_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean value before and after a player's main club changes.

    The main club of a player-year is the one with the most minutes (ties to the
    lower club id).  Each year with games is held against the player's previous
    one, however long ago; both windows run over one player's clubs and years.
    """
    main = main_clubs(spark, root)
    career = Window.partitionBy("player_id").orderBy("year")
    moves = main.select(
        "player_id", F.col("year").alias("to_year"), F.lag("year").over(career).alias("from_year"),
        F.lag("club_id").over(career).alias("from_club_id"), F.col("club_id").alias("to_club_id")
    ).where(F.col("from_club_id") != F.col("to_club_id"))
    values = materialize(yearly_labels(_valuations(spark, root)).drop("valuations"), "yearly-values")
    for year, value in (("from_year", "value_before"), ("to_year", "value_after")):
        moves = moves.join(values.toDF("player_id", year, value), ["player_id", year], "left")
    change = F.col("value_after") - F.col("value_before")
    return moves.select(
        "player_id", "to_year", "from_year", "from_club_id", "to_club_id", "value_before", "value_after",
        change.alias("value_change"),
        F.when(F.col("value_before") != 0, change / F.col("value_before")).alias("relative_change"))


VALUE_CHANGE_BY_TRANSFER_SQL = """
WITH m AS (
  SELECT player_id, CAST(year(date) AS INT) AS year, player_club_id AS club_id,
    coalesce(sum(minutes_played), 0) AS minutes
  FROM (SELECT DISTINCT ON (appearance_id) * FROM appearances) a
  WHERE player_club_id IS NOT NULL AND player_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3),
y AS (SELECT player_id, year, club_id FROM m
  QUALIFY row_number() OVER (PARTITION BY player_id, year ORDER BY minutes DESC, club_id) = 1),
t AS (SELECT player_id, year AS to_year, lag(year) OVER w AS from_year, lag(club_id) OVER w AS from_club_id,
    club_id AS to_club_id FROM y WINDOW w AS (PARTITION BY player_id ORDER BY year)),
v AS (SELECT player_id, CAST(year(date) AS INT) AS year, avg(market_value_in_eur) AS value
  FROM (SELECT DISTINCT * FROM player_valuations) p WHERE player_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT t.player_id, to_year, from_year, from_club_id, to_club_id, b.value AS value_before, a.value AS value_after,
  a.value - b.value AS value_change,
  CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value END AS relative_change
FROM t LEFT JOIN v b ON b.player_id = t.player_id AND b.year = from_year
LEFT JOIN v a ON a.player_id = t.player_id AND a.year = to_year
WHERE from_club_id <> to_club_id
"""


def point_in_time_features(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Each distinct valuation beside the player's form in the ``days`` before it and the club at that time.

    Games are summed per player and day first, so the window sees at most one
    row per calendar day of a player's career, however many games the feed holds.
    """
    cols = ["appearance_id", "player_id", "date", *MEASURES]
    day = F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    daily = (distinct_appearances(read_table(spark, root, "appearances", cols), cols)
             .where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("player_id", "date").agg(
                 F.count(F.lit(1)).alias("games"), *[F.sum(F.col(c).cast("long")).alias(c) for c in MEASURES]))
    values = materialize(distinct_valuations(_valuations(spark, root)).where(F.col("market_value_in_eur").isNotNull())
                         .select("player_id", "date", "market_value_in_eur", "current_club_id"), "valuations")
    career = Window.partitionBy("player_id").orderBy("day")
    recent = career.rangeBetween(-days, -1)
    asked = values.select("player_id", "date", F.lit(True).alias("asked")).distinct()
    form = (daily.withColumn("game_day", day).unionByName(asked, allowMissingColumns=True).withColumn("day", day)
            .select("player_id", "date", "asked",
                    *[F.coalesce(F.sum(c).over(recent), F.lit(0)).alias(c) for c in ["games", *MEASURES]],
                    (F.col("day") - F.max("game_day").over(career.rangeBetween(Window.unboundedPreceding, -1)))
                    .alias("days_since_last_game")).where("asked"))
    clubs = read_table(spark, root, "clubs", ["club_id", "stadium_seats", "national_team_players"])
    births = read_table(spark, root, "players", ["player_id", "date_of_birth"])
    return (values.join(form, ["player_id", "date"])
            .join(clubs, F.col("current_club_id") == F.col("club_id"), "left").join(births, "player_id", "left")
            .select("player_id", "date", "market_value_in_eur", "current_club_id", "games", *MEASURES,
                    "days_since_last_game", "stadium_seats", "national_team_players",
                    age_at_year(F.year("date"), "date_of_birth").alias("age")))


POINT_IN_TIME_FEATURES_SQL = """
WITH v AS (SELECT DISTINCT * FROM player_valuations WHERE market_value_in_eur IS NOT NULL),
a AS (SELECT DISTINCT ON (appearance_id) * FROM appearances),
f AS (SELECT v.player_id, v.date, v.k, count(a.appearance_id) AS games,
    coalesce(sum(yellow_cards), 0) AS yellow_cards, coalesce(sum(red_cards), 0) AS red_cards,
    coalesce(sum(goals), 0) AS goals, coalesce(sum(assists), 0) AS assists,
    coalesce(sum(minutes_played), 0) AS minutes_played
  FROM (SELECT DISTINCT player_id, date, 1 AS k FROM v) v
  LEFT JOIN a ON a.player_id = v.player_id AND a.date < v.date AND a.date >= v.date - 365 GROUP BY 1, 2, 3),
l AS (SELECT v.player_id, v.date, max(a.date) AS last_game
  FROM (SELECT DISTINCT player_id, date FROM v) v JOIN a ON a.player_id = v.player_id AND a.date < v.date GROUP BY 1, 2)
SELECT v.player_id, v.date, v.market_value_in_eur, v.current_club_id, f.games, f.yellow_cards, f.red_cards, f.goals,
  f.assists, f.minutes_played, v.date - l.last_game AS days_since_last_game, c.stadium_seats, c.national_team_players,
  year(v.date) - year(p.date_of_birth) AS age
FROM v JOIN f ON f.player_id = v.player_id AND f.date = v.date
LEFT JOIN l ON l.player_id = v.player_id AND l.date = v.date
LEFT JOIN clubs c ON c.club_id = v.current_club_id LEFT JOIN players p ON p.player_id = v.player_id
"""


def missed_games(spark: SparkSession, root: str) -> DataFrame:
    """Club games that each player missed in a year between the first and the last one played, and the longest absence.

    Every club's games are numbered in order of play, so the games between two appearances follow from their
    numbers. No squad or career is gathered in one task.
    """
    cols = ["appearance_id", "player_id", "player_club_id", "date", "game_id"]
    played = distinct_appearances(read_table(spark, root, "appearances", cols), cols).where(
        F.col("player_club_id").isNotNull() & F.col("player_id").isNotNull() & F.col("date").isNotNull()
    ).select("player_id", F.col("player_club_id").alias("club_id"), "date", F.coalesce("game_id", F.lit(-1)).alias("game_id"))
    played = materialize(played.distinct(), "games-played")
    games = numbered(played.select("club_id", "date", "game_id").distinct(), "club_id", ["date", "game_id"], "club-games")
    placed = played.join(games, ["club_id", "date", "game_id"]).withColumn("year", calendar_year("date"))
    season = Window.partitionBy("player_id", "club_id", "year").orderBy("position")
    away = placed.withColumn("missed", F.coalesce(F.col("position") - F.lag("position").over(season) - 1, F.lit(0)))
    return away.groupBy("player_id", "club_id", "year").agg(
        (F.max("position") - F.min("position") + 1).alias("club_games"), F.count("*").alias("games_played"),
        F.sum("missed").alias("games_missed"), F.max("missed").alias("longest_absence"))


MISSED_GAMES_SQL = """
WITH a AS (SELECT DISTINCT player_id, player_club_id AS club_id, date, coalesce(game_id, -1) AS game_id
           FROM appearances WHERE player_id IS NOT NULL AND player_club_id IS NOT NULL AND date IS NOT NULL),
seasons AS (SELECT player_id, club_id, year(date) AS year, min((date, game_id)) AS first, max((date, game_id)) AS last
            FROM a GROUP BY ALL),
games AS (SELECT DISTINCT club_id, date, game_id FROM a),
due AS (SELECT s.player_id, s.club_id, s.year, g.date, g.game_id, a.player_id IS NOT NULL AS played
        FROM seasons s JOIN games g ON g.club_id = s.club_id AND (g.date, g.game_id) BETWEEN s.first AND s.last
        LEFT JOIN a ON a.player_id = s.player_id AND a.club_id = g.club_id AND a.date = g.date AND a.game_id = g.game_id),
runs AS (SELECT *, count(*) FILTER (played) OVER (PARTITION BY player_id, club_id, year ORDER BY date, game_id) AS run
         FROM due),
absences AS (SELECT player_id, club_id, year, run, count(*) AS games, count(*) FILTER (NOT played) AS missed
             FROM runs GROUP BY ALL)
SELECT player_id, club_id, CAST(year AS INT) AS year, CAST(sum(games) AS BIGINT) AS club_games, count(*) AS games_played,
  CAST(sum(missed) AS BIGINT) AS games_missed, max(missed) AS longest_absence
FROM absences GROUP BY player_id, club_id, year
"""
