"""The player-year feature table and the views built directly on it.

Plan shape (one shuffle per aggregate, no skewed exchange):

* valuations: de-duplicated on the whole row (uniform hash of every column),
  then averaged per (player_id, year) with partial aggregation;
* appearances: de-duplicated on ``appearance_id`` (uniform: it embeds the game
  and player), then summed per (player_id, year) with partial aggregation, so
  the player holding a tenth of all games contributes one row per map task;
* the two yearly aggregates are joined on their common key, then joined to the
  player register, which first picks up its current club; the planner
  broadcasts the club register where it is small.

The indicator columns follow the declared levels of the three category
columns, so the table has the same columns whatever the data holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import age_at_year, calendar_year
from marketlens.operators.encoding import CategoryVocabulary, ranked_levels
from marketlens.operators.relational import (correlation_with, distinct_rows, exact_median_by_group,
                                             group_mean, group_sum, pairwise_correlation)
from marketlens.session import materialize, work_dir
from marketlens.sources.tables import (CATEGORY_COLUMNS, FEET, LEAGUE_CODES, NUMERIC_FEATURES,
                                       POSITIONS, read_table)

MEASURES = ["yellow_cards", "red_cards", "goals", "assists", "minutes_played"]
KEY = ["player_id", "year"]
LABEL = "market_value_in_eur"
# The levels that have an indicator column; any other value sets none.
MODEL_VOCABULARY = CategoryVocabulary(dict(zip(CATEGORY_COLUMNS, (POSITIONS, FEET, LEAGUE_CODES))))

PLAYER_COLUMNS = ["player_id", "current_club_id", "date_of_birth", "height_in_cm", "position",
                  "foot", "contract_expiration_date", "last_season",
                  "current_club_domestic_competition_id"]


# ---------------------------------------------------------------- builders

def distinct_valuations(valuations: DataFrame) -> DataFrame:
    """Valuation rows with identical repeats removed (every column compared, nulls equal)."""
    return distinct_rows(valuations)


def yearly_labels(valuations: DataFrame) -> DataFrame:
    """Mean of the distinct non-null valuations per (player_id, calendar year of date).

    Returns ``player_id, year, market_value_in_eur, valuations``; an all-null
    year keeps a null mean and a count of 0.
    """
    v = distinct_valuations(valuations.where(F.col("player_id").isNotNull()
                                             & F.col("date").isNotNull()))
    v = v.select("player_id", calendar_year("date").alias("year"), LABEL)
    return group_mean(v, KEY, LABEL, count_col="valuations")


def distinct_appearances(appearances: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``appearance_id``; rows sharing an id are copies, so any one stands."""
    cols = ["appearance_id"] + [c for c in columns if c != "appearance_id"]
    return distinct_rows(appearances.select(*cols), ["appearance_id"])


def yearly_appearance_totals(appearances: DataFrame) -> DataFrame:
    """Per (player_id, calendar year): distinct games and the five measure sums (all-null sum 0)."""
    a = distinct_appearances(appearances.where(F.col("player_id").isNotNull()
                                               & F.col("date").isNotNull()),
                             ["player_id", "date", *MEASURES])
    a = a.select("player_id", calendar_year("date").alias("year"), *MEASURES)
    return group_sum(a, KEY, MEASURES, count_col="games")


def players_with_club(players: DataFrame, clubs: DataFrame) -> DataFrame:
    """Players whose ``current_club_id`` equals a club id, with that club's size columns."""
    club_size = clubs.select("club_id", "stadium_seats", "national_team_players")
    return (players.select(*PLAYER_COLUMNS)
            .join(club_size, F.col("current_club_id") == F.col("club_id"), "inner")
            .drop("club_id"))


def player_year_panel_frame(players: DataFrame, clubs: DataFrame, valuations: DataFrame,
                            appearances: DataFrame) -> DataFrame:
    """Player-years with a non-null mean valuation and at least one game, known player and club."""
    labels = yearly_labels(valuations).where(F.col(LABEL).isNotNull()).drop("valuations")
    stats = yearly_appearance_totals(appearances).drop("games")
    panel = stats.join(labels, KEY, "inner").join(players_with_club(players, clubs), "player_id",
                                                  "inner")
    return panel.select(
        *KEY, F.col(LABEL).cast("double").alias(LABEL), *MEASURES, "stadium_seats",
        "national_team_players", "date_of_birth", "height_in_cm", "position", "foot",
        "contract_expiration_date", "last_season", "current_club_domestic_competition_id",
        "current_club_id")


def clean_feature_rows(panel: DataFrame) -> DataFrame:
    """Drop players without a birth date, derive age and contract year, fill the foot.

    The result is the feature table before encoding: the category columns are
    still text, and ``height_in_cm`` and ``current_club_id`` ride along for the
    correlation and coverage views.
    """
    return panel.where(F.col("date_of_birth").isNotNull()).select(
        *KEY, LABEL,
        F.coalesce(calendar_year("contract_expiration_date"),
                   F.col("last_season") + 1).cast("int").alias("contract_expiration_year"),
        *MEASURES, "stadium_seats", "national_team_players",
        age_at_year(F.col("year"), "date_of_birth").alias("age"),
        "position", F.coalesce(F.col("foot"), F.lit("Right")).alias("foot"),
        "current_club_domestic_competition_id", "height_in_cm", "current_club_id")


def read_model_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four sources with the columns the feature table needs, schemas checked."""
    return {
        "players": read_table(spark, root, "players", PLAYER_COLUMNS),
        "clubs": read_table(spark, root, "clubs", ["club_id", "stadium_seats",
                                                   "national_team_players"]),
        "player_valuations": read_table(spark, root, "player_valuations"),
        "appearances": read_table(spark, root, "appearances",
                                  ["appearance_id", "player_id", "date", *MEASURES]),
    }


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pre-encoding feature rows straight from the source folder (a lazy plan)."""
    s = read_model_sources(spark, root)
    return clean_feature_rows(player_year_panel_frame(s["players"], s["clubs"],
                                                      s["player_valuations"], s["appearances"]))


@dataclass
class FeatureTable:
    """The encoded table, the pre-encoding rows it came from and the vocabulary used."""

    rows: DataFrame
    vocabulary: CategoryVocabulary
    table: DataFrame

    @property
    def features(self) -> list[str]:
        return NUMERIC_FEATURES + self.vocabulary.features()

    def write(self, path: str) -> None:
        """Store the table keyed by (player_id, year) with its vocabulary beside it."""
        self.table.write.mode("errorifexists").parquet(f"{path}/rows")
        self.vocabulary.save(self.table.sparkSession, f"{path}/vocabulary")


def encode_rows(rows: DataFrame, vocabulary: CategoryVocabulary = MODEL_VOCABULARY,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """The encoded feature table: keys, label, nine numeric features, ``carry``, then indicators."""
    base = rows.select(*KEY, LABEL, *NUMERIC_FEATURES, *carry, *CATEGORY_COLUMNS)
    return vocabulary.transform(base)


def build_feature_table(spark: SparkSession, root: str,
                        vocabulary: CategoryVocabulary = MODEL_VOCABULARY) -> FeatureTable:
    """Build the feature table, with its pre-encoding rows written once to the shared folder."""
    rows = materialize(feature_rows(spark, root), "feature-rows")
    return FeatureTable(rows, vocabulary, encode_rows(rows, vocabulary))


def read_feature_table(spark: SparkSession, path: str) -> FeatureTable:
    """Load a stored feature table and its vocabulary."""
    table = spark.read.parquet(f"{path}/rows")
    vocab = CategoryVocabulary.load(spark, f"{path}/vocabulary")
    return FeatureTable(table, vocab, table)


# ---------------------------------------------------------------- jobs

def player_year_labels(spark: SparkSession, root: str) -> DataFrame:
    """Mean market value per player and calendar year, the models' label."""
    return yearly_labels(read_table(spark, root, "player_valuations"))


def player_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player and calendar year: distinct games and card, goal, assist and minute totals."""
    a = read_table(spark, root, "appearances", ["appearance_id", "player_id", "date", *MEASURES])
    return yearly_appearance_totals(a).select(*KEY, "games", *MEASURES)


def player_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Yearly performance beside that year's mean value and current club size, before cleaning."""
    s = read_model_sources(spark, root)
    return player_year_panel_frame(s["players"], s["clubs"], s["player_valuations"],
                                   s["appearances"]).drop("current_club_id")


def player_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per-player model attributes for players with a birth date."""
    p = read_table(spark, root, "players", PLAYER_COLUMNS)
    return p.where(F.col("date_of_birth").isNotNull()).select(
        "player_id", calendar_year("date_of_birth").alias("birth_year"),
        F.coalesce(calendar_year("contract_expiration_date"),
                   F.col("last_season") + 1).cast("int").alias("contract_expiration_year"),
        F.coalesce(F.col("foot"), F.lit("Right")).alias("foot"), "position",
        "current_club_domestic_competition_id", "current_club_id")


def player_club_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each player with a known current club, beside that club's stadium and squad figures."""
    p = read_table(spark, root, "players", ["player_id", "current_club_id"])
    c = read_table(spark, root, "clubs", ["club_id", "name", "stadium_seats", "national_team_players"])
    return p.join(c, p["current_club_id"] == c["club_id"], "inner").select(
        "player_id", "club_id", F.col("name").alias("club_name"), "stadium_seats",
        "national_team_players")


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the encoded player-year table every model trains on, with its levels; return the stored rows."""
    path = work_dir(spark, "feature-table")
    rows = feature_rows(spark, root)
    FeatureTable(rows, MODEL_VOCABULARY, encode_rows(rows)).write(path)
    return read_feature_table(spark, path).table


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    """The three feature rows with the smallest (player_id, year)."""
    return encode_rows(feature_rows(spark, root)).orderBy(*KEY).limit(3)


def feature_table_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table in ascending (player_id, year) order across files; return it in that order."""
    path = work_dir(spark, "feature-table-sorted")
    write_sorted_feature_table(encode_rows(feature_rows(spark, root)), path)
    return spark.read.parquet(path).orderBy(*KEY)


def write_sorted_feature_table(df: DataFrame, path: str) -> None:
    """Write rows so that files, in name order, hold ascending (player_id, year)."""
    df.orderBy(*KEY).write.mode("errorifexists").parquet(path)


def feature_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row, player and feature counts of the feature table."""
    ft = build_feature_table(spark, root)
    return ft.table.agg(F.count(F.lit(1)).alias("rows"),
                        F.countDistinct("player_id").alias("players")).select(
        "rows", "players", F.lit(len(ft.features)).cast("int").alias("features"))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The category levels found among the modelled player-years and the indicator column each would get.

    They are stored like the vocabulary of a fitted model, and the stored rows are returned.
    """
    path = work_dir(spark, "category-vocabulary")
    ranked_levels(feature_rows(spark, root), CATEGORY_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def _stack_categories(rows: DataFrame) -> DataFrame:
    return rows.select("player_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in CATEGORY_COLUMNS
    ])).alias("e")).select("player_id", "e.column", "e.level")


def category_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each category level (null included) occurs among the modelled player-years."""
    rows = feature_rows(spark, root)
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    counts = _stack_categories(rows).groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("player_years"), F.countDistinct("player_id").alias("players"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column", "level", "player_years", "players",
        (F.col("player_years") / F.col("_total")).alias("share"))


def group_indicator_check(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator group, how many feature rows set 0, 1 or more of its levels."""
    ft = build_feature_table(spark, root)
    groups = []
    for c in CATEGORY_COLUMNS:
        cols = [f"{c}_{lvl}" for lvl in ft.vocabulary.levels[c]]
        total = F.lit(0)
        for name in cols:
            total = total + F.col(name)
        groups.append(F.struct(F.lit(c).alias("group_name"),
                               total.cast("int").alias("levels_set")))
    return (ft.table.select(F.explode(F.array(*groups)).alias("g")).select("g.*")
            .groupBy("group_name", "levels_set").agg(F.count(F.lit(1)).alias("player_years")))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the label and every feature."""
    ft = build_feature_table(spark, root)
    cols = [LABEL] + ft.features
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    stats = ft.table.agg(*aggs)
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("rows"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])).alias("e")).select("e.*")


DROP_STAGES = ["valuation_years", "appearance_years", "both", "known_player", "known_club",
               "birth_date"]


def feature_table_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct player-years surviving each stage of the feature build, in one pass."""
    s = read_model_sources(spark, root)
    vals = yearly_labels(s["player_valuations"]).where(F.col(LABEL).isNotNull()).select(
        *KEY, F.lit(True).alias("_v"))
    apps = yearly_appearance_totals(s["appearances"]).select(*KEY, F.lit(True).alias("_a"))
    clubs = s["clubs"].select("club_id").distinct()
    reg = (s["players"].select("player_id", "current_club_id", "date_of_birth")
           .join(clubs, F.col("current_club_id") == F.col("club_id"), "left")
           .select("player_id", F.lit(True).alias("_p"), F.col("club_id").isNotNull().alias("_c"),
                   F.col("date_of_birth").isNotNull().alias("_d")))
    keys = vals.join(apps, KEY, "full_outer").join(reg, "player_id", "left")
    v, a = F.coalesce(F.col("_v"), F.lit(False)), F.coalesce(F.col("_a"), F.lit(False))
    p = F.coalesce(F.col("_p"), F.lit(False))
    c, d = F.coalesce(F.col("_c"), F.lit(False)), F.coalesce(F.col("_d"), F.lit(False))
    conds = [v, a, v & a, v & a & p, v & a & p & c, v & a & p & c & d]
    counts = keys.agg(*[F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(f"s{i}")
                        for i, cond in enumerate(conds)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"s{i}").alias("player_years"))
        for i, name in enumerate(DROP_STAGES)])).alias("e")).select("e.*")


def league_year_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Value and playing time by the player's current league and year over modelled rows."""
    return feature_rows(spark, root).groupBy(
        F.col("current_club_domestic_competition_id").alias("league"), "year").agg(
        F.count(F.lit(1)).alias("player_years"), F.avg(LABEL).alias("mean_value"),
        F.max(LABEL).alias("max_value"), F.sum("minutes_played").cast("long").alias("total_minutes"),
        F.avg("age").alias("mean_age"))


def position_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average yearly value, goals per 90 minutes and player counts by position and foot."""
    return feature_rows(spark, root).groupBy("position", "foot").agg(
        F.count(F.lit(1)).alias("player_years"), F.countDistinct("player_id").alias("players"),
        F.avg(LABEL).alias("mean_value"),
        F.when(F.sum("minutes_played") != 0,
               F.lit(90.0) * F.sum("goals") / F.sum("minutes_played")).alias("goals_per_90"))


def age_value_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median yearly value and mean minutes by player age."""
    rows = materialize(feature_rows(spark, root).select("age", LABEL, "minutes_played"),
                       "age-rows")
    summary = rows.groupBy("age").agg(F.count(F.lit(1)).alias("player_years"),
                                      F.avg(LABEL).alias("mean_value"),
                                      F.avg("minutes_played").alias("mean_minutes"))
    median = exact_median_by_group(rows, "age", LABEL).withColumnRenamed("median", "median_value")
    return summary.join(median, "age", "left").select("age", "player_years", "mean_value",
                                                      "median_value", "mean_minutes")


# The numeric panel columns the correlation views cover, in display order.
PANEL_NUMERIC = ["player_id", "year", LABEL, "contract_expiration_year", *MEASURES,
                 "stadium_seats", "national_team_players", "age", "height_in_cm"]


def panel_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of the 13 numeric panel columns."""
    rows = materialize(feature_rows(spark, root).select(*PANEL_NUMERIC), "panel-rows")
    return pairwise_correlation(rows, PANEL_NUMERIC)


def correlation_grid(spark: SparkSession, root: str) -> DataFrame:
    """The panel correlation matrix as a square grid, rounded to 2 places with halves to even."""
    long = panel_correlations(spark, root)
    grid = long.groupBy("col_a").pivot("col_b", PANEL_NUMERIC).agg(F.first("corr"))
    return grid.select("col_a", *[F.bround(F.col(c), 2).alias(c) for c in PANEL_NUMERIC])


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each feature (plus year and height) with the yearly mean value, ranked."""
    ft = build_feature_table(spark, root)
    table = encode_rows(ft.rows, carry=("height_in_cm",))
    feats = ft.features + ["year", "height_in_cm"]
    corr = correlation_with(table, LABEL, feats)
    # One row per feature: this window orders a feature-sized table, not the data.
    w = Window.orderBy(F.abs(F.col("corr")).desc())
    ranked = corr.where(F.col("corr").isNotNull()).withColumn("abs_rank", F.rank().over(w))
    return (corr.join(ranked.select("feature", "abs_rank"), "feature", "left")
            .select("feature", "corr", F.col("abs_rank").cast("int")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _indicator_sql() -> str:
    parts = []
    for col, levels in (("position", POSITIONS), ("foot", FEET),
                        ("current_club_domestic_competition_id", LEAGUE_CODES)):
        parts += [f"CASE WHEN {col} = '{lvl}' THEN 1 ELSE 0 END AS {col}_{lvl}" for lvl in levels]
    return ",\n  ".join(parts)


PLAYER_YEAR_LABELS_SQL = """
SELECT player_id, CAST(year(date) AS INT) AS year,
  avg(market_value_in_eur) AS market_value_in_eur,
  CAST(count(market_value_in_eur) AS BIGINT) AS valuations
FROM (SELECT DISTINCT * FROM player_valuations) v
WHERE player_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

PLAYER_YEAR_STATS_SQL = """
SELECT player_id, CAST(year(date) AS INT) AS year, CAST(count(*) AS BIGINT) AS games,
  CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards,
  CAST(coalesce(sum(red_cards), 0) AS BIGINT) AS red_cards,
  CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
  CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
  CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played
FROM (SELECT DISTINCT ON (appearance_id) * FROM appearances) a
WHERE player_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

PANEL_SQL = f"""
WITH labels AS ({PLAYER_YEAR_LABELS_SQL}), stats AS ({PLAYER_YEAR_STATS_SQL})
SELECT s.player_id, s.year, CAST(l.market_value_in_eur AS DOUBLE) AS market_value_in_eur,
  s.yellow_cards, s.red_cards, s.goals, s.assists, s.minutes_played,
  c.stadium_seats, c.national_team_players, p.date_of_birth, p.height_in_cm, p.position, p.foot,
  p.contract_expiration_date, p.last_season, p.current_club_domestic_competition_id
FROM stats s JOIN labels l ON s.player_id = l.player_id AND s.year = l.year
JOIN players p ON p.player_id = s.player_id
JOIN clubs c ON p.current_club_id = c.club_id
WHERE l.market_value_in_eur IS NOT NULL
"""

FEATURE_ROWS_SQL = f"""
WITH labels AS ({PLAYER_YEAR_LABELS_SQL}), stats AS ({PLAYER_YEAR_STATS_SQL})
SELECT s.player_id, s.year, CAST(l.market_value_in_eur AS DOUBLE) AS market_value_in_eur,
  CAST(coalesce(year(p.contract_expiration_date), p.last_season + 1) AS INT) AS contract_expiration_year,
  s.yellow_cards, s.red_cards, s.goals, s.assists, s.minutes_played,
  c.stadium_seats, c.national_team_players, CAST(s.year - year(p.date_of_birth) AS INT) AS age,
  p.position, coalesce(p.foot, 'Right') AS foot, p.current_club_domestic_competition_id,
  p.height_in_cm, p.current_club_id
FROM stats s JOIN labels l ON s.player_id = l.player_id AND s.year = l.year
JOIN players p ON p.player_id = s.player_id
JOIN clubs c ON p.current_club_id = c.club_id
WHERE l.market_value_in_eur IS NOT NULL AND p.date_of_birth IS NOT NULL
"""

FEATURE_TABLE_SQL = f"""
SELECT player_id, year, market_value_in_eur, contract_expiration_year, yellow_cards, red_cards,
  goals, assists, minutes_played, stadium_seats, national_team_players, age,
  {_indicator_sql()}
FROM ({FEATURE_ROWS_SQL}) r
"""

FEATURE_PREVIEW_SQL = f"SELECT * FROM ({FEATURE_TABLE_SQL}) t ORDER BY player_id, year LIMIT 3"

FEATURE_TABLE_SHAPE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
  CAST(30 AS INT) AS features FROM ({FEATURE_ROWS_SQL}) r
"""

PLAYER_ATTRIBUTES_SQL = """
SELECT player_id, CAST(year(date_of_birth) AS INT) AS birth_year,
  CAST(coalesce(year(contract_expiration_date), last_season + 1) AS INT) AS contract_expiration_year,
  coalesce(foot, 'Right') AS foot, position, current_club_domestic_competition_id, current_club_id
FROM players WHERE date_of_birth IS NOT NULL
"""

PLAYER_CLUB_ATTRIBUTES_SQL = """
SELECT p.player_id, c.club_id, c.name AS club_name, c.stadium_seats, c.national_team_players
FROM players p JOIN clubs c ON p.current_club_id = c.club_id
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH r AS ({FEATURE_ROWS_SQL}),
s AS (SELECT 'position' AS "column", position AS level FROM r
      UNION SELECT 'foot', foot FROM r
      UNION SELECT 'current_club_domestic_competition_id', current_club_domestic_competition_id FROM r)
SELECT "column", level,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY level COLLATE "C") - 1 AS INT) AS level_index,
  "column" || '_' || level AS feature
FROM s WHERE level IS NOT NULL
"""

CATEGORY_LEVEL_COUNTS_SQL = f"""
WITH r AS ({FEATURE_ROWS_SQL}),
s AS (SELECT player_id, 'position' AS "column", position AS level FROM r
      UNION ALL SELECT player_id, 'foot', foot FROM r
      UNION ALL SELECT player_id, 'current_club_domestic_competition_id',
        current_club_domestic_competition_id FROM r)
SELECT "column", level, CAST(count(*) AS BIGINT) AS player_years,
  CAST(count(DISTINCT player_id) AS BIGINT) AS players,
  count(*) / (SELECT count(*) FROM r) AS share
FROM s GROUP BY 1, 2
"""

GROUP_INDICATOR_CHECK_SQL = f"""
WITH t AS ({FEATURE_TABLE_SQL}),
g AS (
  SELECT 'position' AS group_name,
    position_Attack + position_Defender + position_Goalkeeper + position_Midfield AS s FROM t
  UNION ALL SELECT 'foot', foot_Both + foot_Left + foot_Right FROM t
  UNION ALL SELECT 'current_club_domestic_competition_id',
    {' + '.join(f'current_club_domestic_competition_id_{c}' for c in LEAGUE_CODES)} FROM t)
SELECT group_name, CAST(s AS INT) AS levels_set, CAST(count(*) AS BIGINT) AS player_years
FROM g GROUP BY 1, 2
"""

FEATURE_TABLE_DROP_REPORT_SQL = f"""
WITH v AS (SELECT player_id, year FROM ({PLAYER_YEAR_LABELS_SQL}) l
           WHERE market_value_in_eur IS NOT NULL),
a AS (SELECT player_id, year FROM ({PLAYER_YEAR_STATS_SQL}) s),
b AS (SELECT * FROM v INTERSECT SELECT * FROM a),
kp AS (SELECT b.player_id, b.year, p.current_club_id, p.date_of_birth FROM b
       JOIN players p ON p.player_id = b.player_id),
kc AS (SELECT * FROM kp WHERE current_club_id IN (SELECT club_id FROM clubs))
SELECT * FROM (VALUES
  ('valuation_years', (SELECT count(*) FROM v)), ('appearance_years', (SELECT count(*) FROM a)),
  ('both', (SELECT count(*) FROM b)), ('known_player', (SELECT count(*) FROM kp)),
  ('known_club', (SELECT count(*) FROM kc)),
  ('birth_date', (SELECT count(*) FROM kc WHERE date_of_birth IS NOT NULL))) t(stage, player_years)
"""

LEAGUE_YEAR_VALUE_SUMMARY_SQL = f"""
SELECT current_club_domestic_competition_id AS league, year, CAST(count(*) AS BIGINT) AS player_years,
  avg(market_value_in_eur) AS mean_value, max(market_value_in_eur) AS max_value,
  CAST(sum(minutes_played) AS BIGINT) AS total_minutes, avg(age) AS mean_age
FROM ({FEATURE_ROWS_SQL}) r GROUP BY 1, 2
"""

POSITION_VALUE_SUMMARY_SQL = f"""
SELECT position, foot, CAST(count(*) AS BIGINT) AS player_years,
  CAST(count(DISTINCT player_id) AS BIGINT) AS players, avg(market_value_in_eur) AS mean_value,
  CASE WHEN sum(minutes_played) <> 0 THEN 90.0 * sum(goals) / sum(minutes_played) END AS goals_per_90
FROM ({FEATURE_ROWS_SQL}) r GROUP BY 1, 2
"""

AGE_VALUE_CURVE_SQL = f"""
SELECT age, CAST(count(*) AS BIGINT) AS player_years, avg(market_value_in_eur) AS mean_value,
  median(market_value_in_eur) AS median_value, avg(minutes_played) AS mean_minutes
FROM ({FEATURE_ROWS_SQL}) r GROUP BY 1
"""

PLAYER_YEAR_PANEL_SQL = PANEL_SQL

FEATURE_TABLE_SORTED_SQL = f"SELECT * FROM ({FEATURE_TABLE_SQL}) t ORDER BY player_id, year"

ENCODED_FEATURES = (NUMERIC_FEATURES + [f"position_{p}" for p in POSITIONS]
                    + [f"foot_{f}" for f in FEET]
                    + [f"current_club_domestic_competition_id_{c}" for c in LEAGUE_CODES])

FEATURE_SUMMARY_SQL = f"WITH t AS ({FEATURE_TABLE_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS rows, avg({c}) AS mean,
  stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM t"""
    for c in [LABEL] + ENCODED_FEATURES)


def _corr_sql(a: str, b: str) -> str:
    value = ("1.0" if a == b else
             f"covar_pop(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
             f"sqrt(var_pop(CAST({a} AS DOUBLE)) * var_pop(CAST({b} AS DOUBLE)))")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop(CAST({a} AS DOUBLE)) > 0 "
            f"AND var_pop(CAST({b} AS DOUBLE)) > 0 THEN {value} END AS corr "
            f"FROM r WHERE {a} IS NOT NULL AND {b} IS NOT NULL")


PANEL_CORRELATIONS_SQL = f"WITH r AS ({FEATURE_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in PANEL_NUMERIC for b in PANEL_NUMERIC)
