"""Declared schemas of the four source tables and the scoring requests.

Jobs never infer types: every read is checked against these declarations and
fails naming the table and column when a column is missing or stored with
another type.  The check reads only file metadata, so it costs no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# League codes of the domestic competitions, in the order the encoded
# scoring rows list their indicator columns.
LEAGUE_CODES = ["BE1", "DK1", "ES1", "FR1", "GB1", "GR1", "IT1",
                "L1", "NL1", "PO1", "RU1", "SC1", "TR1", "UKR1"]

# Playing positions and preferred-foot values, in encoded column order.
POSITIONS = ["Attack", "Defender", "Goalkeeper", "Midfield"]
FEET = ["Both", "Left", "Right"]

# The nine numeric model inputs, in encoded column order.
NUMERIC_FEATURES = ["contract_expiration_year", "yellow_cards", "red_cards", "goals",
                    "assists", "minutes_played", "stadium_seats",
                    "national_team_players", "age"]

# The three category columns and the prefix their indicators carry.
CATEGORY_COLUMNS = ["position", "foot", "current_club_domestic_competition_id"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "players": _struct([
        ("player_id", L), ("first_name", S), ("last_name", S), ("name", S),
        ("last_season", I), ("current_club_id", L), ("player_code", S),
        ("country_of_birth", S), ("city_of_birth", S), ("country_of_citizenship", S),
        ("date_of_birth", DT), ("sub_position", S), ("position", S), ("foot", S),
        ("height_in_cm", D), ("market_value_in_eur", D),
        ("highest_market_value_in_eur", D), ("contract_expiration_date", DT),
        ("agent_name", S), ("image_url", S), ("url", S),
        ("current_club_domestic_competition_id", S), ("current_club_name", S),
    ]),
    "clubs": _struct([
        ("club_id", L), ("club_code", S), ("name", S), ("domestic_competition_id", S),
        ("total_market_value", D), ("squad_size", I), ("average_age", D),
        ("foreign_players_number", I), ("foreign_players_percentage", D),
        ("national_team_players", I), ("stadium_name", S), ("stadium_seats", I),
        ("net_transfer_record", S), ("coach_name", S), ("last_season", I), ("url", S),
    ]),
    "player_valuations": _struct([
        ("player_id", L), ("last_season", I), ("datetime", S), ("date", DT),
        ("dateweek", DT), ("market_value_in_eur", L), ("current_club_id", L),
        ("player_club_domestic_competition_id", S),
    ]),
    "appearances": _struct([
        ("appearance_id", S), ("game_id", L), ("player_id", L), ("player_club_id", L),
        ("player_current_club_id", L), ("date", DT), ("player_name", S),
        ("competition_id", S), ("yellow_cards", I), ("red_cards", I), ("goals", I),
        ("assists", I), ("minutes_played", I),
    ]),
}


def encoded_feature_names() -> list[str]:
    """The thirty model inputs in the order encoded requests carry them."""
    return (NUMERIC_FEATURES
            + [f"position_{p}" for p in POSITIONS]
            + [f"foot_{f}" for f in FEET]
            + [f"current_club_domestic_competition_id_{c}" for c in LEAGUE_CODES])


SCHEMAS["new_players"] = _struct([("request_id", L)] + [(c, I) for c in encoded_feature_names()])


class SchemaError(ValueError):
    """A source column is missing or stored with a type other than the declared one."""


def check_schema(df: DataFrame, table: str, columns: list[str] | None = None,
                 schema: T.StructType | None = None) -> None:
    """Raise :class:`SchemaError` naming the first missing or mistyped column."""
    declared = schema or SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if columns is not None and field.name not in columns:
            continue
        if field.name not in found:
            raise SchemaError(f"{table}: column {field.name!r} is missing")
        if found[field.name] != field.dataType:
            raise SchemaError(
                f"{table}: column {field.name!r} has type {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet source table, checked against its declared schema.

    With ``columns`` only those are checked and selected; Catalyst then reads
    only them from the files.
    """
    df = spark.read.parquet(table_path(root, table))
    check_schema(df, table, columns)
    names = columns or [f.name for f in SCHEMAS[table].fields]
    return df.select(*names)


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four source tables, each checked and projected to its declared columns."""
    return {t: read_table(spark, root, t)
            for t in ("players", "clubs", "player_valuations", "appearances")}
