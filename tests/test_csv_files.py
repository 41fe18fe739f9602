"""CSV details: doubled quotes, kept blanks, line breaks, dates with a time, and malformed records."""

import pytest
from marketlens.plans.explore import value_change_by_transfer
from marketlens.sources.tables import SCHEMAS
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("size", T.IntegerType())])


def test_value_change_of_one_transfer(spark, tmp_path):
    """A made-up player moves from club 1 to club 2 after a year without games."""
    import datetime as dt

    def game(i, year, club, minutes):
        return (f"{i}_7", i, 7, club, club, dt.date(year, 5, i), "P", "ES1", 0, 0, 0, 0, minutes)

    def value(year, euros):
        return (7, year, f"{year}-03-01", dt.date(year, 3, 1), dt.date(year, 3, 1), euros, 1, "ES1")

    games = [game(1, 2018, 1, 90), game(2, 2018, 2, 30), game(3, 2020, 1, 10), game(4, 2020, 2, 80),
             game(5, 2021, 2, None)]
    spark.createDataFrame(games + games[3:4], SCHEMAS["appearances"]).write.parquet(f"{tmp_path}/appearances.parquet")
    spark.createDataFrame([value(2018, 100), value(2020, 150), value(2020, 150)],
                          SCHEMAS["player_valuations"]).write.parquet(f"{tmp_path}/player_valuations.parquet")
    assert [tuple(row) for row in value_change_by_transfer(spark, str(tmp_path)).collect()] == [
        (7, 2020, 2018, 1, 2, 100.0, 150.0, 50.0, 0.5)]
