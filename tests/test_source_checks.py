"""Row checks on rows made up for the test, each with one fault or several."""

import datetime as dt

from datasets import sf
from marketlens.plans import source_checks
from marketlens.sources.tables import SCHEMAS


def test_reasons_of_made_up_valuations(spark, tmp_path):
    day = dt.date(2020, 2, 28)
    cases = [(1, "2020-02-28", day, 5, None), (1, "2020-02-28", day, 5, None), (1, None, day, None, None),
             (2, "2020-02-30", day, 5, "date_text"), (2, "2020-02-28 ", day, -5, "date_text"), (3, "2020-02-27", day, 5, "date_text"),
             (4, "2020-02-28", day, -1, "negative"), (4, "2020-02-28", day, 7, "conflict"), (4, None, day, None, None),
             (5, "1980-01-01", dt.date(1980, 1, 1), 5, "before_birth"), (None, "2020-02-28", day, 5, None),
             (None, "2020-02-28", day, 6, None), (9, "1980-01-01", dt.date(1980, 1, 1), 5, None)]
    rows = [(who, None, text, date, None, value, None, str(i)) for i, (who, text, date, value, _) in enumerate(cases)]
    spark.createDataFrame(rows, SCHEMAS["player_valuations"]).write.parquet(f"{tmp_path}/player_valuations.parquet")
    spark.read.parquet(sf("sf0.001") + "/players.parquet").limit(8).drop("player_id", "date_of_birth").selectExpr(
        "monotonically_increasing_id() + 1 AS player_id", "DATE '1990-05-05' AS date_of_birth", "*").coalesce(1).write.parquet(
        f"{tmp_path}/players.parquet")
    found = {int(row["player_club_domestic_competition_id"]): row["reason"]
             for row in source_checks.checked_valuations(spark, str(tmp_path)).collect()}
    assert found == {i: case[-1] for i, case in enumerate(cases)}


def test_other_rows_pass_unchanged(spark):
    for source, (sound, bad) in source_checks.split_sources(spark, sf("odd")).items():
        every = spark.read.parquet(f"{sf('odd')}/{source}.parquet").select(*sound.columns)
        assert sound.exceptAll(every).count() == 0
        assert sound.count() + (bad.agg({"rows": "sum"}).first()[0] or 0) == every.count()
