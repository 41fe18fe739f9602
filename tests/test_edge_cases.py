"""Edge cases on small hand-built tables (all rows below are made up for the tests)."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions import age_at_year, hash_fraction_key, round_half_even, strict_date
from marketlens.operators.encoding import fit_vocabulary
from marketlens.operators.relational import (drop_columns, exact_median_by_group,
                                             group_mean, group_sum, pairwise_correlation,
                                             year_range_filter)
from marketlens.plans import features, splits
from marketlens.plans.explore import in_year_window
from marketlens.sources.tables import SCHEMAS, SchemaError, check_schema


def test_split_hash_known_value(spark):
    df = spark.createDataFrame([(1, 1995)], "player_id long, year int")
    assert df.select(hash_fraction_key("split", 42, "player_id", "year")).first()[0] == 549710481


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).selectExpr("id AS player_id", "CAST(2000 + id % 20 AS INT) AS year")
    a = splits.assign_holdout(df).toPandas().sort_values(["player_id", "year"]).reset_index(drop=True)
    b = splits.assign_holdout(df.repartition(7, "year")).toPandas().sort_values(
        ["player_id", "year"]).reset_index(drop=True)
    assert a.equals(b)
    share = (a["split"] == "test").mean()
    assert 0.2 < share < 0.3
    assert a.loc[a["split"] == "test", "fold"].isna().all()
    assert set(a.loc[a["split"] == "train", "fold"]) == set(range(10))


def test_year_bounds_are_strict(spark):
    days = [dt.date(y, 6, 1) for y in (2004, 2005, 2022, 2023)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    kept = sorted(r[0].year for r in df.where(in_year_window("date", 2004, 2023)).collect())
    assert kept == [2005, 2022]
    years = df.select(F.year("date").alias("y"))
    assert sorted(r[0] for r in year_range_filter(years, "y", 2004, 2023).collect()) == [2005, 2022]


def test_high_value_threshold_is_strict(spark, tmp_path):
    rows = [(1, 2010, "2010-01-04", dt.date(2010, 1, 4), dt.date(2010, 1, 4), v, 1, "GB1")
            for v in (40_000_000, 40_000_001, None)]
    spark.createDataFrame(rows, SCHEMAS["player_valuations"]).write.parquet(
        str(tmp_path / "player_valuations.parquet"))
    from marketlens.plans.explore import high_value_valuations
    got = high_value_valuations(spark, str(tmp_path)).collect()
    assert [r["market_value_in_eur"] for r in got] == [40_000_001]


def test_null_keys_and_all_null_groups(spark):
    df = spark.createDataFrame([(1, 2020, None), (1, 2020, None), (None, 2020, 5), (2, 2021, 3)],
                               "player_id long, year int, v int")
    sums = {(r[0], r[1]): r["v"] for r in group_sum(df, ["player_id", "year"], ["v"]).collect()}
    assert sums == {(1, 2020): 0, (2, 2021): 3}
    means = {(r[0], r[1]): r["v"] for r in group_mean(df, ["player_id", "year"], "v").collect()}
    assert means == {(1, 2020): None, (2, 2021): 3.0}


def test_age_ignores_month_and_day(spark):
    df = spark.createDataFrame([(2020, dt.date(2000, 12, 31))], "year int, dob date")
    assert df.select(age_at_year(F.col("year"), "dob")).first()[0] == 20


def test_cleaning_rules(spark):
    # Made-up panel rows: one without birth date, one without contract or foot.
    panel = spark.createDataFrame(
        [(1, 2020, 1e6, 1, 0, 0, 0, 90, 1000, 2, None, 180.0, "Attack", "Left", None, 2021, "GB1", 5),
         (2, 2020, 2e6, 1, 0, 0, 0, 90, 1000, 2, dt.date(1999, 3, 1), None, "Attack", None, None,
          2021, "GB1", 5)],
        "player_id long, year int, market_value_in_eur double, yellow_cards long, red_cards long, "
        "goals long, assists long, minutes_played long, stadium_seats int, national_team_players int, "
        "date_of_birth date, height_in_cm double, position string, foot string, "
        "contract_expiration_date date, last_season int, current_club_domestic_competition_id string, "
        "current_club_id long")
    rows = features.clean_feature_rows(panel).collect()
    assert len(rows) == 1
    assert rows[0]["contract_expiration_year"] == 2022 and rows[0]["foot"] == "Right"
    assert rows[0]["age"] == 21


def test_encoding_unseen_and_null_levels(spark):
    df = spark.createDataFrame([("Attack",), ("Defender",), (None,)], "position string")
    vocab = fit_vocabulary(df, ["position"])
    assert vocab.levels == {"position": ["Attack", "Defender"]}
    other = spark.createDataFrame([("Attack",), ("attack",), (None,)], "position string")
    got = [tuple(r) for r in vocab.transform(other).collect()]
    assert got == [(1, 0), (0, 0), (0, 0)]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 2.0)],
                               "a double, c double, h double")
    corr = {(r[0], r[1]): r[2] for r in pairwise_correlation(df, ["a", "c", "h"]).collect()}
    assert corr[("a", "c")] is None and corr[("c", "c")] is None
    assert corr[("a", "a")] == 1.0
    assert corr[("a", "h")] == pytest.approx(1.0)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.0, 2.0, 2.0]


def test_exact_median_matches_pandas(spark):
    rng = np.random.default_rng(1)
    g = np.concatenate([np.zeros(3000, int), rng.integers(1, 6, 400)])
    v = rng.normal(size=len(g)).round(3)
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[::50, "v"] = np.nan
    df = spark.createDataFrame(pdf.astype({"g": "int64"})).withColumn(
        "v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    got = {r["g"]: r["median"] for r in exact_median_by_group(df, "g", "v", partitions=6).collect()}
    want = pdf.groupby("g")["v"].median().to_dict()
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_schema_checks_name_the_column(spark):
    df = spark.createDataFrame([(1, 7)], "player_id long, name int")
    with pytest.raises(SchemaError, match="first_name"):
        check_schema(df, "players")
    with pytest.raises(SchemaError, match="'name'"):
        check_schema(df, "players", ["player_id", "name"])
    with pytest.raises(KeyError):
        drop_columns(df, "missing")


def test_strict_date_names_bad_text(spark):
    df = spark.createDataFrame([("2020-01-01",), ("2020-13-45",)], "t string")
    with pytest.raises(Exception, match="2020-13-45"):
        df.select(strict_date("t")).collect()


def test_feature_table_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ft = features.build_feature_table(spark, root)
    want = ["player_id", "year", "market_value_in_eur"] + ft.features
    assert ft.table.columns == want
    assert len(ft.features) == len(ft.vocabulary.features()) + 9


def test_feature_table_names_a_missing_source_column(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in ("players", "clubs", "player_valuations", "appearances"):
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t == "clubs":
            df = df.drop("stadium_seats")
        df.write.parquet(str(tmp_path / f"{t}.parquet"))
    with pytest.raises(SchemaError, match="clubs: column 'stadium_seats' is missing"):
        features.feature_table(spark, str(tmp_path))


def test_clean_valuations_names_bad_date_text(spark, tmp_path):
    # Made-up valuation rows; the second carries a date text that does not parse.
    rows = [(1, 2020, "2020-01-04", dt.date(2020, 1, 4), dt.date(2019, 12, 30), 1000, 1, "GB1"),
            (2, 2020, "04/01/2020", dt.date(2020, 1, 4), dt.date(2019, 12, 30), 2000, 1, "GB1")]
    spark.createDataFrame(rows, SCHEMAS["player_valuations"]).write.parquet(
        str(tmp_path / "player_valuations.parquet"))
    from marketlens.plans.explore import clean_valuations
    with pytest.raises(Exception, match="04/01/2020"):
        clean_valuations(spark, str(tmp_path)).collect()
