"""Physical-plan checks: pushdown, pruning, no row-wise Python, partial top-k, planned broadcast."""

import pytest

from datasets import sf
from marketlens.operators.relational import distinct_rows
from marketlens.plans import explore, features


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return sf("sf0.01")


def test_year_window_reaches_the_scan(spark, root):
    p = plan(explore.valuations_in_year_range(spark, root))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2005-01-01), LessThan(date,2023-01-01)]" in p
    assert "ReadSchema: struct<player_id:bigint,date:date,market_value_in_eur:bigint>" in p


def test_yearly_totals_read_only_needed_columns(spark, root):
    p = plan(features.player_year_stats(spark, root))
    assert "ReadSchema: struct<appearance_id:string,player_id:bigint,date:date,yellow_cards:int," \
           "red_cards:int,goals:int,assists:int,minutes_played:int>" in p
    assert "player_name" not in p


def test_feature_rows_stay_in_the_jvm(spark, root):
    p = plan(features.feature_rows(spark, root))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in p
    assert "Broadcast" in plan(features.players_with_club(
        spark.read.parquet(f"{root}/players.parquet").select(*features.PLAYER_COLUMNS),
        spark.read.parquet(f"{root}/clubs.parquet")))


def test_top_k_limits_before_the_shuffle(spark, root):
    df = explore.top_players_by_year(spark, root)
    assert "WindowGroupLimit" in plan(df)


def test_argmax_is_a_top_one(spark, root):
    p = plan(explore.most_valuable_player(spark, root))
    assert "TakeOrderedAndProject" in p


def test_hot_player_is_pre_aggregated(spark, root):
    p = plan(features.player_year_stats(spark, root))
    # Repeats are removed on a uniform key, then yearly sums are partial before their shuffle.
    assert "hashpartitioning(appearance_id" in p
    assert "partial_sum" in p
    assert p.index("hashpartitioning(appearance_id") < p.index("hashpartitioning(player_id")


def test_repeats_are_removed_in_tasks_of_bounded_size(spark, root):
    rows = spark.range(20_000).selectExpr("id % 15000 AS id", "id % 15000 * 2 AS v")
    found = distinct_rows(rows, ["id"], rows_per_task=1_000)
    assert found.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, found.collect())) == [(i, 2 * i) for i in range(15_000)]
    # Rows are dealt out before any task looks for repeats, so reading them takes no memory.
    p = plan(features.distinct_appearances(spark.read.parquet(f"{root}/appearances.parquet"), ["date"]))
    tree = p[:p.index("(1) ")]
    assert tree.index("Exchange") > tree.rindex("Aggregate")
