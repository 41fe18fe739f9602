"""Queries without reference SQL, checked against brute-force NumPy/pandas versions."""

import numpy as np
import pandas as pd
import pytest

from datasets import sf
from marketlens.plans import explore, features, models, splits
from marketlens.plans.features import KEY, LABEL


@pytest.fixture(scope="module")
def root():
    return sf("sf0.01")


@pytest.fixture(scope="module")
def valuations(spark, root):
    return spark.read.parquet(f"{root}/player_valuations.parquet").toPandas()


def test_quantiles_within_rank_error(spark, root, valuations):
    got = explore.value_quantiles_by_year(spark, root).toPandas()
    v = valuations.drop_duplicates()
    v = v[v["market_value_in_eur"].notna()].assign(year=pd.to_datetime(v["date"]).dt.year)
    for _, row in got.iterrows():
        vals = np.sort(v.loc[v["year"] == row["year"], "market_value_in_eur"].to_numpy(float))
        assert row["rows"] == len(vals)
        qs = [row[f"q{int(p * 100)}"] for p in explore.QUANTILE_PROBS]
        assert qs == sorted(qs)
        for p, q in zip(explore.QUANTILE_PROBS, qs):
            assert q in vals
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_distinct_players_within_five_percent(spark, root, valuations):
    got = explore.distinct_players_by_league_year(spark, root).toPandas()
    v = valuations.assign(year=pd.to_datetime(valuations["date"]).dt.year)
    exact = v.groupby(["player_club_domestic_competition_id", "year"], dropna=False).agg(
        players=("player_id", "nunique"), rows=("player_id", "size")).reset_index()
    merged = got.merge(exact, left_on=["league", "year"],
                       right_on=["player_club_domestic_competition_id", "year"])
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows_x"] == merged["rows_y"]).all()
    assert (np.abs(merged["players_x"] - merged["players_y"]) <= 0.05 * merged["players_y"]).all()


def test_sample_is_repeatable_and_sized(spark, root, valuations):
    a = explore.valuation_sample(spark, root).toPandas()
    b = explore.valuation_sample(spark, root).toPandas()
    assert a.sort_values(list(a.columns)).reset_index(drop=True).equals(
        b.sort_values(list(b.columns)).reset_index(drop=True))
    years = pd.to_datetime(valuations["date"]).dt.year
    eligible = int(((years > 2004) & (years < 2023)).sum())
    expect, sd = 0.01 * eligible, np.sqrt(eligible * 0.01 * 0.99)
    assert abs(len(a) - expect) <= 3 * sd


def test_label_correlations_match_pandas(spark, root):
    ft = features.build_feature_table(spark, root)
    t = ft.table.toPandas().merge(ft.rows.select(*KEY, "height_in_cm").toPandas(), on=KEY)
    got = features.label_correlations(spark, root).toPandas().set_index("feature")
    for f in ft.features + ["year", "height_in_cm"]:
        pair = t[[f, LABEL]].dropna().astype(float)
        want = pair[f].corr(pair[LABEL]) if pair[f].nunique() > 1 else None
        if want is None or np.isnan(want):
            assert pd.isna(got.loc[f, "corr"])
        else:
            assert got.loc[f, "corr"] == pytest.approx(want, rel=1e-9, abs=1e-12)
    ranked = got.dropna().sort_values("abs_rank")
    assert ranked["abs_rank"].iloc[0] == 1
    assert list(np.abs(ranked["corr"])) == sorted(np.abs(ranked["corr"]), reverse=True)


def test_grid_is_the_rounded_long_form(spark, root):
    long = features.panel_correlations(spark, root).toPandas()
    grid = features.correlation_grid(spark, root).toPandas().set_index("col_a")
    for _, r in long.iterrows():
        g = grid.loc[r["col_a"], r["col_b"]]
        if pd.isna(r["corr"]):
            assert pd.isna(g)
        else:
            assert g == pytest.approx(round(r["corr"], 2), abs=1e-12)
            assert g == grid.loc[r["col_b"], r["col_a"]]


def test_scores_and_scalings_match_numpy(spark, root):
    md = models.model_data(spark, root)
    t = md.table.toPandas().sort_values(KEY).reset_index(drop=True)
    X = t[md.features].to_numpy(float)
    tr = (t["split"] == "train").to_numpy()
    m, s = X[tr].mean(0), X[tr].std(0)
    Xs = np.where(s > 0, (X - m) / np.where(s > 0, s, 1), 0.0)
    lam, V = np.linalg.eigh(np.cov(Xs[tr], rowvar=False))
    order = np.argsort(lam)[::-1]
    V = V[:, order]
    V = V * np.sign(V[np.argmax(np.abs(V), 0), np.arange(V.shape[1])])
    scores = models.pca_scores(spark, root).toPandas()
    first = scores[scores["component"] == 1].merge(t[KEY].assign(want=(Xs - Xs[tr].mean(0)) @ V[:, 0]),
                                                   on=KEY)
    assert np.allclose(first["score"], first["want"], atol=1e-8)
    te = ~tr
    mt, st = X[te].mean(0), X[te].std(0)
    self_scaled = np.where(st > 0, (X[te] - mt) / np.where(st > 0, st, 1), 0.0)
    got = splits.test_features_self_scaled(spark, root).toPandas()
    col = md.features.index("minutes_played")
    got = got[got["feature"] == "minutes_played"].merge(
        t.loc[te, KEY].assign(want=self_scaled[:, col], train=Xs[te, col]), on=KEY)
    assert np.allclose(got["value"], got["want"]) and np.allclose(got["train_scaled_value"], got["train"])


def test_component_choice_follows_the_rule(spark, root):
    sweep = models.pcr_component_sweep(spark, root).toPandas()
    row = models.select_components(spark, root).first()
    best = sweep["cv_rmse"].min()
    assert row["best_rmse"] == best
    assert row["best_k"] == sweep.loc[sweep["cv_rmse"] == best, "k"].min()
    assert row["k"] == sweep.loc[sweep["cv_rmse"] <= best * 1.001, "k"].min()
    curve = models.pcr_curve(spark, root).toPandas()
    ols = models.ols_fold_rmse(spark, root).toPandas()["rmse"].mean()
    assert np.allclose(curve["baseline_rmse"], ols)
    assert np.allclose(curve["gap"], curve["cv_rmse"] - ols)
