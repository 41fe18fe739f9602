"""Models learned from parts of the rows, against NumPy fits on the same rows."""

import hashlib

import numpy as np
import pytest
from datasets import sf
from marketlens.plans import effects, group_models, models
from marketlens.plans.features import KEY, LABEL
from test_model_values import least_squares, leave_one_out, scale


@pytest.fixture(scope="module")
def rows(spark):
    md = models.model_data(spark, sf("sf0.01"))
    t = md.table.toPandas().sort_values(KEY).reset_index(drop=True)
    return t, t[md.features].to_numpy(float), t[LABEL].to_numpy(float)


def fit(X, y, train, test):
    """Penalty and predictions of a ridge that scales and tunes on its own rows."""
    if train.sum() < 3:
        return None, None
    Z = scale(X, X[train])
    alpha = min((0.1, 1.0, 10.0), key=lambda a: leave_one_out(Z[train], y[train], a))
    b0, w = least_squares(Z[train], y[train], alpha)
    return alpha, b0 + Z[test] @ w


def error(y, predicted):
    return None if predicted is None or not len(y) else pytest.approx(np.sqrt(np.mean((y - predicted) ** 2)), rel=1e-5)


def test_yearly_backtest(spark, rows):
    t, X, y = rows
    found = {r["year"]: r for r in group_models.yearly_backtest(spark, sf("sf0.01")).collect()}
    assert sorted(found) == sorted(set(t["year"]))[1:]
    for year, row in found.items():
        past, now = (t["year"] < year).to_numpy(), (t["year"] == year).to_numpy()
        alpha, predicted = fit(X, y, past, now)
        assert (row["train_rows"], row["test_rows"], row["alpha"]) == (past.sum(), now.sum(), alpha)
        assert row["rmse"] == error(y[now], predicted)
        assert row["baseline_rmse"] == error(y[now], y[past].mean())


def test_league_models(spark, rows):
    t, X, y = rows
    prefix = group_models.LEAGUE_PREFIX
    single = models.ridge_test_predictions(spark, sf("sf0.01")).toPandas().set_index(KEY)["residual"]
    found = group_models.league_models(spark, sf("sf0.01")).collect()
    assert sum(r["train_rows"] + r["test_rows"] for r in found) == len(t)
    for row in found:
        own = (t[[c for c in t.columns if c.startswith(prefix)]].sum(axis=1) == 0 if row["league"] is None
               else t[prefix + row["league"]] == 1).to_numpy()
        train, test = own & (t["split"] == "train").to_numpy(), own & (t["split"] == "test").to_numpy()
        alpha, predicted = fit(X, y, train, test)
        assert (row["train_rows"], row["test_rows"], row["alpha"]) == (train.sum(), test.sum(), alpha)
        assert row["league_rmse"] == error(y[test], predicted)
        left = single.loc[list(t.loc[test, KEY].itertuples(index=False, name=None))] if test.any() else single[:0]
        assert row["single_rmse"] == error(left.to_numpy(), 0.0)


def test_fair_value_gaps(spark, rows):
    t, X, y = rows
    digest = lambda i: int(hashlib.md5(f"player:42:{i}".encode()).hexdigest()[:8], 16)
    assert digest(1000) == 3711198882
    group = t["player_id"].map(digest).to_numpy() % 10
    latest = t.groupby("player_id")["year"].transform("max").eq(t["year"]).to_numpy()
    found = group_models.fair_value_gaps(spark, sf("sf0.01")).toPandas().set_index("player_id")
    assert len(found) == latest.sum()
    for g in range(10):
        mine = latest & (group == g)
        _, predicted = fit(X, y, group != g, mine)
        own = found.loc[t.loc[mine, "player_id"]]
        assert np.allclose(own["fair_value"], predicted, rtol=1e-5, atol=1) and (own["value"] == y[mine]).all()
        assert np.allclose(own["gap"], own["fair_value"] - own["value"])


def test_attribute_importance(spark, rows):
    t, X, y = rows
    train, test = (t["split"] == "train").to_numpy(), (t["split"] == "test").to_numpy()
    features = models.model_data(spark, sf("sf0.01")).features
    found = {r["attribute"]: r for r in effects.attribute_importance(spark, sf("sf0.01")).collect()}
    assert len(found) == 12
    full = np.sqrt(np.mean((y[test] - fit(X, y, train, test)[1]) ** 2))
    for name, row in found.items():
        kept = [i for i, feature in enumerate(features) if feature != name and not feature.startswith(name + "_")]
        assert len(features) - len(kept) == {"position": 4, "foot": 3, "current_club_domestic_competition_id": 14}.get(name, 1)
        assert row["rmse_without"] == error(y[test], fit(X[:, kept], y, train, test)[1])
        assert row["full_rmse"] == pytest.approx(full) and row["increase"] == row["rmse_without"] - row["full_rmse"]
