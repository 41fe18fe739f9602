"""Moment-based model results against brute-force NumPy fits on the rows themselves."""

import numpy as np
import pytest

from datasets import sf
from marketlens.operators import linear as la
from marketlens.plans import models
from marketlens.plans.features import LABEL


@pytest.fixture(scope="module")
def data(spark):
    root = sf("sf0.001")
    md = models.model_data(spark, root)
    t = md.table.toPandas().sort_values(["player_id", "year"]).reset_index(drop=True)
    X = t[md.features].to_numpy(float)
    y = t[LABEL].to_numpy(float)
    train = (t["split"] == "train").to_numpy()
    mean, std = X[train].mean(0), X[train].std(0)
    inv = np.where(std > 0, 1 / np.where(std > 0, std, 1), 0)
    Xs = (X - mean) * inv
    return {"root": root, "md": md, "t": t, "X": X, "Xs": Xs, "y": y, "train": train,
            "fold": t["fold"].to_numpy()}


def min_norm_ols(X, y):
    xm, ym = X.mean(0), y.mean()
    lam, V = np.linalg.eigh((X - xm).T @ (X - xm))
    keep = lam > 1e-10 * lam.max()
    w = V[:, keep] @ ((V[:, keep].T @ ((X - xm).T @ (y - ym))) / lam[keep])
    return ym - w @ xm, w


def rmse(y, p):
    return float(np.sqrt(np.mean((y - p) ** 2)))


def test_ols_coefficients_and_r2(spark, data):
    Xs, y, tr = data["Xs"], data["y"], data["train"]
    b0, w = min_norm_ols(Xs[tr], y[tr])
    coef = {r["term"]: r["coefficient"] for r in models.ols_coefficients(spark, data["root"]).collect()}
    got = np.array([coef[f] for f in data["md"].features])
    assert np.allclose(got, w, rtol=1e-6, atol=1e-3 * np.abs(w).max())
    assert coef["intercept"] == pytest.approx(y[tr].mean(), rel=1e-9)
    r2 = models.ols_train_r2(spark, data["root"]).first()["r2"]
    pred = b0 + Xs[tr] @ w
    assert r2 == pytest.approx(1 - np.sum((y[tr] - pred) ** 2) / np.sum((y[tr] - y[tr].mean()) ** 2),
                               rel=1e-9)


def test_ols_folds_refit(spark, data):
    Xs, y, tr, fold = data["Xs"], data["y"], data["train"], data["fold"]
    got = {r["fold"]: r for r in models.ols_fold_rmse(spark, data["root"]).collect()}
    for f in range(10):
        inside = tr & (fold == f)
        if not inside.any():
            continue
        b0, w = min_norm_ols(Xs[tr & (fold != f)], y[tr & (fold != f)])
        assert got[f]["rows"] == inside.sum()
        assert got[f]["rmse"] == pytest.approx(rmse(y[inside], b0 + Xs[inside] @ w), rel=1e-7)


def test_test_predictions_and_both_scalings(spark, data):
    X, Xs, y, tr = data["X"], data["Xs"], data["y"], data["train"]
    b0, w = min_norm_ols(Xs[tr], y[tr])
    te = ~tr
    preds = models.ols_test_predictions(spark, data["root"]).toPandas()
    t = data["t"][te][["player_id", "year"]].assign(p=b0 + Xs[te] @ w)
    merged = preds.merge(t, on=["player_id", "year"])
    assert len(merged) == te.sum()
    assert np.allclose(merged["prediction"], merged["p"], rtol=1e-8)
    m, s = X[te].mean(0), X[te].std(0)
    self_scaled = (X[te] - m) * np.where(s > 0, 1 / np.where(s > 0, s, 1), 0)
    got = {r["scaling"]: r["rmse"] for r in models.ols_test_rmse(spark, data["root"]).collect()}
    assert got["train"] == pytest.approx(rmse(y[te], b0 + Xs[te] @ w), rel=1e-8)
    assert got["self"] == pytest.approx(rmse(y[te], b0 + self_scaled @ w), rel=1e-8)


def ridge_fit(X, y, alpha):
    xm, ym = X.mean(0), y.mean()
    Xc = X - xm
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ (y - ym))
    return ym - w @ xm, w


def test_ridge_leave_one_out_is_exact(spark, data):
    Xs, y, tr = data["Xs"][data["train"]], data["y"][data["train"]], data["train"]
    got = {r["alpha"]: r for r in models.ridge_loo_selection(spark, data["root"]).collect()}
    for alpha in models.RIDGE_ALPHAS:
        errs = []
        for i in range(len(y)):
            keep = np.arange(len(y)) != i
            b0, w = ridge_fit(Xs[keep], y[keep], alpha)
            errs.append(y[i] - b0 - Xs[i] @ w)
        assert got[alpha]["loo_rmse"] == pytest.approx(float(np.sqrt(np.mean(np.square(errs)))),
                                                       rel=1e-7)
    best = min(models.RIDGE_ALPHAS, key=lambda a: (got[a]["loo_rmse"], a))
    assert [a for a in got if got[a]["chosen"]] == [best]


def test_pcr_at_full_rank_equals_ols(spark, data):
    rank = models.pca_variances(spark, data["root"]).first()["rank"]
    sweep = {r["k"]: r["cv_rmse"] for r in models.pcr_component_sweep(spark, data["root"]).collect()}
    ols_mean = np.mean([r["rmse"] for r in models.ols_fold_rmse(spark, data["root"]).collect()])
    for k in range(rank, 31):
        assert sweep[k] == pytest.approx(ols_mean, rel=1e-6)


def test_pca_variances_match_numpy(spark, data):
    Xs = data["Xs"][data["train"]]
    lam = np.sort(np.linalg.eigvalsh(np.cov(Xs, rowvar=False)))[::-1]
    lam = np.where(lam < 1e-10 * lam.max(), 0, lam)
    got = [r["variance"] for r in models.pca_variances(spark, data["root"]).orderBy("component").collect()]
    assert np.allclose(got, lam, rtol=1e-7, atol=1e-9)


def test_lasso_path_optimality(spark, data):
    Xs, y = data["Xs"][data["train"]], data["y"][data["train"]]
    n = len(y)
    path = models.lasso_path(spark, data["root"]).orderBy("step").collect()
    assert path[0]["nonzero"] == 0 and path[0]["r2"] == pytest.approx(0, abs=1e-12)
    objectives = [r["objective"] for r in path]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(objectives, objectives[1:]))
    info = models._lasso_searches(data["md"])[-1]
    for step in (10, 50, 99):
        fit, alpha = info["path"][step], info["grid"][step]
        resid = y - (fit.b0 + data["md"].label_shift) - Xs @ fit.w
        grad = Xs.T @ resid / n
        act = fit.w != 0
        assert np.all(np.abs(grad[~act]) <= alpha * (1 + 1e-6))
        assert np.allclose(grad[act], alpha * np.sign(fit.w[act]), rtol=1e-5, atol=1e-6 * alpha)


def test_solvers_on_moments_match_rows():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(200, 4)) * [1, 10, 100, 0.1] + [5, 2000, 1e6, 0]
    y = X @ [1, -2, 0.01, 30] + rng.normal(size=200) * 5 + 1e7
    z = np.column_stack([np.ones(200), X - X.mean(0), y - y.mean()])
    M = z.T @ z
    fit = la.ols(M)
    b0, w = min_norm_ols(X - X.mean(0), y - y.mean())
    assert np.allclose(fit.w, w) and fit.b0 == pytest.approx(b0, abs=1e-6)
    assert la.lasso_alpha_max(M) == pytest.approx(np.abs((X - X.mean(0)).T @ (y - y.mean())).max() / 200)
    _, W = la.lasso_path([M], np.array([la.lasso_alpha_max(M) * 1.01]))
    assert np.count_nonzero(W[0, 0]) == 0
