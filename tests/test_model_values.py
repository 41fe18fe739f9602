"""The comparison's figures against models fitted with plain NumPy on the rows, not on moments."""

import numpy as np
import pytest
from datasets import sf
from marketlens.plans import models
from marketlens.plans.features import KEY, LABEL


def least_squares(X, y, alpha=0.0):
    """Minimum-norm least squares, or ridge, with a free intercept."""
    xm, ym = X.mean(0), y.mean()
    lam, V = np.linalg.eigh((X - xm).T @ (X - xm))
    keep = lam + alpha > 1e-10 * lam.max()
    w = V[:, keep] @ ((V[:, keep].T @ ((X - xm).T @ (y - ym))) / (lam[keep] + alpha))
    return ym - w @ xm, w


def leave_one_out(X, y, alpha):
    Z = np.column_stack((np.ones(len(X)), X))
    P = np.diag([0.0] + [alpha] * X.shape[1])
    H = Z @ np.linalg.inv(Z.T @ Z + P) @ Z.T
    return np.sqrt(np.mean(((y - H @ y) / (1 - np.diag(H))) ** 2))


def lasso(X, y, alpha, w=None, sweeps=4000):
    """Cyclic coordinate descent on RSS/(2n) + alpha |w|."""
    xm, ym = X.mean(0), y.mean()
    G, c, n = (X - xm).T @ (X - xm), (X - xm).T @ (y - ym), len(X)
    w = np.zeros(X.shape[1]) if w is None else w.copy()
    for _ in range(sweeps):
        before = w.copy()
        for j in np.flatnonzero(np.diag(G) > 0):
            rho = c[j] - G[j] @ w + G[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - n * alpha, 0) / G[j, j]
        if np.abs(w - before).max() <= 1e-7 * max(1, np.abs(w).max()):
            break
    return ym - w @ xm, w


def rmse(y, X, fit):
    return float(np.sqrt(np.mean((y - fit[0] - X @ fit[1]) ** 2)))


def r2(y, X, fit):
    return 1 - rmse(y, X, fit) ** 2 / y.var()


def scale(X, by):
    std = by.std(0)
    return (X - by.mean(0)) * np.where(std > 1e-12, 1 / np.where(std > 1e-12, std, 1), 0)


@pytest.fixture(scope="module")
def root():
    return sf("sf0.001")


@pytest.fixture(scope="module")
def rows(spark, root):
    md = models.model_data(spark, root)
    t = md.table.toPandas().sort_values(KEY).reset_index(drop=True)
    raw, tr = t[md.features].to_numpy(float), (t["split"] == "train").to_numpy()
    return {"t": t, "X": scale(raw, raw[tr]), "own": scale(raw[~tr], raw[~tr]), "y": t[LABEL].to_numpy(float),
            "tr": tr, "fold": t["fold"].to_numpy(), "inner": t["inner_fold"].to_numpy(), "features": md.features}


def table(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def expected(spark, root, rows):
    """Fits and scores of the four models; the lasso penalties are checked apart and taken as reported."""
    X, y, tr, fold = rows["X"], rows["y"], rows["tr"], rows["fold"]
    pick = lambda mask: min((0.1, 1.0, 10.0), key=lambda a: leave_one_out(X[mask], y[mask], a))
    centred = X[tr] - X[tr].mean(0)
    basis = np.linalg.svd(centred, full_matrices=False)[2][:27].T
    penalty = {r["fold"]: r["alpha"] for r in models.lasso_fold_rmse(spark, root).collect()}
    penalty[None] = models.lasso_cv_fit(spark, root).first()["alpha"]
    fits = {
        models.OLS_NAME: (X, rows["own"], lambda m, f: (None, least_squares(X[m], y[m]))),
        models.RIDGE_NAME: (X, rows["own"], lambda m, f: (a := pick(m), least_squares(X[m], y[m], a))),
        models.LASSO_NAME: (X, rows["own"], lambda m, f: (penalty[f], lasso(X[m], y[m], penalty[f]))),
        models.pcr_name(): (X @ basis, rows["own"] @ basis, lambda m, f: (None, least_squares((X @ basis)[m], y[m])))}
    out = {}
    for name, (Z, own, fit) in fits.items():
        alpha, best = fit(tr, None)
        folds = {int(f): (a := fit(tr & (fold != f), int(f)), rmse(y[fold == f], Z[fold == f], a[1]))
                 for f in np.unique(fold[tr])}
        out[name] = {"penalty": alpha, "fit": best, "residual": y[~tr] - best[0] - Z[~tr] @ best[1],
                     "folds": {f: (a[0], e) for f, (a, e) in folds.items()},
                     "train_r2": r2(y[tr], Z[tr], best), "cv_rmse": np.mean([e for _, e in folds.values()]),
                     "test_rmse": rmse(y[~tr], Z[~tr], best), "test_rmse_self_scaled": rmse(y[~tr], own, best)}
    return out


def close(got, want):
    return got == want or got == pytest.approx(want, rel=2e-4)


def test_comparison_and_report(spark, root, expected):
    found = table(models.compare_models(spark, root), "model")
    assert found.keys() == expected.keys()
    for name, row in found.items():
        for column in ("train_r2", "cv_rmse", "test_rmse", "test_rmse_self_scaled", "penalty"):
            assert close(row[column], expected[name][column]), (name, column)
    for name, row in table(models.model_report(spark, root), "model").items():
        assert row == {"model": name, "cv_rmse": round(found[name]["cv_rmse"], 2),
                       "test_rmse": round(found[name]["test_rmse"], 2)}


def test_single_column_reports(spark, root, expected):
    for job, column, of in ((models.cv_mean_rmse, "cv_rmse", "cv_rmse"), (models.train_r2_by_model, "r2", "train_r2"),
                            (models.test_rmse_by_model, "test_rmse", "test_rmse"),
                            (models.test_rmse_self_scaled, "test_rmse", "test_rmse_self_scaled")):
        found = table(job(spark, root), "model")
        assert found.keys() == expected.keys() - {models.LASSO_NAME}
        assert all(close(row[column], expected[name][of]) for name, row in found.items()), job.__name__
    row, want = models.pcr_fit_metrics(spark, root).first(), expected[models.pcr_name()]
    assert row["k"] == 27 and all(close(row[c], want[c]) for c in ("train_r2", "cv_rmse", "test_rmse"))


def test_ridge_coefficients_and_folds(spark, root, rows, expected):
    want = expected[models.RIDGE_NAME]
    found = table(models.ridge_coefficients(spark, root), "term")
    got = np.array([found[f]["coefficient"] for f in rows["features"]])
    assert np.allclose(got, want["fit"][1], rtol=1e-5, atol=1e-5 * np.abs(got).max())
    assert found["intercept"]["alpha"] == want["penalty"]
    assert close(found["intercept"]["coefficient"], want["fit"][0])
    for f, row in table(models.ridge_fold_rmse(spark, root), "fold").items():
        assert row["alpha"] == want["folds"][f][0] and close(row["rmse"], want["folds"][f][1])


def test_lasso_penalty_and_folds(spark, root, rows, expected):
    X, y, tr, inner = rows["X"], rows["y"], rows["tr"], rows["inner"]
    found = models.lasso_cv_fit(spark, root).first()
    top = np.abs((X[tr] - X[tr].mean(0)).T @ (y[tr] - y[tr].mean())).max() / tr.sum()
    assert close(found["alpha_max"], top)
    error = lambda a: np.mean([rmse(y[tr & (inner == g)], X[tr & (inner == g)],
                                    lasso(X[tr & (inner != g)], y[tr & (inner != g)], a)) ** 2
                               for g in np.unique(inner[tr])])
    step = 1e-3 ** (1 / 99)
    near = [error(found["alpha"] * step ** k) for k in (0, -1, 1, -10, 10) if found["alpha"] * step ** k <= top * 1.001]
    assert near[0] <= min(near) * (1 + 1e-4)
    want = expected[models.LASSO_NAME]
    assert close(found["r2"], want["train_r2"])
    for f, row in table(models.lasso_fold_rmse(spark, root), "fold").items():
        assert close(row["rmse"], want["folds"][f][1])


def test_predictions_and_residuals(spark, root, rows, expected):
    test = rows["t"][~rows["tr"]].reset_index(drop=True)
    got = models.lasso_test_predictions(spark, root).toPandas().sort_values(KEY)
    residual = expected[models.LASSO_NAME]["residual"]
    assert np.allclose(got["residual"], residual, atol=1e-3 * np.abs(residual).max())
    prefix = "current_club_domestic_competition_id_"
    codes = [f for f in rows["features"] if f.startswith(prefix)]
    league = np.array([next((c[len(prefix):] for c in codes if row[c] == 1), None) for _, row in test.iterrows()])
    found = {(r["model"], r["league"]): r for r in models.model_residuals_by_league(spark, root).collect()}
    assert len(found) == 4 * len(set(league))
    for (model, code), row in found.items():
        own = expected[model]["residual"][league == code]
        assert row["rows"] == len(own) and row["rmse"] == pytest.approx(np.sqrt(np.mean(own ** 2)), rel=2e-3)
