"""Least squares, ridge, lasso and principal-components regression on the feature table.

One plan feeds every model:

1. the feature rows are written once to the shared folder (lineage cut;
   executors lost later only recompute that read); split and folds are a
   projection of their keys;
2. one pass gives the moment matrices of 51 groups: each (fold, inner fold) of
   the training rows, plus the test rows; the training and test means and
   population deviations are read off the same matrices;
3. ridge's exact leave-one-out errors take one more pass over the training
   rows, for every penalty and every fold-excluded training set at once.

Everything else (fits per fold, the lasso paths of the nested search, the
component sweep, test errors under both scalings) is linear algebra on those
feature-sized matrices.  The feature table's rows never reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import linear as la
from marketlens.operators.encoding import CategoryVocabulary
from marketlens.operators.moments import grouped_leverage_sums, grouped_moments, require_not_null
from marketlens.plans.features import KEY, LABEL
from marketlens.plans.splits import N_FOLDS, N_INNER_FOLDS, forget_split_tables, sources_state, split_feature_table

# Candidate ridge penalties, chosen among by exact leave-one-out error.
RIDGE_ALPHAS = (0.1, 1.0, 10.0)
# Principal components kept by the reported PCR model.
PCR_COMPONENTS = 27
# Lasso path: this many penalties, log-spaced from the all-zero penalty down a factor 1000.
N_ALPHAS = 100
# Moment groups: fold x inner fold of the training rows, then one group of test rows.
TEST_GROUP = N_FOLDS * N_INNER_FOLDS
N_GROUPS = TEST_GROUP + 1
# Relative margin over the best CV error within which the fewest components are chosen.
COMPONENT_TOLERANCE = 0.001

# Model labels of the comparison report.
OLS_NAME = "Linear Regression"
LASSO_NAME = "Lasso Regression"
RIDGE_NAME = "Ridge Regression"


def pcr_name(k: int = PCR_COMPONENTS) -> str:
    return f"PCR ({k} components)"


@dataclass
class ModelData:
    """Model rows, their scaling statistics and grouped moments.

    Moments are in coordinates ``[1, x - shift, y - label_shift]``, with a
    shift close to the means so the sums stay well conditioned; the training
    and test means and population deviations are read off the same moments.
    """

    table: DataFrame
    features: list[str]
    shift: np.ndarray
    label_shift: float
    moments: np.ndarray
    vocabulary: CategoryVocabulary | None = None
    mean: np.ndarray = None
    std: np.ndarray = None
    test_mean: np.ndarray = None
    test_std: np.ndarray = None
    cache: dict = field(default_factory=dict)

    def __post_init__(self):
        self.mean, self.std = moment_stats(self.train, self.shift)
        if self.test[0, 0] > 0:
            self.test_mean, self.test_std = moment_stats(self.test, self.shift)
        else:
            self.test_mean, self.test_std = self.mean, self.std

    @property
    def p(self) -> int:
        return len(self.features)

    def group_sum(self, groups) -> np.ndarray:
        return self.moments[list(groups)].sum(axis=0)

    def fold_groups(self, f: int) -> list[int]:
        return list(range(f * N_INNER_FOLDS, (f + 1) * N_INNER_FOLDS))

    @property
    def train(self) -> np.ndarray:
        return self.group_sum(range(TEST_GROUP))

    @property
    def test(self) -> np.ndarray:
        return self.moments[TEST_GROUP]

    @property
    def everything(self) -> np.ndarray:
        return self.group_sum(range(N_GROUPS))

    def fold(self, f: int) -> np.ndarray:
        return self.group_sum(self.fold_groups(f))

    @property
    def inv_std(self) -> np.ndarray:
        return la.inverse_std(self.std)

    def scaled(self, M: np.ndarray) -> np.ndarray:
        """Moments with features z-scored by the training statistics."""
        return la.affine(M, la.scaling_map(self.p, self.mean - self.shift, self.inv_std))

    def self_scaled_test(self) -> np.ndarray:
        """Test moments with test features z-scored by the test rows' own statistics."""
        T_self = la.scaling_map(self.p, self.test_mean - self.shift, la.inverse_std(self.test_std))
        return la.affine(self.test, T_self)


def moment_stats(M: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and population deviations of the features of ``M``.

    A variance that is zero up to rounding (all-equal values) counts as zero,
    so a constant feature scales to 0.
    """
    p = len(shift)
    n = M[0, 0]
    mu = M[0, 1:p + 1] / n
    var = np.diag(M)[1:p + 1] / n - mu * mu
    mean = shift + mu
    var = np.where(var <= 1e-24 * np.maximum(1.0, mean * mean), 0.0, var)
    return mean, np.sqrt(var)


_MODEL_DATA: dict[tuple, ModelData] = {}


def model_data(spark: SparkSession, root: str) -> ModelData:
    """Model inputs for a source folder, built once per Spark application for each state of its files."""
    key = sources_state(spark, root)
    if key not in _MODEL_DATA:
        _MODEL_DATA[key] = build_model_data(spark, root)
    return _MODEL_DATA[key]


def clear_model_cache() -> None:
    """Forget the model inputs built so far, and the stored split."""
    _MODEL_DATA.clear()
    forget_split_tables()


def build_model_data(spark: SparkSession, root: str) -> ModelData:
    """Feature rows (written once), split and folds, and one pass of grouped moments."""
    ft, t = split_feature_table(spark, root)
    feats = ft.features
    cols = feats + [LABEL]
    group = F.when(F.col("split") == "test", F.lit(TEST_GROUP)).otherwise(
        F.col("fold") * N_INNER_FOLDS + F.col("inner_fold"))
    table = require_not_null(t.withColumn("_group", group.cast("int")), cols)
    means = table.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in cols])
    # Integer features: rounding the shift keeps every shifted value exact.
    shift[:-1] = np.round(shift[:-1])
    moments = grouped_moments(table, "_group", cols, shift, N_GROUPS)
    if moments[:TEST_GROUP, 0, 0].sum() == 0:
        raise ValueError("the feature table has no training rows")
    return ModelData(table, feats, shift[:-1], float(shift[-1]), moments, ft.vocabulary)


def _plain(v):
    return v.item() if isinstance(v, np.generic) else v


def _frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small result table (feature-sized, from aggregated moments) as a DataFrame."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


# ---------------------------------------------------------------- least squares

def ols_train_fit(md: ModelData) -> la.Fit:
    if "ols" not in md.cache:
        md.cache["ols"] = la.ols(md.scaled(md.train))
    return md.cache["ols"]


def ols_fold_scores(md: ModelData) -> list[tuple[int, int, float]]:
    if "ols_folds" not in md.cache:
        out = []
        for f in range(N_FOLDS):
            Mf = md.fold(f)
            if Mf[0, 0] == 0:
                continue
            fit = la.ols(md.scaled(md.train - Mf))
            out.append((f, int(round(Mf[0, 0])), la.rmse(md.scaled(Mf), fit)))
        md.cache["ols_folds"] = out
    return md.cache["ols_folds"]


def _coefficients(md: ModelData, fit: la.Fit) -> list[tuple[str, float]]:
    return [(c, float(w)) for c, w in zip(md.features, fit.w)] + [
        ("intercept", float(fit.b0 + md.label_shift))]


def ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-norm least-squares coefficients on the scaled training features."""
    md = model_data(spark, root)
    return _frame(spark, _coefficients(md, ols_train_fit(md)), "term string, coefficient double")


def ols_train_r2(spark: SparkSession, root: str) -> DataFrame:
    """In-sample R^2 of least squares on its training rows."""
    md = model_data(spark, root)
    M = md.scaled(md.train)
    return _frame(spark, [(int(round(M[0, 0])), la.r2(M, ols_train_fit(md)))], "rows bigint, r2 double")


def ols_fold_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold cross-validated RMSE of least squares, one row per fold."""
    md = model_data(spark, root)
    return _frame(spark, ols_fold_scores(md), "fold int, rows bigint, rmse double")


def predictions(md: ModelData, fit: la.Fit, extra: tuple = ()) -> DataFrame:
    """Test rows scored with a scaled-feature model, as one JVM-side projection.

    ``extra`` columns (expressions over the model rows) are carried along.
    """
    return md.table.where(F.col("split") == "test").select(
        *KEY, *extra, F.col(LABEL).alias("label"), predicted(md, fit).alias("prediction")).withColumn(
        "residual", F.col("label") - F.col("prediction"))


def predicted(md: ModelData, fit: la.Fit) -> F.Column:
    """The prediction of a scaled-feature model as an expression over the model rows."""
    value = F.lit(float(fit.b0 + md.label_shift))
    for c, w, m, s in zip(md.features, fit.w, md.mean, md.inv_std):
        if w != 0 and s != 0:
            value = value + F.lit(float(w * s)) * (F.col(c).cast("double") - F.lit(float(m)))
    return value


def ols_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares predictions for every test row beside the true label."""
    md = model_data(spark, root)
    return predictions(md, ols_train_fit(md))


def ols_test_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of least squares with training-statistics and self scaling of test rows."""
    md = model_data(spark, root)
    fit = ols_train_fit(md)
    n = int(round(md.test[0, 0]))
    return _frame(spark, [("train", n, la.rmse(md.scaled(md.test), fit)),
                          ("self", n, la.rmse(md.self_scaled_test(), fit))],
                  "scaling string, rows bigint, rmse double")


# ---------------------------------------------------------------- ridge

def ridge_loo(md: ModelData) -> dict:
    """Exact leave-one-out RMSE per penalty, on all training rows and per fold-excluded set.

    One pass over the training rows evaluates every (set, penalty) system.
    """
    if "ridge_loo" in md.cache:
        return md.cache["ridge_loo"]
    sets = [(-1, list(range(TEST_GROUP)))] + [
        (f, [g for g in range(TEST_GROUP) if g not in md.fold_groups(f)]) for f in range(N_FOLDS)]
    systems, keys, sizes = [], [], []
    for f, groups in sets:
        M = md.scaled(md.group_sum(groups))
        if M[0, 0] == 0:
            continue
        for alpha in RIDGE_ALPHAS:
            a_inv, beta = la.ridge_system(M, alpha)
            systems.append((a_inv, beta, groups))
            keys.append((f, alpha))
            sizes.append(M[0, 0])
    train = md.table.where(F.col("split") == "train")
    sums = grouped_leverage_sums(train, "_group", md.features + [LABEL],
                                 np.append(md.mean, md.label_shift), md.inv_std, systems)
    out = {k: float(np.sqrt(s / n)) for k, s, n in zip(keys, sums, sizes)}
    md.cache["ridge_loo"] = out
    return out


def _pick_alpha(loo: dict, f: int) -> float:
    best = None
    for alpha in sorted(RIDGE_ALPHAS):
        v = loo.get((f, alpha))
        if v is not None and (best is None or v < loo[(f, best)]):
            best = alpha
    return best


def ridge_train_fit(md: ModelData) -> tuple[float, la.Fit]:
    alpha = _pick_alpha(ridge_loo(md), -1)
    return alpha, la.ridge(md.scaled(md.train), alpha)


def ridge_fold_scores(md: ModelData) -> list[tuple[int, int, float, float]]:
    if "ridge_folds" not in md.cache:
        loo = ridge_loo(md)
        out = []
        for f in range(N_FOLDS):
            Mf = md.fold(f)
            if Mf[0, 0] == 0:
                continue
            alpha = _pick_alpha(loo, f)
            fit = la.ridge(md.scaled(md.train - Mf), alpha)
            out.append((f, int(round(Mf[0, 0])), alpha, la.rmse(md.scaled(Mf), fit)))
        md.cache["ridge_folds"] = out
    return md.cache["ridge_folds"]


def ridge_loo_selection(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out RMSE of ridge for each candidate penalty, and the winner."""
    md = model_data(spark, root)
    loo = ridge_loo(md)
    chosen = _pick_alpha(loo, -1)
    return _frame(spark, [(a, loo[(-1, a)], a == chosen) for a in RIDGE_ALPHAS],
                  "alpha double, loo_rmse double, chosen boolean")


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients on all training rows at the leave-one-out penalty."""
    md = model_data(spark, root)
    alpha, fit = ridge_train_fit(md)
    return _frame(spark, [(t, c, alpha) for t, c in _coefficients(md, fit)],
                  "term string, coefficient double, alpha double")


def ridge_fold_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold RMSE of ridge with the penalty chosen again inside each fold."""
    md = model_data(spark, root)
    return _frame(spark, ridge_fold_scores(md), "fold int, rows bigint, alpha double, rmse double")


def ridge_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the tuned ridge model for every test row."""
    md = model_data(spark, root)
    return predictions(md, ridge_train_fit(md)[1])


# ---------------------------------------------------------------- lasso

def _lasso_searches(md: ModelData) -> dict:
    """All lasso fits of the comparison in one batched coordinate-descent run.

    Problems: the 5 inner folds of the whole training set, the 5 inner folds of
    each of the 10 outer training sets, and the 11 sets those searches refit.
    """
    if "lasso" in md.cache:
        return md.cache["lasso"]
    train = md.train
    fit_sets = {-1: train}
    for f in range(N_FOLDS):
        if md.fold(f)[0, 0] > 0:
            fit_sets[f] = train - md.fold(f)
    problems, grids, tags = [], [], []
    for f, M_fit in fit_sets.items():
        grid = la.lasso_grid(la.lasso_alpha_max(md.scaled(M_fit)), N_ALPHAS)
        for g in range(N_INNER_FOLDS):
            val = md.group_sum([ff * N_INNER_FOLDS + g for ff in range(N_FOLDS) if ff != f])
            problems.append(md.scaled(M_fit - val))
            grids.append(grid)
            tags.append(("inner", f, g, md.scaled(val)))
        problems.append(md.scaled(M_fit))
        grids.append(grid)
        tags.append(("fit", f, None, None))
    b0, W = la.lasso_path(problems, np.stack(grids), tol=1e-10, max_sweeps=5000)
    mse = {f: np.zeros(N_ALPHAS) for f in fit_sets}
    counts = {f: 0 for f in fit_sets}
    for b, (kind, f, g, val) in enumerate(tags):
        if kind != "inner" or val[0, 0] == 0:
            continue
        counts[f] += 1
        for a in range(N_ALPHAS):
            mse[f][a] += la.rss(val, la.Fit(b0[b, a], W[b, a])) / val[0, 0]
    result = {}
    for b, (kind, f, _, _) in enumerate(tags):
        if kind != "fit":
            continue
        best = int(np.argmin(mse[f] / max(counts[f], 1)))
        result[f] = {"grid": grids[b], "alpha": float(grids[b][best]),
                     "fit": la.Fit(float(b0[b, best]), W[b, best].copy()),
                     "path": [la.Fit(float(b0[b, a]), W[b, a].copy()) for a in range(N_ALPHAS)]}
    md.cache["lasso"] = result
    return result


def lasso_path(spark: SparkSession, root: str) -> DataFrame:
    """Training objective, R^2 and support size along the 100-step lasso path."""
    md = model_data(spark, root)
    info = _lasso_searches(md)[-1]
    M = md.scaled(md.train)
    rows = []
    for i, (alpha, fit) in enumerate(zip(info["grid"], info["path"])):
        rows.append((i, float(alpha), la.lasso_objective(M, fit, alpha), la.r2(M, fit),
                     int(np.count_nonzero(fit.w))))
    return _frame(spark, rows, "step int, alpha double, objective double, r2 double, nonzero int")


def lasso_cv_fit(spark: SparkSession, root: str) -> DataFrame:
    """Lasso tuned by five-fold cross-validation over its path, refitted on all training rows."""
    md = model_data(spark, root)
    info = _lasso_searches(md)[-1]
    M = md.scaled(md.train)
    fit = info["fit"]
    return _frame(spark, [(float(info["grid"][0]), info["alpha"],
                           la.lasso_objective(M, fit, info["alpha"]), la.r2(M, fit),
                           int(np.count_nonzero(fit.w)))],
                  "alpha_max double, alpha double, objective double, r2 double, nonzero int")


def lasso_fold_scores(md: ModelData) -> list[tuple[int, int, float, float]]:
    searches = _lasso_searches(md)
    out = []
    for f in range(N_FOLDS):
        if f not in searches:
            continue
        Mf = md.fold(f)
        out.append((f, int(round(Mf[0, 0])), searches[f]["alpha"],
                    la.rmse(md.scaled(Mf), searches[f]["fit"])))
    return out


def lasso_fold_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold RMSE of the tuned lasso, the path search repeated inside each outer fold."""
    md = model_data(spark, root)
    return _frame(spark, lasso_fold_scores(md), "fold int, rows bigint, alpha double, rmse double")


# ---------------------------------------------------------------- principal components

def components(md: ModelData) -> la.Components:
    if "pca" not in md.cache:
        md.cache["pca"] = la.principal_components(md.scaled(md.train))
    return md.cache["pca"]


def pca_variances(spark: SparkSession, root: str) -> DataFrame:
    """Variance, share and cumulative share of each principal component, and the rank."""
    md = model_data(spark, root)
    comp = components(md)
    total = comp.variances.sum()
    cum = np.cumsum(comp.variances) / total
    rows = [(k + 1, float(v), float(v / total), float(cum[k]), comp.rank)
            for k, v in enumerate(comp.variances)]
    return _frame(spark, rows, "component int, variance double, ratio double, "
                               "cumulative_ratio double, rank int")


def pca_scores(spark: SparkSession, root: str, k: int = PCR_COMPONENTS) -> DataFrame:
    """Every feature row projected on the first ``k`` components (long form).

    Each task scales its Arrow batches with the training statistics and
    multiplies by the component matrix (one BLAS product per batch).
    """
    md = model_data(spark, root)
    comp = components(md)
    k = min(k, md.p)
    basis = comp.vectors[:, :k]
    offset = basis.T @ comp.mean
    mean, inv, feats = md.mean, md.inv_std, list(md.features)

    def project(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in feats])
            scores = ((x - mean) * inv) @ basis - offset
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("player_id").to_numpy(zero_copy_only=False), k)),
                pa.array(np.repeat(batch.column("year").to_numpy(zero_copy_only=False), k)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                pa.array(scores.ravel())], names=["player_id", "year", "component", "score"])

    return md.table.select(*KEY, *feats).mapInArrow(
        project, "player_id bigint, year int, component int, score double")


def pcr_sweep_scores(md: ModelData) -> dict[int, float]:
    if "pcr_sweep" not in md.cache:
        comp = components(md)
        folds = [(md.scaled(md.fold(f)), md.scaled(md.train - md.fold(f)))
                 for f in range(N_FOLDS) if md.fold(f)[0, 0] > 0]
        out = {}
        for k in range(1, md.p + 1):
            R = la.component_map(comp, k)
            scores = [la.rmse(la.affine(Mv, R), la.ols(la.affine(Mt, R))) for Mv, Mt in folds]
            out[k] = float(np.mean(scores))
        md.cache["pcr_sweep"] = out
    return md.cache["pcr_sweep"]


def pcr_component_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Mean ten-fold RMSE of principal-components regression for every component count."""
    md = model_data(spark, root)
    return _frame(spark, sorted(pcr_sweep_scores(md).items()), "k int, cv_rmse double")


def select_components(spark: SparkSession, root: str, tolerance: float = COMPONENT_TOLERANCE
                      ) -> DataFrame:
    """Smallest component count within ``tolerance`` of the best cross-validated error."""
    sweep = pcr_component_sweep(spark, root)
    best = sweep.agg(F.min("cv_rmse").alias("best_rmse"))
    best_k = sweep.join(best, sweep["cv_rmse"] == best["best_rmse"]).agg(F.min("k").alias("best_k"))
    chosen = sweep.crossJoin(best).where(F.col("cv_rmse") <= F.col("best_rmse") * (1 + tolerance)
                                         ).agg(F.min("k").alias("k"))
    return (chosen.join(sweep, "k").crossJoin(best_k).crossJoin(best)
            .select("k", "cv_rmse", "best_k", "best_rmse"))


def pcr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error per component count beside the least-squares baseline."""
    md = model_data(spark, root)
    baseline = float(np.mean([s[2] for s in ols_fold_scores(md)]))
    rows = [(k, v, baseline, v - baseline) for k, v in sorted(pcr_sweep_scores(md).items())]
    return _frame(spark, rows, "k int, cv_rmse double, baseline_rmse double, gap double")


def pcr_fit(md: ModelData, k: int = PCR_COMPONENTS) -> tuple[np.ndarray, la.Fit]:
    R = la.component_map(components(md), min(k, md.p))
    return R, la.ols(la.affine(md.scaled(md.train), R))


def pcr_fit_metrics(spark: SparkSession, root: str, k: int = PCR_COMPONENTS) -> DataFrame:
    """Training R^2, cross-validated and held-out RMSE of PCR with ``k`` components."""
    md = model_data(spark, root)
    R, fit = pcr_fit(md, k)
    row = (k, la.r2(la.affine(md.scaled(md.train), R), fit), pcr_sweep_scores(md)[min(k, md.p)],
           la.rmse(la.affine(md.scaled(md.test), R), fit))
    return _frame(spark, [row], "k int, train_r2 double, cv_rmse double, test_rmse double")


# ---------------------------------------------------------------- comparison

def _scores(md: ModelData, model: str) -> dict:
    """One model's training R^2, CV RMSE, test RMSE under both scalings, and penalty."""
    if ("scores", model) in md.cache:
        return md.cache["scores", model]
    R, penalty = np.eye(md.p + 2), None
    if model == OLS_NAME:
        fit, folds = ols_train_fit(md), [s[2] for s in ols_fold_scores(md)]
    elif model == LASSO_NAME:
        search = _lasso_searches(md)[-1]
        fit, penalty, folds = search["fit"], search["alpha"], [s[3] for s in lasso_fold_scores(md)]
    elif model == RIDGE_NAME:
        penalty, fit = ridge_train_fit(md)
        folds = [s[3] for s in ridge_fold_scores(md)]
    else:
        R, fit = pcr_fit(md)
        folds = [pcr_sweep_scores(md)[min(PCR_COMPONENTS, md.p)]]
    train, test, own = (la.affine(M, R) for M in (md.scaled(md.train), md.scaled(md.test), md.self_scaled_test()))
    md.cache["scores", model] = out = {
        "model": model, "train_r2": la.r2(train, fit), "cv_rmse": float(np.mean(folds)),
        "test_rmse": la.rmse(test, fit), "self": la.rmse(own, fit), "penalty": penalty}
    return out


def _summary(md: ModelData) -> list[dict]:
    return [_scores(md, model) for model in (OLS_NAME, LASSO_NAME, RIDGE_NAME, pcr_name())]


def _without_lasso(md: ModelData) -> list[dict]:
    return [_scores(md, model) for model in (OLS_NAME, RIDGE_NAME, pcr_name())]


def cv_mean_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Mean ten-fold RMSE of least squares, ridge and PCR (the report's training column)."""
    md = model_data(spark, root)
    df = _frame(spark, [(s["model"], s["cv_rmse"]) for s in _without_lasso(md)],
                "model string, cv_rmse double")
    return df.withColumn("cv_rmse_2dp", F.bround("cv_rmse", 2))


def test_rmse_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of least squares, ridge and PCR with training-statistics scaling."""
    md = model_data(spark, root)
    n = int(round(md.test[0, 0]))
    df = _frame(spark, [(s["model"], n, s["test_rmse"]) for s in _without_lasso(md)],
                "model string, rows bigint, test_rmse double")
    return df.withColumn("test_rmse_2dp", F.bround("test_rmse", 2))


def test_rmse_self_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE when test rows are scaled with their own statistics."""
    md = model_data(spark, root)
    df = _frame(spark, [(s["model"], s["self"], s["test_rmse"]) for s in _without_lasso(md)],
                "model string, test_rmse double, train_scaled_rmse double")
    return df.select("model", "test_rmse", F.bround("test_rmse", 2).alias("test_rmse_2dp"),
                     "train_scaled_rmse")


def train_r2_by_model(spark: SparkSession, root: str) -> DataFrame:
    """In-sample R^2 of least squares, ridge and PCR on the training rows."""
    md = model_data(spark, root)
    return _frame(spark, [(s["model"], s["train_r2"]) for s in _without_lasso(md)],
                  "model string, r2 double")


def model_report(spark: SparkSession, root: str) -> DataFrame:
    """The final table: cross-validated and test RMSE to two places for the four models."""
    md = model_data(spark, root)
    df = _frame(spark, [(s["model"], s["cv_rmse"], s["test_rmse"]) for s in _summary(md)],
                "model string, cv_rmse double, test_rmse double")
    return df.select("model", F.bround("cv_rmse", 2).alias("cv_rmse"),
                     F.bround("test_rmse", 2).alias("test_rmse"))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Split, scale, fit and cross-validate the four models; every score side by side."""
    md = model_data(spark, root)
    rows = [(s["model"], s["train_r2"], s["cv_rmse"], s["test_rmse"], s["self"], s["penalty"])
            for s in _summary(md)]
    return _frame(spark, rows, "model string, train_r2 double, cv_rmse double, test_rmse double, "
                               "test_rmse_self_scaled double, penalty double")



def lasso_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the cross-validated lasso for every test row beside the true label."""
    md = model_data(spark, root)
    return predictions(md, _lasso_searches(md)[-1]["fit"])


def model_residuals_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Held-out residuals of the four models per current league: rows, mean residual and RMSE.

    One scan of the test rows scores all four models; rows are grouped by the
    league indicator that is set (null when none is).
    """
    md = model_data(spark, root)
    lasso = _lasso_searches(md)[-1]["fit"]
    R, pcr = pcr_fit(md)
    # PCR in scaled-feature coordinates: the component rotation folded into the weights.
    pcr_feature_fit = la.Fit(pcr.b0 + float(pcr.w @ R[1:-1, 0]), R[1:-1, 1:-1].T @ pcr.w)
    fits = [(OLS_NAME, ols_train_fit(md)), (LASSO_NAME, lasso),
            (RIDGE_NAME, ridge_train_fit(md)[1]), (pcr_name(), pcr_feature_fit)]
    leagues = [f for f in md.features if f.startswith("current_club_domestic_competition_id_")]
    league = F.lit(None).cast("string")
    for f in reversed(leagues):
        league = F.when(F.col(f) == 1, F.lit(f.split("_id_", 1)[1])).otherwise(league)
    scored = md.table.where(F.col("split") == "test").select(
        league.alias("league"), F.explode(F.array(*[
            F.struct(F.lit(name).alias("model"), (F.col(LABEL) - predicted(md, fit)).alias("residual"))
            for name, fit in fits])).alias("e")).select("league", "e.*")
    return scored.groupBy("model", "league").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"))
