"""Linear-model solvers on moment matrices (small, feature-sized arrays).

A moment matrix ``M`` holds ``sum z z^T`` for ``z = [1, x_1..x_p, y]`` in some
affine coordinates.  Every fit, score and error below is linear algebra on
``M``: the rows were reduced on the executors (see
:mod:`marketlens.operators.moments`), so nothing here grows with the data.

* least squares returns the minimum-norm solution, treating directions whose
  eigenvalue is below ``rcond`` times the largest as empty;
* ridge solves ``(C + alpha I) w = c`` on the centred moments;
* lasso solves its optimality conditions exactly with an active-set method on
  the centred Gram matrix, warm-started along the penalty path, with cyclic
  coordinate descent as the fallback.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RCOND = 1e-10
TIE_BREAK = 1e-6


@dataclass
class Fit:
    """Coefficients ``w`` and intercept ``b0`` in the coordinates of the moments."""

    b0: float
    w: np.ndarray

    def direction(self) -> np.ndarray:
        """``u`` with ``u^T M u`` = residual sum of squares over the rows of ``M``."""
        return np.concatenate([[-self.b0], -self.w, [1.0]])


def affine(M: np.ndarray, T: np.ndarray) -> np.ndarray:
    """Moments of ``T z`` given moments of ``z``."""
    return T @ M @ T.T


def scaling_map(p: int, mean_shift: np.ndarray, inv_std: np.ndarray) -> np.ndarray:
    """``T`` mapping ``[1, x, y]`` to ``[1, inv_std * (x - mean_shift), y]``."""
    T = np.zeros((p + 2, p + 2))
    T[0, 0] = 1.0
    T[1:p + 1, 0] = -inv_std * mean_shift
    T[1:p + 1, 1:p + 1] = np.diag(inv_std)
    T[p + 1, p + 1] = 1.0
    return T


def inverse_std(std: np.ndarray) -> np.ndarray:
    """1/std, with 0 for constant columns (they scale to 0)."""
    out = np.zeros_like(std, dtype=np.float64)
    nz = std > 0
    out[nz] = 1.0 / std[nz]
    return out


def centred(M: np.ndarray):
    """``n``, feature means, label mean, centred ``Cxx``, ``Cxy`` and ``Cyy``."""
    n = M[0, 0]
    mu = M[0, 1:] / n
    C = M[1:, 1:] - n * np.outer(mu, mu)
    p = M.shape[0] - 2
    return n, mu[:p], mu[p], C[:p, :p], C[:p, p], C[p, p]


def rss(M: np.ndarray, fit: Fit) -> float:
    u = fit.direction()
    return float(max(u @ M @ u, 0.0))


def rmse(M: np.ndarray, fit: Fit) -> float:
    return float(np.sqrt(rss(M, fit) / M[0, 0]))


def r2(M: np.ndarray, fit: Fit) -> float:
    *_, cyy = centred(M)
    return 1.0 - rss(M, fit) / cyy


def min_norm_solve(C: np.ndarray, c: np.ndarray, rcond: float = RCOND) -> np.ndarray:
    lam, V = np.linalg.eigh(C)
    top = lam.max() if lam.size else 0.0
    keep = lam > rcond * top if top > 0 else np.zeros_like(lam, dtype=bool)
    return V[:, keep] @ ((V[:, keep].T @ c) / lam[keep])


def ols(M: np.ndarray, rcond: float = RCOND) -> Fit:
    """Minimum-norm least squares with an unpenalised intercept."""
    _, mx, my, cxx, cxy, _ = centred(M)
    w = min_norm_solve(cxx, cxy, rcond)
    return Fit(float(my - w @ mx), w)


def ridge(M: np.ndarray, alpha: float) -> Fit:
    """Minimise RSS + alpha * |w|^2 with an unpenalised intercept (unique solution)."""
    _, mx, my, cxx, cxy, _ = centred(M)
    w = np.linalg.solve(cxx + alpha * np.eye(len(cxy)), cxy)
    return Fit(float(my - w @ mx), w)


def ridge_system(M: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """``(Z^T Z + P)^-1`` and ``beta = [b0, w]`` for leave-one-out leverage."""
    p = M.shape[0] - 2
    A = M[:p + 1, :p + 1].copy()
    A[1:, 1:] += alpha * np.eye(p)
    a_inv = np.linalg.inv(A)
    return a_inv, a_inv @ M[:p + 1, p + 1]


# ---------------------------------------------------------------- lasso

# A fit whose optimality conditions are violated by more than this is not returned.
UNSOLVED = 1e-6


def lasso_alpha_max(M: np.ndarray) -> float:
    """Smallest penalty with an all-zero solution: max |Xc^T yc| / n."""
    n, *_ , cxy, _ = centred(M)
    return float(np.max(np.abs(cxy)) / n)


def lasso_grid(alpha_max: float, n_alphas: int = 100, ratio: float = 1e-3) -> np.ndarray:
    """``n_alphas`` values evenly spaced in log scale from ``alpha_max`` down to ``ratio * alpha_max``."""
    return alpha_max * np.power(ratio, np.arange(n_alphas) / (n_alphas - 1))


def lasso_path(Ms: list[np.ndarray], alphas: np.ndarray, weights: np.ndarray | None = None,
               tol: float = 1e-10, max_sweeps: int = 5000):
    """Lasso along a path for several problems.

    Minimises ``RSS/(2n) + alpha * sum_j weights_j |w_j|`` for each moment
    matrix in ``Ms`` and each alpha (one row of ``alphas`` per problem, or one
    shared 1-D path), warm-starting along the path.  Each point is solved
    exactly by an active-set method on the optimality conditions; coordinate
    descent takes over only when the active set does not settle.  Returns
    ``(b0, W)`` with shapes ``(B, A)`` and ``(B, A, p)``.
    """
    B = len(Ms)
    alphas = np.asarray(alphas, dtype=np.float64)
    if alphas.ndim == 1:
        alphas = np.tile(alphas, (B, 1))
    A = alphas.shape[1]
    p = Ms[0].shape[0] - 2
    wts = np.ones(p) if weights is None else np.asarray(weights, dtype=np.float64)
    W = np.zeros((B, A, p))
    b0 = np.zeros((B, A))
    for b, M in enumerate(Ms):
        n, mx, my, G, c, cyy = centred(M)
        usable = np.diag(G) > 0
        coef_scale = max(float(np.max(np.abs(c[usable]) / np.diag(G)[usable])), 1e-300) \
            if usable.any() else 1.0
        w = np.zeros(p)
        for a in range(A):
            thr = n * alphas[b, a] * wts
            # A vanishing ridge, sized against each coordinate's penalty, picks
            # one point where the minimisers are not unique (an indicator group
            # summing to one); it moves the optimality conditions by about
            # TIE_BREAK relative to the penalty.
            G_tb = G + np.diag(np.where(usable, TIE_BREAK * thr / coef_scale, 0.0))
            exact = _active_set(G_tb, c, thr, w)
            if exact is None:
                w = _coordinate_descent(G_tb, c, thr, w, cyy, tol, max_sweeps)
                exact = _active_set(G_tb, c, thr, w)
            if exact is not None:
                w = exact
            elif (left := _violation(G_tb, c, thr, w)) > UNSOLVED:
                raise ArithmeticError(f"lasso at penalty {alphas[b, a]:.6g} is not solved: its optimality "
                                      f"conditions are violated by {left:.3g} of the largest gradient")
            W[b, a] = w
            b0[b, a] = my - w @ mx
    return b0, W


def _violation(G: np.ndarray, c: np.ndarray, thr: np.ndarray, w: np.ndarray) -> float:
    """Largest breach of the lasso's optimality conditions, relative to the gradient at zero."""
    gradient = c - G @ w
    breach = np.where(w != 0, np.abs(gradient - np.sign(w) * thr), np.maximum(np.abs(gradient) - thr, 0))
    return float(np.max(breach[np.diag(G) > 0], initial=0) / max(np.max(np.abs(c)), 1e-300))


def _coordinate_descent(G, c, thr, w, cyy, tol, max_sweeps):
    w = w.copy()
    diag = np.diag(G).copy()
    scale = np.sqrt(max(cyy, 1e-300))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(len(c)):
            if diag[j] <= 0:
                w[j] = 0.0
                continue
            rho = c[j] - G[j] @ w + diag[j] * w[j]
            new = float(np.sign(rho) * max(abs(rho) - thr[j], 0.0) / diag[j])
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(diag[j]) / scale)
            w[j] = new
        if biggest <= tol:
            break
    return w


def _active_set(G: np.ndarray, c: np.ndarray, thr: np.ndarray, start: np.ndarray,
                max_iter: int = 200) -> np.ndarray | None:
    """Exact lasso solution from a starting guess, or None when the active set does not settle.

    Solves ``G_AA w_A = c_A - thr_A * s_A``, drops coordinates whose sign
    flips, adds the worst violator of the inactive conditions, and stops when
    every optimality condition holds.
    """
    p = len(c)
    usable = np.diag(G) > 0
    w = np.where(usable, start, 0.0)
    grad = c - G @ w
    act = (w != 0) | (usable & (np.abs(grad) > thr))
    signs = np.where(w != 0, np.sign(w), np.sign(grad))
    cscale = max(np.abs(c).max(), 1e-300)
    for _ in range(max_iter):
        idx = np.flatnonzero(act)
        out = np.zeros(p)
        if idx.size:
            wa = np.linalg.solve(G[np.ix_(idx, idx)], c[idx] - thr[idx] * signs[idx])
            wrong = np.sign(wa) != signs[idx]
            if wrong.any():
                # Step from the previous point toward the new one until the
                # first coordinate reaches zero; that coordinate leaves.
                prev = w[idx]
                with np.errstate(divide="ignore", invalid="ignore"):
                    t = np.where(wrong, prev / (prev - wa), np.inf)
                k = int(np.argmin(np.where(t >= 0, t, np.inf)))
                step = min(max(t[k], 0.0), 1.0)
                w = np.zeros(p)
                w[idx] = prev + step * (wa - prev)
                w[idx[k]] = 0.0
                act[idx[k]] = False
                continue
            out[idx] = wa
        w = out
        grad = c - G @ out
        slack = np.where(act | ~usable, 0.0, np.abs(grad) - thr)
        worst = int(np.argmax(slack))
        if slack[worst] <= 1e-10 * cscale + 1e-12 * thr[worst]:
            return out
        act[worst] = True
        signs[worst] = np.sign(grad[worst])
    return None


def lasso_objective(M: np.ndarray, fit: Fit, alpha: float, weights: np.ndarray | None = None) -> float:
    wts = np.ones_like(fit.w) if weights is None else weights
    return rss(M, fit) / (2 * M[0, 0]) + alpha * float(np.sum(wts * np.abs(fit.w)))


# ---------------------------------------------------------------- principal components

@dataclass
class Components:
    """Unit eigenvectors (columns, by variance descending) and their variances."""

    vectors: np.ndarray
    variances: np.ndarray
    mean: np.ndarray
    rank: int


def principal_components(M: np.ndarray, rcond: float = RCOND) -> Components:
    """Eigen-decomposition of the sample covariance (divide by n - 1) of the features of ``M``.

    Variances below ``rcond`` times the largest are set to 0.  Each vector's
    entry of largest magnitude is made positive, which fixes the sign.
    """
    n, mx, _, cxx, _, _ = centred(M)
    lam, V = np.linalg.eigh(cxx / (n - 1))
    order = np.argsort(lam)[::-1]
    lam, V = lam[order], V[:, order]
    lam = np.where(lam < rcond * lam.max(), 0.0, lam)
    for k in range(V.shape[1]):
        i = np.argmax(np.abs(V[:, k]))
        if V[i, k] < 0:
            V[:, k] = -V[:, k]
    return Components(V, lam, mx, int(np.count_nonzero(lam)))


def component_map(comp: Components, k: int) -> np.ndarray:
    """``T`` mapping ``[1, x, y]`` to ``[1, t_1..t_k, y]`` with ``t = V_k^T (x - mean)``."""
    p = comp.vectors.shape[0]
    Vk = comp.vectors[:, :k]
    T = np.zeros((k + 2, p + 2))
    T[0, 0] = 1.0
    T[1:k + 1, 0] = -Vk.T @ comp.mean
    T[1:k + 1, 1:p + 1] = Vk.T
    T[k + 1, p + 1] = 1.0
    return T
