"""Exact maximum-likelihood fit of ARIMA(1,1,1) without constant for one series.

The differences ``x_t = y_t - y_(t-1)`` follow a zero-mean ARMA(1,1).  Its
exact Gaussian likelihood comes from a Kalman filter started at the
stationary covariance; the noise variance is profiled out.  The filter runs
for many (phi, theta) pairs at once as NumPy vectors: a coarse grid over the
stationary and invertible square, then shrinking grids around the best
point.  This is the per-series kernel of ``operators.forecast.arima_fit``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EDGE = 0.9999


@dataclass
class ArimaFit:
    phi: float
    theta: float
    sigma2: float
    next_diff: float
    loglik: float


def arma11_profile(x: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Profile log-likelihood, variance estimate and next prediction per (phi, theta).

    ``x`` is the differenced series; ``phi`` and ``theta`` are equal-length
    arrays of candidate parameters strictly inside (-1, 1).
    """
    m = len(x)
    gamma0 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    p11 = gamma0.copy()
    p12 = theta.copy()
    p22 = theta * theta
    a = np.zeros_like(phi)
    sum_log_f = np.zeros_like(phi)
    sum_v2_f = np.zeros_like(phi)
    for t in range(m):
        f = np.maximum(p11, 1e-300)
        v = x[t] - a
        sum_log_f += np.log(f)
        sum_v2_f += v * v / f
        g = phi * p11 + p12
        a = phi * a + g * v / f
        p11 = phi * phi * p11 + 2.0 * phi * p12 + p22 + 1.0 - g * g / f
        p12 = theta
        p22 = theta * theta
    sigma2 = sum_v2_f / m
    with np.errstate(divide="ignore"):
        ll = -0.5 * m * (np.log(2.0 * np.pi) + 1.0 + np.log(sigma2)) - 0.5 * sum_log_f
    ll = np.where(np.isfinite(ll), ll, -np.inf)
    return ll, sigma2 * 1.0, a


def fit_arima111(levels: np.ndarray, coarse: int = 61, starts: int = 5,
                 max_iter: int = 60) -> ArimaFit:
    """Fit ARIMA(1,1,1) without constant to ``levels`` (consecutive points adjacent).

    The likelihood surface can have a long ridge where the AR and MA terms
    nearly cancel, so the best few coarse-grid points are each refined by a
    pattern search that moves while the best candidate sits on the edge of
    its window and halves the window once it is inside.
    """
    y = np.asarray(levels, dtype=float)
    x = np.diff(y)
    if len(x) == 0 or not np.any(x != 0.0):
        return ArimaFit(0.0, 0.0, 0.0, 0.0, float("nan"))
    grid = np.linspace(-0.98, 0.98, coarse)
    ph, th = np.meshgrid(grid, grid, indexing="ij")
    ph, th = ph.ravel(), th.ravel()
    ll, _, _ = arma11_profile(x, ph, th)
    order = np.argsort(-ll)[:starts]
    bp, bt, bll = ph[order].copy(), th[order].copy(), ll[order].copy()
    step = np.full(len(order), grid[1] - grid[0])
    off = np.linspace(-1.0, 1.0, 7)
    op, ot = np.meshgrid(off, off, indexing="ij")
    op, ot = op.ravel(), ot.ravel()
    for _ in range(max_iter):
        cp = np.clip(bp[:, None] + step[:, None] * op[None, :], -_EDGE, _EDGE)
        ct = np.clip(bt[:, None] + step[:, None] * ot[None, :], -_EDGE, _EDGE)
        ll2, _, _ = arma11_profile(x, cp.ravel(), ct.ravel())
        ll2 = ll2.reshape(cp.shape)
        i = np.argmax(ll2, axis=1)
        rows = np.arange(len(bp))
        better = ll2[rows, i] > bll
        on_edge = (np.abs(op[i]) == 1.0) | (np.abs(ot[i]) == 1.0)
        bp = np.where(better, cp[rows, i], bp)
        bt = np.where(better, ct[rows, i], bt)
        bll = np.where(better, ll2[rows, i], bll)
        step = np.where(better & on_edge, step, step / 2.0)
        if np.all(step < 1e-7):
            break
    k = int(np.argmax(bll))
    ll, s2, nxt = arma11_profile(x, np.array([bp[k]]), np.array([bt[k]]))
    return ArimaFit(float(bp[k]), float(bt[k]), float(s2[0]), float(nxt[0]), float(ll[0]))


def arima111_forecast(last_level: float, next_diff: float, phi: float, steps: int) -> np.ndarray:
    """Point forecasts ``last_level + next_diff * (1 - phi^h) / (1 - phi)``, h = 1..steps."""
    h = np.arange(1, steps + 1, dtype=float)
    return last_level + next_diff * (1.0 - phi ** h) / (1.0 - phi)
