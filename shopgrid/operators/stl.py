"""Seasonal-trend decomposition by loess (STL), robust variant.

Follows Cleveland, Cleveland, McRae and Terpenning (1990), "STL: A
Seasonal-Trend Decomposition Procedure Based on Loess": an inner loop of
cycle-subseries smoothing, low-pass filtering and trend smoothing, and an
outer loop of bisquare robustness weights. Loess fits are vectorised over all
evaluation points of a pass. This module is pure NumPy; Spark runs it per
series in a grouped map (see `plans/decomposition.py`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class StlParams:
    period: int
    seasonal: int = 7
    trend: int | None = None
    low_pass: int | None = None
    seasonal_deg: int = 1
    trend_deg: int = 1
    low_pass_deg: int = 1
    robust: bool = True

    def spans(self) -> tuple[int, int, int]:
        ns = self.seasonal if self.seasonal % 2 else self.seasonal + 1
        nt = self.trend
        if nt is None:
            nt = int(np.ceil(1.5 * self.period / (1.0 - 1.5 / ns)))
            nt += 1 - nt % 2
        nl = self.low_pass
        if nl is None:
            nl = self.period + 1
            nl += 1 - nl % 2
        return ns, nt, nl

    def loops(self) -> tuple[int, int]:
        return (2, 15) if self.robust else (5, 0)


def _fit_weights(n, rw, xs, nleft, width, span, deg):
    """Weights of a series' values in the local fits at positions xs (1-based) over windows [nleft, nleft+width-1].

    rw has shape (m, n); xs and nleft shape (P,). Returns the weights, the
    values' indices, and a mask of fits that had positive total weight.
    """
    idx = nleft[:, None] + np.arange(width)[None, :]
    nright = nleft + width - 1
    h = np.maximum(xs - nleft, nright - xs).astype(float)
    if span > n:
        h = h + (span - n) // 2
    r = np.abs(idx - xs[:, None])
    hh = h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        tri = np.where(r <= 0.001 * hh, 1.0, np.where(r <= 0.999 * hh, (1.0 - (r / hh) ** 3) ** 3, 0.0))
    w = tri[None, :, :] * (rw[:, idx - 1] if rw is not None else 1.0)
    total = w.sum(-1)
    ok = total > 0
    w = w / np.where(ok, total, 1.0)[..., None]
    if deg > 0:
        mean = (w * idx[None]).sum(-1)
        dev = idx[None] - mean[..., None]
        c = (w * dev ** 2).sum(-1)
        use = (h[None] > 0) & (np.sqrt(c) > 0.001 * (n - 1))
        b = np.where(use, (xs[None] - mean) / np.where(c > 0, c, 1.0), 0.0)
        w = w * (b[..., None] * dev + 1.0)
    return w, idx - 1, ok


def _est(y, rw, xs, nleft, width, span, deg):
    """Local fits (m, P) of the rows of y, and a mask of those that had positive total weight."""
    w, idx, ok = _fit_weights(y.shape[-1], rw, xs, nleft, width, span, deg)
    return (w * y[:, idx]).sum(-1), ok


def _windows(n, span):
    """Positions 1..n with the first place and the width of their sliding windows of `span` points."""
    xs = np.arange(1, n + 1, dtype=float)
    if span >= n:
        nleft, width = np.ones(n, dtype=int), n
    else:
        nsh = (span + 1) // 2
        nleft, width = np.clip(np.arange(1, n + 1) - nsh + 1, 1, n - span + 1), span
    return xs, nleft, width


def _smooth(y, span, deg, rw):
    """Loess at every position of each row of y."""
    fit, ok = _est(y, rw, *_windows(y.shape[-1], span), span, deg)
    return np.where(ok, fit, y)


def _smoother(n, span, deg, rw=None):
    """Loess of series of n values as a function; its weights are computed once."""
    w, idx, ok = _fit_weights(n, None if rw is None else rw[None, :], *_windows(n, span), span, deg)
    return lambda y: np.where(ok[0], np.einsum("pw,pw->p", w[0], y[idx]), y)


def _cycle_subseries(y, rw, period, ns, deg):
    """Smooth each cycle-subseries and extend it by one point at both ends (length n + 2·period)."""
    n = y.shape[0]
    out = np.empty(n + 2 * period)
    lengths = np.array([len(range(j, n, period)) for j in range(period)])
    for k in np.unique(lengths):
        cols = np.nonzero(lengths == k)[0]
        pos = cols[:, None] + period * np.arange(k)[None, :]
        sub = y[pos]
        wts = rw[pos] if rw is not None else None
        inner = _smooth(sub, ns, deg, wts)
        nr = min(ns, k)
        left, okl = _est(sub, wts, np.array([0.0]), np.array([1]), nr, ns, deg)
        nl_ = max(1, k - ns + 1)
        right, okr = _est(sub, wts, np.array([float(k + 1)]), np.array([nl_]), k - nl_ + 1, ns, deg)
        left = np.where(okl[:, 0], left[:, 0], inner[:, 0])
        right = np.where(okr[:, 0], right[:, 0], inner[:, -1])
        full = np.column_stack([left, inner, right])
        out[cols[:, None] + period * np.arange(k + 2)[None, :]] = full
    return out


def _moving_average(x, width):
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[width:] - c[:-width]) / width


def stl(values, params: StlParams):
    """trend, seasonal, resid arrays of a gap-free series."""
    y = np.asarray(values, dtype=float)
    n = y.shape[0]
    period = params.period
    ns, nt, nl = params.spans()
    inner, outer = params.loops()
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = None
    smooth_low = _smoother(n, nl, params.low_pass_deg)
    for k in range(outer + 1):
        smooth_trend = _smoother(n, nt, params.trend_deg, rw)
        for _ in range(inner):
            c = _cycle_subseries(y - trend, rw, period, ns, params.seasonal_deg)
            low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            low = smooth_low(low)
            season = c[period:period + n] - low
            trend = smooth_trend(y - season)
        if k == outer:
            break
        r = np.abs(y - trend - season)
        cmad = 6.0 * np.median(r)
        with np.errstate(divide="ignore", invalid="ignore"):
            u = r / cmad if cmad > 0 else np.zeros(n)
        rw = np.where(u <= 0.001, 1.0, np.where(u <= 0.999, (1.0 - u ** 2) ** 2, 0.0))
    return trend, season, y - trend - season
