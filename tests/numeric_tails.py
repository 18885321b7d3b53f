"""Independent NumPy evaluations of the tail probabilities, used to check the column expressions.

The regularised incomplete beta and gamma functions are evaluated with the classic
continued-fraction and series forms (Numerical Recipes ch. 6), which hold for any
degrees of freedom, and the normal quantile with Acklam's approximation and one
Halley step on math.erfc.
"""

from __future__ import annotations

import math

import numpy as np

_TINY = 1e-300
_EPS = 1e-15


def _lgamma(a: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(a)], dtype=float).reshape(np.shape(a))


def _beta_cf(a, b, x, iters: int = 500):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < _EPS):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), elementwise."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        ln_front = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        front = np.exp(ln_front)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _beta_cf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_cf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def gammaincc(a, x) -> np.ndarray:
    """Regularised upper incomplete gamma Q(a, x), elementwise."""
    a, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(x) & (a > 0)
    out[ok & (x <= 0)] = 1.0
    pos = ok & (x > 0)
    if not pos.any():
        return out
    ap, xp = a[pos], x[pos]
    lg = _lgamma(ap)
    res = np.empty_like(xp)
    series = xp < ap + 1.0
    if series.any():
        aa, xx = ap[series], xp[series]
        term = 1.0 / aa
        total = term.copy()
        denom = aa.copy()
        for _ in range(2000):
            denom = denom + 1.0
            term = term * xx / denom
            total = total + term
            if np.all(np.abs(term) < np.abs(total) * _EPS):
                break
        p = total * np.exp(-xx + aa * np.log(xx) - lg[series])
        res[series] = 1.0 - p
    frac = ~series
    if frac.any():
        aa, xx = ap[frac], xp[frac]
        b = xx + 1.0 - aa
        c = np.full_like(xx, 1.0 / _TINY)
        d = 1.0 / b
        h = d.copy()
        for i in range(1, 2000):
            an = -i * (i - aa)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < _TINY, _TINY, d)
            c = b + an / c
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            d = 1.0 / d
            step = d * c
            h = h * step
            if np.all(np.abs(step - 1.0) < _EPS):
                break
        res[frac] = np.exp(-xx + aa * np.log(xx) - lg[frac]) * h
    out[pos] = res
    return out


def t_two_sided(t, dof) -> np.ndarray:
    """Two-sided Student t tail probability P(|T| >= |t|)."""
    t, dof = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(t, dof))
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def chi2_upper(x, dof) -> np.ndarray:
    """Upper chi-square tail P(X >= x)."""
    x, dof = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(x, dof))
    return gammaincc(dof / 2.0, x / 2.0)


def norm_cdf(z) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    return np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) if np.isfinite(v) else
                     (1.0 if v > 0 else 0.0) if not np.isnan(v) else np.nan
                     for v in np.ravel(z)]).reshape(z.shape)


# Rational-approximation coefficients of the inverse normal CDF (P. J. Acklam's
# published algorithm), refined below with one Halley step.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00)


def norm_ppf(p) -> np.ndarray:
    """Standard normal quantile, elementwise."""
    p = np.asarray(p, dtype=float)
    x = np.full(p.shape, np.nan)
    lo, hi = 0.02425, 1 - 0.02425
    m = (p > 0) & (p < lo)
    if m.any():
        q = np.sqrt(-2 * np.log(p[m]))
        x[m] = ((((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5])
                / ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1))
    m = (p >= lo) & (p <= hi)
    if m.any():
        q = p[m] - 0.5
        r = q * q
        x[m] = ((((((_A[0] * r + _A[1]) * r + _A[2]) * r + _A[3]) * r + _A[4]) * r + _A[5]) * q
                / (((((_B[0] * r + _B[1]) * r + _B[2]) * r + _B[3]) * r + _B[4]) * r + 1))
    m = (p > hi) & (p < 1)
    if m.any():
        q = np.sqrt(-2 * np.log1p(-p[m]))
        x[m] = -((((((_C[0] * q + _C[1]) * q + _C[2]) * q + _C[3]) * q + _C[4]) * q + _C[5])
                 / ((((_D[0] * q + _D[1]) * q + _D[2]) * q + _D[3]) * q + 1))
    x[p == 0] = -np.inf
    x[p == 1] = np.inf
    fin = np.isfinite(x)
    if fin.any():
        e = norm_cdf(x[fin]) - p[fin]
        u = e * math.sqrt(2 * math.pi) * np.exp(x[fin] ** 2 / 2)
        x[fin] = x[fin] - u / (1 + x[fin] * u / 2)
    return x
