"""Tail probabilities and normal quantiles as Spark column expressions (no Python in the plan).

For integer degrees of freedom the Student t and chi-square tails have finite
series (Abramowitz and Stegun 26.7.3–26.7.4 and 26.4.4–26.4.5); each series is
summed with a higher-order `aggregate` over `sequence`, term by term from a
ratio, so the work stays in the JVM.  The error function is its everywhere
convergent series with positive terms; the normal quantile is a rational first
guess refined by one Halley step.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the error-function series; enough for |z| ≤ 6, beyond which erf(z) = ±1 in double precision.
# Above so many degrees of freedom, Student's t is taken from the normal distribution.
LARGE_DOF = 2000
ERF_TERMS = 200
ERF_CLAMP = 6.0
# Above this argument erfc uses its continued fraction, at this depth.
ERFC_SWITCH = 2.5
ERFC_DEPTH = 120


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(v) with v bound once to value (a one-element transform), so a large expression is not copied
    into every place that uses it."""
    return F.transform(F.array(value), body)[0]


def _series(first: Column, n_terms: Column, ratio: Callable[[Column], Column]) -> Column:
    """first · Σ_{k=0..n} r_1·…·r_k where r_k = ratio(k); n_terms < 1 gives `first`."""
    steps = F.sequence(F.lit(1), F.greatest(n_terms, F.lit(1)).cast("int"))
    init = F.struct(first.cast("double").alias("term"), first.cast("double").alias("total"))

    def merge(acc, k):
        term = acc["term"] * ratio(k)
        return F.when(k <= n_terms, F.struct(term.alias("term"), (acc["total"] + term).alias("total"))).otherwise(acc)

    return F.aggregate(steps, init, merge, lambda acc: acc["total"])


def t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T| ≥ |t|) for Student's t with a positive integer number of degrees of freedom."""
    def body(nu: Column, theta: Column) -> Column:
        c = F.cos(theta)
        s = F.sin(theta)
        c2 = c * c
        odd_sum = _series(F.lit(1.0), (nu - 3) / 2, lambda k: c2 * (2 * k) / (2 * k + 1))
        odd = F.when(nu == 1, 2 * theta / math.pi).otherwise((2 / math.pi) * (theta + s * c * odd_sum))
        even = s * _series(F.lit(1.0), (nu - 2) / 2, lambda k: c2 * (2 * k - 1) / (2 * k))
        a = F.when(nu % 2 == 1, odd).otherwise(even)
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - a))

    def large(n: Column) -> Column:
        """Hill's normal approximation, whose cost does not grow with n; its error is below 1e-12 here."""
        a = n - 0.5
        return let(a * F.log1p(t * t / n), lambda y: erfc(F.sqrt(y / 2) * (1 + (y + 3) / (48 * a * a))))

    nu = dof.cast("long")
    p = F.when(nu > LARGE_DOF, large(nu.cast("double"))).otherwise(let(nu, lambda n: let(F.atan(F.abs(t) / F.sqrt(n.cast("double"))), lambda th: body(n, th))))
    return F.when(t.isNull() | dof.isNull() | (nu < 1) | F.isnan(t), None).otherwise(p)


def erf(z: Column) -> Column:
    """The error function, from its series with positive terms (exact to rounding for |z| ≤ 6, ±1 beyond)."""
    def body(zz: Column) -> Column:
        def of_a(a: Column) -> Column:
            total = _series(a, F.lit(ERF_TERMS), lambda n: 2 * a * a / (2 * n + 1))
            return F.least(F.lit(1.0), (2 / math.sqrt(math.pi)) * F.exp(-a * a) * total)

        value = let(F.least(F.abs(zz), F.lit(ERF_CLAMP)), of_a)
        return F.when(zz < 0, -value).otherwise(value)

    return let(z, body)


def erfc(z: Column) -> Column:
    """The complementary error function, accurate in relative terms in the upper tail.

    Below 2.5 it is 1 − erf(z); above, the continued fraction
    erfc(z) = e^{−z²}/√π · 1/(z + (1/2)/(z + 1/(z + (3/2)/(z + …)))) evaluated bottom-up.
    """
    def body(zz: Column) -> Column:
        def of_a(a: Column) -> Column:
            depth = F.sequence(F.lit(ERFC_DEPTH), F.lit(1), F.lit(-1))
            frac = F.aggregate(depth, a, lambda t, k: a + (k / 2) / t)
            tail = F.exp(-a * a) / (math.sqrt(math.pi) * frac)
            return F.when(a < ERFC_SWITCH, 1 - erf(a)).otherwise(tail)

        upper = let(F.abs(zz), of_a)
        return F.when(zz < 0, 2 - upper).otherwise(upper)

    return let(z, body)


def normal_cdf(z: Column) -> Column:
    return 0.5 * erfc(-z.cast("double") / math.sqrt(2.0))


def chi2_upper(x: Column, dof: Column) -> Column:
    """P(X ≥ x) for chi-square with a positive integer number of degrees of freedom."""
    def body(xx: Column, k: Column) -> Column:
        h = xx / 2
        even = _series(F.exp(-h), k / 2 - 1, lambda i: h / i)
        upper = erfc(F.sqrt(h))
        odd_tail = _series(F.sqrt(2 * xx / math.pi) * F.exp(-h), (k - 3) / 2, lambda i: xx / (2 * i + 1))
        odd = upper + F.when(k >= 3, odd_tail).otherwise(F.lit(0.0))
        q = F.when(k % 2 == 0, even).otherwise(odd)
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), q))

    kk = dof.cast("long")
    q = let(x.cast("double"), lambda xx: let(kk, lambda k: body(xx, k)))
    return F.when(x.isNull() | dof.isNull() | (kk < 1) | F.isnan(x), None).when(x <= 0, F.lit(1.0)).otherwise(q)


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


def _horner(coefs, x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """The standard normal quantile of p in (0, 1); ±infinity at 0 and 1, NULL outside."""
    lo, hi = 0.02425, 1 - 0.02425

    def first_guess(pp: Column) -> Column:
        q_lo = F.sqrt(-2 * F.log(pp))
        q_hi = F.sqrt(-2 * F.log1p(-pp))
        mid_q = pp - 0.5
        r = mid_q * mid_q
        return (F.when(pp < lo, _horner(_C, q_lo) / (_horner(_D, q_lo) * q_lo + 1))
                .when(pp <= hi, _horner(_A, r) * mid_q / (_horner(_B, r) * r + 1))
                .otherwise(-_horner(_C, q_hi) / (_horner(_D, q_hi) * q_hi + 1)))

    def halley(pp: Column, g: Column) -> Column:
        u = let((normal_cdf(g) - pp) * math.sqrt(2 * math.pi) * F.exp(g * g / 2), lambda v: v)
        return let(u, lambda v: g - v / (1 + g * v / 2))

    refined = let(p.cast("double"), lambda pp: let(first_guess(pp), lambda g: halley(pp, g)))
    return (F.when(p.isNull() | (p < 0) | (p > 1), None).when(p == 0, F.lit(float("-inf")))
            .when(p == 1, F.lit(float("inf"))).otherwise(refined))


def r_test_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r over n pairs (t = r·√((n−2)/(1−r²))); 0 when |r| = 1."""
    dof = n - 2
    t = r * F.sqrt(dof.cast("double") / (1 - r * r))
    return F.when(r.isNull() | (n < 3), None).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_two_sided(t, dof))
