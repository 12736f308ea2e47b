"""Chi-square upper-tail probabilities.

``chi2_upper_tail_expr`` is the p-value of a chi-square statistic as a Spark
SQL column expression, evaluated on the JVM next to the statistics Spark
aggregated; ``chi2_sf`` is the same computation in plain Python, for checks.

The upper tail is computed directly as the regularised upper incomplete gamma
function Q(dof / 2, statistic / 2), not as 1 - CDF, so strong dependence gives
small but non-zero p-values down to the double-precision underflow limit
(about 1e-300), and such slots can still be ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

_EPS = 1e-16
_TINY = 1e-300
_MAX_ITER = 100000


def _log_prefactor(a: float, x: float) -> float:
    if a <= 100:
        return -x + a * math.log(x) - math.lgamma(a)
    u = (x - a) / a
    series = (1 / 12 - (1 / 360 - 1 / (1260 * a * a)) / (a * a)) / a
    return a * (math.log1p(u) - u) + 0.5 * math.log(a / (2 * math.pi)) - series


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a) for a > 0 and x >= 0."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        # Series for the lower tail P(a, x); Q = 1 - P is not small here.
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        lower = total * math.exp(_log_prefactor(a, x))
        return max(0.0, 1.0 - lower)
    # Continued fraction for Q (modified Lentz).
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    log_q = _log_prefactor(a, x) + math.log(h)
    return math.exp(log_q) if log_q > -745.0 else 0.0


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution; 1.0 when dof is 0."""
    if dof is None or statistic is None:
        return None
    if dof <= 0:
        return 1.0
    return gamma_upper_regularized(dof / 2.0, max(statistic, 0.0) / 2.0)


# --- the same tail as a Spark SQL expression ---------------------------------------------
# Spark SQL has no gamma function, so ln Gamma(z) is the Stirling series after
# shifting z up by 16 with the recurrence ln Gamma(z) = ln Gamma(z + 1) - ln z.
# The series and the continued fraction run as ``aggregate`` over a fixed
# sequence, so the whole tail is evaluated on the JVM with no Python worker.

_SHIFT = 16
# The series and the continued fraction both converge within a few times
# sqrt(dof / 2) steps (series terms fall like exp(-n^2 / dof)), so the number of
# steps follows from the degrees of freedom.


def _lgamma(z: F.Column) -> F.Column:
    shifted = z + F.lit(float(_SHIFT))
    log_prod = F.lit(0.0)
    for k in range(_SHIFT):
        log_prod = log_prod + F.log(z + F.lit(float(k)))
    inv = F.lit(1.0) / shifted
    inv2 = inv * inv
    stirling = (
        (shifted - F.lit(0.5)) * F.log(shifted) - shifted + F.lit(0.5 * math.log(2 * math.pi))
        + inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * (F.lit(1 / 1260) - inv2 * (
            F.lit(1 / 1680) - inv2 * F.lit(1 / 1188)))))
    )
    return stirling - log_prod


def chi2_upper_tail_expr(statistic: F.Column, dof: F.Column) -> F.Column:
    """Q(dof / 2, statistic / 2) as a column expression; 1.0 when dof is 0."""
    a = dof.cast("double") / F.lit(2.0)
    x = statistic / F.lit(2.0)
    # x^a exp(-x) / Gamma(a). For large a its parts nearly cancel, so they are
    # taken together: with u = x / a - 1, a (ln(1 + u) - u) remains.
    u = (x - a) / a
    inv2 = F.lit(1.0) / (a * a)
    series = (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * F.lit(1 / 1260))) / a
    large = a * (F.log1p(u) - u) + F.lit(0.5) * F.log(a) - F.lit(0.5 * math.log(2 * math.pi)) - series
    pre = F.when(a > 100, large).otherwise(-x + a * F.log(x) - _lgamma(a))
    steps = (F.lit(60) + F.lit(12) * F.ceil(F.sqrt(a))).cast("int")
    lower_terms = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * x / (a + n.cast("double"))).alias("term"),
            (acc["total"] + acc["term"] * x / (a + n.cast("double"))).alias("total"),
        ),
    )["total"]
    lower = lower_terms / a * F.exp(pre)

    def b(i):
        return x + F.lit(1.0) - a + F.lit(2.0) * i.cast("double")

    def an(i):
        return -i.cast("double") * (i.cast("double") - a)

    start = F.lit(1.0) / (x + F.lit(1.0) - a)
    cf = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.struct(F.lit(1e300).alias("c"), start.alias("d"), start.alias("h")),
        lambda acc, i: F.struct(
            (b(i) + an(i) / acc["c"]).alias("c"),
            (F.lit(1.0) / (an(i) * acc["d"] + b(i))).alias("d"),
            (acc["h"] * (F.lit(1.0) / (an(i) * acc["d"] + b(i))) * (b(i) + an(i) / acc["c"])).alias("h"),
        ),
    )["h"]
    # exp underflows to 0.0 below about -745, as in the Python helper.
    return (
        F.when((dof <= 0) | (statistic <= 0), F.lit(1.0))
        .when(x < a + F.lit(1.0), F.greatest(F.lit(0.0), F.lit(1.0) - lower))
        .otherwise(F.exp(pre + F.log(cf)))
    )
