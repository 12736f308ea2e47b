"""Principal axes and projections.

The fit is one distributed aggregation: ``covar_samp`` for every pair of
columns (sample covariance, divisor n - 1, computed with Spark's numerically
stable co-moment merge, partial on each partition), so only the d x d matrix
reaches the driver, which decomposes it. Axis signs are made deterministic: each axis's component of largest
magnitude is positive, the lowest slot winning among equals. Projections are
x . axis with the means **not** subtracted, written as plain column
arithmetic so they stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def _signed(axis: list[float]) -> list[float]:
    top = max(range(len(axis)), key=lambda i: (abs(axis[i]), -i))
    return [-v for v in axis] if axis[top] < 0 else list(axis)


def covariance(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """The sample covariance matrix of the listed columns, over rows with no
    null among them, in one aggregation."""
    d = len(cols)
    rows = df.select(*cols).dropna()
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    got = rows.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        v = got[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = float(v) if v is not None else float("nan")
    return cov


def fit_axes(df: DataFrame, cols: Sequence[str], k: int) -> tuple[list[list[float]], list[float]]:
    """The top ``k`` unit axes over the listed columns and each one's share
    of the total variance. Rows with a null in any column are ignored."""
    cov = covariance(df, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    total = float(values.sum())
    axes = [_signed([float(x) for x in vectors[:, order[i]]]) for i in range(k)]
    explained = [float(values[order[i]]) / total for i in range(k)]
    return axes, explained


def fit_means(df: DataFrame, cols: Sequence[str]) -> list[float]:
    """The mean of each listed column, over rows with no null among them."""
    row = df.select(*cols).dropna().agg(*[F.avg(c) for c in cols]).first()
    return [float(v) if v is not None else float("nan") for v in row]


def distance_from_axes(cols: Sequence[str], means: Sequence[float], axes: Sequence[Sequence[float]]) -> Column:
    """How far a row lies from the plane through ``means`` that the unit ``axes`` span."""
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    along = [sum((x * F.lit(float(a)) for x, a in zip(centred, axis)), F.lit(0.0)) for axis in axes]
    left = [x - sum((c * F.lit(float(axis[i])) for c, axis in zip(along, axes)), F.lit(0.0)) for i, x in enumerate(centred)]
    return F.sqrt(sum((x * x for x in left), F.lit(0.0)))


def axes_frame(spark: SparkSession, axes: list[list[float]], explained: list[float]) -> DataFrame:
    rows = [
        (a, s, float(axes[a][s]), float(explained[a]))
        for a in range(len(axes))
        for s in range(len(axes[a]))
    ]
    return spark.createDataFrame(rows, "axis int, slot int, loading double, explained double")


def project(cols: Sequence[str], axis: Sequence[float]) -> Column:
    """x . axis, without centring."""
    expr = None
    for c, a in zip(cols, axis):
        term = F.col(c) * F.lit(float(a))
        expr = term if expr is None else expr + term
    return expr


def project_all(cols: Sequence[str], axes: Sequence[Sequence[float]]) -> Column:
    """The projections on every axis, as an array of doubles."""
    return F.array(*[project(cols, a) for a in axes])
