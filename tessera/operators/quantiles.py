"""Equal-frequency boundaries, approximate and exact.

Approximate boundaries come from Spark's ``percentile_approx`` sketch (one
pass, partial aggregation, rank error 1/accuracy).

Exact boundaries are found without a global sort and without sending a
column through one task: values are first counted per distinct value (a
partial aggregate, so a value that fills a third of the table is one row),
the distinct values are cut into contiguous ranges by approximate quantiles,
a running count is taken inside each range, and each range is offset by the
total of the ranges before it. Only one number per range reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000


def approx_boundaries(df: DataFrame, col: str, parts: int, accuracy: int = APPROX_ACCURACY) -> list[float]:
    """``parts - 1`` approximate quantile boundaries of a column."""
    probs = [k / parts for k in range(1, parts)]
    row = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("b")).first()
    return [float(x) for x in (row["b"] or [])]


def _with_range_id(df: DataFrame, col: str, splits: Sequence[float], out: str) -> DataFrame:
    """Contiguous, ordered range numbers by binary search over ``splits``."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    edges = [float("-inf"), *splits, float("inf")]
    bucketed = Bucketizer(splits=edges, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)
    return bucketed.withColumn(out, F.col(out).cast("int"))


def running_totals(df: DataFrame, col: str, amount: str, out: str, values_per_range: int = 200000) -> DataFrame:
    """``df`` with the total of ``amount`` over all rows whose ``col`` is at most the row's own.

    ``df`` has one row for each value of ``col``, without nulls; persist it first, as it is
    read several times.
    """
    n_ranges = df.count() // values_per_range + 1
    splits = sorted(set(approx_boundaries(df, col, n_ranges))) if n_ranges > 1 else []
    ranged = _with_range_id(df, col, splits, "_r")
    totals = {int(r["_r"]): r["t"] for r in ranged.groupBy("_r").agg(F.sum(amount).alias("t")).collect()}
    offsets, run = {}, 0
    for r in sorted(totals):
        offsets[r] = run
        run += totals[r]
    offset = F.create_map(*[x for r, o in offsets.items() for x in (F.lit(r), F.lit(o))])[F.col("_r")] if offsets else F.lit(0)
    w = Window.partitionBy("_r").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn(out, offset + F.sum(amount).over(w)).drop("_r")


def exact_boundaries(df: DataFrame, col: str, parts: int, values_per_range: int = 200000) -> list[float]:
    """b_k for k = 1 .. parts - 1: the smallest value s such that at least
    k * n / parts rows have a value <= s (nulls left out)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c")).persist()
    n = int(counts.agg(F.sum("c")).first()[0] or 0)
    if n == 0:
        counts.unpersist()
        return []
    aggs = [
        F.min(F.when(F.col("_cum") * parts >= F.lit(k * n), F.col(col))).alias(f"b{k}")
        for k in range(1, parts)
    ]
    row = running_totals(counts, col, "c", "_cum", values_per_range).agg(*aggs).first()
    counts.unpersist()
    return [float(row[f"b{k}"]) for k in range(1, parts)]


def bucket_of(value: Column, boundaries: Sequence[float]) -> Column:
    """Number of boundaries the value exceeds: 0 .. len(boundaries)."""
    expr = F.lit(0)
    for b in boundaries:
        expr = expr + F.when(value > F.lit(float(b)), 1).otherwise(0)
    return expr.cast("int")
