"""Measures of classifiers beyond accuracy, each from partial counts of the scored rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import running_totals


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null if ``whole`` is 0."""
    return F.when(whole != 0, part / whole).cast("double")


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Share of all pairs of a row labelled 1 and one labelled 0 in which the first scores higher, ties counted half.

    Rows are counted by score first, so equal scores are one row each. For every score, the
    zeros below it are a running total over ranges of scores; no task sorts all of them.
    None if either label is missing.
    """
    is_one = F.col(label) == 1
    counts = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score"))
    counts = counts.agg(F.count_if(is_one).alias("ones"), F.count_if(~is_one).alias("zeros")).persist()
    half = F.col("up_to") - F.col("zeros") / 2
    row = running_totals(counts, "score", "zeros", "up_to").agg(F.sum(F.col("ones") * half).alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")).first()
    counts.unpersist()
    return float(row["won"]) / row["ones"] / row["zeros"] if row["ones"] and row["zeros"] else None


def threshold_report(scored: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """``threshold, tp, fp, tn, fn, precision, recall``: a row counts as predicted 1 if its score is above the threshold.

    One pass counts all thresholds; ratios with divisor 0 are null.
    """
    is_one = F.col(label) == 1

    def counts(t: float) -> list[Column]:
        above = F.col(score) > F.lit(float(t))
        hits = {"tp": is_one & above, "fp": ~is_one & above, "tn": ~is_one & ~above, "fn": is_one & ~above}
        return [F.lit(float(t)).alias("threshold"), *(F.count_if(hit).alias(name) for name, hit in hits.items())]

    row = scored.agg(F.array(*(F.struct(*counts(t)) for t in thresholds)).alias("rows"))
    table = row.select(F.inline("rows"))
    return table.select("*", ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def class_quality(scored: DataFrame, group: str, label: str, prediction: str, classes: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 of every class within every group.

    Returns ``group, label, n_true, n_predicted, n_correct, precision, recall, f1`` for all
    combinations of a group that occurs (null is one of them) and one of the ``classes``,
    also those without rows; ratios with divisor 0 are null. The rows are counted by group,
    label and prediction first, and each count then serves its label and its prediction.
    """
    cells = scored.groupBy(F.col(group).alias("g"), F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count("*").alias("n"))
    n, none = F.col("n"), F.lit(0).cast("long")
    hit = F.when(F.col("l").eqNullSafe(F.col("p")), n).otherwise(none)
    sides = F.array(
        F.struct(F.col("l").alias("c"), n.alias("t"), none.alias("p"), hit.alias("h")),
        F.struct(F.col("p").alias("c"), none.alias("t"), n.alias("p"), none.alias("h")),
        # an empty entry for every class, so that none is missing
        *(F.struct(F.lit(c).alias("c"), none.alias("t"), none.alias("p"), none.alias("h")) for c in classes),
    )
    totals = cells.select("g", F.inline(sides)).groupBy("g", "c").agg(F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted"), F.sum("h").alias("n_correct"))
    true, predicted, correct = F.col("n_true"), F.col("n_predicted"), F.col("n_correct")
    return totals.select(
        F.col("g").alias(group),
        F.col("c").alias(label),
        "n_true",
        "n_predicted",
        "n_correct",
        ratio(correct, predicted).alias("precision"),
        ratio(correct, true).alias("recall"),
        ratio(2 * correct, true + predicted).alias("f1"),
    )


def cross_validated(rows: DataFrame, fold: str, label: str, fits: Mapping[str, Callable[[DataFrame], object]], folds: int) -> DataFrame:
    """``model, fold, n, correct, accuracy`` of every model on every fold, each fitted on the other folds.

    ``fits`` maps a model's name to a function from training rows to a fitted Spark model
    with a ``prediction`` column. ``rows`` is read once for every fit, so persist it first.
    """
    report = []
    for k in range(folds):
        train, test = rows.where(F.col(fold) != k), rows.where(F.col(fold) == k)
        for name, fit in fits.items():
            right = F.count_if(F.col(label) == F.col("prediction"))
            row = fit(train).transform(test).agg(F.count("*").alias("n"), right.alias("correct")).first()
            report.append((name, k, row["n"], row["correct"]))
    table = rows.sparkSession.createDataFrame(report, "model string, fold int, n long, correct long")
    return table.withColumn("accuracy", ratio(F.col("correct"), F.col("n")))
