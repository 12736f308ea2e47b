"""Pearson chi-square tests of independence and the selectors built on them.

Every distinct value of a slot is a category, however many there are, so the
test is a grouped count rather than Spark's ``ChiSquareTest`` (which refuses
slots with more than 10,000 values). The contingency cells are partial
aggregates keyed by (slot, value, label); no group is ever collected whole.

For a slot with value totals v, label totals l and n rows, the statistic is
the sum over all value x label cells of (o - e)^2 / e with e = v * l / n. Cells
never observed contribute e each; they are summed per value in integer
arithmetic as v * (n - sum of the observed labels' totals) / n. Only the label
totals (one number per class) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_upper_tail_expr

SCORE_COLUMNS = ["slot", "n_values", "statistic", "dof", "p_value"]


def stack_slots(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``keep..., slot, value, label`` with one row per input row
    and feature slot; values as doubles."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(features)
    ])
    return df.select(*keep, F.col(label).alias("label"), F.explode(entries).alias("_e")).select(
        *keep, "_e.slot", "_e.value", "label"
    )


def per_value_cells(cells: DataFrame) -> DataFrame:
    """``slot, value, vt, obs`` from observed cells ``slot, value, label, o``:
    the value's row total and its observed (label, count) pairs, at most one
    pair per class."""
    return cells.groupBy("slot", "value").agg(
        F.sum("o").alias("vt"),
        F.collect_list(F.struct(F.col("label").alias("l"), F.col("o").alias("o"))).alias("obs"),
    )


def _label_map(label_totals: dict):
    return F.create_map(*[x for k, v in label_totals.items() for x in (F.lit(k), F.lit(int(v)))])


def scores_from_values(per_value: DataFrame, label_totals: dict, n: int) -> DataFrame:
    """``slot, n_values, statistic, dof, p_value`` from :func:`per_value_cells`
    rows. ``label_totals`` maps each label to its number of rows and ``n`` is
    the number of rows; both are the same for every slot."""
    n_labels = len(label_totals)
    if n_labels == 0 or n == 0:
        return per_value.limit(0).select(
            "slot", F.lit(0).alias("n_values"), F.lit(0.0).alias("statistic"),
            F.lit(0).alias("dof"), F.lit(1.0).alias("p_value"))
    lt = _label_map(label_totals)
    nn = F.lit(float(n))

    def expected(x):
        return F.col("vt") * lt[x["l"]] / nn

    observed = F.aggregate(
        "obs", F.lit(0.0), lambda acc, x: acc + F.pow(x["o"] - expected(x), 2) / expected(x)
    )
    seen_labels = F.aggregate("obs", F.lit(0).cast("long"), lambda acc, x: acc + lt[x["l"]])
    unobserved = F.col("vt") * (F.lit(int(n)) - seen_labels) / nn
    stats = per_value.select("slot", (observed + unobserved).alias("part")).groupBy("slot").agg(
        F.count(F.lit(1)).cast("int").alias("n_values"), F.sum("part").alias("statistic")
    )
    dof = ((F.col("n_values") - 1) * F.lit(n_labels - 1)).cast("int")
    return stats.select(
        F.col("slot"),
        "n_values",
        F.when(dof > 0, F.col("statistic")).otherwise(F.lit(0.0)).alias("statistic"),
        dof.alias("dof"),
    ).withColumn("p_value", chi2_upper_tail_expr(F.col("statistic"), F.col("dof")))


def chisq_from_cells(cells: DataFrame, label_totals: dict, n: int) -> DataFrame:
    """Scores per slot from observed cells ``slot, value, label, o``."""
    return scores_from_values(per_value_cells(cells), label_totals, n)


def zero_value_rows(seen: DataFrame, label_totals: dict, n: int) -> DataFrame:
    """The implicit value-0 category of count features.

    ``seen`` holds ``slot, label, s`` = rows with a non-zero value per slot
    and label. The rows with value 0 are the rest of each label's rows, so
    their counts follow from the label totals without listing them.
    """
    lt = _label_map(label_totals)
    per_slot = seen.groupBy("slot").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "s"))).alias("_s"),
        F.sum("s").alias("_nz"),
    )
    obs = F.filter(
        F.transform(F.map_keys(lt), lambda k: F.struct(
            k.alias("l"), (lt[k] - F.coalesce(F.col("_s")[k], F.lit(0))).alias("o"))),
        lambda x: x["o"] > 0,
    )
    return per_slot.select(
        "slot", F.lit(0.0).alias("value"), (F.lit(int(n)) - F.col("_nz")).alias("vt"), obs.alias("obs")
    ).filter(F.col("vt") > 0)


def label_totals_of(df: DataFrame, label: str) -> tuple[dict, int]:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()
    totals = {r[label]: int(r["c"]) for r in rows}
    return totals, sum(totals.values())


def chisq_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``slot, n_values, statistic, dof, p_value`` per feature slot; rows
    with a null feature or label are left out."""
    rows = df.select(*features, label).dropna()
    totals, n = label_totals_of(rows, label)
    cells = stack_slots(rows, features, label).groupBy("slot", "value", "label").agg(
        F.count(F.lit(1)).alias("o")
    )
    return chisq_from_cells(cells, totals, n)


# --- selection modes ---------------------------------------------------------------------


def _ranked(scores: list[tuple[int, float]]) -> list[tuple[int, float]]:
    """Slots by p-value ascending, ties to the lower slot."""
    return sorted(scores, key=lambda s: (s[1], s[0]))


def select_top_k(scores: list[tuple[int, float]], k: int) -> list[int]:
    return sorted(s for s, _ in _ranked(scores)[:k])


def select_percentile(scores: list[tuple[int, float]], fraction: float) -> list[int]:
    return select_top_k(scores, int(len(scores) * fraction))


def select_fpr(scores: list[tuple[int, float]], alpha: float) -> list[int]:
    return sorted(s for s, p in scores if p < alpha)


def select_fwe(scores: list[tuple[int, float]], alpha: float) -> list[int]:
    d = len(scores)
    return sorted(s for s, p in scores if p < alpha / d) if d else []


def select_fdr(scores: list[tuple[int, float]], alpha: float) -> list[int]:
    """Benjamini-Hochberg: keep ranks 1..i for the largest i with
    p(i) <= alpha * i / d."""
    ranked = _ranked(scores)
    d = len(ranked)
    keep = 0
    for i, (_, p) in enumerate(ranked, start=1):
        if p <= alpha * i / d:
            keep = i
    return sorted(s for s, _ in ranked[:keep])


def selected_values(features: Sequence[str], slots: Sequence[int]):
    """Columns ``selected_slots`` and ``selected`` for a chosen slot list."""
    chosen = F.array(*[F.lit(int(s)) for s in slots]) if slots else F.array().cast("array<int>")
    values = (F.array(*[F.col(features[s]).cast("double") for s in slots]) if slots
              else F.array().cast("array<double>"))
    return chosen.alias("selected_slots"), values.alias("selected")
