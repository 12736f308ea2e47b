"""A feature selection that is fitted once, saved, and applied to other rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.chisq import chisq_scores, selected_values
from tessera.operators.vectors import assemble_features

# From (slot, p-value) pairs to the slots that stay, such as the select_* functions of the chi-square module.
Choice = Callable[[list[tuple[int, float]]], list[int]]


@dataclass(frozen=True)
class FeatureSelection:
    """The ``slots`` of ``features`` that were chosen, with every slot's p-value."""

    features: list[str]
    p_values: list[float]
    slots: list[int]

    @staticmethod
    def fit(df: DataFrame, features: Sequence[str], label: str, choose: Choice) -> FeatureSelection:
        """Chi-square tests of the features against the label, then the slots that ``choose`` keeps.

        Rows with a null feature or label are left out.
        """
        scores = dict(chisq_scores(df, features, label).select("slot", "p_value").collect())
        p_values = [float(scores.get(i, 1.0)) for i in range(len(features))]
        return FeatureSelection(list(features), p_values, choose(list(enumerate(p_values))))

    def save(self, spark: SparkSession, path: str) -> None:
        """As a table ``slot, feature, p_value, selected``."""
        rows = [(i, f, p, i in self.slots) for i, (f, p) in enumerate(zip(self.features, self.p_values))]
        spark.createDataFrame(rows, "slot int, feature string, p_value double, selected boolean").write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeatureSelection:
        rows = spark.read.parquet(path).orderBy("slot").collect()
        return FeatureSelection([r["feature"] for r in rows], [r["p_value"] for r in rows], [r["slot"] for r in rows if r["selected"]])

    def apply(self, df: DataFrame, vector: str | None = None) -> DataFrame:
        """``df`` with ``selected_slots`` and ``selected``, the values of the chosen features.

        With ``vector``, they are also packed into that vector column, which holds one zero
        if no feature was chosen, so that a model can still be fitted.
        """
        chosen = df.select("*", *selected_values(self.features, self.slots))
        if vector is None:
            return chosen
        if not self.slots:
            return assemble_features(chosen.withColumn("_none", F.lit(0.0)), ["_none"], vector).drop("_none")
        return assemble_features(chosen, [self.features[i] for i in self.slots], vector)
