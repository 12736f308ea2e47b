"""How much a feature tells about a label, by the splitting criteria of decision trees.

All criteria follow from one table of counts by feature, value and label, which partitions
combine before the shuffle. A value that fills a third of the table is one row of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Results below this are rounding noise.
NOISE = 1e-12


def _clean(value: Column) -> Column:
    return F.when(value < NOISE, 0.0).otherwise(value)


def split_criteria(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``feature, n_values, gain, gain_ratio, gini_gain`` of each feature, every distinct value being a category.

    ``gain`` is what knowing the value takes off the label's entropy, in bits; ``gain_ratio``
    divides it by the entropy of the feature itself (null if that has one value); ``gini_gain``
    is the same decrease in Gini impurity. Rows with a null feature or label are left out, and
    without rows there is no result.
    """
    rows = df.select(*features, label).dropna()
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features))
    cells = rows.select(F.inline(values), F.col(label).alias("label")).groupBy("feature", "value", "label").agg(F.count("*").cast("double").alias("o"))

    # With counts o of cells, v of values and l of labels among n rows, an entropy is
    # log2 n - sum(c log2 c) / n over its counts c, and a Gini impurity 1 - sum(c^2) / n^2.
    def bits(c: str) -> Column:
        return F.sum(F.col(c) * F.log2(c))

    by_value = cells.groupBy("feature", "value").agg(F.sum("o").alias("v"), bits("o").alias("o_bits"), F.sum(F.col("o") * F.col("o")).alias("squares"))
    of_values = by_value.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.sum("v").alias("n"),
        F.sum("o_bits").alias("o_bits"),
        bits("v").alias("v_bits"),
        F.sum(F.col("squares") / F.col("v")).alias("within"),
    )
    of_labels = cells.groupBy("feature", "label").agg(F.sum("o").alias("l")).groupBy("feature").agg(bits("l").alias("l_bits"), F.sum(F.col("l") * F.col("l")).alias("l_squares"))
    n = F.col("n")
    gain = _clean(F.log2(n) - (F.col("l_bits") + F.col("v_bits") - F.col("o_bits")) / n)
    own = F.log2(n) - F.col("v_bits") / n
    return of_values.join(of_labels, "feature").select(
        "feature",
        "n_values",
        gain.alias("gain"),
        F.when(F.col("n_values") > 1, _clean(gain / own)).alias("gain_ratio"),
        _clean(F.col("within") / n - F.col("l_squares") / n / n).alias("gini_gain"),
    )
