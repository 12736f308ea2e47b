"""Category encoders: label maps, string indexing and vector-slot indexing.

``StringIndexer`` and ``VectorIndexer`` aggregate per partition and bring
only the distinct labels, or at most ``max_categories + 1`` values per slot,
to the driver. The dictionaries they learn are returned as DataFrames, so they
can be written, inspected and joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def encode_label(col: str | Column, mapping: Mapping[str, float], default: float) -> Column:
    """Listed strings to their class numbers, every other string to
    ``default``; a null stays null. Comparison is exact."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    expr = expr.when(c.isNotNull(), F.lit(float(default))) if expr is not None else F.when(
        c.isNotNull(), F.lit(float(default)))
    return expr.cast("double")


def fit_string_index(df: DataFrame, col: str, out: str | None = None, handle_invalid: str = "error"):
    """Labels ordered by row count descending, ties by label ascending;
    index = position as a double."""
    return StringIndexer(
        inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(df)


def string_index_frame(spark: SparkSession, df: DataFrame, col: str, model) -> DataFrame:
    """``<col>, n_rows, <col>_index``: the fitted dictionary with row counts."""
    labels = spark.createDataFrame(
        [(lab, float(i)) for i, lab in enumerate(model.labels)], f"{col} string, {col}_index double"
    )
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return labels.join(counts, col).select(col, "n_rows", f"{col}_index")


def index_to_string(df: DataFrame, col: str, out: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Index back to label, from an explicit list or the column's metadata."""
    stage = IndexToString(inputCol=col, outputCol=out)
    if labels is not None:
        stage.setLabels(list(labels))
    return stage.transform(df)


def fit_vector_index(df: DataFrame, col: str, out: str, max_categories: int = 4):
    """Slots with at most ``max_categories`` distinct values become
    categories: values numbered ascending, except that 0.0 takes 0."""
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories).fit(df)


def category_maps_frame(spark: SparkSession, model) -> DataFrame:
    """``slot, value, category`` for every categorical slot and value."""
    rows = [
        (int(slot), float(value), int(cat))
        for slot, mapping in sorted(model.categoryMaps.items())
        for value, cat in sorted(mapping.items())
    ]
    return spark.createDataFrame(rows, "slot int, value double, category int")
