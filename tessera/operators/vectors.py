"""Moving between ML vectors and plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_array(cols: Sequence[str]) -> Column:
    """The listed numeric columns, in order, as an array of doubles; null if
    any of them is null."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.array(*[F.col(c).cast("double") for c in cols]))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one dense ML vector (null if any is null)."""
    values = assemble_array(cols)
    size = {"ml_attr": {"num_attrs": len(cols)}}
    vector = F.when(values.isNotNull(), array_to_vector(F.coalesce(values, F.array().cast("array<double>"))))
    return df.withColumn(out, vector.alias(out, metadata=size))


def to_array(col: str | Column) -> Column:
    """A vector column as an array of doubles; null for a null vector."""
    vector = F.col(col) if isinstance(col, str) else col
    return F.when(vector.isNotNull(), vector_to_array(vector))


def explode_sparse(
    df: DataFrame, vector_col: str, index_col: str = "slot", value_col: str = "value"
) -> DataFrame:
    """Long form of a sparse vector column: one row per stored entry.

    The vector is unwrapped to its ``(type, size, indices, values)`` struct and
    its entries zipped and exploded, all JVM-side, without densifying.
    """
    raw = F.unwrap_udt(F.col(vector_col))
    others = [c for c in df.columns if c != vector_col]
    entries = F.arrays_zip(raw["indices"].alias("i"), raw["values"].alias("v"))
    return (
        df.select(*others, F.explode(entries).alias("_e"))
        .select(*others, F.col("_e.i").alias(index_col), F.col("_e.v").alias(value_col))
    )
