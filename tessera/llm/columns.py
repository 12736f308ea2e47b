"""Column helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct column ``doc``, so that added columns never clash with its own."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def cogrouped(left: DataFrame, right: DataFrame, *key: str) -> PandasCogroupedOps:
    """Both tables grouped by ``key``, also if they come from the same rows: the right one's columns are made anew."""
    return left.groupBy(*key).cogroup(right.toDF(*right.columns).groupBy(*key))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
