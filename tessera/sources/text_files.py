"""Headerless comma-separated measurement files read as text.

``scan_labeled_text`` reads every line of the files at ``path`` with
``spark.read.text`` (never the CSV reader, which would interpret quotes) and
applies the measurement-line rule of :mod:`tessera.sources.specimens`. By
default an invalid line fails the job; ``strict=False`` sets such lines aside
instead (they can be listed with :func:`scan_rejects`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.specimens import MEASURES, with_parsed


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def scan_labeled_text(
    spark: SparkSession, path: str, n_features: int = 4, sep: str = ",", strict: bool = True,
    names: list[str] | None = None,
) -> DataFrame:
    """``n_features`` doubles and ``label`` (the next field, as written) for
    every line of the files at ``path``. With four features the columns are
    named ``length, width, height, lobes``, otherwise ``x0, x1, ...``."""
    cols = names or (MEASURES if n_features == 4 else [f"x{i}" for i in range(n_features)])
    parsed = with_parsed(_lines(spark, path), names=cols, label="label", sep=sep)
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("invalid line: "), F.col("line")))),
        )
    return parsed.filter(F.col("reason").isNull()).select(*cols, "label")


def scan_rejects(spark: SparkSession, path: str, n_features: int = 4, sep: str = ",") -> DataFrame:
    """``file_name, line, reason`` for every line that does not parse."""
    cols = MEASURES if n_features == 4 else [f"x{i}" for i in range(n_features)]
    parsed = with_parsed(_lines(spark, path), names=cols, label="label", sep=sep)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason")
