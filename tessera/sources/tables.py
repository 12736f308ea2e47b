"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet`` as a DataFrame, in the splits of its files.

    Only the columns and rows a job uses are read: Catalyst pushes the
    projection and filters into the Parquet scan.
    """
    return spark.read.parquet(table_path(source_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure, such as a damaged file, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_schema(spark: SparkSession, source_dir: str, name: str):
    """The schema of a table, for declaring a stream over its files."""
    return spark.read.parquet(table_path(source_dir, name)).schema
