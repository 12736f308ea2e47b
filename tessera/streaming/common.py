"""Shared pieces of the streaming jobs.

Sources are Parquet files landing in a folder (or matching a glob), read with
Structured Streaming's file source; progress lives in a checkpoint folder, so
a stopped job resumes where it left off.

Sinks written from ``foreachBatch`` go to one sub-folder per micro-batch,
``batch_id=<n>``, replaced as a whole. Spark re-runs an unfinished batch with
the same id and the same input after a restart, so a batch is applied once
however often it is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.sources.tables import read_if_present

# Files taken into one micro-batch unless the caller says otherwise, so that a long
# backlog is worked off in pieces that fit in memory.
FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a folder or a glob)."""
    files = max_files_per_trigger or FILES_PER_BATCH
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(files)).parquet(path)


def table_glob(source_dir: str, name: str) -> str:
    """A pattern that matches table ``name`` in a folder of ``<name>.parquet`` tables, and nothing else.

    A table may be one file, which a stream accepts only as a match of a pattern.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id):012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this batch's slice of a sink folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All slices written under ``root``, without the ``batch_id`` column;
    an empty table when nothing was written yet."""
    df = read_if_present(spark, root)
    return spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())


def read_batches_with_id(spark: SparkSession, root: str, columns: list[str]) -> DataFrame | None:
    df = read_if_present(spark, root)
    return None if df is None else df.select("batch_id", *columns)


def start(writer, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint; by default it processes
    everything available and stops."""
    trig = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trig).start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
