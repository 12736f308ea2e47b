"""Streaming ingest and scoring of measurement lines.

``start_specimen_ingest`` parses lines as they land, appending valid rows to
the parsed table and invalid ones, with their reason, to the quarantine.
``start_specimen_scoring`` does the same parsing, sets aside lines whose
categorical slot holds a value the saved model never saw, and appends one
prediction per remaining line. Both use the batch parsing rule unchanged and
write each micro-batch once (see :mod:`tessera.streaming.common`).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.session import run_dir
from tessera.sources.specimens import (
    MEASURES,
    PARSED_COLUMNS,
    REJECT_COLUMNS,
    with_parsed,
)
from tessera.sources.tables import read_schema
from tessera.streaming.common import (
    read_batches,
    read_stream,
    run_to_end,
    start,
    table_glob,
    write_batch,
)

REASON_UNSEEN = "unseen_category"
PREDICTION_COLUMNS = ["file_name", "line_no", "received_at", "species", "predicted_species"]


def _split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = with_parsed(batch)
    valid = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    rejects = parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return valid, rejects


def start_specimen_ingest(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    parsed_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse arriving lines into ``parsed_dir`` and ``quarantine_dir``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, rejects = _split_batch(batch)
        write_batch(valid, parsed_dir, batch_id)
        write_batch(rejects, quarantine_dir, batch_id)
        batch.unpersist()

    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(apply), checkpoint_dir, trigger)


def parsed_schema(spark: SparkSession) -> StructType:
    return StructType.fromDDL(
        "file_name string, line_no int, received_at timestamp, length double, width double, "
        "height double, lobes double, species string"
    )


def reject_schema() -> StructType:
    return StructType.fromDDL(
        "file_name string, line_no int, received_at timestamp, line string, reason string")


def specimen_lines_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``specimen_lines`` table through the ingest job to its end
    and return the parsed table."""
    base = run_dir(spark, "specimen_lines_stream", out_dir)
    q = start_specimen_ingest(
        spark,
        table_glob(source_dir, "specimen_lines"),
        read_schema(spark, source_dir, "specimen_lines"),
        f"{base}/parsed",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    run_to_end(q)
    return read_batches(spark, f"{base}/parsed", parsed_schema(spark))


# --- scoring with a saved tree ---------------------------------------------------------------


def seen_category_check(model: PipelineModel) -> F.Column:
    """True when every categorical slot of a line holds a value seen in
    fitting (the category maps hold at most a few values per slot)."""
    from pyspark.ml.feature import VectorIndexerModel

    indexer = next(s for s in model.stages if isinstance(s, VectorIndexerModel))
    ok = F.lit(True)
    for slot, mapping in indexer.categoryMaps.items():
        ok = ok & F.col(MEASURES[int(slot)]).isin([float(v) for v in mapping])
    return ok


def start_specimen_scoring(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    model_path: str,
    predictions_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score arriving lines with the saved species pipeline."""
    model = PipelineModel.load(model_path)
    seen = seen_category_check(model)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(batch).persist()
        rejects = parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        valid = parsed.filter(F.col("reason").isNull()).withColumn("_seen", seen)
        unseen = valid.filter(~F.col("_seen")).select(
            *REJECT_COLUMNS[:-1], F.lit(REASON_UNSEEN).alias("reason"))
        scored = model.transform(valid.filter(F.col("_seen")).select(*PARSED_COLUMNS))
        write_batch(scored.select(*PREDICTION_COLUMNS), predictions_dir, batch_id)
        write_batch(rejects.unionByName(unseen), quarantine_dir, batch_id)
        parsed.unpersist()

    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(apply), checkpoint_dir, trigger)


def prediction_schema() -> StructType:
    return StructType.fromDDL(
        "file_name string, line_no int, received_at timestamp, species string, "
        "predicted_species string")


def specimen_stream_scoring(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the species tree once, then score the ``specimen_lines``
    table as a stream with the saved model; returns the predictions."""
    from tessera.plans.species import fit_species_tree

    base = run_dir(spark, "specimen_stream_scoring", out_dir)
    run = fit_species_tree(spark, source_dir, out_dir=f"{base}/fit")
    q = start_specimen_scoring(
        spark,
        table_glob(source_dir, "specimen_lines"),
        read_schema(spark, source_dir, "specimen_lines"),
        f"{run.base}/model",
        f"{base}/predictions",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    run_to_end(q)
    return read_batches(spark, f"{base}/predictions", prediction_schema())
