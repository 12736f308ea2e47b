"""Streaming jobs over arriving posts.

- ``start_posts_upsert`` merges each micro-batch into the current-posts table
  by ``post_id``; the merge rule is idempotent, so older versions arriving
  late and replays change nothing, and a retried batch is applied once.
- ``start_posts_tfidf`` weights every arriving row with slot weights fitted
  once on earlier posts (a stream-static join against a 2,000-row table) and
  appends long-form rows to a file sink, whose commit log makes output
  exactly-once.
- ``start_topic_daily_counts`` keeps a running count per posting day and
  topic in checkpointed state. No watermark is set, so late rows still count
  in their day; the state holds one row per day and topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.text import tokens
from tessera.operators.text_features import NUM_SLOTS, hashing_tf_long, idf_table
from tessera.plans.topics import duckdb_slots, duckdb_tokens
from tessera.functions.hashing import utc_instant
from tessera.session import run_dir
from tessera.sources.posts import current_bodies, merge_into_current, read_current_table
from tessera.sources.tables import read_schema, read_table
from tessera.streaming.common import (
    read_batches_with_id,
    read_stream,
    run_to_end,
    start,
    table_glob,
    write_batch,
)

CURRENT_DDL = (
    "post_id bigint, channel_id bigint, topic string, body string, posted_at timestamp, "
    "ingested_at timestamp"
)
TFIDF_DDL = "post_id bigint, ingested_at timestamp, slot int, tf bigint, weight double"
COUNT_DDL = "day date, topic string, n_rows bigint"


# --- upsert ---------------------------------------------------------------------------------


def start_posts_upsert(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert arriving posts into the current-posts table at ``table_dir``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, batch, table_dir, f"{int(batch_id):012d}")

    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    return start(stream.writeStream.foreachBatch(apply), checkpoint_dir, trigger)


def posts_stream_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``posts`` table into a fresh current-posts table; returns it."""
    base = run_dir(spark, "posts_stream_upsert", out_dir)
    q = start_posts_upsert(
        spark, table_glob(source_dir, "posts"), read_schema(spark, source_dir, "posts"),
        f"{base}/current", f"{base}/checkpoint",
    )
    run_to_end(q)
    table = read_current_table(spark, f"{base}/current")
    return table if table is not None else spark.createDataFrame([], CURRENT_DDL)


# --- TF-IDF ---------------------------------------------------------------------------------


def fit_slot_weights(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Fit slot weights on the current versions of ``posts`` and save them."""
    docs = current_bodies(posts).select("post_id", tokens("body").alias("tokens"))
    tf = hashing_tf_long(docs, "tokens", ["post_id"], NUM_SLOTS)
    idf_table(spark, tf, docs.count(), NUM_SLOTS).write.parquet(path)
    return spark.read.parquet(path)


def start_posts_tfidf(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    weights: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    since: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append ``post_id, ingested_at, slot, tf, weight`` for every arriving
    row (optionally only rows ingested at or after ``since``)."""
    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    if since:
        stream = stream.filter(F.col("ingested_at") >= utc_instant(since))
    docs = stream.select("post_id", "ingested_at", tokens("body").alias("tokens"))
    tf = hashing_tf_long(docs, "tokens", ["post_id", "ingested_at"], NUM_SLOTS)
    w = F.broadcast(weights.select("slot", "idf"))
    out = (
        tf.join(w, "slot")
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .filter((F.col("tf") > 0) & (F.col("weight") != 0.0))
        .select("post_id", "ingested_at", "slot", "tf", "weight")
    )
    writer = out.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return start(writer, checkpoint_dir, trigger)


def posts_stream_tfidf(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, cutoff: str = "2026-07-01"
) -> DataFrame:
    """Fit slot weights once on posts ingested before ``cutoff``, then weight
    the later rows of ``posts`` as a stream; returns the appended rows."""
    base = run_dir(spark, "posts_stream_tfidf", out_dir)
    earlier = read_table(spark, source_dir, "posts").filter(
        F.col("ingested_at") < utc_instant(cutoff))
    weights = fit_slot_weights(spark, earlier, f"{base}/slot_weights")
    q = start_posts_tfidf(
        spark, table_glob(source_dir, "posts"), read_schema(spark, source_dir, "posts"),
        weights, f"{base}/tfidf", f"{base}/checkpoint", since=cutoff,
    )
    run_to_end(q)
    return spark.read.schema(TFIDF_DDL).parquet(f"{base}/tfidf")


# --- daily topic counts ------------------------------------------------------------------------


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86400 * 1000000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def start_topic_daily_counts(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    counts_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running ``day, topic, n_rows`` of arrivals; each micro-batch writes the
    groups it changed."""
    stream = read_stream(spark, source_path, schema, max_files_per_trigger)
    counts = stream.groupBy(utc_day(F.col("posted_at")).alias("day"), F.col("topic")).agg(
        F.count(F.lit(1)).alias("n_rows"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply)
    return start(writer, checkpoint_dir, trigger)


def read_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest count of every (day, topic) written so far."""
    updates = read_batches_with_id(spark, counts_dir, ["day", "topic", "n_rows"])
    if updates is None:
        return spark.createDataFrame([], COUNT_DDL)
    latest = F.max_by(F.col("n_rows"), F.col("batch_id")).alias("n_rows")
    return updates.groupBy("day", "topic").agg(latest)


def topic_daily_counts_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the ``posts`` table's rows per posting day and topic as a stream."""
    base = run_dir(spark, "topic_daily_counts_stream", out_dir)
    q = start_topic_daily_counts(
        spark, table_glob(source_dir, "posts"), read_schema(spark, source_dir, "posts"),
        f"{base}/counts", f"{base}/checkpoint",
    )
    run_to_end(q)
    return read_daily_counts(spark, f"{base}/counts")


# --- result SQL (DuckDB) ------------------------------------------------------------------
# Weights from current versions of the rows ingested before 2026-07-01; every
# later row is weighted on its own, replays included (rid keeps them apart).

POSTS_STREAM_TFIDF_SQL = r"""
    WITH early AS (SELECT * FROM posts WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
    cur AS (
        SELECT post_id, body FROM (
            SELECT post_id, body, row_number() OVER (
                PARTITION BY post_id ORDER BY ingested_at DESC, body DESC NULLS LAST) AS rn
            FROM early)
        WHERE rn = 1),
    ndocs AS (SELECT count(*) AS n FROM cur),
    cur_terms AS (SELECT post_id, unnest(""" + duckdb_tokens("body") + r""") AS term FROM cur),
    later AS (
        SELECT row_number() OVER () AS rid, post_id, ingested_at,
               """ + duckdb_tokens("body") + r""" AS toks
        FROM posts WHERE ingested_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
    later_terms AS (SELECT rid, post_id, ingested_at, unnest(toks) AS term FROM later),
    all_terms AS (SELECT term FROM cur_terms UNION SELECT term FROM later_terms),""" + duckdb_slots("all_terms") + r""",
    dfs AS (
        SELECT s.slot, count(DISTINCT c.post_id) AS df
        FROM cur_terms c JOIN slots s ON c.term = s.term GROUP BY s.slot),
    tfs AS (
        SELECT l.rid, l.post_id, l.ingested_at, s.slot, count(*) AS tf
        FROM later_terms l JOIN slots s ON l.term = s.term
        GROUP BY l.rid, l.post_id, l.ingested_at, s.slot)
    SELECT tfs.post_id, tfs.ingested_at, tfs.slot, tfs.tf,
           tfs.tf * ln((ndocs.n + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS weight
    FROM tfs LEFT JOIN dfs ON tfs.slot = dfs.slot CROSS JOIN ndocs
    WHERE tfs.tf * ln((ndocs.n + 1.0) / (coalesce(dfs.df, 0) + 1.0)) <> 0
"""
