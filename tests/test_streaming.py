"""Streams stopped and restarted part-way give exactly the batch results."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.sources.posts import POST_COLUMNS, current_posts, read_current_table
from tessera.sources.specimens import PARSED_COLUMNS, REJECT_COLUMNS, parse_lines, reject_lines
from tessera.streaming.common import read_batches, run_to_end
from tessera.streaming.posts import (
    read_daily_counts,
    start_posts_upsert,
    start_topic_daily_counts,
    utc_day,
)
from tessera.streaming.specimens import parsed_schema, reject_schema, start_specimen_ingest


def _stage(df, order_col, landing, parts, first):
    """Write slices of ``df`` in ``order_col`` order as files in ``landing``;
    returns the writer for the remaining slices."""
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))

    def write(i):
        path = os.path.join(landing, f"slice-{i:03d}")
        ordered.filter(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(path)

    for i in range(first):
        write(i)
    return write


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_specimen_ingest_restarts(spark, sf001, out_dir):
    lines = spark.read.parquet(f"{sf001}/specimen_lines.parquet")
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    write = _stage(lines, "received_at", landing, 4, 2)
    args = (f"{landing}/*", lines.schema, f"{out_dir}/parsed", f"{out_dir}/quarantine", f"{out_dir}/ck")
    run_to_end(start_specimen_ingest(spark, *args, max_files_per_trigger=1))
    write(2)
    write(3)
    run_to_end(start_specimen_ingest(spark, *args, max_files_per_trigger=1))
    run_to_end(start_specimen_ingest(spark, *args))  # nothing new: no duplicates
    got = read_batches(spark, f"{out_dir}/parsed", parsed_schema(spark))
    rej = read_batches(spark, f"{out_dir}/quarantine", reject_schema())
    assert _rows(got, PARSED_COLUMNS) == _rows(parse_lines(lines), PARSED_COLUMNS)
    assert _rows(rej, REJECT_COLUMNS) == _rows(reject_lines(lines), REJECT_COLUMNS)


def test_posts_upsert_and_counts_restart(spark, data_dir, out_dir):
    posts = spark.read.parquet(f"{data_dir}/odd/posts.parquet")
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    write = _stage(posts, "ingested_at", landing, 5, 3)
    up = (f"{landing}/*", posts.schema, f"{out_dir}/current", f"{out_dir}/ck_upsert")
    cnt = (f"{landing}/*", posts.schema, f"{out_dir}/counts", f"{out_dir}/ck_counts")
    run_to_end(start_posts_upsert(spark, *up, max_files_per_trigger=1))
    run_to_end(start_topic_daily_counts(spark, *cnt, max_files_per_trigger=2))
    write(3)
    write(4)
    run_to_end(start_posts_upsert(spark, *up, max_files_per_trigger=1))
    run_to_end(start_topic_daily_counts(spark, *cnt, max_files_per_trigger=2))
    got = read_current_table(spark, f"{out_dir}/current")
    assert _rows(got, POST_COLUMNS) == _rows(current_posts(posts), POST_COLUMNS)
    want = posts.groupBy(utc_day(F.col("posted_at")).alias("day"), "topic").count()
    counts = read_daily_counts(spark, f"{out_dir}/counts")
    assert _rows(counts, ["day", "topic", "n_rows"]) == _rows(want, ["day", "topic", "count"])


def test_scoring_stream_restarts_and_matches_batch(spark, sf001, out_dir):
    from pyspark.ml import PipelineModel

    from tessera.plans.species import fit_species_tree
    from tessera.streaming.specimens import prediction_schema, start_specimen_scoring

    run = fit_species_tree(spark, sf001, out_dir)
    lines = spark.read.parquet(f"{sf001}/specimen_lines.parquet")
    landing = os.path.join(out_dir, "landing-scoring")
    os.makedirs(landing)
    write = _stage(lines, "received_at", landing, 3, 1)
    args = (f"{landing}/*", lines.schema, f"{run.base}/model", f"{out_dir}/preds",
            f"{out_dir}/quarantine-scoring", f"{out_dir}/ck-scoring")
    run_to_end(start_specimen_scoring(spark, *args, max_files_per_trigger=1))
    write(1)
    write(2)
    run_to_end(start_specimen_scoring(spark, *args, max_files_per_trigger=1))
    got = read_batches(spark, f"{out_dir}/preds", prediction_schema())
    batch = PipelineModel.load(f"{run.base}/model").transform(parse_lines(lines))
    cols = ["file_name", "line_no", "received_at", "species", "predicted_species"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_tfidf_stream_restarts(spark, data_dir, out_dir):
    from tessera.functions.text import tokens
    from tessera.operators.text_features import hashing_tf_long, tfidf_long
    from tessera.streaming.posts import fit_slot_weights, start_posts_tfidf

    posts = spark.read.parquet(f"{data_dir}/odd/posts.parquet")
    cut = "2026-07-01"
    weights = fit_slot_weights(spark, posts.filter(F.col("ingested_at") < F.to_timestamp(F.lit(cut))),
                               f"{out_dir}/weights")
    landing = os.path.join(out_dir, "landing-tfidf")
    os.makedirs(landing)
    write = _stage(posts, "ingested_at", landing, 4, 2)
    args = (f"{landing}/*", posts.schema, weights, f"{out_dir}/tfidf", f"{out_dir}/ck-tfidf")
    run_to_end(start_posts_tfidf(spark, *args, since=cut, max_files_per_trigger=1))
    write(2)
    write(3)
    run_to_end(start_posts_tfidf(spark, *args, since=cut, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out_dir}/tfidf")
    later = posts.filter(F.col("ingested_at") >= F.to_timestamp(F.lit(cut))).select(
        "post_id", "ingested_at", tokens("body").alias("tokens"))
    want = tfidf_long(hashing_tf_long(later, "tokens", ["post_id", "ingested_at"]), weights)
    cols = ["post_id", "ingested_at", "slot", "tf", "weight"]
    assert _rows(got, cols) == _rows(want, cols)
