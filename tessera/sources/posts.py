"""Posts: an append log of labelled short texts with edits and replays.

The current version of a post is the row with the latest ``ingested_at``;
among rows that share it, the greatest ``body`` and then the greatest
``topic`` win, nulls counting as least. Exact replays collapse.

That rule is a maximum over a struct, so it is associative, commutative and
idempotent: Spark computes it as a partial aggregate on each partition before
the shuffle (only one row per post and partition crosses the network), and
merging a table with new rows in any number of slices, in any order, or
twice, always gives the same current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_if_present

POST_COLUMNS = ["post_id", "channel_id", "topic", "body", "posted_at", "ingested_at"]

REASON_NULL_TOPIC = "null_topic"
REASON_NULL_BODY = "null_body"


# The order that decides the current version, most significant first.
VERSION_ORDER = ["ingested_at", "body", "topic"]


def current_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``post_id``: its current version.

    ``columns`` limits the output to the listed columns (all six by default);
    only those and the ordering columns are read and carried through the
    shuffle.
    """
    wanted = columns or [c for c in POST_COLUMNS if c != "post_id"]
    rest = [c for c in wanted if c not in VERSION_ORDER and c != "post_id"]
    latest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + rest])).alias("v")
    return posts.groupBy("post_id").agg(latest).select(
        "post_id", *[F.col(f"v.{c}").alias(c) for c in wanted if c != "post_id"]
    )


def current_bodies(posts: DataFrame) -> DataFrame:
    """``post_id, body`` of current versions, for jobs that only read text.

    A tie on ``ingested_at`` goes to the greatest body, so the topic cannot
    change which body is current and is not read.
    """
    latest = F.max(F.struct(F.col("ingested_at"), F.col("body"))).alias("v")
    return posts.groupBy("post_id").agg(latest).select("post_id", F.col("v.body").alias("body"))


def count_posts(posts: DataFrame) -> int:
    """Number of distinct posts, read from the ``post_id`` column alone."""
    return int(posts.agg(F.count_distinct("post_id").alias("n")).first()["n"])


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current-posts table stored under ``table_dir``, or None if empty.

    The table is a folder of merged slices (``slice=<id>``); reading reduces
    them with the current-version rule, so it is always one row per post.
    """
    stored = read_if_present(spark, table_dir)
    return None if stored is None else current_posts(stored.select(*POST_COLUMNS))


def merge_into_current(
    spark: SparkSession, updates: DataFrame, table_dir: str, slice_id: str
) -> None:
    """Merge ``updates`` into the current-posts table at ``table_dir``.

    The updates are first reduced to their own current versions and written
    as the slice ``slice_id``; writing the same slice again replaces it, so a
    retried merge is applied once. Because the merge rule is idempotent, a
    rerun with the same rows under a new slice id also leaves the table
    unchanged. The cost of a merge grows with the updates, not with the table.
    """
    (
        current_posts(updates.select(*POST_COLUMNS))
        .write.mode("overwrite")
        .parquet(f"{table_dir}/slice={slice_id}")
    )


def compact_current(spark: SparkSession, table_dir: str, new_table_dir: str) -> DataFrame:
    """Write the reduced contents of the table at ``table_dir`` as a single
    slice of a new table at ``new_table_dir`` and return it.

    Reads of the new table touch one row per post instead of every merged
    slice. The old table is left as it is; callers switch to the new folder.
    """
    current = read_current_table(spark, table_dir)
    if current is None:
        raise ValueError(f"no current-posts table at {table_dir}")
    current.write.mode("overwrite").parquet(f"{new_table_dir}/slice=compacted")
    return read_current_table(spark, new_table_dir)


def post_rejects(current: DataFrame) -> DataFrame:
    """Current posts that cannot serve as labelled training text.

    ``null_topic`` when the topic is null, else ``null_body`` when the body is
    null. Empty bodies and unusual topics are kept for training.
    """
    reason = F.when(F.col("topic").isNull(), F.lit(REASON_NULL_TOPIC)).when(
        F.col("body").isNull(), F.lit(REASON_NULL_BODY)
    )
    return (
        current.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("post_id", "channel_id", "topic", "body", "reason")
    )


def accepted_posts(current: DataFrame) -> DataFrame:
    """Current posts with both a topic and a body."""
    return current.filter(F.col("topic").isNotNull() & F.col("body").isNotNull())
