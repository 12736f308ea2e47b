"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values, and a
document belongs to the shard of the next point clockwise. A shard takes only as
many documents as its load bound allows; those beyond it continue clockwise to
the next shards with room. With no slack the bounds are equal shares, so shard
sizes differ by at most one row, and adding a shard moves few documents compared
with dealing all of them anew.

Documents are first counted by arc (the stretch of ring before one point). The
ring and these counts have a size fixed by parameters, so the overflow is settled
on the driver; each document then finds its shard from its rank in its arc.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import packed
from tessera.sources.tables import read_table

_MASK = (1 << 64) - 1


def _mix(x: int) -> int:
    """A fixed scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x + 0x9E3779B97F4A7C15) & _MASK
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _MASK
    return x ^ (x >> 31)


@dataclass(frozen=True)
class Ring:
    """Points in ring order, as signed 64-bit hash values, and the shard that owns each."""

    points: list[int]
    owners: list[int]

    @staticmethod
    def build(n_shards: int, virtual_nodes: int) -> Ring:
        nodes = sorted((_mix(_mix(s) ^ v) - (1 << 63), s) for s in range(n_shards) for v in range(virtual_nodes))
        return Ring([p for p, _ in nodes], [s for _, s in nodes])

    def arc(self, position: int) -> int:
        """The point that a position belongs to: the next one clockwise."""
        return bisect.bisect_left(self.points, position) % len(self.points)


def load_bounds(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Most rows of each shard: equal shares, raised by ``slack``."""
    share, more = divmod(n_rows, n_shards)
    return [int((share + (s < more)) * (1 + slack)) for s in range(n_shards)]


def settle_overflow(owners: list[int], counts: list[int], bounds: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each arc go to which shard.

    Returns ``(arc, first_rank, end_rank, shard, first_slot)``. Each shard first takes
    documents of its own arcs in ring order; what finds it full then continues
    clockwise, arc by arc, to the next shard with room.
    """
    filled = [0] * len(bounds)
    pieces, waiting = [], []

    def place(arc: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, bounds[shard] - filled[shard])
        if taken > 0:
            pieces.append((arc, start, start + taken, shard, filled[shard]))
            filled[shard] += taken
        return start + max(taken, 0)

    for arc, n in enumerate(counts):
        start = place(arc, 0, n, owners[arc])
        if start < n:
            waiting.append((arc, start, n))
    for arc, start, end in waiting:
        step = arc
        while start < end:
            step = (step + 1) % len(owners)
            start = place(arc, start, end, owners[step])
    return pieces


def ring_position(doc: Column) -> Column:
    """Place of a document on the ring: a hash of its id and text.

    The text keeps rows apart whose ids are null or repeated.
    """
    return F.xxhash64(doc["doc_id"], doc["text"])


def assign_shards(docs: DataFrame, n_shards: int = 24, virtual_nodes: int = 256, slack: float = 0.0) -> DataFrame:
    """Each document with its shard and its place there.

    Returns ``doc`` (the input row as a struct), ``shard`` and ``slot`` (0, 1, 2, ...
    within the shard). Equal rows are dealt like any others; null ids and texts are
    hashed as such; an empty table gives no rows. ``virtual_nodes`` also bounds the
    work of one task: about one in ``n_shards * virtual_nodes`` rows.
    """
    ring = Ring.build(n_shards, virtual_nodes)
    points = np.array(ring.points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, position.to_numpy()) % len(points), dtype="int32")

    placed = packed(docs).withColumn("position", ring_position(F.col("doc"))).withColumn("arc", arc_of("position"))
    counts = [0] * len(points)
    for row in placed.groupBy("arc").count().collect():  # at most one row for each point of the ring
        counts[row["arc"]] = row["count"]
    pieces = docs.sparkSession.createDataFrame(
        settle_overflow(ring.owners, counts, load_bounds(sum(counts), n_shards, slack)),
        "to_arc int, first_rank long, end_rank long, shard int, first_slot long",
    )
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("position", "doc.doc_id")) - 1
    here = (F.col("arc") == F.col("to_arc")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return (
        placed.withColumn("rank", rank.cast("long"))
        .join(F.broadcast(pieces), here)  # at most n_shards more rows than the ring has points
        .select("doc", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table dealt over 24 shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text"),
    )
    return assign_shards(docs).select(
        "doc.doc_id",
        "doc.size",
        F.col("doc.text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
