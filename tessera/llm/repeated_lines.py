"""Dropping lines that many documents share, such as menus, footers and notices.

1. Every long enough line becomes a 64-bit hash of its folded text. Hashes are counted over
   all documents, together with the largest id that has them.
2. The distinct hashes found in enough documents are dealt to shards of bounded size. Each
   shard gets a minimal perfect hash: it numbers the shard's n hashes from 0 to n - 1 in a
   few bits each, so that fingerprints, counts and keepers are plain arrays without gaps.
3. Documents probe these arrays with their lines' hashes. Executors hold all arrays as long
   as these are small, which one pass over the texts then needs. Beyond that, hashes travel
   to the task that holds their shard.

Lines themselves are never shuffled, sorted or joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import cogrouped, packed
from tessera.session import saved
from tessera.sources.tables import read_table

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass(frozen=True)
class LineRules:
    """Lines of at least ``min_chars`` characters in at least ``min_docs`` documents are dropped.

    Arrays of up to ``keys_in_memory`` common lines, 20 bytes each, are sent to every
    executor. ``keys_per_shard`` and ``questions_per_task`` bound the memory of one task.
    """

    min_chars: int = 40
    min_docs: int = 5
    keys_in_memory: int = 3_000_000
    keys_per_shard: int = 20_000
    questions_per_task: int = 100_000


class PerfectHash:
    """Numbers ``n`` distinct 64-bit keys from 0 to ``n - 1``.

    Keys are thrown on a row of bits twice as long as there are keys. Those that land alone
    set their bit; the others try again on a shorter row, until none is left. A key's number
    is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.cumsum(bits) - 1

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        rows: list[np.ndarray] = []
        while len(keys):
            places = PerfectHash._places(keys, len(rows), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            rows.append(alone)
            keys = keys[~alone[places]]
        return PerfectHash([len(r) for r in rows], np.concatenate([np.zeros(0, bool), *rows]))

    @staticmethod
    def _places(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        """Where keys land on a row, by the splitmix64 finaliser."""
        x = keys + np.uint64((row + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that was not in ``build``, -1 or any number."""
        found = np.full(len(keys), -1)
        open_, start = np.arange(len(keys)), 0
        for row, size in enumerate(self.sizes):
            at = start + self._places(keys[open_], row, size)
            hit = self.bits[at]
            found[open_[hit]] = self.ranks[at[hit]]
            open_, start = open_[~hit], start + size
        return found


def line_hashes(text: bytes, min_chars: int) -> Iterator[tuple[int, int]]:
    """Place and hash of every line with ``min_chars`` characters, outer white space and the case of A-Z left out."""
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(SPACE).lower()  # bytes: only A-Z change
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                yield i, xxhash.xxh3_64_intdigest(key)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line`` for each document and different long line; ``line`` is its hash. Rows without an id have none."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            lines = [np.fromiter({h for _, h in line_hashes(t, min_chars)}, np.uint64) for t in texts]
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(lines)), [len(x) for x in lines])))
            yield pa.record_batch([ids, pa.array(np.concatenate([np.zeros(0, np.uint64), *lines]).view(np.int64))], ["doc_id", "line"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(hashes, "doc_id long, line long")


class Shard:
    """Arrays of a shard's common lines, in the order of their perfect hash.

    Fingerprints are whole hashes, as most lines asked for are not common and must not be
    taken for one that is.
    """

    SCHEMA = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, keepers binary"

    def __init__(self, row: dict):
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        self.hash = PerfectHash(row["sizes"], bits)
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        self.counts = np.frombuffer(row["counts"], np.uint32)
        self.keepers = np.frombuffer(row["keepers"], np.int64)

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        """The row of one shard, from its ``shard, line, n, keeper``."""
        keys = lines["line"].to_numpy().view(np.uint64)
        numbered = PerfectHash.build(keys)
        order = np.argsort(numbered.number(keys))
        row = {
            "shard": lines["shard"][0].as_py(),
            "sizes": numbered.sizes,
            "bits": np.packbits(numbered.bits).tobytes(),
            "fingerprints": keys[order].tobytes(),
            "counts": np.minimum(lines["n"].to_numpy()[order], 2**32 - 1).astype(np.uint32).tobytes(),
            "keepers": lines["keeper"].to_numpy()[order].tobytes(),
        }
        return pa.table({k: [v] for k, v in row.items()})

    def lost(self, lines: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """In how many documents each line stands, if it is common and its document is not the one that keeps it; else 0."""
        at = self.hash.number(lines)
        goes = (at >= 0) & (self.fingerprints[at] == lines) & (self.keepers[at] != doc_ids)
        return np.where(goes, self.counts[at], 0).astype(np.int64)


def _cleaned(texts: list[bytes], lines: list[list[tuple[int, int]]], lost: Iterator[int]) -> pa.Array:
    """The texts without their lost lines. ``lost`` has a number for each of the ``lines``, 0 for one that stays."""
    rows = []
    for text, hashed in zip(texts, lines):
        gone = {place: n for (place, _), n in zip(hashed, lost) if n}
        parts = text.split(b"\n")
        kept = b"\n".join(part for i, part in enumerate(parts) if i not in gone) if gone else text
        rows.append((kept, len(parts), len(gone), max(gone.values(), default=None)))
    types = {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64(), "most_shared": pa.int64()}
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types.values())]
    return pa.StructArray.from_arrays([columns[0].cast(pa.string()), *columns[1:]], list(types))


CLEANED = "text string, n_lines long, n_dropped long, most_shared long"


def _probed_in_memory(docs: DataFrame, arrays: DataFrame, n_shards: int, rules: LineRules) -> DataFrame:
    """Documents look their lines up in arrays that every executor holds."""
    stored = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in arrays.collect()])  # at most keys_in_memory lines

    @F.arrow_udf(CLEANED)
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard(row) for row in stored.value}
        for texts, ids in batches:
            texts = texts.cast(pa.binary()).to_pylist()
            lines = [list(line_hashes(t, rules.min_chars)) for t in texts]
            keys = np.array([h for found in lines for _, h in found], np.uint64)
            owner = np.repeat(np.arange(len(lines)), [len(found) for found in lines])
            doc_ids, known = ids.fill_null(0).to_numpy()[owner], ids.is_valid().to_numpy(zero_copy_only=False)[owner]
            place, lost = keys.view(np.int64) % n_shards, np.zeros(len(keys), np.int64)
            for k in np.unique(place[known]):
                if k in shards:
                    here = known & (place == k)
                    lost[here] = shards[k].lost(keys[here], doc_ids[here])
            yield _cleaned(texts, lines, iter(lost.tolist()))

    return docs.select("doc", cleaned("text", "doc_id").alias("result"))


def _probed_by_shard(docs: DataFrame, arrays: DataFrame, n_shards: int, rules: LineRules) -> DataFrame:
    """Hashes travel to the task that holds their shard, and the lost ones back to their document.

    A shard that is asked for often, as it holds a very common line, is copied for several tasks.
    """
    shard = F.pmod("line", F.lit(n_shards))
    hashed = saved(hashed_lines(docs, rules.min_chars).withColumn("shard", shard), "repeated_lines")
    copies = saved(hashed.groupBy("shard").agg(F.ceil(F.count("*") / rules.questions_per_task).alias("copies")), "repeated_lines")
    asked = arrays.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    questions = hashed.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies"))

    def probe(questions: pa.Table, arrays: pa.Table) -> pa.Table:
        lost = np.zeros(len(questions), np.int64)
        if len(questions) and len(arrays):
            lost = Shard(arrays.to_pylist()[0]).lost(questions["line"].to_numpy().view(np.uint64), questions["doc_id"].to_numpy())
        return questions.select(["doc_id", "line"]).append_column("n", pa.array(lost)).filter(pa.array(lost > 0))

    found = cogrouped(questions, asked, "shard", "copy").applyInArrow(probe, "doc_id long, line long, n long")
    lost = saved(found.groupBy("doc_id").agg(F.collect_set(F.struct("line", "n")).alias("lost")), "repeated_lines")

    @F.arrow_udf(CLEANED)
    def cleaned(texts: pa.Array, lost: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        gone = [{x["line"] % 2**64: x["n"] for x in found or ()} for found in lost.to_pylist()]
        lines = [list(line_hashes(t, rules.min_chars)) if found else [] for t, found in zip(texts, gone)]
        return _cleaned(texts, lines, (found.get(h, 0) for found, hashed in zip(gone, lines) for _, h in hashed))

    return docs.join(lost, "doc_id", "left").select("doc", cleaned("text", "lost").alias("result"))


def without_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Each document without the lines that many documents share.

    Returns ``doc`` (the input row as a struct), ``text`` (what stays), ``n_lines`` (before),
    ``n_dropped`` and ``most_shared`` (in how many documents the most common dropped line
    stands; null if none was). A shared line stays, with all its repeats, in the document
    with the largest id. A null or empty text is one empty line. Rows without an id lose
    nothing and are not counted; rows that share an id count one by one and lose the same lines.
    """
    rows = packed(docs).select("doc", F.col("doc.doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc.text").cast("string"), F.lit("")).alias("text"))
    counts = hashed_lines(rows, rules.min_chars).groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    common = saved(counts.where(F.col("n") >= rules.min_docs), "repeated_lines")
    n_common = common.count()
    n_shards = max(1, -(-n_common // rules.keys_per_shard))
    arrays = saved(common.withColumn("shard", F.pmod("line", F.lit(n_shards))).groupBy("shard").applyInArrow(Shard.build, Shard.SCHEMA), "repeated_lines")
    probed = _probed_in_memory if n_common <= rules.keys_in_memory else _probed_by_shard
    return probed(rows, arrays, n_shards, rules).select("doc", "result.*")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table without lines of 40 characters that five documents share, as counts and digests."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_shared")
