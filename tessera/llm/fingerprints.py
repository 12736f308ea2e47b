"""Document fingerprints that stay alike under edits.

A shared random walk reads the text: at each step a fixed random bit, drawn for the step
and the character, says whether to move on. Two texts read by the same walk fall into step
again soon after an insertion or deletion, so few edits change few places of what is read,
and edit distance becomes Hamming distance. Long texts are read in blocks, all at once.

The fingerprint samples places of this reading, one hexadecimal digit each. Which places
is fixed by the length of the text alone, and changes little for texts of similar length.
So the share of equal digits estimates how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import star_edges
from tessera.session import saved
from tessera.sources.tables import read_table

SAMPLES = 256
_BLOCK = 256
_STEPS = 2 * _BLOCK  # a walk moves on at every second step
_LANES = 8192
_DRAW = np.random.default_rng(2016)
_MOVES = _DRAW.integers(0, 2, (_STEPS, 256), dtype=np.int32)
_MOVES[:, 0] = 0  # class 0 stands after the last character, where walks wait


def _records() -> np.ndarray:
    """For each sample its possible places, ascending. The last one below n is uniform over a text of n characters."""
    places = np.zeros((SAMPLES, 80), np.int64)
    for k in range(1, places.shape[1]):
        places[:, k] = np.minimum(np.ceil((places[:, k - 1] + 1) / _DRAW.random(SAMPLES)), 2**61)
    return places


_PLACES = _records()


def read_blocks(blocks: np.ndarray) -> np.ndarray:
    """What the walks over blocks of character classes read at each step."""
    lanes = np.arange(len(blocks)) * blocks.shape[1]
    flat, at = blocks.ravel(), np.zeros(len(blocks), np.int64)
    read = np.empty((_STEPS, len(blocks)), np.uint8)
    for step in range(_STEPS):
        read[step] = seen = flat[lanes + at]
        at += _MOVES[step][seen]
    return read


def fingerprints(texts: list[str]) -> list[str]:
    """A string of hexadecimal digits for each text; empty for an empty text."""
    digits = np.zeros((len(texts), SAMPLES), np.uint8)
    waiting: list[tuple[int, np.ndarray]] = []

    def walk() -> None:
        read = read_blocks(np.concatenate([blocks for _, blocks in waiting]))
        first = 0
        for i, blocks in waiting:
            place = _PLACES[np.arange(SAMPLES), (_PLACES < len(texts[i])).sum(axis=1) - 1]
            lane, step = first + place // _BLOCK, place % _BLOCK * 2
            some = [read[np.maximum(step - back, 0), lane].astype(np.uint32) for back in (0, 3, 6)]
            digits[i] = ((some[0] * 961 + some[1] * 31 + some[2]) * np.uint32(2654435761)) >> np.uint32(28)
            first += len(blocks)
        waiting.clear()

    held = 0
    for i, text in enumerate(texts):
        if text:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            blocks = np.zeros((-(-len(codes) // _BLOCK), _BLOCK + 1), np.uint8)
            padded = np.zeros(len(blocks) * _BLOCK, np.uint8)
            padded[: len(codes)] = ((codes * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(255) + np.uint32(1)
            blocks[:, :_BLOCK] = padded.reshape(-1, _BLOCK)
            waiting.append((i, blocks))
            held += len(blocks)
            if held >= _LANES:
                walk()
                held = 0
    if waiting:
        walk()
    marks = np.frombuffer(b"0123456789abcdef", np.uint8)[digits]
    return [marks[i].tobytes().decode() if text else "" for i, text in enumerate(texts)]


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, about 0 for those of unrelated texts."""
    if not a or not b:
        return float(a == b)
    equal = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return float(max(0.0, (equal - 1 / 16) / (15 / 16)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as an empty one."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints([t.as_py() or "" for t in texts]), pa.string())

    return prints(text)


def near_pairs(docs: DataFrame, least: float = 0.8, band: int = 8) -> DataFrame:
    """Pairs ``a, b`` of fingerprints, of ``docs`` (``doc_id, text``), with their ``likeness`` from ``least`` on.

    Fingerprints that agree in a band of digits are candidates, linked to the smallest key
    of their bucket, and confirmed on the whole fingerprint. ``a`` and ``b`` are the smallest ids
    of documents with these fingerprints.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text")).alias("print")).where("print != ''").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("print", k + 1, band)) for k in range(0, SAMPLES, band)))
    stored = saved(prints.select(F.xxhash64("print").alias("key"), F.lit(1).alias("n"), "doc_id", "print", bands.alias("bands")), "fingerprints")

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.float64())

    left, right = (stored.select(F.col("key").alias(s), F.col("doc_id").alias(f"{s}_id"), F.col("print").alias(f"{s}_print")) for s in "ab")
    pairs = star_edges(stored).join(left, "a").join(right, "b")
    return pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), alike("a_print", "b_print").alias("likeness")).where(F.col("likeness") >= least)


_COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(rows: list[tuple[int | None, str, str]], following: list[tuple[str, str]]) -> list[tuple]:
    """Rows ``(doc_id, text, fingerprint)`` against the text and fingerprint of the document after each."""
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for (_, text, _), (after, _) in zip(rows, following, strict=True)]
    return [
        (i, len(text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(), own, new_print, likeness(own, new_print), likeness(own, after_print))
        for (i, text, own), (_, after_print), new, new_print in zip(rows, following, edited, fingerprints(edited), strict=True)
    ]


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document.

    Documents follow each other by descending ``doc_id``, null last, and the first follows the
    last; equal ids are in the order of a hash of their texts. The edited copy has the last third
    of its characters replaced by the first ones of the next document.

    The texts are sorted once, over all tasks. Only the document at the end of each task's
    range waits for the first one of the next range.
    """
    names = [c.split()[0] for c in _COMPARED.split(", ")]
    schema = pa.schema(dict(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()], strict=True)) | {"part": pa.int32(), "first": pa.string(), "last": pa.string()})

    def table(rows: list[tuple], **more: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) | more for r in rows], schema)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.slice(k, 1000)
                texts = [t or "" for t in some.column(1).to_pylist()]
                if texts and not rows:
                    yield table([(None,) * len(names)], part=part, first=texts[0])
                rows += zip(some.column(0).to_pylist(), texts, fingerprints(texts), strict=True)
                yield table(_compared(rows[:-1], [(text, own) for _, text, own in rows[1:]]), part=part)
                rows = rows[-1:]
        for i, text, _ in rows:
            yield table([(i, *(None,) * (len(names) - 1))], part=part, last=text)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, after = (c.to_pylist() for c in batch.columns)
            rows = list(zip(ids, texts, fingerprints(texts), strict=True))
            yield table(_compared(rows, list(zip(after, fingerprints(after), strict=True)))).select(names)

    in_order = docs.select("doc_id", "text").repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), F.xxhash64("text"))
    stored = saved(in_order.mapInArrow(neighbours, f"{_COMPARED}, part int, first string, last string"), "fingerprints")
    ranges = Window.orderBy("part")  # one row for each range
    starts = stored.where("first is not null").select(
        "part", F.coalesce(F.lead("first").over(ranges), F.first("first").over(ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after")
    )
    waiting = stored.where("last is not null").join(starts, "part").select("doc_id", "last", "after")
    return stored.where("first is null and last is null").select(names).union(waiting.mapInArrow(ends, _COMPARED))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, each compared with an edited copy and with the next document."""
    return compared_with_edits(read_table(spark, source_dir, "documents"))
