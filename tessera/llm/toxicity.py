"""Toxicity of documents, seen through disguises such as ``1d10t``, ``i d i o t`` or ``idiooot``.

A disguised word is a noisy version of a plain one: letters stand as look-alike signs,
are repeated, or have separators between them. Each sign opens a few choices, and the
Viterbi path through them that a character language model finds likeliest is the restored
word. The model is counted on all documents.

Restored words are scored by their shares of toxic documents in a labelled sample: whole
words and their beginnings, which also catch inflected forms never seen with a label.
A document's score rests on its two worst words, mostly on the second, since one suspicious
word is often chance. A word seen often and nearly always in toxic documents counts alone.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import packed
from tessera.llm.memo import PieceMemo, forget_last_used, last_used
from tessera.llm.near_duplicates import shingle_set
from tessera.sources.tables import read_table

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e"}
_LETTERS = 27  # a to z, and 0 for everything else
_CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 for b in range(256)], np.int32)
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_SPACED_SOMEWHERE = re.compile(r" \S \S(?!\S)")
_GAP = "\0"  # between spaced letters, where a word may end
_WORST_TWO = (0.1, 0.9)
_END = re.compile(r"[^\w]+$|_+$")
_START = re.compile(r"^[^\w@$€]+")


@dataclass(frozen=True)
class ToxicityRules:
    """``max_labelled`` bounds the labelled documents that are learned from, ``max_features`` the words and beginnings kept.

    ``doubt`` is the number of average documents added to the counts of each feature, so that few
    sightings prove little. Beginnings have ``prefixes`` letters. Documents are rejected from ``limit`` on.
    A whole word, not a beginning, whose share of toxic documents reaches ``sure`` despite the doubt is
    enough alone: that takes about 30 sightings, all of them toxic.
    """

    max_labelled: int = 20_000
    max_features: int = 20_000
    doubt: float = 12.0
    prefixes: tuple[int, ...] = (4, 5, 6)
    limit: float = 0.3
    sure: float = 0.75


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after the two before it, from the texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_last_used()
        for batch in batches:
            total = np.zeros(_LETTERS**3, np.int64)
            for k in range(0, len(batch), 64):
                text = " ".join(t or "" for t in batch.column(0)[k : k + 64].to_pylist())
                c = _CODES[np.frombuffer(f"  {text} ".encode(), np.uint8)]
                total += np.bincount((c[:-2] * _LETTERS + c[1:-1]) * _LETTERS + c[2:], minlength=len(total))
            seen = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    counts = np.full(_LETTERS**3, 0.5)
    # at most one row for each triple of letters
    for r in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[r["place"]] += r["n"]
    counts = counts.reshape(-1, _LETTERS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


class Restorer:
    """Finds the plain form of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def choices(self, sign: str, length: int) -> list[str]:
        """What a run of one sign may stand for."""
        if sign == _GAP:
            return ["", " "]
        letters = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
        if not letters:
            return [""]  # a separator
        return [x * n for x in letters for n in ((1, 2) if length > 1 else (1,))]

    def decode(self, word: str) -> str:
        """The likeliest path through the choices of each run of signs."""
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        runs = [(m[1], m.end() - m.start()) for m in re.finditer(r"(.)\1*", word, re.S)]
        for sign, length in runs:
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in best.items():
                for choice in self.choices(sign, length):
                    x, y, s = a, b, score
                    for letter in choice:
                        c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        s += self.model[x * _LETTERS + y][c]
                        x, y = y, c
                    if (x, y) not in reached or reached[x, y][0] < s:
                        reached[x, y] = (s, (path, choice))
            best = reached
        _, path = max(((score + self.model[a * _LETTERS + b][0], path) for (a, b), (score, path) in best.items()), key=lambda x: x[0])
        parts = []
        while path:
            path, choice = path
            parts.append(choice)
        return "".join(reversed(parts))

    def restore(self, piece: str) -> str:
        """Plain lower-case word of a piece between spaces, or several of spaced letters; empty if it has no letter."""
        word = self.trimmed(piece)
        if word.isalpha() and not re.search(r"(.)\1", word):
            return word
        return self.decode(word) if any(map(str.isalpha, word)) else ""

    def readings(self, piece: str) -> list[list[str]]:
        """For each word of a piece what it may be: the restored word, and one of letters only also as written."""
        written, restored = self.trimmed(piece), self.restore(piece).split()
        return [[written, *restored]] if written.isalpha() and restored != [written] else [[word] for word in restored]

    @staticmethod
    def trimmed(piece: str) -> str:
        return _END.sub("", _START.sub("", piece)).lower()

    @staticmethod
    def pieces(text: str, gap: str = "") -> list[str]:
        """The pieces between spaces, with letters that stand alone in a row joined by ``gap`` to one piece."""
        if _SPACED_SOMEWHERE.search(text):
            text = _SPACED.sub(lambda m: m[0].replace(" ", gap), text)
        return text.split()


def features(word: str, prefixes: tuple[int, ...]) -> list[str]:
    """A word and, marked by a hyphen, its beginnings."""
    return [word, *(word[:n] + "-" for n in prefixes if len(word) >= n)] if len(word) > 2 else []


def word_features(readings: list[str], prefixes: tuple[int, ...]) -> list[tuple[str, str]]:
    """Features of a word with the reading each is from; a further reading counts only as a whole word."""
    return [(f, word) for k, word in enumerate(readings) for f in features(word, () if k else prefixes)]


@dataclass(frozen=True)
class ToxicityModel:
    """``letters`` as by `letter_model`; ``shares`` of toxic documents by feature. Models differ by ``name``."""

    letters: np.ndarray = field(repr=False, compare=False)
    shares: dict[str, float] = field(repr=False, compare=False)
    rules: ToxicityRules
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rules: ToxicityRules = ToxicityRules()) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of some documents.

    Of more labels than ``max_labelled``, those with the smallest hash of their id count.
    Near copies count once, else their chance words would pass for toxic ones.
    """
    letters = letter_model(docs)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rules.max_labelled)
    )
    same = F.array_min(shingle_set(F.col("text"), 3))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("same", same).dropDuplicates(["same"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_last_used()
        restorer, known = Restorer(letters), PieceMemo(lambda pieces: ([f for word in restorer.readings(p) for f, _ in word_features(word, rules.prefixes)] for p in pieces))
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pieces = set(restorer.pieces(text or "", _GAP))
                found = known.look_up(pieces)
                seen[toxic > 0].update({f for p in pieces for f in found[p]})
                seen[toxic > 0][""] += 1
            for toxic, counts in enumerate(seen):
                for names in (list(counts)[k : k + 50_000] for k in range(0, len(counts), 50_000)):
                    n = pa.array([counts[f] for f in names], pa.int64())
                    zero = pa.array([0] * len(names), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *((zero, n) if toxic else (n, zero))], ["feature", "clean", "toxic"])

    counts = (
        sample.select("text", "toxic")
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("feature = '' or toxic > 1 and toxic > clean")
        .orderBy(F.col("feature") != "", F.desc(F.col("toxic") / (F.col("clean") + F.lit(rules.doubt) + F.col("toxic"))), "feature")
        .limit(rules.max_features + 1)
        .collect()
    )
    if not counts:
        return ToxicityModel(letters, {}, rules)
    everything, *rest = counts
    usual = everything["toxic"] / (everything["toxic"] + everything["clean"])
    shares = {r["feature"]: (r["toxic"] + rules.doubt * usual) / (r["toxic"] + r["clean"] + rules.doubt) for r in rest}
    return ToxicityModel(letters, shares, rules)


def _judge(model: ToxicityModel) -> PieceMemo[tuple[tuple[float, str], ...]]:
    """The telling words of a piece with their shares."""
    restorer, shares, prefixes = Restorer(model.letters), model.shares, model.rules.prefixes

    def judge(piece: str) -> tuple[tuple[float, str], ...]:
        judged = (max(((shares.get(f, 0.0), w) for f, w in word_features(word, prefixes)), default=(0.0, "")) for word in restorer.readings(piece))
        return tuple([j for j in judged if j[0]])  # most are empty, and all empty tuples are one object

    return PieceMemo(lambda pieces: map(judge, pieces))


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct column of ``score`` (0 to 1) and ``words``, the two restored words it comes from.

    Texts without a telling word, also null and empty ones, score 0.
    """

    @F.arrow_udf("struct<score: double, words: array<string>>")
    def scored(texts: pa.Array) -> pa.Array:
        known, shares = last_used(_judge, model), model.shares

        def score(worst: list[tuple[float, str]], words: set[tuple[float, str]]) -> float:
            alone = max((shares.get(word, 0.0) for _, word in words), default=0.0)
            return alone if alone >= model.rules.sure else sum(x * share for x, (share, _) in zip(_WORST_TWO, worst, strict=False))

        rows = []
        for t in texts:
            pieces = set(Restorer.pieces(t.as_py() or "", _GAP))
            found = known.look_up(pieces)
            words = {j for p in pieces for j in found[p]}
            worst = heapq.nlargest(2, words)
            rows.append((score(worst, words), [word for _, word in worst]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in rows], pa.float64()), pa.array([w for _, w in rows], pa.list_(pa.string()))], ["score", "words"])

    return scored(text)


def without_toxic_documents(docs: DataFrame, labels: DataFrame, rules: ToxicityRules = ToxicityRules()) -> DataFrame:
    """The documents that score below the limit, with their own columns.

    Null and empty texts stay, as do repeated rows; an empty table gives no rows.
    """
    model = learn_toxicity(docs, labels, rules)
    return packed(docs).where(score_toxicity(F.col("doc.text"), model)["score"] < rules.limit).select("doc.*")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from three quarters of ``labels``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~is_held_out(F.col("doc_id")))
    rules = ToxicityRules()
    scored = docs.select("doc_id", score_toxicity(F.col("text"), learn_toxicity(docs, labels, rules)).alias("t"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "t.score",
        (F.col("t.score") >= rules.limit).cast("int").alias("predicted"),
        F.array_join("t.words", " ").alias("words"),
    )
