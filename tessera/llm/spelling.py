"""Spelling variants: words that differ from another, much more frequent one by one letter.

Near words are found with a bit-sliced position index. For every place and letter it holds
one bit per word, telling which words have that letter there. A word is then compared with
all indexed words at once: letter by letter, sets of bits keep track of the words that agree
so far without an error, and of those with one letter replaced, added or missing; after an
added or missing letter the places are shifted by one.

Two words one edit apart share their first or their last half, so only words that share a
half meet in an index. A half that very many words share is cut into blocks, and every two
blocks are compared in a task of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import saved

RUN = re.compile("[a-zÀ-ÿ]+")


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: how often each word stands in each document.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased. A null text has none; rows that share an id are counted one by one.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for start in range(0, len(texts), 500):
                # lower() of bytes changes A-Z only
                words = [Counter(RUN.findall(t.lower().decode())) for t in texts[start : start + 500]]
                at = pa.array([start + i for i, w in enumerate(words) for _ in w], pa.int64())
                yield pa.record_batch(
                    [batch.column("doc_id").take(at), pa.array([w for c in words for w in c], pa.string()), pa.array([n for c in words for n in c.values()], pa.int64())],
                    ["doc_id", "word", "n"],
                )

    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, n long")


class PositionIndex:
    """Sets of words as whole numbers with one bit per word: by length, and by the letter at each place."""

    def __init__(self, words: list[str]):
        self.everything = (1 << len(words)) - 1
        self.length: dict[int, int] = defaultdict(int)
        self.letter: dict[tuple[int, str], int] = defaultdict(int)
        for i, word in enumerate(words):
            self.length[len(word)] |= 1 << i
            for place in enumerate(word):
                self.letter[place] |= 1 << i

    def near(self, word: str) -> int:
        """The words that differ from ``word`` by exactly one replaced, added or missing letter."""
        letter, length = self.letter.get, self.length.get
        exact = longer = self.everything
        replaced = shorter = 0
        for i, c in enumerate(word):
            here = letter((i, c), 0)
            replaced = replaced & here | exact & ~here
            shorter = shorter & letter((i - 1, c), 0) | exact
            exact &= here
            longer = longer & letter((i + 1, c), 0) | exact
        n = len(word)
        return replaced & length(n, 0) | longer & length(n + 1, 0) | shorter & length(n - 1, 0)


def bits(number: int) -> Iterator[int]:
    """The places of the set bits."""
    while number:
        lowest = number & -number
        yield lowest.bit_length() - 1
        number ^= lowest


def near_in_bucket(base: int, last_half: bool, words: list[str], counts: list[int], blocks: list[int]) -> Iterator[tuple[str, int, str, int]]:
    """``word, number of near words, most frequent one, its count`` for the words of one bucket.

    Only pairs whose shorter word has ``base`` letters count here, so that each pair is found
    in one bucket: by its first half if that is equal, else by its last. Of words in two
    blocks, only pairs across them count.
    """
    index = PositionIndex(words)
    block = {b: sum(1 << i for i, other in enumerate(blocks) if other == b) for b in set(blocks)}
    half = base // 2
    for word, mine in zip(words, blocks):
        found = index.near(word)
        if len(word) > base:
            found &= index.length[base]
        if len(block) > 1:
            found &= ~block[mine]
        near = [(-counts[i], words[i]) for i in bits(found) if not last_half or words[i][:half] != word[:half]]
        if near:
            count, best = min(near)
            yield word, len(near), best, -count


def _buckets(word: Column) -> Column:
    """The halves by which a word meets others: for pairs whose shorter word has its own length, or one letter less."""

    def halves(base: Column) -> list[Column]:
        half = F.floor(base / 2).cast("int")
        first, last = F.substr(word, F.lit(1), half), F.right(word, half)
        return [F.struct(base.alias("base"), F.lit(side).alias("last_half"), text.alias("half")) for side, text in ((False, first), (True, last))]

    length = F.length(word)
    return F.array(*halves(length), *halves(length - 1))


def near_words(words: DataFrame, block: int = 4096) -> DataFrame:
    """``word, n_near, best, best_n`` for each of ``words`` (``word, n``, all different, two letters or more) with a near word.

    ``best`` is the near word with the largest ``n``, of equals the first by code points.
    """
    key = ["base", "last_half", "half"]
    placed = words.select("word", "n", F.explode(_buckets(F.col("word"))).alias("b")).select("b.*", "word", "n")
    large = saved(placed.groupBy(*key).count().where(F.col("count") > block), "near_words")
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    members = placed.join(large, key, "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = members.withColumn("other", other).select(*key, F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "word", "n", "block")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = ["word", "n_near", "best", "best_n"], []
        members = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for (base, last_half, *_), group in groupby(members, itemgetter(0, 1, 2, 3, 4)):
            texts, counts, places = zip(*(row[5:] for row in group))
            if len(texts) > 1:
                rows.extend(near_in_bucket(base, last_half, texts, counts, places))
            if len(rows) > 20_000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    group = [*key, "lo", "hi"]
    found = met.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "word string, n_near long, best string, best_n long")
    first = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("f")).select("word", "n_near", "f.best", (-F.col("f.less")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``forms`` (``word, form``, without circles) ends.

    Each turn doubles the steps taken, so a chain of n forms takes about log2(n) turns.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        roots = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            return roots


def spelling_forms(counted: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the word it is probably a variant of.

    ``counted`` has ``word, n``; the counts of equal words add up. Words with fewer than
    ``min_length`` letters or ``min_count`` occurrences are left out, null words too. Returns
    ``word, n, n_near`` (near words), ``form`` (the most frequent near word, if it is at least
    ``ratio`` times as frequent; else null), ``form_n`` and ``root`` (where the chain of forms
    ends; the word itself if it has no form). No words give no rows.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be 2 or more")
    long_enough = counted.where(F.length("word") >= min_length)
    words = saved(long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "spelling_words")
    sure = F.col("best_n") >= ratio * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(sure, F.col("best")).alias("form"),
        F.when(sure, F.col("best_n")).alias("form_n"),
    )
    known = saved(joined, "spelling_forms")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
