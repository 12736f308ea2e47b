"""License notices in documents, found even with a few typing errors.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece
intact. So the pieces are searched exactly, which is fast, and only around their
places a bounded-error match of the whole notice is tried; it gives the span and
the number of errors. The words that tell one license from another, such as its code
or version, have to stand there without errors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import packed
from tessera.sources.tables import read_table

# Everything but digits, letters and non-ASCII bytes separates words; A to Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, the license it names, the errors it may have, and its words that may have none."""

    phrase: str
    label: str
    max_errors: int
    fixed: tuple[str, ...] = ()

    def pattern(self) -> str:
        """Matches the phrase between spaces; each run of other words may have ``max_errors`` errors."""
        parts = []
        for fixed, run in groupby(self.phrase.split(), lambda w: w in self.fixed):
            part = regex.escape(" ".join(run), literal_spaces=True)
            parts.append(part if fixed else f"(?:{part}){{e<={self.max_errors}}}")
        return f"(?b) {' '.join(parts)} "


# The close variants are there so that a notice of one license never passes for a
# misspelt one of another: the match with fewer errors counts.
NOTICES = (
    Notice("under the mit license", "mit", 2, ("mit",)),
    Notice("apache license version 2", "apache-2", 2, ("2",)),
    Notice("cc by nc", "cc-by-nc", 1, ("cc", "nc")),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("under the mpl license", "mpl", 0),
    Notice("under the bsd license", "bsd", 1, ("bsd",)),
    Notice("gnu general public license", "gpl", 2, ("gnu",)),
    Notice("gnu lesser general public license", "lgpl", 2, ("gnu",)),
)
BASE_LABELS = ("mit", "apache-2", "cc-by-nc")


@dataclass(frozen=True)
class Match:
    """``start`` and ``end`` are places in the searched text."""

    notice: Notice
    start: int
    end: int
    errors: int


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.searches = []
        for n in notices:
            cuts = [len(n.phrase) * i // (n.max_errors + 1) for i in range(n.max_errors + 2)]
            pieces = [(n.phrase[a:b], a) for a, b in zip(cuts, cuts[1:], strict=False)]
            self.searches.append((n, pieces, regex.compile(n.pattern())))
        self.seeds = list(dict.fromkeys(piece.encode() for _, pieces, _ in self.searches for piece, _ in pieces))

    def find(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and for each notice its label, first word, number of words and errors, in text order."""
        words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
        folded = b" " + b" ".join(words) + b" "
        if not any(seed in folded for seed in self.seeds):
            return len(words), []
        line = folded.decode("utf-8", "surrogatepass")
        found = sorted(self.clearest(self.matches(line)), key=lambda m: (m.start, m.notice.label))
        notices, word, at = [], 0, 1
        for m in found:
            word, at = word + line.count(" ", at, m.start), m.start
            notices.append({"label": m.notice.label, "first_word": word, "n_words": line.count(" ", m.start, m.end) + 1, "errors": m.errors})
        return len(words), notices

    def matches(self, line: str) -> list[Match]:
        found = []
        for notice, pieces, pattern in self.searches:
            tried: set[tuple[int, int]] = set()
            for piece, offset in pieces:
                at = line.find(piece)
                while at >= 0:
                    # the notice with the spaces around it, moved by as many places as it may have errors
                    start = max(0, at - offset - 1 - notice.max_errors)
                    end = at - offset + len(notice.phrase) + 1 + notice.max_errors
                    if m := pattern.search(line, start, end):
                        if m.span() not in tried and sum(m.fuzzy_counts) <= notice.max_errors:
                            tried.add(m.span())
                            found.append(Match(notice, m.start() + 1, m.end() - 1, sum(m.fuzzy_counts)))
                    at = line.find(piece, at + 1)
        return found

    @staticmethod
    def clearest(matches: list[Match]) -> list[Match]:
        """All matches without errors, and of the others those that overlap none with fewer errors."""
        kept: list[Match] = []
        exact = sorted((m for m in matches if not m.errors), key=lambda m: m.start)
        reach = max((m.end - m.start for m in matches), default=0)
        taken: dict[int, list[Match]] = {}
        for m in [*exact, *sorted((m for m in matches if m.errors), key=lambda m: (m.errors, m.start, -m.end))]:
            near = [x for k in range((m.start - reach) // 64, m.end // 64 + 1) for x in taken.get(k, ())]
            if m.errors and any(x.start < m.end and m.start < x.end for x in near):
                continue
            kept.append(m)
            taken.setdefault(m.start // 64, []).append(m)
        return kept


def find_notices(text: Column, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Struct column of ``n_words`` and ``notices``, an array of ``label, first_word, n_words, errors``.

    Words count from 0. A null text has no words.
    """
    kind = pa.struct({"label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(), "errors": pa.int32()})

    @F.arrow_udf("struct<n_words: long, notices: array<struct<label: string, first_word: long, n_words: long, errors: int>>>")
    def found(texts: pa.Array) -> pa.Array:
        find = NoticeFinder(notices).find
        rows = [find(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.list_(kind))], ["n_words", "notices"])

    return found(text)


def scanned_documents(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Each document as ``doc`` (the input row as a struct) with ``scan`` as by `find_notices`.

    Repeated rows are all scanned; an empty table gives no rows.
    """
    return packed(docs).withColumn("scan", find_notices(F.col("doc.text"), notices))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every row of the ``documents`` table.

    ``n_base, first_word, last_word, base_labels`` tell of the exact notices of the three
    licenses in ``BASE_LABELS``; ``labels`` has all licenses found. ``score`` is 1 for a
    document with an exact notice, less the more errors its clearest notice has, and 0
    without any.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    notices = F.col("scan.notices")
    base = F.filter(notices, lambda x: (x["errors"] == 0) & x["label"].isin(*BASE_LABELS))
    starts = F.transform(base, lambda x: x["first_word"])
    fewest = F.array_min(F.transform(notices, lambda x: x["errors"]))
    return scanned_documents(docs).select(
        "doc.doc_id",
        "scan.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(notices).alias("labels"),
        F.coalesce(1 / (1 + fewest), F.lit(0.0)).alias("score"),
        notices.alias("notices"),
    )
