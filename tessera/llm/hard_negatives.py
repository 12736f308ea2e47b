"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

The search is exact. Vectors are cut into two halves, each half with its own codebook, and
a row belongs to the cell of its two nearest codewords (an inverted multi-index). For an
anchor, a cell's scores cannot exceed the sum of two half scores: those of the codewords,
each raised by the radius of the rows around it. A heap walks through the cells in falling
order of that sum. As soon as the next sum is below the worst result wanted, in every window
of scores asked for, nothing better can follow and the search ends.

Rows and anchors are dealt to blocks, and each task searches one block of rows for one block
of anchors, whatever the size of the table. Codebooks are fitted on a bounded sample; all
rows are indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import cogrouped
from tessera.session import saved


@dataclass(frozen=True)
class NegativeRules:
    """For each of an anchor's ``positives`` best rows of its label, ``negatives`` rows of other labels.

    A negative scores from ``low`` to ``high`` percent of its positive. Codebooks have
    ``codewords`` entries a half, fitted on at most ``sample`` rows. A task holds at most
    about ``block`` rows and as many anchors.
    """

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    codewords: int = 8
    sample: int = 20_000
    block: int = 8192


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a null vector or one with a null or non-finite component."""
    x = F.transform(embedding, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, x)


def fit_codebook(points: np.ndarray, size: int, turns: int = 10) -> np.ndarray:
    """Codewords by k-means, started from evenly spread points. Fewer points give fewer codewords."""
    words = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(turns):
        nearest = nearest_words(points, words)
        words = np.stack([points[nearest == k].mean(0) if (nearest == k).any() else w for k, w in enumerate(words)])
    return words


def nearest_words(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(1) - 2 * points @ words.T, axis=1)


class MultiIndex:
    """Rows sorted by the cell of their two half vectors."""

    def __init__(self, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks, self.cut = codebooks, codebooks[0].shape[1]
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        codes = [nearest_words(h, words) for h, words in zip(halves, codebooks)]
        self.radii = []
        for half, code, words in zip(halves, codes, codebooks):
            radii = np.zeros(len(words))
            np.maximum.at(radii, code, np.linalg.norm(half - words[code], axis=1))
            self.radii.append(radii)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cells[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """``bound, start, end`` of the cells in falling order of the most that a row in them can score."""
        halves = anchor[: self.cut], anchor[self.cut :]
        most = [words @ half + np.linalg.norm(half) * radii for half, words, radii in zip(halves, self.codebooks, self.radii)]
        (a, b), n = (np.argsort(-m) for m in most), len(most[1])
        heap, seen = [(-(most[0][a[0]] + most[1][b[0]]), 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = a[i] * n + b[j]
            # a hair more, as codewords and radii are rounded
            yield -bound + abs(bound) * 1e-9 + 1e-6, self.starts[cell], self.starts[cell + 1]
            for near in ((i + 1, j), (i, j + 1)):
                if near[0] < len(a) and near[1] < n and near not in seen:
                    seen.add(near)
                    heapq.heappush(heap, (-(most[0][a[near[0]]] + most[1][b[near[1]]]), *near))

    def best(self, anchor: np.ndarray, ids: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int, batch: int = 1024) -> list[list[tuple[float, int]]]:
        """The first ``k`` ``(score, id)`` of the ``allowed`` rows with a score in each of the ``windows``.

        Higher scores come first, ties by smaller id. ``ids`` and ``allowed`` are in the
        order of ``self.order``. Cells are scored together until they hold ``batch`` rows.
        """
        low, high = windows.T
        best: list[list[tuple[float, int]]] = [[] for _ in windows]
        worst = low.copy()  # what a further row must reach to matter
        waiting: list[np.ndarray] = []
        held = 0

        def score() -> None:
            rows = np.concatenate(waiting)
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ anchor
            for w in range(len(windows)):
                fits = np.nonzero((scores >= worst[w]) & (scores <= high[w]))[0]
                if len(fits) > k:
                    fits = fits[scores[fits] >= np.partition(scores[fits], len(fits) - k)[len(fits) - k]]
                if len(fits):
                    found = best[w] + [(float(scores[f]), int(ids[rows[f]])) for f in fits]
                    best[w] = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
                    if len(best[w]) == k:
                        worst[w] = best[w][-1][0]

        for bound, start, end in self.cells(anchor):
            if (bound < worst).all():
                break
            if end > start:
                waiting.append(np.arange(start, end))
                held += end - start
            if held >= batch:
                score()
                waiting, held = [], 0
        if waiting:
            score()
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _searched(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], codebooks: tuple[np.ndarray, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """``anchor_id, window, id, score``: for each anchor and window, the first ``k`` rows of every block.

    ``anchors`` has ``windows``, an array of the lowest and highest score allowed.
    """
    n_rows, n_anchors = blocks
    indexed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1))))
    asking = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(n_anchors)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_rows - 1).cast("long")))
    )

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, float]] = []
        if len(rows) and len(anchors):
            index = MultiIndex(_matrix(rows["vector"]), codebooks)
            ids, labels = (rows[c].to_numpy()[index.order] for c in ("vec_id", "label"))
            vectors, windows = _matrix(anchors["vector"]), anchors["windows"].to_pylist()
            for anchor, label, vector, asked in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors, windows):
                allowed = ((labels == label) & (ids != anchor)) if same_label else (labels != label)
                limits = np.array([(w["low"], w["high"]) for w in asked])
                for w, best in enumerate(index.best(vector, ids, allowed, limits, k)):
                    found.extend((anchor, w, i, s) for s, i in best)
        anchor, window, i, score = zip(*found) if found else ((), (), (), ())
        types = {"anchor_id": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array(v, t) for (n, t), v in zip(types.items(), (anchor, window, i, score))})

    schema = "anchor_id long, window int, id long, score double"
    return cogrouped(indexed, asking, "block", "group").applyInArrow(search, schema)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mined_negatives(rows: DataFrame, is_anchor: Column, rules: NegativeRules = NegativeRules()) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of doubles that hold whole
    numbers; scores are inner products, exact up to 2**46. ``is_anchor`` picks the
    anchors, by these columns. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; anchors without positives and positives without
    negatives give no rows. Rows with a null id, label or vector take no part. Of rows that
    share an id, the one with the smallest label and vector does. Shorter vectors are filled
    up with zeros.
    """
    usable = rows.where("vec_id is not null and label is not null and vector is not null")
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    stored = saved(one.select("vec_id", "row.*").withColumn("is_anchor", is_anchor), "hard_negatives")
    size = stored.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 2)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    stored = stored.withColumn("vector", filled)
    blocks = tuple(max(1, -(-size[c] // rules.block)) for c in ("rows", "anchors"))

    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rules.sample).select("vector").toArrow()
    points = _matrix(sample["vector"]) if len(sample) else np.zeros((1, width))
    codebooks = fit_codebook(points[:, : width // 2], rules.codewords), fit_codebook(points[:, width // 2 :], rules.codewords)

    anchors = stored.where("is_anchor").select("vec_id", "label", "vector")
    rows = stored.select("vec_id", "label", "vector")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    anything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    positives = saved(_first(_searched(rows, anchors.withColumn("windows", anything), blocks, codebooks, True, rules.positives), rules.positives), "hard_negatives")

    def wanted(positive: Column) -> Column:
        """The least and the greatest whole score within the percentages."""
        low, high = (positive["score"] * percent / 100 for percent in (rules.low, rules.high))
        return window(F.ceil(low).cast("double"), F.floor(high).cast("double"))

    in_order = F.sort_array(F.collect_list(F.struct("rank", "score")))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(in_order, wanted).alias("windows"))
    asked = anchors.join(windows, "vec_id")
    negatives = _first(_searched(rows, asked, blocks, codebooks, False, rules.negatives), rules.negatives)
    named = positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return negatives.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )
