"""Exact nearest neighbours by cosine similarity.

A bounded set of query vectors is sent to every partition of the searched table. Each
partition compares its rows with all queries by array arithmetic and keeps the best ``k``
for each, so only queries x k rows a partition are shuffled and no pairs are ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Similarities held at once: queries of one slice x rows of one batch.
CELLS = 2_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; a zero vector stays zero, so it has similarity 0 to all."""
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def _similarities(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines of unit vectors, summed slot by slot so that equal vectors get equal values."""
    total = np.zeros((len(queries), len(rows)))
    for q, r in zip(queries.T, rows.T):
        total += q[:, None] * r[None, :]
    return total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest_by_cosine(queries: DataFrame, rows: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """``key, rank, neighbour, similarity``: for each query the ``k`` most similar rows with another key.

    Both tables have a string ``key``, distinct in each, and ``vector``, an array of doubles
    of one length. Ties go to the smaller key. ``queries`` is held in memory by the driver
    and every task, so it must be small: 2,000 vectors of 100 values take 2 MB. ``rows`` may
    have any size.
    """
    asked = [(r[key], r[vector]) for r in queries.select(key, vector).collect()]
    spark = rows.sparkSession
    if not asked:
        return spark.createDataFrame([], f"{key} string, rank int, neighbour string, similarity double")
    names, width = np.array([name for name, _ in asked], object), len(asked[0][1])
    units = spark.sparkContext.broadcast(_unit(np.array([v for _, v in asked], float)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple[float, str]]] = [[] for _ in names]
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            vectors = _unit(_matrix(batch.column(1), width))
            step = max(1, CELLS // max(1, len(words)))
            for start in range(0, len(names), step):
                scores = _similarities(units.value[start : start + step], vectors)
                for q, row in enumerate(scores, start):
                    floor = kept[q][-1][0] if len(kept[q]) >= k + 1 else np.inf  # -similarity of the last one kept
                    near = np.nonzero(row >= -floor)[0]
                    if len(near) > k + 1:
                        near = near[row[near] >= np.partition(row[near], -k - 1)[-k - 1]]
                    if len(near):
                        # one more than k, as the query itself may be among them
                        kept[q] = sorted([*kept[q], *zip((-row[near]).tolist(), words[near])])[: k + 1]
        found = [(names[q], word, -score) for q, rows in enumerate(kept) for score, word in rows if word != names[q]]
        columns = zip(*found) if found else ((), (), ())
        types = {key: pa.string(), "neighbour": pa.string(), "similarity": pa.float64()}
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    candidates = rows.select(key, vector).mapInArrow(best, f"{key} string, neighbour string, similarity double")
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), "neighbour")
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(key, "rank", "neighbour", "similarity")
