"""Text to term-slot counts, IDF weights, TF-IDF and count vectors.

Hashing uses Spark's ``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8 bytes,
seed 42, non-negative remainder), which is not the same as SQL ``hash()``.
Long-form outputs come from unwrapping the sparse vectors JVM-side.

Document frequencies are partial aggregates keyed by slot or term, so a term
that fills a third of all text is combined on each partition before the
shuffle. The IDF table has exactly ``num_features`` rows and the vocabulary at
most ``vocab_size`` rows; those are the only tables that are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import drop_null_elements
from tessera.operators.vectors import explode_sparse

NUM_SLOTS = 2000


def hashing_tf_long(
    df: DataFrame, tokens_col: str, keys: Sequence[str], num_features: int = NUM_SLOTS
) -> DataFrame:
    """``keys..., slot, tf``: one row per document and slot holding a token."""
    hasher = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features)
    vec = hasher.transform(df.select(*keys, tokens_col)).select(*keys, "_tf")
    return explode_sparse(vec, "_tf", "slot", "_count").select(
        *keys, F.col("slot").cast("int").alias("slot"), F.col("_count").cast("long").alias("tf")
    )


def idf_table(
    spark: SparkSession, tf_long: DataFrame, num_docs: int, num_features: int = NUM_SLOTS
) -> DataFrame:
    """``slot, doc_freq, num_docs, idf`` for every slot 0 .. num_features - 1.

    ``tf_long`` holds one row per document and slot; ``idf`` is
    ln((N + 1) / (df + 1)), which is 0 for a slot in every document and
    ln(N + 1) for a slot in none.
    """
    df_counts = tf_long.groupBy("slot").agg(F.count(F.lit(1)).alias("doc_freq"))
    slots = spark.range(num_features).select(F.col("id").cast("int").alias("slot"))
    n = F.lit(int(num_docs)).cast("long")
    return (
        slots.join(F.broadcast(df_counts), "slot", "left")
        .select(
            "slot",
            F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long").alias("doc_freq"),
            n.alias("num_docs"),
        )
        .withColumn("idf", F.log((F.col("num_docs") + 1.0) / (F.col("doc_freq") + 1.0)))
    )


def tfidf_long(tf_long: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight each (document, slot) count by its slot's IDF; zero weights are
    dropped. ``weights`` has one row per slot, so it is broadcast."""
    w = weights.select("slot", "idf")
    return (
        tf_long.join(F.broadcast(w), "slot")
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .filter(F.col("weight") != 0.0)
        .drop("idf")
    )


def term_stats(df: DataFrame, words_col: str) -> DataFrame:
    """``term, doc_freq, total`` over documents given as token lists.

    Null lists are empty and null elements ignored. Each row is a document, so
    copies of a row count once per copy.
    """
    clean = df.select(drop_null_elements(words_col).alias("w"))
    totals = clean.select(F.explode("w").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("total")
    )
    doc_freq = clean.select(F.explode(F.array_distinct("w")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq")
    )
    return doc_freq.join(totals, "term")


def fit_vocabulary(
    df: DataFrame, words_col: str, vocab_size: int, min_df: float
) -> list[tuple[str, int, int]]:
    """The vocabulary as ``(term, doc_freq, total)`` in index order.

    Terms in at least ``min_df`` documents (a share of all documents when
    below 1) are ranked by total count descending, then term ascending by code
    point; the first ``vocab_size`` are kept. The ranking is an explicit total
    order, so the result never depends on partitioning. Only the vocabulary,
    at most ``vocab_size`` rows, reaches the driver.
    """
    stats = term_stats(df, words_col)
    if min_df < 1.0:
        n_docs = df.count()
        threshold = min_df * n_docs
    else:
        threshold = min_df
    top = (
        stats.filter(F.col("doc_freq") >= F.lit(threshold))
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(vocab_size)
        .collect()
    )
    return [(r["term"], int(r["doc_freq"]), int(r["total"])) for r in top]


def vocabulary_frame(spark: SparkSession, vocab: list[tuple[str, int, int]]) -> DataFrame:
    rows = [(i, t, d, n) for i, (t, d, n) in enumerate(vocab)]
    return spark.createDataFrame(
        rows, "term_index int, term string, doc_freq bigint, total bigint"
    )


def count_vectorizer(vocab: list[tuple[str, int, int]], words_col: str, out: str):
    """A ``CountVectorizerModel`` over a fixed, explicitly ordered vocabulary."""
    terms = [t for t, _, _ in vocab]
    if not terms:
        raise ValueError("empty vocabulary")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=words_col, outputCol=out)


def count_vectorize_long(
    df: DataFrame, words_col: str, keys: Sequence[str], vocab: list[tuple[str, int, int]]
) -> DataFrame:
    """``keys..., term_index, count``: one row per document and vocabulary
    term occurring in it; other terms are ignored."""
    if not vocab:
        return df.select(*keys).limit(0).select(
            *keys, F.lit(None).cast("int").alias("term_index"),
            F.lit(None).cast("long").alias("count"))
    clean = df.select(*keys, drop_null_elements(words_col).alias("_w"))
    model = count_vectorizer(vocab, "_w", "_cv")
    vec = model.transform(clean).select(*keys, "_cv")
    return explode_sparse(vec, "_cv", "term_index", "_n").select(
        *keys,
        F.col("term_index").cast("int").alias("term_index"),
        F.col("_n").cast("long").alias("count"),
    )


def idf_weight(num_docs: int, doc_freq: int) -> float:
    return math.log((num_docs + 1.0) / (doc_freq + 1.0))
