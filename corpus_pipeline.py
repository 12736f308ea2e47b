"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on what the one before it kept:

1. toxic documents go,
2. documents that fail the quality rules go,
3. one document of each near-duplicate group stays,
4. the sources are mixed to their target weights, in serving order,
5. the texts are encoded with a public byte-pair tokenizer.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, near_duplicates, quality, toxicity
from tessera.session import saved
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return toxicity.without_toxic_documents(docs, read_table(spark, source_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return near_duplicates.first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    encoded = bpe.encoded_documents(docs, bpe.read_tokenizer(bpe.WORD_TOKENIZER))
    n = (F.octet_length("tokens.ids") / 4).cast("long")
    return encoded.select("doc.doc_id", "doc.lang", "doc.source", n.alias("n_tokens"), F.col("tokens.ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
