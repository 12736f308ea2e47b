import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import MixRules, count_words, document_mix, mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, lang string, source string, size int, mix string"


def level_targets(sizes, weights, repeats):
    """Targets by resharing the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = {s: repeats * sizes[s] for s in rest if share[s] > repeats * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100, None: 100},
        {"a": 5, "b": 1000, "c": 10, "é": 30, "Z": 1, None: 2},
        {"a": 0, "b": 0},
        {"a": 0, "b": 7},
        {"a": 10, "b": 4, "c": 2, "d": 10, "e": 4, "f": 2},
    ],
)
def test_targets_match_repeated_resharing(spark, sizes):
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(level_targets(sizes, (5, 2, 1), 3))


def test_word_count(spark):
    # Texts made up for the test.
    texts = [None, "", " ", "a", " a b\n", "a\x0b\x0c\rb c  d\t\te", "\n\n"]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(count_words(F.col("t")).alias("n")).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "en", ["big", "big", "mid", None][i % 4], 1, "x") for i in range(400)]
    rows += [(i, "w w w", "en", "tiny", 1, "x") for i in range(900, 905)]
    rows += [(None, None, None, "empty", None, None), (7, "", None, None, None, None), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_meet_their_targets(docs):
    size = count_words(F.col("text"))
    plan = mix_sources(docs, size).select("doc.doc_id", "doc.source", "mix.*").collect()
    assert len(plan) == docs.count()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=2)
        assert all(r.taken <= 3 * r.size for r in own)
    again = mix_sources(docs.repartition(7), size).select("doc.doc_id", "doc.source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_mix_keeps_proportions_from_the_start(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    words = lambda part, source: sum(len(r.text.split()) for r in part if r.source == source)
    half, whole = rows[: len(rows) // 2], rows
    assert words(half, "big") / words(half, "mid") == pytest.approx(words(whole, "big") / words(whole, "mid"), rel=0.25)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixed_documents(none, MixRules(weights=(1,))).collect() == []


def test_documents_table(spark, sf001):
    rows = document_mix(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), rel=1e-3)
