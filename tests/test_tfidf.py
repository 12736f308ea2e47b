import math

import pytest

from tessera.operators.text_features import hashing_tf_long, idf_table, tfidf_long
from tessera.functions.text import tokens
from tessera.plans import topics

from .test_text import slot_of


def test_idf_weights_from_document_frequencies(spark):
    # Four documents; slot frequencies 4, 1, 2 and 0.
    tf = spark.createDataFrame(
        [(d, 0, 1) for d in range(4)] + [(0, 1, 1), (0, 2, 1), (1, 2, 1)],
        "post_id int, slot int, tf bigint",
    )
    w = {r["slot"]: r["idf"] for r in idf_table(spark, tf, 4, 4).collect()}
    assert [round(w[i], 4) for i in range(4)] == [0.0, 0.9163, 0.5108, 1.6094]


def test_sentences_tfidf(spark):
    # Three short example sentences (not real posts).
    rows = [
        (0, "Hi I heard about Spark"),
        (1, "I wish Java could use case classes"),
        (2, "Logistic regression models are neat"),
    ]
    docs = spark.createDataFrame(rows, "post_id int, text string").select(
        "post_id", tokens("text").alias("tokens"))
    tf = hashing_tf_long(docs, "tokens", ["post_id"])
    weights = idf_table(spark, tf, 3)
    got = {(r["post_id"], r["slot"]): r["weight"] for r in tfidf_long(tf, weights).collect()}
    assert got[(0, slot_of("spark"))] == pytest.approx(math.log(4 / 2))
    assert got[(0, slot_of("heard"))] == pytest.approx(math.log(4 / 2))
    # "i" is in two of three documents.
    assert got[(0, slot_of("i"))] == pytest.approx(math.log(4 / 3))


def test_posts_tfidf_job_brute_force(spark, sf0001, out_dir):
    got = {(r["post_id"], r["slot"]): (r["tf"], r["weight"])
           for r in topics.posts_tfidf_job(spark, sf0001, out_dir).collect()}
    docs = topics.tokenize_posts(spark, sf0001).collect()
    n = len(docs)
    counts, df = {}, {}
    for r in docs:
        seen = set()
        for t in r["tokens"]:
            s = slot_of(t)
            counts[(r["post_id"], s)] = counts.get((r["post_id"], s), 0) + 1
            seen.add(s)
        for s in seen:
            df[s] = df.get(s, 0) + 1
    want = {}
    for (p, s), c in counts.items():
        w = c * math.log((n + 1) / (df[s] + 1))
        if w != 0:
            want[(p, s)] = (c, w)
    assert set(got) == set(want)
    for k, (c, w) in want.items():
        assert got[k][0] == c and got[k][1] == pytest.approx(w, rel=1e-12)


def test_idf_weights_posts_cover_all_slots(spark, sf001):
    rows = topics.idf_weights_posts(spark, sf001).collect()
    assert sorted(r["slot"] for r in rows) == list(range(2000))
    n = rows[0]["num_docs"]
    assert all(r["num_docs"] == n for r in rows)
    for r in rows:
        assert r["idf"] == pytest.approx(math.log((n + 1) / (r["doc_freq"] + 1)))


def test_top_terms_are_exact_counts(spark, sf0001):
    got = topics.approx_top_terms_posts(spark, sf0001).collect()
    counts = {}
    for r in topics.tokenize_posts(spark, sf0001).collect():
        for t in r["tokens"]:
            counts[t] = counts.get(t, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r["term"], r["approx_count"]) for r in got] == ranked
