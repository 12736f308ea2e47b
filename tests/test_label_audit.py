import re
from datetime import datetime

import numpy as np
import pytest

from tessera.operators.label_audit import compared_with_labels
from tessera.plans import topics


def brute_force(docs, vectors):
    """Similarities by adding up the vectors of all other documents of each label."""

    def cosine(a, b):
        lengths = np.linalg.norm(a) * np.linalg.norm(b)
        value = float(a @ b / lengths) if lengths else 0.0
        return value if value >= 1e-9 else 0.0

    found = {}
    for key, own in docs:
        near = {}
        for label in {x for _, x in docs if x is not None}:
            others = [vectors[k] for k, x in docs if x == label and k != key]
            near[label] = cosine(vectors[key], np.sum(others, axis=0)) if others else 0.0
        best = max(near.values(), default=0.0)
        first = min((x for x, s in near.items() if s >= best - 1e-9), default=None) if best else None
        found[key] = (own, near.get(own) if own else None, first, best)
    return found


def test_equals_brute_force(spark):
    # Made-up documents: one label has a single one, one has only empty ones besides, some have no label.
    draw = np.random.default_rng(6)
    labels = ["a", "b", "c", None]
    docs = [(i, labels[int(draw.integers(0, 4))]) for i in range(40)] + [(40, "single"), (41, "pair"), (42, "pair"), (43, "a"), (44, None)]
    weights = draw.uniform(0.5, 3, 12)
    tf = {k: draw.integers(0, 3, 12) * (draw.random(12) < 0.4) for k, _ in docs}
    for empty in (42, 43, 44):
        tf[empty] = np.zeros(12, int)
    tf[41][0] = 1
    rows = [(k, s, int(n), float(n * weights[s])) for k, v in tf.items() for s, n in enumerate(v) if n]
    got = compared_with_labels(spark.createDataFrame(docs, "id long, label string"), spark.createDataFrame(rows, "id long, slot int, tf long, weight double"), "id")
    want = brute_force(docs, {k: v * weights for k, v in tf.items()})
    result = {r["id"]: tuple(r)[1:] for r in got.collect()}
    assert result.keys() == want.keys()
    for key, (own, similarity, nearest, best) in want.items():
        assert result[key][0] == own and result[key][2] == nearest, key
        assert result[key][1] == pytest.approx(similarity, abs=1e-9) and result[key][3] == pytest.approx(best, abs=1e-9)


def test_topic_audit(spark, sf0001):
    rows = topics.topic_label_audit_job(spark, sf0001).collect()
    current = {r["post_id"]: r["topic"] for r in topics.posts_current(spark, sf0001).collect()}
    assert {r["post_id"]: r["label"] for r in rows} == {k: (t or "").strip(" ").lower() or None for k, t in current.items()}
    assert all(r["nearest_similarity"] >= (r["label_similarity"] or 0) for r in rows)
    labelled = [r for r in rows if r["label"]]
    assert sum(r["nearest_label"] == r["label"] for r in labelled) > len(labelled) / 2


def test_products_stay_with_their_document(spark):
    docs = spark.range(4).selectExpr("id", "if(id < 2, 'a', 'b') AS label").repartition(4, "id")
    weighted = spark.range(4).selectExpr("id", "cast(id % 2 AS int) AS slot", "1L AS tf", "1.5D AS weight").repartition(4, "id")
    plan = compared_with_labels(docs, weighted, "id")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(id#\d+L, label#", plan)


def test_topic_audit_keeps_the_topics_it_read(spark, sf0001, out_dir, monkeypatch):
    kept = []

    def compared(docs, weighted, key):
        kept.append(docs.is_cached)
        return compared_with_labels(docs, weighted, key)

    monkeypatch.setattr(topics, "compared_with_labels", compared)
    topics.topic_label_audit_job(spark, sf0001, out_dir)
    assert kept == [True]


def test_topic_audit_of_odd_rows(spark, out_dir):
    # Made-up posts: an edited one, one that came twice, and ones without id, topic, text or words.
    old, new = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [
        (1, " Tea ", "green leaf", old), (1, "tea", "black leaf", new),
        (2, "TEA", "black leaf", new), (2, "TEA", "black leaf", new),
        (3, "wood", "oak", new), (4, None, "oak", new), (5, "wood", None, new), (6, " ", "  ", new), (None, "wood", "oak", new),
    ]
    spark.createDataFrame(rows, "post_id long, topic string, body string, ingested_at timestamp").write.parquet(f"{out_dir}/posts.parquet")
    found = {r["post_id"]: tuple(r)[1:] for r in topics.topic_label_audit_job(spark, out_dir, out_dir).collect()}
    assert found == {
        1: ("tea", pytest.approx(1.0), "tea", pytest.approx(1.0)),
        2: ("tea", pytest.approx(1.0), "tea", pytest.approx(1.0)),
        3: ("wood", 0.0, None, 0.0),
        4: (None, None, "wood", pytest.approx(1.0)),
        5: ("wood", 0.0, None, 0.0),
        6: (None, None, None, 0.0),
        None: ("wood", 0.0, None, 0.0),
    }
