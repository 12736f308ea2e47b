import numpy as np
import pytest

from tessera.operators import neighbours
from tessera.plans import word_lists

SCHEMA = "word string, vector array<double>"


def brute_force(queries, rows, k):
    def cosine(a, b):
        lengths = np.linalg.norm(a) * np.linalg.norm(b)
        return float(np.dot(a, b) / lengths) if lengths else 0.0

    found = {}
    for name, v in queries:
        near = sorted((-round(cosine(v, x), 9), word) for word, x in rows if word != name)
        found[name] = [(word, -s) for s, word in near[:k]]
    return found


@pytest.mark.parametrize("cells", [2_000_000, 50])
def test_equals_comparing_all_rows(spark, monkeypatch, cells):
    # Made-up vectors: small whole numbers, so that many have the same direction, and zeros.
    draw = np.random.default_rng(2)
    rows = [(f"w{i}", [float(x) for x in draw.integers(-2, 3, 3)]) for i in range(200)]
    rows += [("Kalo", [1.0, 0.0, 0.0]), ("kalo,", [2.0, 0.0, 0.0]), ("zero", [0.0] * 3)]
    monkeypatch.setattr(neighbours, "CELLS", cells)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = rows[:200:40] + rows[-3:]
    got = {}
    for r in neighbours.nearest_by_cosine(spark.createDataFrame(queries, SCHEMA), table, "word", "vector", 7).orderBy("word", "rank").collect():
        got.setdefault(r["word"], []).append((r["neighbour"], round(r["similarity"], 9)))
    want = brute_force(queries, rows, 7)
    assert {w: [s for _, s in near] for w, near in got.items()} == {w: [s for _, s in near] for w, near in want.items()}
    assert got["zero"] == want["zero"]  # similarity 0 to all: ties by word


def test_few_rows_and_no_queries(spark):
    two = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest_by_cosine(two.where("word = 'a'"), two, "word", "vector").collect()] == [("a", 1, "b", 1.0)]
    assert neighbours.nearest_by_cosine(two.limit(0), two, "word", "vector").collect() == []


def test_similar_words(spark, sf0001):
    vectors = {r["word"]: np.array(r["vector"]) for r in word_lists.word2vec_vectors(spark, sf0001).collect()}
    terms = {r["term"] for r in word_lists.count_vocabulary_large(spark, sf0001).collect()}
    rows = word_lists.similar_words_job(spark, sf0001).orderBy("term", "rank").collect()
    assert {r["term"] for r in rows} == terms and len(rows) == 10 * len(terms)
    words = list(vectors)
    units = np.stack([v / np.linalg.norm(v) for v in vectors.values()])
    tenth = {r["term"]: r["similarity"] for r in rows if r["rank"] == 10}
    named = {}
    for r in rows:
        assert r["similarity"] == pytest.approx(float(units[words.index(r["term"])] @ units[words.index(r["word"])]), abs=1e-9)
        named.setdefault(r["term"], {r["term"]}).add(r["word"])
    for term in sorted(terms)[:50]:
        others = units @ units[words.index(term)]
        assert all(s <= tenth[term] + 1e-9 for w, s in zip(words, others) if w not in named[term])
