import random
from collections import Counter

import pytest

from tessera.llm.spelling import PositionIndex, bits, document_words, near_words, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, letters="abé", seed=3):
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n)})


def test_index_equals_comparing_letter_by_letter():
    words = made_up_words(400)
    index = PositionIndex(words)
    for word in [*words[::7], "", "zzz", "a"]:
        assert {words[i] for i in bits(index.near(word))} == {w for w in words if one_edit(w, word)}


@pytest.mark.parametrize("block", [10_000, 7])
def test_near_words_equal_all_pairs(spark, block):
    words = made_up_words(500)
    counts = {w: 1 + hash_of(w) % 9 for w in words}
    got = {r.word: (r.n_near, r.best, r.best_n) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), block).collect()}
    want = {}
    for w in words:
        near = [(-counts[x], x) for x in words if one_edit(w, x)]
        if near:
            want[w] = (len(near), min(near)[1], -min(near)[0])
    assert got == want


def hash_of(word):
    return sum(map(ord, word))


def test_forms_and_roots(spark):
    # Made up for the test: each word is a variant of the next.
    rows = [("harbour", 1000), ("harbor", 200), ("harbr", 40), ("harb", 8), ("harborr", 40), ("kettle", 7), ("kettles", 8), (None, 90), ("rare", 1), ("harb", 0)]
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_forms(spark.createDataFrame(rows, "word string, n long"), min_length=4).collect()}
    assert got == {
        "harbour": (1000, 2, None, None, "harbour"),
        "harbor": (200, 3, "harbour", 1000, "harbour"),
        "harborr": (40, 2, "harbour", 1000, "harbour"),
        "harbr": (40, 2, "harbor", 200, "harbour"),
        "harb": (8, 1, "harbr", 40, "harbour"),
        "kettle": (7, 1, None, None, "kettle"),
        "kettles": (8, 1, None, None, "kettles"),
    }


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_documents(spark):
    # Texts made up for the test, with a null, an empty and a very long one.
    rows = [(1, "Kalo kalo, ÉTÉ été x2y", "w"), (None, "kalo", "w"), (2, None, "w"), (3, "", "w"), (4, "ab " * 50_000, "w"), (4, "ab", "w")]
    got = Counter({(r.doc_id, r.word, r.n): 1 for r in document_words(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()})
    want = [(1, "kalo", 2), (1, "ÉtÉ", 1), (1, "été", 1), (1, "x", 1), (1, "y", 1), (None, "kalo", 1), (4, "ab", 50_000), (4, "ab", 1)]
    assert got == Counter(want)
