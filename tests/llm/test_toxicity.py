import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.toxicity import Restorer, document_toxicity, learn_toxicity, letter_model, without_toxic_documents

SCHEMA = "doc_id long, text string, score int, toxic string"
# Sentences made up for the test.
PLAIN = "the idiot was a loser and the stupid clown met a moron in the silly north of town with some other loser idiot {}"


@pytest.fixture(scope="module")
def letters(spark):
    return letter_model(spark.createDataFrame([(PLAIN.format("x"),)] * 20 + [(None,)], "text string"))


@pytest.mark.parametrize(
    ("noisy", "plain"),
    [("1d10t", "idiot"), ("$tup1d!!", "stupid"), ("looo5er", "loser"), ("m.o.r.o.n", "moron"), ("Idiot,", "idiot"), ("2024", ""), ("", ""), ("Été", "été")],
)
def test_disguised_words(letters, noisy, plain):
    assert Restorer(letters).restore(noisy) == plain


def test_spaced_letters_are_joined():
    assert Restorer.pieces("you i d i o t go\nx y") == ["you", "idiot", "go", "x", "y"]


@pytest.mark.parametrize(
    ("noisy", "plain"),
    [("iddiiott", "idiot"), ("1d1100t", "idiot"), ("idi" + "0" * 70 + "t", "idiot"), ("the i d i o t", "the idiot"), ("t h e i d i o t", "the idiot"), ("m e t", "met")],
)
def test_doubled_and_spaced_signs(letters, noisy, plain):
    """Disguises made up for the test."""
    r = Restorer(letters)
    assert " ".join(word[-1] for p in r.pieces(noisy, "\0") for word in r.readings(p)) == plain


def test_decoding_finds_the_best_of_all_paths(letters):
    r = Restorer(letters)

    def score(word):
        c = [0, 0, *(ord(x) - 96 for x in word), 0]
        return sum(letters[c[i] * 27 + c[i + 1]][c[i + 2]] for i in range(len(c) - 2))

    for word in ("1d10t", "c|0wn", "51lly", "t0wn5"):
        paths = ["".join(p) for p in itertools.product(*(r.choices(x, 1) for x in word))]
        assert score(r.decode(word)) == pytest.approx(max(map(score, paths)), abs=1e-4)


def test_letter_model_sums_to_one(letters):
    assert np.allclose(np.exp(letters).sum(axis=1), 1, atol=1e-4)


def test_odd_rows_and_disguises(spark):
    draw = np.random.default_rng(2)
    filler = [" ".join("".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(30)) for _ in range(240)]
    rows = [(i, f"{t} {'moron scumbag' if i % 4 == 0 else ''}", 1, "x") for i, t in enumerate(filler)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None), (4, 1)], "doc_id long, toxic int")
    odd = [(1000, "you m0r0n 5cumb@g", 1, "x"), (1001, None, None, None), (1002, "", 1, ""), (1002, "", 1, ""), (None, "m o r o n\ns c u m b a g", 1, "x")]
    kept = without_toxic_documents(spark.createDataFrame(rows + odd, SCHEMA), labels)
    assert kept.columns == ["doc_id", "text", "score", "toxic"]
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(240) if i % 4] + [1001, 1002, 1002]
    none = spark.createDataFrame([], SCHEMA)
    assert without_toxic_documents(none, labels).count() == 0
    assert learn_toxicity(none, labels.limit(0)).shares == {}


def test_one_word_is_enough_if_sure(spark):
    """'moron' is in 60 toxic rows and no clean one, 'twit' in 6; the texts are made up."""
    rows = [(i, f"row{i} text{i} {'moron' if i % 4 == 0 else ''} {'twit' if i % 40 == 0 else ''}", 1, "x") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    new = [(1000, "what a moron", 1, "x"), (1001, "what a twit", 1, "x")]
    kept = {r.doc_id for r in without_toxic_documents(spark.createDataFrame(rows + new, SCHEMA), labels).collect()}
    assert 1000 not in kept and 1001 in kept


def test_held_out_labels(spark, data_dir):
    """On labels never learned from, nearly all toxic documents are found and clean ones left alone."""
    rows = document_toxicity(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").where("held_out")
    n = rows.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("predicted").alias("p")).collect()
    found = {r.toxic: r.p / r.n for r in n}
    assert found[1] >= 0.9
    assert found[0] <= 0.02
