import random
import re
from collections import Counter

import pytest

from tessera.llm.quality import judge_quality, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, quality string, m int"


def brute(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    inside = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(w) < 10 or 100 * len(inside) > 20 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


# Texts made up for the test; the table also has columns named as the operator's own.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "a a a a a a a a a a a a",
    "x y z\nx y z\n\n \nx y z \nq",
    "é ñ 漢字 \U0001f600 ok # $ | <b> &amp;",
    " ".join(f"w{i}" for i in range(3000)),
    " ".join(f"w{i % 700}" for i in range(3000)),
    "p q r s t u p q r s t v p q r s t u w\x0bx\x0cy\rz nb",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[4:6], SCHEMA)


def test_counts_match_brute_force(docs):
    got = judge_quality(docs).select("doc.doc_id", "quality.*").collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(TEXTS[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_kept_documents_have_their_own_columns(docs, spark):
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_noise_is_far_from_its_language(spark):
    pick = random.Random(5)
    common = "the of and to a in is that it was for on are with as his they be at one".split()
    rows = [(i, " ".join(pick.choice([pick.choice(common), f"word{pick.random():.6f}"]) for _ in range(120)), "en", "s", "", 0) for i in range(60)]
    noise = [(100, " ".join(f"XK{j}Z!! |" for j in range(120)), "en", "s", "", 0)]
    kept = {r.doc_id for r in keep_good_documents(spark.createDataFrame(rows + noise, SCHEMA)).collect()}
    assert 100 not in kept and len(kept) == 60


def test_languages_with_little_text_are_compared(spark):
    """Made-up noise is rejected in a language of its own, with or without a name, like in a common one."""
    pick = random.Random(6)
    common = "the of and to a in is that it was for on are with as his they be at one".split()
    rows = [(i, " ".join(pick.choice([pick.choice(common), f"word{pick.random():.6f}"]) for _ in range(120)), "en", "s", "", 0) for i in range(60)]
    noise = [(100 + i, " ".join(f"XK{j}Z!! |" for j in range(120)), lang, "s", "", 0) for i, lang in enumerate(["en", "xx", None])]
    judged = judge_quality(spark.createDataFrame(rows + noise, SCHEMA)).select("doc.doc_id", "quality.*").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(60))
    assert all(r.class_distance is not None and r.word_distance is not None for r in judged)


def test_labelled_quality(spark, sf001):
    """Nearly all rows labelled good are kept and nearly all others rejected."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = judge_quality(docs).select("doc.doc_id", "quality.kept", "quality.base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.05 * len(bad)
