import random
import re

import numpy as np
import pytest

from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import NearRules, document_groups, first_of_each_group, likely_among, near_groups, signatures

SCHEMA = "doc_id long, text string, key int, group string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def brute(texts, width, percent=80):
    """Component of each id by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return components(sets, links), {i: len(s) for i, s in sets.items()}


def edited(pick, words, changes):
    words = list(words)
    for k in pick.sample(range(len(words)), changes):
        words[k] = f"new{pick.randrange(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: chains of edits, so that groups have members that differ from their centre."""
    pick = random.Random(9)
    base = [f"w{pick.randrange(900)}" for _ in range(150)]
    texts = {i: edited(pick, base, pick.randrange(4, 22)) for i in range(150)}
    chain = [f"c{k}" for k in range(60)]
    for i in range(150, 175):
        chain[pick.randrange(60)] = f"d{i}"
        chain[pick.randrange(60)] = f"e{i}"
        texts[i] = " ".join(chain)
    return texts | {200: None, 201: " \n", 202: "One", 203: "one", 204: "a b", 205: "É x y", 206: "é x y", 207: texts[3], 208: texts[3].upper()}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, texts, width):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA)
    rows, groups = near_groups(docs, NearRules(width=width))
    got = {r.doc_id: r for r in rows.join(groups, "key", "left").collect()}
    want, sizes = brute(texts, width)
    assert {i: r.n_shingles for i, r in got.items()} == sizes
    assert {i: r.component_id for i, r in got.items() if r.n_shingles} == {i: c for i, c in want.items() if sizes[i]}
    kept = first_of_each_group(docs, NearRules(width=width))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in want if want[i] == i)


def test_odd_rows(spark):
    rows = [(None, "a b c", 1, "x"), (None, "a b c", 1, "x"), (5, "x y z", 1, None), (5, "x y z", 1, None), (None, None, None, None), (7, "", 1, "")]
    kept = first_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.text) for r in kept) == ["", "None", "a b c", "x y z"]
    assert first_of_each_group(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_sets_are_left_out_without_a_shuffle(spark):
    rows = spark.range(100_000).selectExpr("xxhash64(id) as key", "id")
    keys = rows.where("id % 100 = 0").select("key")
    found = likely_among(rows, keys)
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 100_000, 100)) and len(ids) < 1_050
    assert found.columns == ["key", "id"] and likely_among(rows, keys.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components(got, edges) and len(got) == 64


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    a = draw.integers(-(2**63), 2**63 - 1, 900)
    b = np.concatenate([a[:800], draw.integers(-(2**63), 2**63 - 1, 100)])
    s = signatures(np.concatenate([a, b]), np.array([900, 900]), 1024)
    assert np.mean(s[0] == s[1]) == pytest.approx(0.8, abs=0.07)


def test_documents_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want, sizes = brute(texts, 2)
    for r in document_groups(spark, sf0001).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], want[r.doc_id], want[r.doc_id] == r.doc_id)
