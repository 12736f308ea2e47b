import hashlib
import random

import numpy as np
import pytest

from tessera.llm.repeated_lines import LineRules, PerfectHash, document_lines, without_repeated_lines
from tessera.sources.tables import read_table

SCHEMA = "doc_id long, text string, lost string, line int"
SPACE = " \t\n\v\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.random.default_rng(5).integers(0, 2**63, n, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).number(keys)) == list(range(n))


def brute_force(rows, min_chars, min_docs):
    def key(line):
        return line.strip(SPACE).translate(UPPER)

    holders = {}
    for i, (doc_id, text, *_) in enumerate(rows):
        if doc_id is not None:
            for k in {key(x) for x in (text or "").split("\n")}:
                holders.setdefault(k, []).append(doc_id)
    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc_id is None or len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc_id]
        result.append((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(result, key=str)


@pytest.mark.parametrize("rules", [LineRules(4, 3), LineRules(4, 3, keys_per_shard=3), LineRules(4, 3, keys_in_memory=0, keys_per_shard=3, questions_per_task=5)])
def test_equals_brute_force(spark, rules):
    # Lines made up for the test: a very common one, odd white space, other letters, short ones.
    draw = random.Random(2)
    lines = ["", "abc", "ABCD", " abcd\t", "été!", "ÉTÉ!", "éab", "menu home", "Menu Home\r", *(f"line {i}" for i in range(30))]
    rows = [(i, "\n".join([*draw.choices(lines, k=draw.randint(0, 8)), "footer"]), "x", 1) for i in range(60)]
    rows += [(None, "footer\nabcd", "x", 1), (7, "footer\nabcd\nabcd", "x", 1), (61, None, None, None), (62, "", "x", 1), (63, "abcd\nabcd\n" + "long " * 9000, "x", 1)]
    got = without_repeated_lines(spark.createDataFrame(rows, SCHEMA), rules).collect()
    assert sorted(((r.doc.doc_id, r.text, r.n_lines, r.n_dropped) for r in got), key=str) == brute_force(rows, 4, 3)
    assert all((r.most_shared or 0) >= 3 if r.n_dropped else r.most_shared is None for r in got)
    assert sorted((tuple(r.doc) for r in got), key=str) == sorted(rows, key=str)


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in brute_force(rows, 40, 5)]
    got = [tuple(r)[:4] for r in document_lines(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and sum(r[2] for r in got) > 100
