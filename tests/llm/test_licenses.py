import random
import re

import pytest

from tessera.llm.licenses import NoticeFinder, document_licenses, scanned_documents

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def found(text):
    return [(x["label"], x["first_word"], x["n_words"], x["errors"]) for x in NoticeFinder().find(text)[1]]


@pytest.mark.parametrize(
    ("text", "notices"),
    [
        ("", []),
        ("Released under the MIT License.", [("mit", 1, 4, 0)]),
        ("released undr the MIT licence", [("mit", 1, 4, 2)]),
        ("under the MPL license; CC-BY-ND", [("mpl", 0, 4, 0), ("cc-by-nd", 4, 3, 0)]),
        ("Apache-License, Version 2.0 CC BY NC cc_by_nc", [("apache-2", 0, 4, 0), ("cc-by-nc", 5, 3, 0), ("cc-by-nc", 8, 3, 0)]),
        ("GNU General Public Licens, cc bye nc", [("gpl", 0, 4, 1), ("cc-by-nc", 4, 3, 1)]),
        ("thunder the mit license", [("mit", 0, 4, 2)]),
        ("a permit licenses under the sea", []),
        ("Apache License, Version 1.1; apache license version 20", []),
        ("Apache Licence, Version 2.0", [("apache-2", 0, 4, 1)]),
        ("cc by no means, cc by n", []),
        ("under the bit license, undr teh mti license", []),
    ],
)
def test_notices(text, notices):
    assert found(text) == notices


def test_exact_places_match_brute_force():
    pick = random.Random(3)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "é", "x", "under the mit license", "cc by nc", "apache license version 2"]
    for _ in range(300):
        text = pick.choice([" ", ". ", "\n-"]).join(pick.choices(parts, k=30))
        n, notices = NoticeFinder().find(text)
        exact = sorted((x["first_word"], x["label"]) for x in notices if not x["errors"] and x["label"] in PHRASES.values())
        assert (n, exact) == brute(text)


def test_odd_rows(spark):
    schema = "doc_id long, text string, scan int, notices string"
    rows = [(1, None, 1, None), (1, None, 1, None), (None, "CC BY-NC", None, "x")]
    got = scanned_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.scan.n_words, len(r.scan.notices)) for r in got) == [(0, 0), (0, 0), (3, 1)]
    assert scanned_documents(spark.createDataFrame([], schema)).count() == 0


def test_documents_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in document_licenses(spark, sf001).collect():
        n, places = brute(texts[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1
