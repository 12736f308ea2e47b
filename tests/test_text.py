import hashlib

import pytest
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash
from tessera.functions.text import space_words, tokens, tokens_sql
from tessera.plans import topics


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def slot_of(term: str, n: int = 2000) -> int:
    return _murmur3_32(term.encode("utf-8")) % n


CASES = [
    ("Ab  c", ["ab", "", "c"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("x y", ["x y"]),
    ("A\tB\r\n", ["a", "b"]),
    ("a\u000bb\u000cc", ["a", "b", "c"]),
    ("Hi, there!", ["hi,", "there!"]),
    (None, []),
]


def test_token_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, b string")
    got = {r["i"]: r["t"] for r in df.select("i", tokens("b").alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_space_words_cases(spark):
    rows = [("Ab  c",), (" a",), ("a  ",), ("",), ("  ",), (None,), ("A\tb c d",)]
    df = spark.createDataFrame(rows, "b string")
    got = [r["w"] for r in df.select(space_words("b").alias("w")).collect()]
    assert got == [["Ab", "", "c"], ["", "a"], ["a"], [""], [], [], ["A\tb", "c d"]]


def test_tokens_match_spark_tokenizer_and_sql_form(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").filter(F.col("body").isNotNull())
    ml = Tokenizer(inputCol="body", outputCol="ml").transform(posts)
    out = ml.select(
        "ml", tokens("body").alias("expr"), F.expr(tokens_sql("body")).alias("sql")
    )
    bad = out.filter((F.col("ml") != F.col("expr")) | (F.col("sql") != F.col("expr"))).count()
    assert bad == 0


def test_unit_hash_is_md5_prefix(spark):
    df = spark.createDataFrame([(k,) for k in [0, 1, 5, 123456789, -7]], "k bigint")
    got = {r["k"]: r["u"] for r in df.select("k", unit_hash(F.col("k"), 11).alias("u")).collect()}
    for k, u in got.items():
        want = int(hashlib.md5(f"11:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert u == pytest.approx(want, abs=0, rel=0)


def test_hashing_tf_uses_standard_murmur3(spark):
    terms = ["", "a", "ab", "abc", "abcd", "abcde", "spark", "ÅÄÖ", " x", "日本語", "кошка"]
    df = spark.createDataFrame([([t],) for t in terms], "w array<string>")
    vecs = HashingTF(inputCol="w", outputCol="v", numFeatures=2000).transform(df).collect()
    for t, r in zip(terms, vecs):
        assert list(r["v"].indices) == [slot_of(t)], t


def test_hashing_tf_posts_brute_force(spark, sf0001):
    got = {(r["post_id"], r["slot"]): r["tf"] for r in topics.hashing_tf_posts(spark, sf0001).collect()}
    docs = topics.tokenize_posts(spark, sf0001).collect()
    want = {}
    for r in docs:
        for t in r["tokens"]:
            key = (r["post_id"], slot_of(t))
            want[key] = want.get(key, 0) + 1
    assert got == want
