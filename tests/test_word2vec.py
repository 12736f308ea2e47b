import math

import pytest
from pyspark.sql import functions as F
from tessera.plans import word_lists


def test_list_vectors_are_means_of_saved_vectors(spark, sf0001, out_dir):
    lists = word_lists.word2vec_job(spark, sf0001, out_dir)
    saved = f"{out_dir}/word2vec_job"
    import glob

    folder = glob.glob(f"{saved}/*/word_vectors")[0]
    vecs = {r["word"]: r["vector"] for r in spark.read.parquet(folder).collect()}
    words = {r["list_id"]: r["words"] for r in spark.read.parquet(f"{sf0001}/word_lists.parquet").collect()}
    distinct = {w for ws in words.values() for w in (ws or []) if w is not None}
    assert set(vecs) == distinct
    for r in lists.collect():
        ws = [w for w in (words[r["list_id"]] or []) if w is not None]
        if not ws:
            assert r["vector"] == [0.0, 0.0, 0.0]
            continue
        want = [sum(vecs[w][i] for w in ws) / len(ws) for i in range(3)]
        assert r["vector"] == pytest.approx(want, rel=1e-9, abs=1e-12)
        assert all(math.isfinite(v) for v in r["vector"])


def test_new_lists_unknown_counts(spark, sf0001, out_dir):
    out = word_lists.word2vec_embed_new_lists(spark, sf0001, out_dir).collect()
    lists = spark.read.parquet(f"{sf0001}/word_lists.parquet")
    cut = F.to_timestamp(F.lit("2026-07-01"))
    known = {w for r in lists.filter(F.col("made_at") < cut).collect() for w in (r["words"] or []) if w is not None}
    later = lists.filter(F.col("made_at") >= cut).collect()
    assert len(out) == len(later)
    by_id = {r["list_id"]: r for r in out}
    for r in later:
        ws = [w for w in (r["words"] or []) if w is not None]
        got = by_id[r["list_id"]]
        assert got["n_tokens"] == len(ws)
        assert got["n_unknown"] == sum(1 for w in ws if w not in known)


def test_both_jobs_read_one_fit(spark, sf0001, out_dir):
    vecs = {r["word"]: r["vector"] for r in word_lists.word2vec_vectors(spark, sf0001).collect()}
    words = {r["list_id"]: r["words"] for r in spark.read.parquet(f"{sf0001}/word_lists.parquet").collect()}
    for r in word_lists.word2vec_job(spark, sf0001, out_dir).collect():
        ws = [w for w in (words[r["list_id"]] or []) if w is not None]
        want = [sum(vecs[w][i] for w in ws) / len(ws) if ws else 0.0 for i in range(3)]
        assert r["vector"] == pytest.approx(want, rel=1e-9, abs=1e-12)
