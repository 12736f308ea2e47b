import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.operators import api


def test_scan_labeled_text(spark, out_dir):
    folder = os.path.join(out_dir, "lines")
    os.makedirs(folder)
    # Made-up measurement lines: two valid, one header, one short.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("length,width,height,lobes,species\n5.1,3.4,1.5,4,Calyx-aurea\n6,2.9,4.5, 5,Calyx-brevis\n1,2\n")
    with pytest.raises(Exception):
        api.scan_labeled_text(spark, folder).collect()
    rows = api.scan_labeled_text(spark, folder, strict=False).orderBy("length").collect()
    assert [(r["length"], r["lobes"], r["label"]) for r in rows] == [(5.1, 4.0, "Calyx-aurea"), (6.0, 5.0, "Calyx-brevis")]
    reasons = sorted(r["reason"] for r in api._text_files.scan_rejects(spark, folder).collect())
    assert reasons == ["bad_number", "too_few_fields"]


def test_splits(spark):
    df = spark.range(2000)
    a, b = api.random_split(df, (0.7, 0.3), seed=3)
    assert a.count() + b.count() == 2000
    assert a.join(b, "id").count() == 0
    s1, s2 = api.seeded_split(df, "id", (0.6, 0.4), 11)
    assert s1.count() + s2.count() == 2000
    again = api.seeded_split(df.repartition(5), "id", (0.6, 0.4), 11)[0]
    assert sorted(r["id"] for r in s1.collect()) == sorted(r["id"] for r in again.collect())


def test_selector_on_vector_column(spark):
    rows = [
        (1, [0.0, 18.0, 4000.0], 1), (2, [0.0, 19.0, 6000.0], 1), (3, [0.0, 22.0, 5000.0], 1),
        (4, [0.0, 28.0, 6000.0], 0), (5, [1.0, 29.0, 7000.0], 0), (6, [1.0, 26.0, 4000.0], 0),
        (7, [1.0, 21.0, 5000.0], 0), (8, [1.0, 19.0, 6000.0], 1),
    ]
    df = spark.createDataFrame(rows, "id int, f array<double>, label int").select(
        "id", array_to_vector("f").alias("features"), "label")
    out = api.chisq_top_k(df, "features", "label", 1).orderBy("id").collect()
    assert out[0]["selected_slots"] == [0]
    assert [r["selected"][0] for r in out] == [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0]
    assert api.chisq_fpr(df, "features", "label", 0.05).first()["selected_slots"] == []


def test_text_operators(spark):
    docs = spark.createDataFrame([(0, "a b c"), (1, "a b b c a b"), (2, "d")], "id int, text string")
    model, weighted = api.tfidf(docs, "text", 64)
    assert weighted.count() == 3
    toks = api.tokenize(docs, "text")
    vocab = api.count_vocabulary(spark, toks, "tokens", 3, 2)
    assert [r["term"] for r in vocab.orderBy("term_index").collect()] == ["b", "a", "c"]
    counts = api.count_vectorize(toks, "tokens", vocab).orderBy("id").collect()
    assert counts[1]["counts"].toArray().tolist() == [3.0, 2.0, 1.0]
    w2v, vectors = api.word2vec_fit(spark, toks, "tokens", num_partitions=1)
    assert vectors.count() == 4
    emb = api.word2vec_embed(toks, "tokens", w2v).collect()
    assert all(len(r["vector"]) == 3 for r in emb)


def test_pipelines_on_specimens(spark, sf001):
    from tessera.plans import species

    valid = species._valid(spark, sf001)
    key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    _, scored, acc = api.tree_pipeline(valid, key, species.MEASURES, "species")
    assert acc.first()["accuracy"] > 0.5
    _, scored2, acc2 = api.logreg_pipeline(
        valid, key, species.MEASURES, "species", {"Calyx-aurea": 0, "Calyx-brevis": 1}, 2)
    assert acc2.first()["accuracy"] > 0.5
    report = api.prediction_report(scored, ["file_name", "line_no", "predicted_species"], ["file_name", "line_no"])
    assert report.count() == 30
    axes, projected = api.pca_project(spark, valid, species.MEASURES, 2)
    assert axes.count() == 8 and len(projected.first()["pc"]) == 2


def test_scan_other_shapes(spark, out_dir):
    folder = os.path.join(out_dir, "semi")
    os.makedirs(folder)
    # Made-up two-feature lines separated by semicolons.
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("1.5;2;yes\n3;4;no;extra\n5;;\n")
    rows = api.scan_labeled_text(spark, folder, n_features=2, sep=";", strict=False).orderBy("x0").collect()
    assert [(r["x0"], r["x1"], r["label"]) for r in rows] == [(1.5, 2.0, "yes"), (3.0, 4.0, "no")]


def test_split_words_separator_and_vector_pca(spark):
    df = spark.createDataFrame([("a|b||c|",), ("x.y",)], "t string")
    got = [r["words"] for r in api.split_words(df, "t", "|").collect()]
    assert got == [["a", "b", "", "c"], ["x.y"]]
    pts = spark.createDataFrame([([5.4, 4.4],), ([-2.6, -1.6],), ([-3.6, -2.6],), ([2.4, 1.9],), ([-1.6, -2.1],)],
                                "p array<double>").select(array_to_vector("p").alias("v"))
    axes, proj = api.pca_project(spark, pts, "v", 1)
    assert [round(r["pc"][0], 6) for r in proj.collect()] == [6.965295, -3.030086, -4.435517, 3.061018, -2.56071]
