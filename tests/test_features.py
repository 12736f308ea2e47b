from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.operators.encode import (
    category_maps_frame,
    encode_label,
    fit_string_index,
    fit_vector_index,
    index_to_string,
    string_index_frame,
)
from tessera.operators.pca import axes_frame, fit_axes, project
from tessera.operators.text_features import count_vectorize_long, fit_vocabulary
from tessera.operators.vectors import to_array
from tessera.plans import points, species, word_lists


def test_vocabulary_small_example(spark):
    df = spark.createDataFrame(
        [(0, ["a", "b", "c"]), (1, ["a", "b", "b", "c", "a", "b"])], "id int, words array<string>")
    vocab = fit_vocabulary(df, "words", 3, 2)
    assert vocab == [("b", 2, 4), ("a", 2, 3), ("c", 2, 2)]
    counts = {(r["id"], r["term_index"]): r["count"]
              for r in count_vectorize_long(df, "words", ["id"], vocab).collect()}
    assert counts == {(0, 0): 1, (0, 1): 1, (0, 2): 1, (1, 0): 3, (1, 1): 2, (1, 2): 1}


def test_vocabulary_partition_invariant_and_brute_force(spark, data_dir):
    lists = spark.read.parquet(f"{data_dir}/sf0.01/word_lists.parquet")
    a = fit_vocabulary(lists.repartition(1), "words", 2000, 0.001)
    b = fit_vocabulary(lists.repartition(7, "list_id"), "words", 2000, 0.001)
    assert a == b
    total, docs = Counter(), Counter()
    rows = lists.select("words").collect()
    for r in rows:
        w = [x for x in (r["words"] or []) if x is not None]
        total.update(w)
        docs.update(set(w))
    qual = [t for t in total if docs[t] >= 0.001 * len(rows)]
    want = sorted(qual, key=lambda t: (-total[t], t.encode("utf-8")))[:2000]
    assert [t for t, _, _ in a] == want


def test_count_vector_job_counts(spark, data_dir, out_dir):
    src = f"{data_dir}/odd"
    got = Counter()
    for r in word_lists.count_vector_job(spark, src, out_dir).collect():
        got[(r["list_id"], r["term"])] += r["count"]
    vocab = {r["term"] for r in word_lists.count_vocabulary_lists(spark, src).collect()}
    want = Counter()
    for r in spark.read.parquet(f"{src}/word_lists.parquet").collect():
        for t in (r["words"] or []):
            if t is not None and t in vocab:
                want[(r["list_id"], t)] += 1
    assert got == want


def test_string_index_frequency_then_alphabetical(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate("abcaac")], "id int, category string")
    model = fit_string_index(df, "category")
    assert list(model.labels) == ["a", "c", "b"]
    back = index_to_string(model.transform(df), "category_index", "decoded")
    assert all(r["decoded"] == r["category"] for r in back.collect())
    nums = spark.createDataFrame([("2",), ("10",)], "v string")
    assert list(fit_string_index(nums, "v").labels) == ["10", "2"]
    frame = {r["category"]: (r["n_rows"], r["category_index"])
             for r in string_index_frame(spark, df, "category", model).collect()}
    assert frame == {"a": (3, 0.0), "c": (2, 1.0), "b": (1, 2.0)}


def test_vector_index_zero_first_and_bound(spark):
    rows = [(-1.0, 1.0), (0.0, 2.0), (3.0, 3.0), (0.0, 4.0), (3.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double").select(
        array_to_vector(F.array("a", "b")).alias("v"))
    model = fit_vector_index(df, "v", "iv", 4)
    maps = {(r["slot"], r["value"]): r["category"] for r in category_maps_frame(spark, model).collect()}
    assert maps == {(0, -1.0): 1, (0, 0.0): 0, (0, 3.0): 2}
    out = [r["x"] for r in model.transform(df).select(to_array("iv").alias("x")).collect()]
    assert [x[0] for x in out] == [1.0, 0.0, 2.0, 0.0, 2.0]
    assert [x[1] for x in out] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_encode_label_catch_all(spark):
    df = spark.createDataFrame([("Calyx-aurea",), ("Calyx-brevis",), ("calyx-aurea",), ("",), (None,)], "s string")
    got = [r["c"] for r in df.select(encode_label("s", {"Calyx-aurea": 0, "Calyx-brevis": 1}, 2).alias("c")).collect()]
    assert got == [0.0, 1.0, 2.0, 2.0, None]


def test_pca_points_example(spark):
    pts = [(5.4, 4.4), (-2.6, -1.6), (-3.6, -2.6), (2.4, 1.9), (-1.6, -2.1)]
    df = spark.createDataFrame(pts, "x double, y double")
    axes, explained = fit_axes(df, ["x", "y"], 1)
    assert axes[0] == pytest.approx([0.781395, 0.624037], abs=1e-6)
    assert explained[0] == pytest.approx(0.993585, abs=1e-6)
    got = [r["p"] for r in df.select(project(["x", "y"], axes[0]).alias("p")).collect()]
    assert got == pytest.approx([6.965295, -3.030086, -4.435517, 3.061018, -2.560710], abs=1e-6)


def test_pca_axes_specimens_against_numpy(spark, sf001):
    v = species._valid(spark, sf001).select(*species.MEASURES).collect()
    x = np.array([[r[c] for c in species.MEASURES] for r in v])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = {(r["axis"], r["slot"]): (r["loading"], r["explained"])
           for r in species.pca_axes_specimens(spark, sf001).collect()}
    for a in range(2):
        axis = vecs[:, order[a]]
        top = max(range(4), key=lambda i: (abs(axis[i]), -i))
        axis = axis if axis[top] > 0 else -axis
        for s in range(4):
            assert got[(a, s)][0] == pytest.approx(axis[s], abs=1e-9)
            assert got[(a, s)][1] == pytest.approx(vals[order[a]] / vals.sum(), rel=1e-9)


def test_point_pca_projection_not_centred(spark, sf001, out_dir):
    rows = points.point_pca_job(spark, sf001, out_dir).collect()
    x = np.array([[r["x1"], r["x2"]] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    axis = vecs[:, np.argmax(vals)]
    axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
    assert [r["pc1"] for r in rows] == pytest.approx(list(x @ axis), rel=1e-9, abs=1e-9)
    assert axes_frame(spark, [list(axis)], [0.5]).count() == 2


def test_string_index_and_axes_do_not_depend_on_layout(spark, sf001):
    valid = species._valid(spark, sf001)
    a = fit_string_index(valid.repartition(1), "species")
    b = fit_string_index(valid.repartition(9, "line_no"), "species")
    assert list(a.labels) == list(b.labels)
    ax1, ex1 = fit_axes(valid.repartition(1), species.MEASURES, 2)
    ax2, ex2 = fit_axes(valid.repartition(9, "line_no"), species.MEASURES, 2)
    assert np.allclose(ax1, ax2, atol=1e-9) and np.allclose(ex1, ex2, atol=1e-12)
