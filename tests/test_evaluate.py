import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.evaluate import class_quality, roc_auc, threshold_report
from tessera.operators.quantiles import running_totals
from tessera.plans import points, species, topics
from tessera.sources.tables import read_table


def brute_auc(rows):
    ones, zeros = ([s for y, s in rows if y == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)


def test_auc_counts_pairs(spark):
    # Made-up scores with many ties.
    draw = np.random.default_rng(1)
    rows = [(float(y), round(float(s), 1)) for y, s in zip(draw.integers(0, 2, 300), draw.normal(0, 1, 300))]
    df = spark.createDataFrame(rows + [(1.0, None), (None, 0.5)], "y double, s double")
    assert roc_auc(df, "y", "s") == pytest.approx(brute_auc(rows))
    assert roc_auc(df.where("y = 1"), "y", "s") is None


def test_running_totals_over_many_ranges(spark):
    df = spark.createDataFrame([(float(i * 7 % 100), i) for i in range(100)], "x double, n long").persist()
    got = {r["x"]: r["total"] for r in running_totals(df, "x", "n", "total", values_per_range=9).collect()}
    amounts = {float(i * 7 % 100): i for i in range(100)}
    assert got == dict(zip(sorted(amounts), itertools.accumulate(amounts[x] for x in sorted(amounts))))
    assert running_totals(df.limit(0), "x", "n", "total").collect() == []


def test_threshold_report_and_job(spark, sf001):
    rows = [(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.2)]
    got = [tuple(r) for r in threshold_report(spark.createDataFrame(rows, "y double, s double"), "y", "s", [0.1, 0.5, 0.9]).collect()]
    assert got == [(0.1, 2, 2, 0, 0, 0.5, 1.0), (0.5, 1, 0, 2, 1, 1.0, 0.5), (0.9, 0, 0, 2, 2, None, 0.0)]

    scored = [(r["label"], r["prob_1"]) for r in points.binary_logreg_job(spark, sf001).collect()]
    report = points.threshold_report_points(spark, sf001).orderBy("threshold").collect()
    assert [r["threshold"] for r in report] == [k / 10 for k in range(1, 10)]
    for r in report:
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == len(scored)
        assert r["tp"] == sum(y == 1 and p > r["threshold"] for y, p in scored)
        assert r["auc"] == pytest.approx(brute_auc(scored))


def test_class_quality_has_every_combination(spark):
    # Made-up predictions: one class never occurs, one group is null.
    rows = [("a", "x", "x"), ("a", "x", "y"), ("a", "y", "x"), (None, "y", "y")]
    got = {(r["g"], r["t"]): tuple(r)[2:] for r in class_quality(spark.createDataFrame(rows, "g string, t string, p string"), "g", "t", "p", ["x", "y", "z"]).collect()}
    assert got == {
        ("a", "x"): (2, 2, 1, 0.5, 0.5, 0.5),
        ("a", "y"): (1, 1, 0, 0.0, 0.0, 0.0),
        ("a", "z"): (0, 0, 0, None, None, None),
        (None, "x"): (0, 0, 0, None, None, None),
        (None, "y"): (1, 1, 1, 1.0, 1.0, 1.0),
        (None, "z"): (0, 0, 0, None, None, None),
    }


def test_topic_quality_adds_up_to_the_holdout(spark, sf001):
    predicted = topics.topic_holdout_job(spark, sf001).collect()
    rows = topics.topic_quality_by_kind(spark, sf001).collect()
    assert sum(r["n_true"] for r in rows) == sum(r["n_predicted"] for r in rows) == len(predicted)
    assert sum(r["n_correct"] for r in rows) == sum(r["topic"] == r["predicted_topic"] for r in predicted)
    kinds = {r["channel_id"]: r["kind"] for r in read_table(spark, sf001, "channels").collect()}
    channel = {r["post_id"]: r["channel_id"] for r in topics.posts_current(spark, sf001).collect()}
    want = Counter((kinds.get(channel[r["post_id"]]), r["topic"]) for r in predicted)
    assert {(r["kind"], r["topic"]): r["n_true"] for r in rows if r["n_true"]} == want
    assert len(rows) == len({r["kind"] for r in rows}) * len({r["topic"] for r in rows})


def test_model_comparison(spark, sf001, out_dir):
    rows = species.species_model_comparison_job(spark, sf001, out_dir).collect()
    assert sorted((r["model"], r["fold"]) for r in rows) == [(m, k) for m in ("logreg", "tree") for k in range(5)]
    coded = species.encode_species_label(spark, sf001)
    most = coded.groupBy("class").count().orderBy(F.desc("count")).first()["count"]
    for model in ("tree", "logreg"):
        mine = [r for r in rows if r["model"] == model]
        assert sum(r["n"] for r in mine) == coded.count()
        assert sum(r["correct"] for r in mine) >= most
        assert all(r["accuracy"] == r["correct"] / r["n"] for r in mine)
    folds = [{r["fold"]: r["n"] for r in rows if r["model"] == m} for m in ("tree", "logreg")]
    assert folds[0] == folds[1]
