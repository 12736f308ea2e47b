from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.operators.classify import accuracy, logistic_regression, tree_classifier
from tessera.plans import points, respondents, species, topics


def test_accuracy_row_and_empty(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (2.0, 2.0), (None, None)], "y double, p double")
    r = accuracy(df, "y", "p").first()
    assert (r["n"], r["correct"]) == (4, 3)
    assert r["accuracy"] == pytest.approx(0.75) and r["test_error"] == pytest.approx(0.25)
    e = accuracy(df.limit(0), "y", "p").first()
    assert (e["n"], e["correct"], e["accuracy"], e["test_error"]) == (0, 0, None, None)


def test_binary_example_predicts_test_labels(spark):
    # Made-up points; slot 0 separates the classes.
    train = spark.createDataFrame(
        [(1.0, [0.0, 1.1, 0.1]), (0.0, [2.0, 1.0, -1.0]), (0.0, [2.0, 1.3, 1.0]), (1.0, [0.0, 1.2, -0.5])],
        "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    test = spark.createDataFrame(
        [(1.0, [-1.0, 1.5, 1.3]), (0.0, [3.0, 2.0, -0.1]), (1.0, [0.0, 2.2, -1.5])],
        "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    model = logistic_regression("features", "label", max_iter=100, tol=1e-6).fit(train)
    out = model.transform(test).collect()
    assert [r["prediction"] for r in out] == [r["label"] for r in out]


def _train_points(spark, src):
    rows = (spark.read.parquet(f"{src}/sample_points.parquet")
            .filter(F.col("set_name") == "train").dropna(subset=["x0", "x1", "x2"]).collect())
    x = np.array([[1.0, r["x0"], r["x1"], r["x2"]] for r in rows])
    y = np.array([r["label"] for r in rows])
    return x, y


def test_point_coefficients_are_the_likelihood_optimum(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in points.logreg_coefficients_points(spark, sf001).collect()}
    w = np.array([coef["intercept"], coef["x0"], coef["x1"], coef["x2"]])
    x, y = _train_points(spark, sf001)
    p = 1 / (1 + np.exp(-(x @ w)))
    grad = x.T @ (y - p) / len(y)
    assert np.max(np.abs(grad)) < 1e-6
    # Newton's method from the same start finds the same optimum.
    v = np.zeros(4)
    for _ in range(30):
        q = 1 / (1 + np.exp(-(x @ v)))
        h = x.T @ (x * (q * (1 - q))[:, None])
        v = v + np.linalg.solve(h, x.T @ (y - q))
    assert w == pytest.approx(v, rel=1e-3)


def test_point_probabilities(spark, sf001, out_dir):
    probs = points.logreg_probability_points(spark, sf001).collect()
    for r in probs:
        p0, p1 = r["probability"]
        assert abs(p0 + p1 - 1) < 1e-12 and 0 <= p1 <= 1
        assert r["prediction"] == (1.0 if p1 > 0.5 else 0.0)
    scored = points.binary_logreg_job(spark, sf001, out_dir).collect()
    by_id = {r["sample_id"]: r["prob_1"] for r in scored}
    assert all(abs(by_id[r["sample_id"]] - r["probability"][1]) < 1e-9 for r in probs)
    train = spark.read.parquet(f"{sf001}/sample_points.parquet").filter(F.col("set_name") == "train")
    major = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    acc = np.mean([r["prediction"] == r["label"] for r in scored])
    assert acc > np.mean([r["label"] == major for r in scored])


def test_group_rates_equal_fitted_probabilities(spark, sf001):
    for r in respondents.logreg_group_rates_respondents(spark, sf001).collect():
        assert r["probability"] == pytest.approx(r["label_rate"], abs=1e-4)


def _walk(nodes, x):
    node = nodes[0]
    while not node["is_leaf"]:
        v = x[node["feature"]]
        if node["threshold"] is not None:
            left = v <= node["threshold"]
        else:
            left = v in node["left_categories"]
        node = nodes[node["left_child"] if left else node["right_child"]]
    return node["prediction"]


def test_tree_nodes_reproduce_predictions(spark, sf001, out_dir):
    run = species.fit_species_tree(spark, sf001, out_dir)
    nodes = {r["node_id"]: r for r in spark.read.parquet(f"{run.base}/tree_nodes").collect()}
    maps = {}
    for r in spark.read.parquet(f"{run.base}/category_maps").collect():
        maps.setdefault(r["slot"], {})[r["value"]] = float(r["category"])
    preds = spark.read.parquet(run.predictions).collect()
    for p in preds:
        x = [maps.get(i, {}).get(p[c], p[c]) if i in maps else p[c] for i, c in enumerate(species.MEASURES)]
        assert _walk(nodes, x) == p["predicted_species"]
    root = nodes[0]
    assert root["parent_id"] is None
    n_train = species._split_valid(spark, sf001).filter(F.col("u") < 0.7).count()
    assert root["row_count"] == n_train
    for node in nodes.values():
        if not node["is_leaf"]:
            kids = nodes[node["left_child"]]["row_count"] + nodes[node["right_child"]]["row_count"]
            assert kids == node["row_count"]
    acc = spark.read.parquet(f"{run.base}/accuracy").first()
    assert acc["n"] == len(preds) and acc["accuracy"] > 0.5


def test_species_weights_are_the_likelihood_optimum(spark, sf001):
    rows = species._logreg_rows(spark, sf001).filter(F.col("u") < 0.6).select(*species.MEASURES, "label").collect()
    x = np.array([[r[c] for c in species.MEASURES] for r in rows])
    y = np.array([int(r["label"]) for r in rows])
    got = {(r["class"], r["slot"]): r["weight"] for r in species.species_multinomial_weights(spark, sf001).collect()}
    w = np.zeros((3, 4))
    for (c, s), v in got.items():
        w[c, s] = v
    z = x @ w.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad = (onehot - p).T @ x / len(y)
    assert np.max(np.abs(grad[1:])) < 1e-4


def test_classifiers_beat_majority(spark, sf001, out_dir):
    for job, label, pred in [
        (topics.topic_holdout_job, "topic", "predicted_topic"),
        (topics.topic_tfidf_logreg, "topic", "predicted_topic"),
        (topics.language_holdout_job, "lang", "predicted_lang"),
        (species.species_tree_job, "species", "predicted_species"),
        (species.species_tree_entropy, "species", "predicted_species"),
        (species.species_logreg_job, "label", "prediction"),
        (respondents.respondent_tree, "label", "prediction"),
        (respondents.respondent_logreg, "label", "prediction"),
    ]:
        out = job(spark, sf001, out_dir)
        n = out.count()
        correct = out.filter(F.col(label) == F.col(pred)).count()
        top = out.groupBy(label).count().orderBy(F.desc("count")).first()["count"]
        assert correct / n > top / n, job.__name__


def test_saved_topic_model_scores_per_row(spark, sf0001, out_dir):
    out = topics.score_posts_saved_model(spark, sf0001, out_dir)
    assert out.count() == out.select("post_id").distinct().count()
    labels = {r["topic"] for r in spark.read.parquet(f"{sf0001}/posts.parquet").select("topic").collect()}
    assert {r["predicted_topic"] for r in out.collect()} <= labels


def test_depth_report_matches_holdout_at_depth_five(spark, sf0001, out_dir):
    report = {r["max_depth"]: r for r in topics.topic_tree_depth_report(spark, sf0001).collect()}
    assert sorted(report) == list(range(1, 11))
    holdout = topics.topic_holdout_job(spark, sf0001, out_dir)
    n = holdout.count()
    correct = holdout.filter(F.col("topic") == F.col("predicted_topic")).count()
    assert (report[5]["n"], report[5]["correct"]) == (n, correct)
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in report.values())


def test_word_vector_model_passes_over_narrow_rows_in_few_partitions(spark, sf0001, out_dir, monkeypatch):
    seen = []

    def recorded(estimator, rows):
        seen.append((rows.columns, rows.rdd.getNumPartitions()))
        return estimator.setMaxIter(3).fit(rows)

    monkeypatch.setattr(topics, "fit_converged", recorded)
    assert topics.topic_word2vec_logreg(spark, sf0001, out_dir).count() > 0
    [(columns, partitions)] = seen
    assert columns == ["features", "topic_index"] and partitions <= spark.sparkContext.defaultParallelism


def test_keyword_tasks_hold_a_bounded_number_of_posts(spark, out_dir, monkeypatch):
    # made up for the test: one word in all posts but one, pairs of posts that share a rare word
    rows = [(i, f"{'all' if i else 'none'} pair{i // 2}", "2026-01-01") for i in range(2000)]
    posts = spark.createDataFrame(rows, "post_id long, body string, day string")
    posts.selectExpr("post_id", "1L AS channel_id", "'a' AS topic", "body", "timestamp(day) AS posted_at", "timestamp(day) AS ingested_at").write.parquet(f"{out_dir}/in/posts.parquet")
    parts = 5 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(topics, "POSTS_PER_TASK", 2000 // parts, raising=False)
    found = topics.post_keywords_job(spark, f"{out_dir}/in", f"{out_dir}/out").where("rank = 1").collect()
    assert {(r["post_id"], r["term"], r["df"]) for r in found} == {(i, f"pair{i // 2}", 2) for i in range(2000)}
    [counts] = Path(out_dir, "out").glob("post_keywords_job/*/term_counts")
    assert len(list(counts.glob("*.parquet"))) >= parts
