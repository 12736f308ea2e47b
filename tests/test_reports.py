"""Jobs that report on a fitted model, against what their inputs imply."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import api
from tessera.plans import points, species, topics, word_lists
from tessera.sources.tables import read_table
from tessera.streaming import specimens as specimen_stream


def most_frequent(rows, column):
    return rows.groupBy(column).count().orderBy(F.desc("count"), column).first()[column]


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    """Test lines of the species tree in order, as the split rule alone gives them."""
    rows = species._split_valid(spark, sf001).where("u >= 0.7").select("file_name", "line_no", *species.MEASURES, "species")
    return [tuple(r) for r in rows.orderBy("file_name", "line_no").collect()]


def test_prediction_report_is_the_first_thirty(spark, sf001, held_out):
    assert [tuple(r)[:7] for r in species.prediction_report(spark, sf001).collect()] == held_out[:30]


def test_confusion_counts_and_accuracy_agree(spark, sf001, held_out):
    cells = species.confusion_counts_species(spark, sf001).collect()
    per_species = Counter()
    for r in cells:
        per_species[r["species"]] += r["n_rows"]
    assert per_species == Counter(r[6] for r in held_out)
    accuracy = species.accuracy_species_tree(spark, sf001).first()
    right = sum(r["n_rows"] for r in cells if r["species"] == r["predicted_species"])
    assert (accuracy["n"], accuracy["correct"]) == (len(held_out), right)
    assert accuracy["accuracy"] == right / len(held_out) and accuracy["test_error"] == pytest.approx(1 - right / len(held_out))


def test_logistic_accuracy(spark, sf001):
    scored = species.species_logreg_job(spark, sf001)
    row = species.accuracy_species_logreg(spark, sf001).first()
    assert (row["n"], row["correct"]) == (scored.count(), scored.where("label = prediction").count())


def test_tree_nodes_count_training_rows(spark, sf001):
    nodes = {r["node_id"]: r for r in species.tree_nodes_specimens(spark, sf001).collect()}
    train = species._split_valid(spark, sf001).where("u < 0.7")
    assert nodes[0]["row_count"] == train.count() == sum(n["row_count"] for n in nodes.values() if n["is_leaf"])
    assert nodes[0]["prediction"] == most_frequent(train, "species")


def test_tree_on_projections(spark, sf001, held_out):
    rows = species.pca_specimen_tree(spark, sf001).orderBy("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["species"]) for r in rows] == [(*r[:2], r[6]) for r in held_out]
    train = species._split_valid(spark, sf001).where("u < 0.7")
    x = np.array([tuple(r) for r in train.select(*species.MEASURES).collect()])
    values, vectors = np.linalg.eigh(np.cov(x.T))
    axes = vectors[:, np.argsort(-values)[:2]]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(2)])
    assert np.allclose([r["pc"] for r in rows], np.array([r[2:6] for r in held_out]) @ axes)
    usual = most_frequent(train, "species")
    assert sum(r["species"] == r["predicted_species"] for r in rows) > sum(r["species"] == usual for r in rows)


def test_scoring_stream_equals_the_batch_model(spark, sf001, out_dir):
    streamed = specimen_stream.specimen_stream_scoring(spark, sf001, out_dir)
    valid = species._valid(spark, sf001)
    assert Counter((r["file_name"], r["line_no"], r["species"]) for r in streamed.collect()) == Counter(
        (r["file_name"], r["line_no"], r["species"]) for r in valid.collect()
    )
    test = {(r["file_name"], r["line_no"]): r["predicted_species"] for r in species.species_tree_job(spark, sf001).collect()}
    assert all(test.get((r["file_name"], r["line_no"]), r["predicted_species"]) == r["predicted_species"] for r in streamed.collect())


def test_word_vector_topics(spark, sf001):
    rows = topics.topic_word2vec_logreg(spark, sf001).collect()
    split = topics.seeded_split(topics._labelled_docs(spark, sf001), F.col("post_id"), (0.6, 0.4), 11)
    assert {r["post_id"]: r["topic"] for r in rows} == {r["post_id"]: r["topic"] for r in split.where("part = 'test'").collect()}
    assert {r["predicted_topic"] for r in rows} <= {r["topic"] for r in split.where("part = 'train'").select("topic").distinct().collect()}


def test_points_far_from_the_training_plane(spark, sf001):
    rows = read_table(spark, sf001, "sample_points").dropna(subset=["x0", "x1", "x2"])
    x, test = (np.array([(r["x0"], r["x1"], r["x2"]) for r in rows.where(F.col("set_name") == part).orderBy("sample_id").collect()]) for part in ("train", "test"))
    values, vectors = np.linalg.eigh(np.cov(x.T))
    axes = vectors[:, np.argsort(-values)]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(3)])
    got = np.array([tuple(r)[1:] for r in points.project_test_points(spark, sf001).orderBy("sample_id").collect()])
    assert np.allclose(got[:, :2], test @ axes[:, :2])
    assert np.allclose(got[:, 2], np.abs((test - x.mean(0)) @ axes[:, 2]))


def test_random_split_does_not_depend_on_the_layout(spark, sf001):
    # Made-up rows with copies, which are drawn one by one.
    df = spark.range(3000).select((F.col("id") % 1000).alias("k"), F.lit("x").alias("v"))
    parts = [Counter(r["k"] for r in api.random_split(df.repartition(n), seed=5)[0].collect()) for n in (2, 4, 8)]
    assert parts[0] == parts[1] == parts[2] and set(parts[0].values()) == {1, 2, 3}
    train, test = api.random_split(df.repartition(3), seed=None)
    assert train.count() + test.count() == 3000
    before = sorted(map(tuple, species.random_split_specimens(spark, sf001).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(tuple, species.random_split_specimens(spark, sf001).collect())) == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_saved_tfidf_pipeline_weights_new_text(spark, out_dir):
    docs = spark.createDataFrame([(0, "a b c"), (1, "a b b"), (2, None)], "id int, text string")
    model, weighted = api.tfidf(docs, "text", 64)
    assert weighted.columns == ["id", "text", "tfidf"]
    model.write().save(f"{out_dir}/tfidf")
    new = spark.createDataFrame([("B  c",)], "text string")
    vector = PipelineModel.load(f"{out_dir}/tfidf").transform(new).first()["tfidf"]
    assert sorted(v for v in vector.values if v) == pytest.approx(sorted([np.log(4 / 3), np.log(4 / 2), np.log(4 / 1)]))


def test_lists_get_the_topic_of_equal_posts(spark, sf0001, out_dir):
    posts = topics.fit_topic_logreg(spark, sf0001, f"{out_dir}/topics").collect()
    tokens = {r["post_id"]: r["tokens"] for r in topics.tokenize_posts(spark, sf0001).collect()}
    # Lists made up from the posts' own tokens, upper-cased and turned round, and empty ones.
    rows = [(r["post_id"], 1, [t.upper() for t in reversed(tokens[r["post_id"]])] + [None]) for r in posts if all(t.upper().lower() == t for t in tokens[r["post_id"]])]
    lists = spark.createDataFrame([*rows, (-1, 1, []), (-2, None, None)], "list_id long, channel_id long, words array<string>")
    got = {r["list_id"]: r for r in word_lists.name_list_topics(f"{out_dir}/topics/model", lists).collect()}
    want = {r["post_id"]: r["predicted_topic"] for r in posts}
    assert len(rows) > len(posts) / 2 and all(got[i]["predicted_topic"] == want[i] and got[i]["n_tokens"] == len(tokens[i]) for i, *_ in rows)
    assert got[-1]["predicted_topic"] == got[-2]["predicted_topic"] and got[-2]["n_tokens"] == 0
    assert word_lists.word_list_topics_job(spark, sf0001).count() == read_table(spark, sf0001, "word_lists").count()
