import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.classify import tree_classifier
from tessera.operators.pruning import LEAF, prune_tree, pruned_nodes
from tessera.operators.vectors import assemble_features
from tessera.plans import species


def made_up_tree(draw, depth):
    """Nodes numbered from the root as in a saved tree, with random labels."""
    nodes = {}

    def grow(left):
        i = len(nodes)
        nodes[i] = {"id": i, "prediction": float(draw.randint(0, 2)), "leftChild": -1, "rightChild": -1, "gain": 0.1, "split": None}
        if left and draw.random() < 0.8:
            nodes[i]["leftChild"], nodes[i]["rightChild"] = grow(left - 1), grow(left - 1)
        return i

    grow(depth)
    return nodes


def leaves_below(nodes, i):
    node = nodes[i]
    return [i] if node["leftChild"] < 0 else leaves_below(nodes, node["leftChild"]) + leaves_below(nodes, node["rightChild"])


def brute_force(nodes, rows, i=0):
    """``(errors, predictions in leaf order)`` of the pruned subtree at ``i``, by counting its rows anew at every node."""
    node = nodes[i]
    reached = sum((rows.get(leaf, Counter()) for leaf in leaves_below(nodes, i)), Counter())
    errors = sum(n for label, n in reached.items() if label != node["prediction"])
    if node["leftChild"] < 0:
        return errors, [node["prediction"]]
    left, right = (brute_force(nodes, rows, node[c]) for c in ("leftChild", "rightChild"))
    return (errors, [node["prediction"]]) if errors <= left[0] + right[0] else (left[0] + right[0], left[1] + right[1])


@pytest.mark.parametrize("seed", range(8))
def test_pruned_nodes_equal_brute_force(seed):
    draw = random.Random(seed)
    nodes = made_up_tree(draw, 5)
    rows = {i: Counter({float(c): draw.randint(0, 4) for c in range(3)}) for i in leaves_below(nodes, 0) if draw.random() < 0.8}
    kept = pruned_nodes(nodes, rows)
    assert [n["id"] for n in kept] == list(range(len(kept)))
    assert [n["prediction"] for n in kept if n["leftChild"] < 0] == brute_force(nodes, rows)[1]
    assert all(n["split"] == LEAF for n in kept if n["leftChild"] < 0 and n["gain"] < 0)


def test_noise_is_pruned_and_the_model_loads(spark, out_dir):
    # Made-up rows: x tells the label, but growing rows of some x have the wrong one.
    rows = [(float(x), float(x >= 50), x // 4 % 5 == 2) for x in range(100)] * 5
    df = assemble_features(spark.createDataFrame(rows, "x double, y double, wrong boolean"), ["x"])
    noisy = df.withColumn("label", F.when(F.col("wrong"), 1 - F.col("y")).otherwise(F.col("y")))
    grown = tree_classifier("features", "label", maxDepth=8).fit(noisy)
    grown.write().save(f"{out_dir}/grown")
    clean = df.withColumn("label", F.col("y"))
    pruned = prune_tree(f"{out_dir}/grown", clean, f"{out_dir}/pruned")
    assert pruned.numNodes < grown.numNodes
    assert pruned.transform(clean).where("prediction != y").count() <= grown.transform(clean).where("prediction != y").count()
    assert prune_tree(f"{out_dir}/grown", clean.limit(0), f"{out_dir}/root").numNodes == 1


def test_pruned_species_tree(spark, sf001, out_dir):
    rows = species.pruned_species_tree_job(spark, sf001, out_dir).collect()
    split = species._split_valid(spark, sf001)
    parts = Counter(r["part"] for r in rows)
    assert parts == {"validation": split.where("u >= 0.5 and u < 0.7").count(), "test": split.where("u >= 0.7").count()}
    most = split.where("u < 0.5").groupBy("species").count().orderBy(F.desc("count"), "species").first()["species"]
    validation = [r for r in rows if r["part"] == "validation"]
    errors = {c: sum(r["species"] != r[c] for r in validation) for c in ("grown_species", "pruned_species")}
    assert errors["pruned_species"] <= min(errors["grown_species"], sum(r["species"] != most for r in validation))
