"""Pruning a grown decision tree with rows it was not grown on (reduced-error pruning).

The validation rows are scored once and counted by leaf and label, in one aggregate. The
rest concerns the nodes only, at most 2^(depth + 1) - 1 of them: from the deepest nodes up,
a node becomes a leaf wherever that errs on no more validation rows than the subtree below
it. The pruned nodes are saved in Spark's own model format, so the result loads as a usual
tree model and fits into pipelines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

LEAF = Row(featureIndex=-1, leftCategoriesOrThreshold=[], numCategories=-1)


def pruned_nodes(nodes: Mapping[int, dict], rows: Mapping[int, Counter]) -> list[dict]:
    """The nodes that stay, numbered anew from the root.

    ``nodes`` are the rows of a saved tree by ``id``, children after their parents;
    ``rows`` counts the validation rows of each leaf by label.
    """
    seen: dict[int, Counter] = {}
    errors: dict[int, int] = {}
    cut = set()
    for i in sorted(nodes, reverse=True):
        node = nodes[i]
        below = [node["leftChild"], node["rightChild"]] if node["leftChild"] >= 0 else []
        seen[i] = sum((seen[c] for c in below), Counter(rows.get(i, {})))
        as_leaf = seen[i].total() - seen[i][node["prediction"]]
        as_tree = sum(errors[c] for c in below)
        if below and as_leaf > as_tree:
            errors[i] = as_tree
        else:
            errors[i] = as_leaf
            cut.add(i)

    kept: list[dict] = []

    def keep(i: int) -> int:
        at = len(kept)
        kept.append(nodes[i] | {"id": at})
        if i in cut:
            kept[at] |= {"leftChild": -1, "rightChild": -1, "gain": -1.0, "split": LEAF}
        else:
            kept[at]["leftChild"] = keep(nodes[i]["leftChild"])
            kept[at]["rightChild"] = keep(nodes[i]["rightChild"])
        return at

    keep(0)
    return kept


def prune_tree(grown: str, validation: DataFrame, path: str) -> DecisionTreeClassificationModel:
    """Prune the tree model saved at ``grown`` with ``validation`` rows, save it at ``path`` and load it.

    ``validation`` has the model's feature and label columns. Without rows, the tree is cut
    to its root.
    """
    spark = validation.sparkSession
    saved = spark.read.parquet(f"{grown}/data")
    nodes = {r["id"]: r.asDict() for r in saved.collect()}
    leaves = [i for i in sorted(nodes) if nodes[i]["leftChild"] < 0]  # leaves are numbered in this order
    model = DecisionTreeClassificationModel.load(grown)
    counts = model.setLeafCol("_leaf").transform(validation).groupBy("_leaf", F.col(model.getLabelCol()).alias("label")).count()
    rows: dict[int, Counter] = {}
    for r in counts.collect():  # at most one row for each leaf and label
        rows.setdefault(leaves[int(r["_leaf"])], Counter())[r["label"]] = r["count"]
    kept = [[node[c] for c in saved.columns] for node in pruned_nodes(nodes, rows)]
    spark.createDataFrame(kept, saved.schema).coalesce(1).write.parquet(f"{path}/data")
    spark.read.text(f"{grown}/metadata").coalesce(1).write.text(f"{path}/metadata")
    return DecisionTreeClassificationModel.load(path)
