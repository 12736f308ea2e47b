"""Classifiers and their evaluation.

Fits are Spark ML estimators (distributed L-BFGS for logistic regression,
level-wise histogram aggregation for trees); only model-sized results reach
the driver. Evaluation is a plain aggregate, so it is one partial/final
aggregation over the scored rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREE_DEFAULTS = dict(
    maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0, impurity="gini"
)


def tree_classifier(features: str, label: str, seed: int = 11, **overrides) -> DecisionTreeClassifier:
    """CART with Gini impurity, depth at most 5, 32 bins, at least one row
    per child and no minimum gain."""
    params = {**TREE_DEFAULTS, **overrides}
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, predictionCol="prediction", seed=seed, **params
    )


def logistic_regression(
    features: str,
    label: str,
    family: str = "auto",
    fit_intercept: bool = True,
    max_iter: int = 1000,
    tol: float = 1e-12,
    **overrides,
) -> LogisticRegression:
    """Unpenalised logistic regression fitted to convergence.

    Internal standardisation only conditions the optimisation; with no penalty
    the optimum, and so the coefficients reported on the original scale, do
    not depend on it.
    """
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        family=family,
        fitIntercept=fit_intercept,
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        threshold=0.5,
        standardization=True,
        **overrides,
    )


def fit_converged(estimator: LogisticRegression, df: DataFrame) -> LogisticRegressionModel:
    """Fit on the partitions of ``df``, which is cached for the iterations.

    A fit that ends at its iteration limit is not at the optimum; that is reported as a warning.
    """
    cached = df.persist()
    model = estimator.fit(cached)
    cached.unpersist()
    if model.summary.totalIterations >= estimator.getMaxIter():
        warnings.warn(f"logistic regression stopped at its limit of {estimator.getMaxIter()} iterations", stacklevel=2)
    return model


def accuracy(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """One row ``n, correct, accuracy, test_error``; ratios null when empty."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    hit = F.when(lab.eqNullSafe(pred), 1).otherwise(0)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).cast("long").alias("correct"))
    acc = F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        acc.cast("double").alias("accuracy"),
        (F.lit(1.0) - acc).cast("double").alias("test_error"),
    )


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``label, prediction, n_rows`` for every pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n_rows"))


def label_of(index: Column, labels: Sequence[str]) -> Column:
    """The label at a 0-based double index, from an explicit label list."""
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return F.get(arr, index.cast("int"))


def tree_nodes(
    spark: SparkSession, tree, labels: Sequence[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """One row per node of a saved decision tree, so its rules can be queried
    and joined.

    Columns: ``node_id, parent_id, is_leaf, feature, threshold,
    left_categories, left_child, right_child, prediction, impurity,
    row_count``. Continuous splits send ``value <= threshold`` left;
    categorical splits send the listed category numbers left. The node table
    is bounded by the tree size (at most 2^(depth+1) - 1 rows).

    ``tree`` is the folder of a saved tree model, or a fitted model, which is
    then saved first (under ``out_dir`` or the session's shared folder).
    """
    if isinstance(tree, str):
        tree_path = tree
    else:
        from tessera.session import run_dir

        tree_path = f"{run_dir(spark, 'tree_nodes', out_dir)}/tree"
        tree.write().save(tree_path)
    nodes = spark.read.parquet(f"{tree_path.rstrip('/')}/data")
    leaf = F.col("leftChild") < 0
    split = F.col("split")
    continuous = split["numCategories"] < 0
    parents = nodes.filter(~leaf).select(
        F.explode(F.array(F.col("leftChild"), F.col("rightChild"))).alias("node_id"),
        F.col("id").alias("parent_id"),
    )
    pred = F.col("prediction")
    pred_label = label_of(pred, labels) if labels is not None else pred.cast("string")
    out = nodes.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, split["featureIndex"]).cast("int").alias("feature"),
        F.when(~leaf & continuous, F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(~leaf & ~continuous, F.array_sort(split["leftCategoriesOrThreshold"])).alias(
            "left_categories"
        ),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        pred_label.alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.col("rawCount").cast("long").alias("row_count"),
    )
    return out.join(F.broadcast(parents), "node_id", "left").select(
        "node_id",
        F.col("parent_id").cast("int").alias("parent_id"),
        "is_leaf",
        "feature",
        "threshold",
        "left_categories",
        "left_child",
        "right_child",
        "prediction",
        "impurity",
        "row_count",
    )


def leaf_paths(spark: SparkSession, tree) -> list[list[float]]:
    """For each leaf of a fitted tree, in the order of its leaf numbers, the predictions of the
    nodes from the root down to it."""
    nodes = tree_nodes(spark, tree).select("node_id", "parent_id", "is_leaf", "prediction").orderBy("node_id").collect()
    paths: dict[int | None, list[float]] = {None: []}
    for r in nodes:  # parents come before their children
        paths[r["node_id"]] = [*paths[r["parent_id"]], float(r["prediction"])]
    return [paths[r["node_id"]] for r in nodes if r["is_leaf"]]
