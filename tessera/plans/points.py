"""Jobs over numeric samples: the binary logistic model and the PCA of
(x1, x2)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classify import fit_converged, logistic_regression
from tessera.operators.evaluate import roc_auc, threshold_report
from tessera.operators.pca import axes_frame, distance_from_axes, fit_axes, fit_means, project
from tessera.operators.vectors import assemble_features
from tessera.session import run_dir
from tessera.sources.tables import read_table

POINT_FEATURES = ["x0", "x1", "x2"]


def _points(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sample_points")


def _part(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    rows = _points(spark, source_dir).filter(F.col("set_name") == name).dropna(subset=POINT_FEATURES)
    return assemble_features(rows, POINT_FEATURES, "features")


def fit_point_model(spark: SparkSession, source_dir: str) -> LogisticRegressionModel:
    """Two-class logistic model with intercept and no penalty, fitted on the
    rows whose set is exactly 'train'."""
    return fit_converged(logistic_regression("features", "label"), _part(spark, source_dir, "train"))


def _score(model: LogisticRegressionModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "sample_id", "label", vector_to_array("probability").alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def binary_logreg_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on 'train' rows, save the model, write and return the scored
    'test' rows with P(label 1) and the predicted label."""
    base = run_dir(spark, "binary_logreg_job", out_dir)
    model = fit_point_model(spark, source_dir)
    model.write().save(f"{base}/model")
    scored = _score(LogisticRegressionModel.load(f"{base}/model"), _part(spark, source_dir, "test"))
    scored.select(
        "sample_id", "label", F.get("probability", 1).alias("prob_1"), "prediction"
    ).write.parquet(f"{base}/scored")
    return spark.read.parquet(f"{base}/scored")


def logreg_probability_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class probabilities [P(0), P(1)] beside each test prediction."""
    model = fit_point_model(spark, source_dir)
    return _score(model, _part(spark, source_dir, "test"))


def logreg_coefficients_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients on the original feature scale."""
    model = fit_point_model(spark, source_dir)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(POINT_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def point_pca_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """First principal axis of (x1, x2), saved with its explained share, and
    each point's projection on it without centring."""
    base = run_dir(spark, "point_pca_job", out_dir)
    rows = _points(spark, source_dir).select("sample_id", "x1", "x2").dropna(subset=["x1", "x2"])
    axes, explained = fit_axes(rows, ["x1", "x2"], 1)
    spark.createDataFrame(
        [(float(axes[0][0]), float(axes[0][1]), float(explained[0]))],
        "a1 double, a2 double, explained double",
    ).write.parquet(f"{base}/axis")
    return rows.select("sample_id", "x1", "x2", project(["x1", "x2"], axes[0]).alias("pc1"))


def threshold_report_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and false alarms of the binary logistic model at cut-offs 0.1 to 0.9, with its area under the ROC curve."""
    scored = binary_logreg_job(spark, source_dir)
    auc = F.lit(roc_auc(scored, "label", "prob_1")).cast("double")
    return threshold_report(scored, "label", "prob_1", [k / 10 for k in range(1, 10)]).withColumn("auc", auc)


def project_test_points(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test samples on the two principal axes of the training samples, and how far they lie from these.

    Means and axes are saved, then loaded and applied; a large distance marks a sample unlike
    the training data.
    """
    base = run_dir(spark, "project_test_points", out_dir)
    train = _part(spark, source_dir, "train")
    axes_frame(spark, *fit_axes(train, POINT_FEATURES, 2)).write.parquet(f"{base}/axes")
    spark.createDataFrame(list(enumerate(fit_means(train, POINT_FEATURES))), "slot int, mean double").write.parquet(f"{base}/means")
    means = [r["mean"] for r in spark.read.parquet(f"{base}/means").orderBy("slot").collect()]
    loadings = [r["loading"] for r in spark.read.parquet(f"{base}/axes").orderBy("axis", "slot").collect()]
    first, second = loadings[: len(means)], loadings[len(means) :]
    return _part(spark, source_dir, "test").select(
        "sample_id",
        project(POINT_FEATURES, first).alias("pc0"),
        project(POINT_FEATURES, second).alias("pc1"),
        distance_from_axes(POINT_FEATURES, means, [first, second]).alias("distance"),
    )


# --- result SQL (DuckDB) ------------------------------------------------------------------
# For two columns the principal axis has a closed form: angle t with
# tan(2t) = 2 cov / (var1 - var2); the axis is (cos t, sin t), then signed so
# its larger-magnitude component is positive.

POINT_PCA_SQL = r"""
    WITH p AS (SELECT sample_id, x1, x2 FROM sample_points WHERE x1 IS NOT NULL AND x2 IS NOT NULL),
    s AS (SELECT covar_samp(x1, x2) AS c, var_samp(x1) AS a, var_samp(x2) AS b FROM p),
    ax AS (SELECT cos(atan2(2 * c, a - b) / 2) AS a1, sin(atan2(2 * c, a - b) / 2) AS a2 FROM s),
    sg AS (
        SELECT CASE WHEN (abs(a1) >= abs(a2) AND a1 < 0) OR (abs(a2) > abs(a1) AND a2 < 0)
                    THEN -1.0 ELSE 1.0 END AS k, a1, a2
        FROM ax)
    SELECT p.sample_id, p.x1, p.x2, sg.k * (p.x1 * sg.a1 + p.x2 * sg.a2) AS pc1
    FROM p, sg
"""
