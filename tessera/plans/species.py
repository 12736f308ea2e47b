"""Jobs over raw measurement lines: parsing and quarantine, label and slot
encoders, PCA, and the species tree and logistic models.

The species tree job follows the classic recipe: parse, index the species and
the low-cardinality measurement slots over **all** valid rows (so held-out
rows never carry an unseen category), split 70/30 by a hash of the line's
key, fit a Gini tree on the training part, decode predictions to species
names, evaluate, and export the tree's nodes as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classify import (
    accuracy,
    confusion_counts,
    fit_converged,
    label_of,
    logistic_regression,
    tree_classifier,
    tree_nodes,
)
from tessera.operators.encode import (
    category_maps_frame,
    encode_label,
    fit_string_index,
    fit_vector_index,
    string_index_frame,
)
from tessera.operators.evaluate import cross_validated, ratio
from tessera.operators.pca import axes_frame, fit_axes, project_all
from tessera.operators.pruning import prune_tree
from tessera.operators.split import random_split, with_unit_hash
from tessera.operators.vectors import to_array
from tessera.session import run_dir
from tessera.sources.specimens import MEASURES, parse_lines, reject_lines, specimen_key, with_parsed
from tessera.sources.tables import read_table

SPLIT_SEED = 11
# Class numbers of the species labels; every other string is class 2.
SPECIES_CLASSES = {"Calyx-aurea": 0.0, "Calyx-brevis": 1.0}
OTHER_CLASS = 2.0
MAX_CATEGORIES = 4


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "specimen_lines")


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, source_dir))


# --- parsing -------------------------------------------------------------------------------


def parse_specimen_lines(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the parsed table and the quarantine of invalid lines; return the
    parsed table. ``strict=True`` fails on the first invalid line instead."""
    base = run_dir(spark, "parse_specimen_lines", out_dir)
    lines = _lines(spark, source_dir)
    parse_lines(lines, strict=strict).write.parquet(f"{base}/parsed")
    if not strict:
        reject_lines(lines).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/parsed")


def specimen_line_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine: invalid lines, unchanged, with reason."""
    base = run_dir(spark, "specimen_line_rejects", out_dir)
    reject_lines(_lines(spark, source_dir)).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def encode_species_label(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _valid(spark, source_dir)
    return v.select(
        "file_name", "line_no", "species",
        encode_label("species", SPECIES_CLASSES, OTHER_CLASS).alias("class"),
    )


def random_split_specimens(spark: SparkSession, source_dir: str, seed: int = 11) -> DataFrame:
    """Each valid row lands in 'train' with probability 0.7, else 'test'.

    A row is told apart from its copies by its place in the table's files.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index").alias("place")
    rows = with_parsed(_lines(spark, source_dir).select("file_name", "line_no", "line", place)).where("reason is null")
    return random_split(rows, (0.7, 0.3), seed, row_id=F.col("place")).select("file_name", "line_no", "species", "part")


def string_index_species(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _valid(spark, source_dir).select("species")
    model = fit_string_index(v, "species")
    return string_index_frame(spark, v, "species", model)


def _assembled(df: DataFrame, out: str = "raw") -> DataFrame:
    return VectorAssembler(inputCols=MEASURES, outputCol=out).transform(df)


def vector_index_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _assembled(_valid(spark, source_dir).select("file_name", "line_no", *MEASURES))
    model = fit_vector_index(v, "raw", "indexed_vec", MAX_CATEGORIES)
    return model.transform(v).select("file_name", "line_no", to_array("indexed_vec").alias("indexed"))


def vector_index_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _assembled(_valid(spark, source_dir).select(*MEASURES))
    return category_maps_frame(spark, fit_vector_index(v, "raw", "indexed_vec", MAX_CATEGORIES))


def pca_axes_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    axes, explained = fit_axes(_valid(spark, source_dir), MEASURES, 2)
    return axes_frame(spark, axes, explained)


def approx_distinct_values_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts per measurement slot (1% standard error)."""
    v = _valid(spark, source_dir)
    counts = v.agg(*[
        F.approx_count_distinct(F.col(m), 0.01).alias(f"s{i}") for i, m in enumerate(MEASURES)
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(f"s{i}").alias("n")) for i in range(len(MEASURES))
    ]))
    return counts.select(stacked.alias("e")).select(
        F.col("e.slot").cast("int").alias("slot"),
        F.greatest(F.col("e.n"), F.lit(1)).cast("long").alias("approx_distinct"),
    )


# --- species tree ------------------------------------------------------------------------------


@dataclass
class TreeRun:
    base: str
    labels: list[str]

    @property
    def predictions(self) -> str:
        return f"{self.base}/predictions"


def _split_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_unit_hash(_valid(spark, source_dir), specimen_key(), SPLIT_SEED)


def fit_species_tree(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     job: str = "species_tree_job", impurity: str = "gini") -> TreeRun:
    """Run the species tree job and return where its outputs are."""
    base = run_dir(spark, job, out_dir)
    lines = _lines(spark, source_dir)
    reject_lines(lines).write.parquet(f"{base}/quarantine")
    valid = _assembled(_split_valid(spark, source_dir)).persist()
    index = fit_string_index(valid, "species", "label")
    cats = fit_vector_index(valid, "raw", "features", MAX_CATEGORIES)
    labelled = cats.transform(index.transform(valid))
    train = labelled.filter(F.col("u") < 0.7)
    test = labelled.filter(F.col("u") >= 0.7)
    tree = tree_classifier("features", "label", impurity=impurity).fit(train)
    labels = list(index.labels)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=labels)
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="raw")
    PipelineModel([assembler, cats, tree, decode]).write().save(f"{base}/model")
    tree.write().save(f"{base}/tree")
    spark.createDataFrame(list(enumerate(labels)), "species_index int, species string").write.parquet(
        f"{base}/labels")
    category_maps_frame(spark, cats).write.parquet(f"{base}/category_maps")
    decode.transform(tree.transform(test)).select(
        "file_name", "line_no", *MEASURES, "species", "predicted_species"
    ).write.parquet(f"{base}/predictions")
    valid.unpersist()
    preds = spark.read.parquet(f"{base}/predictions")
    accuracy(preds, "species", "predicted_species").write.parquet(f"{base}/accuracy")
    tree_nodes(spark, f"{base}/tree", labels).write.parquet(f"{base}/tree_nodes")
    return TreeRun(base, labels)


def species_tree_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out rows with their predicted species."""
    run = fit_species_tree(spark, source_dir, out_dir)
    return spark.read.parquet(run.predictions)


def species_tree_entropy(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The species tree grown by information gain (entropy impurity) instead
    of Gini, with the same split, encoders and outputs as the species tree
    job; its accuracy report sits beside the predictions."""
    run = fit_species_tree(spark, source_dir, out_dir, job="species_tree_entropy", impurity="entropy")
    return spark.read.parquet(run.predictions)


def prediction_report(spark: SparkSession, source_dir: str, n: int | None = 30) -> DataFrame:
    """The first ``n`` held-out rows by file and line (all if ``n`` is None)."""
    run = fit_species_tree(spark, source_dir, job="prediction_report")
    ordered = spark.read.parquet(run.predictions).orderBy("file_name", "line_no")
    return ordered.limit(n) if n is not None else ordered


def accuracy_species_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fit_species_tree(spark, source_dir, job="accuracy_species_tree")
    return spark.read.parquet(f"{run.base}/accuracy")


def confusion_counts_species(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fit_species_tree(spark, source_dir, job="confusion_counts_species")
    return confusion_counts(spark.read.parquet(run.predictions), "species", "predicted_species")


def tree_nodes_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fit_species_tree(spark, source_dir, job="tree_nodes_specimens")
    return spark.read.parquet(f"{run.base}/tree_nodes")


def pca_specimen_tree(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Project on the top two axes fitted on training rows (no centring),
    then learn the species tree on the projections."""
    base = run_dir(spark, "pca_specimen_tree", out_dir)
    valid = _split_valid(spark, source_dir).persist()
    train_rows = valid.filter(F.col("u") < 0.7)
    axes, explained = fit_axes(train_rows, MEASURES, 2)
    axes_frame(spark, axes, explained).write.parquet(f"{base}/axes")
    pc = valid.withColumn("pc", project_all(MEASURES, axes))
    from pyspark.ml.functions import array_to_vector
    pc = pc.withColumn("features", array_to_vector("pc"))
    index = fit_string_index(pc, "species", "label")
    labelled = index.transform(pc)
    tree = tree_classifier("features", "label").fit(labelled.filter(F.col("u") < 0.7))
    tree.write().save(f"{base}/tree")
    decode = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=list(index.labels))
    decode.transform(tree.transform(labelled.filter(F.col("u") >= 0.7))).select(
        "file_name", "line_no", "species", "pc", "predicted_species"
    ).write.parquet(f"{base}/predictions")
    valid.unpersist()
    return spark.read.parquet(f"{base}/predictions")


# --- species logistic model ----------------------------------------------------------------------


def _logreg_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    v = _assembled(_split_valid(spark, source_dir), "features")
    return v.withColumn("label", encode_label("species", SPECIES_CLASSES, OTHER_CLASS))


def fit_species_logreg(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       job: str = "species_logreg_job") -> str:
    """Three-class multinomial model without intercept or penalty on the 60%
    training rows; writes quarantine, model, test predictions and accuracy."""
    base = run_dir(spark, job, out_dir)
    reject_lines(_lines(spark, source_dir)).write.parquet(f"{base}/quarantine")
    rows = _logreg_rows(spark, source_dir).persist()
    model = fit_converged(logistic_regression(
        "features", "label", family="multinomial", fit_intercept=False, tol=1e-9
    ), rows.filter(F.col("u") < 0.6))
    model.write().save(f"{base}/model")
    model.transform(rows.filter(F.col("u") >= 0.6)).select(
        "file_name", "line_no", "label", F.col("prediction").cast("double").alias("prediction")
    ).write.parquet(f"{base}/predictions")
    rows.unpersist()
    preds = spark.read.parquet(f"{base}/predictions")
    accuracy(preds, "label", "prediction").write.parquet(f"{base}/accuracy")
    return base


def species_logreg_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    base = fit_species_logreg(spark, source_dir, out_dir)
    return spark.read.parquet(f"{base}/predictions")


def accuracy_species_logreg(spark: SparkSession, source_dir: str) -> DataFrame:
    base = fit_species_logreg(spark, source_dir, job="accuracy_species_logreg")
    return spark.read.parquet(f"{base}/accuracy")


def species_multinomial_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights of classes 1 and 2 against class 0 as pivot, on the original
    scale of the measurements."""
    base = fit_species_logreg(spark, source_dir, job="species_multinomial_weights")
    coef = LogisticRegressionModel.load(f"{base}/model").coefficientMatrix.toArray()
    rows = [
        (c, s, float(coef[c, s] - coef[0, s]))
        for c in range(1, coef.shape[0])
        for s in range(coef.shape[1])
    ]
    return spark.createDataFrame(rows, "class int, slot int, weight double")


# --- pruned tree ---------------------------------------------------------------------------------


def pruned_species_tree_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grow a deep species tree on half of the lines, prune it with the next fifth and test both on the rest.

    Writes both trees, the labels and a report with the node count and test error before and
    after pruning; returns the species that both trees name for every validation and test line.
    """
    base = run_dir(spark, "pruned_species_tree_job", out_dir)
    valid = _assembled(_split_valid(spark, source_dir)).persist()
    index = fit_string_index(valid, "species", "label")
    cats = fit_vector_index(valid, "raw", "features", MAX_CATEGORIES)
    labelled = cats.transform(index.transform(valid))
    grown = tree_classifier("features", "label", maxDepth=10).fit(labelled.where("u < 0.5"))
    grown.write().save(f"{base}/grown_tree")
    rest = labelled.where("u >= 0.5").withColumn("part", F.when(F.col("u") < 0.7, "validation").otherwise("test"))
    pruned = prune_tree(f"{base}/grown_tree", rest.where("part = 'validation'"), f"{base}/pruned_tree")
    labels = list(index.labels)
    spark.createDataFrame(list(enumerate(labels)), "species_index int, species string").write.parquet(f"{base}/labels")

    def named(model, rows: DataFrame, out: str) -> DataFrame:
        return model.transform(rows).withColumn(out, label_of(F.col("prediction"), labels)).drop("prediction", "rawPrediction", "probability")

    scored = named(pruned, named(grown, rest, "grown_species"), "pruned_species")
    scored.select("file_name", "line_no", "part", "species", "grown_species", "pruned_species").write.parquet(f"{base}/predictions")
    valid.unpersist()
    out = spark.read.parquet(f"{base}/predictions")
    test, report = out.where("part = 'test'"), []
    for name, model in (("grown", grown), ("pruned", pruned)):
        row = accuracy(test, "species", f"{name}_species").first()
        report.append((name, model.numNodes, row["n"], row["test_error"]))
    spark.createDataFrame(report, "tree string, n_nodes int, n long, test_error double").write.parquet(f"{base}/report")
    return out


# --- comparing models ----------------------------------------------------------------------------


def species_model_comparison_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the species tree and the logistic model on the same lines.

    Both read features prepared once. Writes the accuracy of each model over all folds, fits
    the better one (the tree, if they are equal) on all lines and saves it.
    """
    base = run_dir(spark, "species_model_comparison_job", out_dir)
    valid = _assembled(_split_valid(spark, source_dir))
    cats = fit_vector_index(valid, "raw", "features", MAX_CATEGORIES)
    label = encode_label("species", SPECIES_CLASSES, OTHER_CLASS)
    rows = cats.transform(valid).select("raw", "features", label.alias("label"), F.floor(F.col("u") * 5).cast("int").alias("fold")).persist()
    logistic = logistic_regression("raw", "label", family="multinomial", fit_intercept=False, tol=1e-9)
    fits = {"tree": tree_classifier("features", "label").fit, "logreg": logistic.fit}
    cross_validated(rows, "fold", "label", fits, 5).write.parquet(f"{base}/folds")
    folds = spark.read.parquet(f"{base}/folds")
    totals = folds.groupBy("model").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
    totals.withColumn("accuracy", ratio(F.col("correct"), F.col("n"))).coalesce(1).write.parquet(f"{base}/totals")
    best = spark.read.parquet(f"{base}/totals").orderBy(F.desc("correct"), F.desc("model")).first()["model"]
    fits[best](rows).write().save(f"{base}/{best}")
    rows.unpersist()
    return folds


# --- outliers ------------------------------------------------------------------------------------


def specimen_outliers_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the measurements of each species and list the values far outside its usual range.

    Far means 1.5 times the distance of the quartiles beyond either. Species that differ in case
    or outer white space only are one. The profiles are written as a table and can be queried as
    the view ``specimen_profiles``. Quartiles are exact: values are counted first, and a task
    holds the different values of one species and measurement, not its rows.
    """
    base = run_dir(spark, "specimen_outliers_job", out_dir)
    species = F.lower(F.btrim("species", F.lit(" \t\n\x0b\f\r")))
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("value")) for m in MEASURES]))
    rows = _valid(spark, source_dir).select("file_name", "line_no", "received_at", species.alias("species"), values)
    counts = rows.groupBy("species", "measurement", "value").agg(F.count("*").alias("n"))
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    counts.groupBy("species", "measurement").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("q3"),
    ).write.parquet(f"{base}/profiles")
    profiles = spark.read.parquet(f"{base}/profiles")
    profiles.createOrReplaceTempView("specimen_profiles")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    limits = profiles.select("species", "measurement", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    far = (F.col("value") < F.col("low") - 1e-9) | (F.col("value") > F.col("high") + 1e-9)
    return rows.join(limits, ["species", "measurement"]).where(far).select(
        "file_name", "line_no", "received_at", "species", "measurement", "value", "low", "high")


# --- result SQL (DuckDB) --------------------------------------------------------------------
# Independent statements of what some of these jobs return, over the raw
# ``specimen_lines`` table, used to test the jobs.

_SPLIT_LINES_SQL = r"""
    WITH split AS (
        SELECT file_name, line_no, received_at, line,
               string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM specimen_lines
    ), num AS (
        SELECT *, len(f) AS k,
            TRY_CAST(regexp_extract(f[1], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1) AS DOUBLE) AS x1,
            TRY_CAST(regexp_extract(f[2], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1) AS DOUBLE) AS x2,
            TRY_CAST(regexp_extract(f[3], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1) AS DOUBLE) AS x3,
            TRY_CAST(regexp_extract(f[4], '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1) AS DOUBLE) AS x4
        FROM split
    )
"""

PARSED_SPECIMEN_LINES_SQL = _SPLIT_LINES_SQL + r"""
    SELECT file_name, line_no, received_at, x1 AS length, x2 AS width, x3 AS height,
           x4 AS lobes, f[5] AS species
    FROM num
    WHERE k >= 5 AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
"""

SPECIMEN_LINE_REJECTS_SQL = _SPLIT_LINES_SQL + r"""
    SELECT file_name, line_no, received_at, line,
           CASE WHEN k < 5 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
    FROM num
    WHERE k < 5 OR x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL
"""

ENCODED_SPECIES_SQL = r"""
    WITH v AS (""" + PARSED_SPECIMEN_LINES_SQL + r""")
    SELECT file_name, line_no, species,
           CASE WHEN species = 'Calyx-aurea' THEN 0.0 WHEN species = 'Calyx-brevis' THEN 1.0
                WHEN species IS NOT NULL THEN 2.0 END::DOUBLE AS class
    FROM v
"""

SPECIES_INDEX_SQL = r"""
    WITH v AS (""" + PARSED_SPECIMEN_LINES_SQL + r"""),
    c AS (SELECT species, count(*) AS n_rows FROM v GROUP BY species)
    SELECT species, n_rows,
           (row_number() OVER (ORDER BY n_rows DESC, species ASC) - 1)::DOUBLE AS species_index
    FROM c
"""

CATEGORY_MAPS_SQL = r"""
    WITH v AS (""" + PARSED_SPECIMEN_LINES_SQL + r"""),
    s AS (
        SELECT 0 AS slot, length AS value FROM v UNION ALL
        SELECT 1, width FROM v UNION ALL
        SELECT 2, height FROM v UNION ALL
        SELECT 3, lobes FROM v
    ),
    d AS (SELECT DISTINCT slot, value FROM s),
    small AS (SELECT slot FROM d GROUP BY slot HAVING count(*) <= 4)
    SELECT slot::INTEGER AS slot, value,
           (row_number() OVER (PARTITION BY slot ORDER BY CASE WHEN value = 0 THEN 0 ELSE 1 END, value) - 1)::INTEGER AS category
    FROM d
    WHERE slot IN (SELECT slot FROM small)
"""

VECTOR_INDEX_SQL = r"""
    WITH v AS (""" + PARSED_SPECIMEN_LINES_SQL + r"""),
    maps AS (""" + CATEGORY_MAPS_SQL + r""")
    SELECT file_name, line_no,
           [coalesce((SELECT category FROM maps m WHERE m.slot = 0 AND m.value = v.length), v.length)::DOUBLE,
            coalesce((SELECT category FROM maps m WHERE m.slot = 1 AND m.value = v.width), v.width)::DOUBLE,
            coalesce((SELECT category FROM maps m WHERE m.slot = 2 AND m.value = v.height), v.height)::DOUBLE,
            coalesce((SELECT category FROM maps m WHERE m.slot = 3 AND m.value = v.lobes), v.lobes)::DOUBLE]
           AS indexed
    FROM v
"""

SPECIMEN_OUTLIERS_SQL = r"""
    WITH p AS (""" + PARSED_SPECIMEN_LINES_SQL + r"""),
    r AS (
        SELECT file_name, line_no, received_at,
               lower(trim(species, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS species,
               unnest(['length', 'width', 'height', 'lobes']) AS measurement, unnest([length, width, height, lobes]) AS value
        FROM p),
    q AS (
        SELECT species, measurement, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM r GROUP BY species, measurement),
    b AS (SELECT species, measurement, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
    SELECT file_name, line_no, received_at, species, measurement, value, low, high
    FROM r JOIN b USING (species, measurement) WHERE value < low - 1e-9 OR value > high + 1e-9
"""
