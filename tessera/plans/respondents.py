"""Jobs over survey answers: feature packing, chi-square scores and
selection, salary buckets, and the product-use classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.chisq import (
    chisq_scores,
    select_fdr,
    select_fpr,
    select_fwe,
    select_percentile,
    selected_values,
)
from tessera.operators.classify import accuracy, fit_converged, logistic_regression, tree_classifier
from tessera.operators.impurity import split_criteria
from tessera.operators.quantiles import (
    approx_boundaries,
    bucket_of,
    exact_boundaries,
)
from tessera.operators.selection import FeatureSelection
from tessera.operators.split import seeded_split, with_unit_hash
from tessera.operators.vectors import assemble_array, assemble_features
from tessera.session import run_dir
from tessera.sources.tables import read_table

SURVEY_FEATURES = ["gender", "age", "salary", "tier"]
SPLIT_SEED = 11


def _respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "respondents")


def _complete(spark: SparkSession, source_dir: str, features=SURVEY_FEATURES) -> DataFrame:
    cols = ["resp_id", *features, "label"]
    return _respondents(spark, source_dir).select(*cols).dropna(subset=[*features, "label"])


def assemble_respondent_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """``resp_id, features, label``: gender, age and salary as doubles, in
    that order; null when any of them is null."""
    r = _respondents(spark, source_dir)
    return r.select("resp_id", assemble_array(["gender", "age", "salary"]).alias("features"), "label")


def chisq_scores_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = chisq_scores(_complete(spark, source_dir), SURVEY_FEATURES, "label")
    return scores.select("slot", "statistic", "dof", "p_value")


def _selection(spark: SparkSession, source_dir: str, choose) -> DataFrame:
    rows = _complete(spark, source_dir)
    scores = chisq_scores(rows, SURVEY_FEATURES, "label").select("slot", "p_value").collect()
    slots = choose([(int(r["slot"]), float(r["p_value"])) for r in scores])
    chosen, values = selected_values(SURVEY_FEATURES, slots)
    return rows.select("resp_id", "label", chosen, values)


def chisq_percentile_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the better half of the four features by p-value."""
    return _selection(spark, source_dir, lambda s: select_percentile(s, 0.5))


def chisq_fpr_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep every feature with p < 0.05."""
    return _selection(spark, source_dir, lambda s: select_fpr(s, 0.05))


def chisq_fdr_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benjamini-Hochberg at false discovery rate 0.05."""
    return _selection(spark, source_dir, lambda s: select_fdr(s, 0.05))


def chisq_fwe_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonferroni: keep features with p < 0.05 / d."""
    return _selection(spark, source_dir, lambda s: select_fwe(s, 0.05))


def respondent_chisq_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick the one of gender, age and salary most dependent on the label
    (smallest p-value, ties to the lower slot) and output its value per row.
    The per-slot scores are written beside the result."""
    base = run_dir(spark, "respondent_chisq_job", out_dir)
    features = ["gender", "age", "salary"]
    rows = _complete(spark, source_dir, features)
    chisq_scores(rows, features, "label").write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores").collect()
    best = min(((float(r["p_value"]), int(r["slot"])) for r in scores))[1]
    return rows.select(
        "resp_id", "label", F.lit(best).alias("selected_slot"),
        F.col(features[best]).cast("double").alias("selected_value"),
    )


# --- salary buckets -------------------------------------------------------------------


def approx_salary_buckets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate salary deciles (rank error well under 1%), saved, then
    each salary's bucket = number of boundaries it exceeds."""
    base = run_dir(spark, "approx_salary_buckets", out_dir)
    rows = _respondents(spark, source_dir).select("resp_id", "salary").filter(
        F.col("salary").isNotNull())
    bounds = approx_boundaries(rows, "salary", 10)
    spark.createDataFrame(list(enumerate(bounds, start=1)), "k int, boundary double").write.parquet(
        f"{base}/boundaries")
    return rows.select("resp_id", "salary", bucket_of(F.col("salary"), bounds).alias("bucket"))


def bucketed_chisq_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact equal-frequency salary deciles, then chi-square scores of
    gender, age, salary bucket and tier against the label."""
    rows = _complete(spark, source_dir)
    bounds = exact_boundaries(rows, "salary", 10)
    bucketed = rows.withColumn("bucket", bucket_of(F.col("salary"), bounds))
    features = ["gender", "age", "bucket", "tier"]
    return chisq_scores(bucketed, features, "label").select(*["slot", "n_values", "statistic", "dof", "p_value"])


# --- classifiers ----------------------------------------------------------------------------


def _split_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _complete(spark, source_dir)
    return seeded_split(rows, F.col("resp_id"), (0.7, 0.3), SPLIT_SEED)


def respondent_tree(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gini tree of product use on gender, age, salary and tier; slots with at
    most 4 distinct values are categorical. Writes the accuracy report."""
    base = run_dir(spark, "respondent_tree", out_dir)
    rows = assemble_features(_split_rows(spark, source_dir), SURVEY_FEATURES, "raw").persist()
    index = StringIndexer(inputCol="label", outputCol="label_index",
                          stringOrderType="frequencyDesc").fit(rows)
    cats = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=4).fit(rows)
    labelled = cats.transform(index.transform(rows))
    train = labelled.filter(F.col("part") == "train")
    test = labelled.filter(F.col("part") == "test")
    tree = tree_classifier("features", "label_index").fit(train)
    tree.write().save(f"{base}/tree")
    labels = [int(x) for x in index.labels]
    decode = F.get(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int"))
    scored = tree.transform(test).select("resp_id", "label", decode.alias("prediction"))
    scored.write.parquet(f"{base}/predictions")
    rows.unpersist()
    out = spark.read.parquet(f"{base}/predictions")
    accuracy(out, "label", "prediction").write.parquet(f"{base}/accuracy")
    return out


def respondent_logreg(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Binary logistic model of product use with intercept, no penalty."""
    base = run_dir(spark, "respondent_logreg", out_dir)
    rows = assemble_features(_split_rows(spark, source_dir), SURVEY_FEATURES, "features")
    rows = rows.withColumn("y", F.col("label").cast("double"))
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    model = fit_converged(logistic_regression("features", "y"), train)
    model.write().save(f"{base}/model")
    return model.transform(test).select(
        "resp_id", "label",
        F.get(vector_to_array("probability"), 1).alias("prob_1"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def logreg_group_rates_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic model of the label on gender alone; with one binary feature
    its fitted probability per gender equals that gender's label rate."""
    rows = _respondents(spark, source_dir).select("gender", "label").dropna()
    rows = assemble_features(rows.withColumn("y", F.col("label").cast("double")), ["gender"], "features")
    model = fit_converged(logistic_regression("features", "y"), rows)
    b = float(model.intercept)
    w = float(model.coefficients[0])
    groups = rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("y")).alias("label_rate")
    )
    margin = F.lit(b) + F.lit(w) * F.col("gender").cast("double")
    return groups.select(
        F.col("gender").cast("int").alias("gender"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "label_rate",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
    )


# --- selection applied to other rows ---------------------------------------------------------

# Numbers of the education levels, whatever their case; other texts have none.
EDUCATION_LEVELS = {"primary": 0, "secondary": 1, "tertiary": 2}


def respondent_selection_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose survey features on training respondents, fit a logistic model on them, apply both to the others.

    The selection (Benjamini-Hochberg at rate 0.05, with every slot's p-value) and the model
    are saved, loaded and applied to the held-out respondents, whose accuracy is reported.
    """
    base = run_dir(spark, "respondent_selection_job", out_dir)
    features = [*SURVEY_FEATURES, "education"]
    level = F.create_map(*[F.lit(x) for pair in EDUCATION_LEVELS.items() for x in pair])[F.lower("education")]
    known = _respondents(spark, source_dir).select("resp_id", *SURVEY_FEATURES, level.alias("education"), "label").dropna()
    rows = seeded_split(known, F.col("resp_id"), (0.7, 0.3), SPLIT_SEED).withColumn("y", F.col("label").cast("double"))
    train = rows.where("part = 'train'")
    selection = FeatureSelection.fit(train, features, "label", lambda scores: select_fdr(scores, 0.05))
    selection.save(spark, f"{base}/selection")
    fit_converged(logistic_regression("features", "y"), selection.apply(train, "features")).write().save(f"{base}/model")

    selection, model = FeatureSelection.load(spark, f"{base}/selection"), LogisticRegressionModel.load(f"{base}/model")
    model.transform(selection.apply(rows.where("part = 'test'"), "features")).select(
        "resp_id",
        "label",
        "selected_slots",
        "selected",
        F.get(vector_to_array("probability"), 1).alias("prob_1"),
        F.col("prediction").cast("int").alias("prediction"),
    ).write.parquet(f"{base}/predictions")
    out = spark.read.parquet(f"{base}/predictions")
    accuracy(out, "label", "prediction").write.parquet(f"{base}/accuracy")
    return out


# --- splitting criteria -------------------------------------------------------------------------


def information_gain_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Information gain, gain ratio and Gini decrease of each survey feature about the label."""
    return split_criteria(_respondents(spark, source_dir), [*SURVEY_FEATURES, "education"], "label")


# --- scores for everyone ------------------------------------------------------------------------

ANSWERS = ["gender", "age", "salary", "education"]


def _known_answers(respondents: DataFrame) -> DataFrame:
    """One row per respondent, with null for every missing answer: ages 0 and 999 are entry errors."""
    level = F.lower("education")
    return respondents.dropDuplicates(["resp_id"]).select(
        "resp_id",
        "gender",
        F.when(~F.col("age").isin(0, 999), F.col("age")).alias("age"),
        "salary",
        "tier",
        F.when(level.isin(*EDUCATION_LEVELS), level).alias("education"),
        "label",
    )


def _with_features(answers: DataFrame, fill: dict) -> DataFrame:
    """``answers`` with the vector ``features``, missing answers filled. Education takes two slots, for two of its three levels."""
    gender, age, salary, education = (F.coalesce(F.col(a), F.lit(fill[a])) for a in ANSWERS)
    level = [F.when(education == name, 1.0).otherwise(0.0) for name in list(EDUCATION_LEVELS)[:2]]
    return answers.withColumn("features", array_to_vector(F.array(*[c.cast("double") for c in (gender, age, salary, F.col("tier"), *level)])))


def respondent_scores_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How likely every respondent uses the product, also those with missing answers or without a label.

    Missing numbers become the mean and missing education the most frequent level of the
    training respondents. Fill values and model are saved, loaded and applied to everyone; the
    accuracy is reported for labelled respondents outside training.
    """
    base = run_dir(spark, "respondent_scores_job", out_dir)
    answers = with_unit_hash(_known_answers(_respondents(spark, source_dir)), F.col("resp_id"), SPLIT_SEED)
    train = answers.where("label is not null and u < 0.7")
    means = train.agg(*[F.avg(a) for a in ANSWERS[:3]]).first()
    levels = train.where("education is not null").groupBy("education").count().orderBy(F.desc("count"), "education").first()
    spark.createDataFrame([(*means, levels["education"])], "gender double, age double, salary double, education string").write.parquet(f"{base}/fill_values")
    fill = spark.read.parquet(f"{base}/fill_values").first().asDict()
    rows = _with_features(train, fill).withColumn("y", F.col("label").cast("double"))
    fit_converged(logistic_regression("features", "y"), rows).write().save(f"{base}/model")

    n_filled = sum((F.col(a).isNull().cast("int") for a in ANSWERS), F.lit(0))
    LogisticRegressionModel.load(f"{base}/model").transform(_with_features(answers, fill)).select(
        "resp_id",
        "label",
        n_filled.alias("n_filled"),
        F.get(vector_to_array("probability"), 1).alias("prob_1"),
        F.col("prediction").cast("int").alias("prediction"),
        "u",
    ).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    accuracy(scores.where("label is not null and u >= 0.7"), "label", "prediction").write.parquet(f"{base}/accuracy")
    return scores.drop("u")


# --- result SQL (DuckDB) --------------------------------------------------------------------

ASSEMBLED_RESPONDENTS_SQL = r"""
    SELECT resp_id,
           CASE WHEN gender IS NULL OR age IS NULL OR salary IS NULL THEN NULL
                ELSE [gender::DOUBLE, age::DOUBLE, salary::DOUBLE] END AS features,
           label
    FROM respondents
"""

# Upper tail of the chi-square distribution, Q(dof / 2, statistic / 2): the
# lower-tail series below x = a + 1, the continued fraction above it, as in
# tessera.functions.stats.


def duckdb_chi2_sf(stat: str, dof: str) -> str:
    a = f"(({dof}) / 2.0)"
    x = f"(({stat}) / 2.0)"
    pre = f"(-{x} + {a} * ln({x}) - lgamma({a}))"
    series = (f"list_sum(list_transform(range(0, 5000), lambda n: "
              f"exp(-{x} + ({a} + n) * ln({x}) - lgamma({a} + n + 1))))")
    b = f"({x} + 1 - {a} + 2 * i)"
    an = f"(-i * (i - {a}))"
    cf = (f"list_reduce(range(1, 5000), lambda acc, i: {{"
          f"'c': {b} + {an} / acc.c, "
          f"'d': 1.0 / ({an} * acc.d + {b}), "
          f"'h': acc.h * (1.0 / ({an} * acc.d + {b})) * ({b} + {an} / acc.c)}}, "
          f"{{'c': 1e300::DOUBLE, 'd': (1.0 / ({x} + 1 - {a}))::DOUBLE, 'h': (1.0 / ({x} + 1 - {a}))::DOUBLE}}).h")
    return (
        f"CASE WHEN ({dof}) <= 0 OR ({stat}) <= 0 THEN 1.0 "
        f"WHEN {x} < {a} + 1 THEN greatest(0.0, 1.0 - {series}) "
        f"WHEN {pre} + ln({cf}) > -745 THEN exp({pre} + ln({cf})) ELSE 0.0 END"
    )


def _chisq_sql(rows: str, slots: list[str]) -> str:
    """Scores per slot over the relation ``rows`` (with ``label``); each
    listed expression is one slot."""
    stacked = " UNION ALL ".join(
        f"SELECT {i} AS slot, ({e})::DOUBLE AS v, label FROM {rows}" for i, e in enumerate(slots))
    return rf"""
    n AS (SELECT count(*) AS n FROM {rows}),
    lt AS (SELECT label, count(*) AS c FROM {rows} GROUP BY label),
    nl AS (SELECT count(*) AS k FROM lt),
    s AS ({stacked}),
    vt AS (SELECT slot, v, count(*) AS c FROM s GROUP BY slot, v),
    cells AS (SELECT slot, v, label, count(*) AS o FROM s GROUP BY slot, v, label),
    fullm AS (
        SELECT vt.slot, vt.v, vt.c * lt.c / n.n AS e, coalesce(cells.o, 0) AS o
        FROM vt CROSS JOIN lt CROSS JOIN n
        LEFT JOIN cells ON cells.slot = vt.slot AND cells.v = vt.v AND cells.label = lt.label),
    st AS (SELECT slot, sum((o - e) * (o - e) / e) AS stat, count(DISTINCT v) AS nv FROM fullm GROUP BY slot),
    sc AS (
        SELECT slot::INTEGER AS slot, nv::INTEGER AS n_values, ((nv - 1) * (nl.k - 1))::INTEGER AS dof,
               CASE WHEN (nv - 1) * (nl.k - 1) > 0 THEN stat ELSE 0.0 END AS statistic
        FROM st CROSS JOIN nl),
    scores AS (
        SELECT slot, n_values, statistic, dof, {duckdb_chi2_sf("statistic", "dof")} AS p_value FROM sc)"""


_COMPLETE_SQL = r"""
    SELECT resp_id, gender, age, salary, tier, label FROM respondents
    WHERE gender IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND tier IS NOT NULL
      AND label IS NOT NULL
"""

CHISQ_SCORES_SQL = (
    "WITH r AS (" + _COMPLETE_SQL + "),"
    + _chisq_sql("r", ["gender", "age", "salary", "tier"])
    + "\n    SELECT slot, statistic, dof, p_value FROM scores"
)

BUCKETED_CHISQ_SQL = (
    "WITH r0 AS (" + _COMPLETE_SQL + r"""),
    rn AS (SELECT count(*) AS n FROM r0),
    sv AS (SELECT salary, count(*) AS c FROM r0 GROUP BY salary),
    cum AS (SELECT salary, sum(c) OVER (ORDER BY salary) AS cc FROM sv),
    bounds AS (
        SELECT k, min(salary) AS b FROM cum CROSS JOIN rn CROSS JOIN range(1, 10) t(k)
        WHERE cc * 10 >= k * rn.n GROUP BY k),
    r AS (SELECT r0.*, (SELECT count(*) FROM bounds WHERE r0.salary > bounds.b) AS bucket FROM r0),"""
    + _chisq_sql("r", ["gender", "age", "bucket", "tier"])
    + "\n    SELECT slot, n_values, statistic, dof, p_value FROM scores"
)

RESPONDENT_CHISQ_JOB_SQL = (
    r"""WITH r AS (
        SELECT resp_id, gender, age, salary, label FROM respondents
        WHERE gender IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND label IS NOT NULL),"""
    + _chisq_sql("r", ["gender", "age", "salary"])
    + r""",
    best AS (SELECT slot FROM scores ORDER BY p_value ASC, slot ASC LIMIT 1)
    SELECT r.resp_id, r.label, best.slot AS selected_slot,
           (CASE best.slot WHEN 0 THEN r.gender::DOUBLE WHEN 1 THEN r.age::DOUBLE ELSE r.salary END)
           AS selected_value
    FROM r CROSS JOIN best"""
)


def _selection_sql(chosen: str) -> str:
    """Per-row kept slots and values, for a ``chosen(slot)`` relation."""
    return (
        "WITH r AS (" + _COMPLETE_SQL + "),"
        + _chisq_sql("r", ["gender", "age", "salary", "tier"])
        + r""",
    ranked AS (SELECT slot, p_value, row_number() OVER (ORDER BY p_value ASC, slot ASC) AS rk FROM scores),
    chosen AS (""" + chosen + r"""),
    sel AS (SELECT coalesce(list(slot ORDER BY slot), []::INTEGER[]) AS slots FROM chosen)
    SELECT r.resp_id, r.label, sel.slots AS selected_slots,
           list_transform(sel.slots, lambda s: CASE s WHEN 0 THEN r.gender::DOUBLE WHEN 1 THEN r.age::DOUBLE
                                                      WHEN 2 THEN r.salary ELSE r.tier::DOUBLE END) AS selected
    FROM r CROSS JOIN sel"""
    )


CHISQ_PERCENTILE_SQL = _selection_sql("SELECT slot FROM ranked WHERE rk <= 2")
CHISQ_FPR_SQL = _selection_sql("SELECT slot FROM ranked WHERE p_value < 0.05")
CHISQ_FWE_SQL = _selection_sql("SELECT slot FROM ranked WHERE p_value < 0.05 / 4")
CHISQ_FDR_SQL = _selection_sql(
    "SELECT slot FROM ranked WHERE rk <= (SELECT coalesce(max(rk), 0) FROM ranked WHERE p_value <= 0.05 * rk / 4)")

INFORMATION_GAIN_SQL = r"""
    WITH r AS (
        SELECT unnest(['gender', 'age', 'salary', 'tier', 'education']) AS feature,
               unnest([gender::VARCHAR, age::VARCHAR, salary::VARCHAR, tier::VARCHAR, education]) AS v, label
        FROM respondents
        WHERE gender IS NOT NULL AND age IS NOT NULL AND salary IS NOT NULL AND tier IS NOT NULL
          AND education IS NOT NULL AND label IS NOT NULL),
    values AS (
        SELECT feature, v, count(*) AS n, entropy(label) AS h,
               1 - (count(*) FILTER (label = 0) / count(*)) ** 2 - (count(*) FILTER (label = 1) / count(*)) ** 2 AS g
        FROM r GROUP BY feature, v),
    within AS (SELECT feature, count(*) AS n_values, sum(n * h) / sum(n) AS h, sum(n * g) / sum(n) AS g FROM values GROUP BY feature),
    whole AS (
        SELECT feature, entropy(label) AS h, entropy(v) AS own,
               1 - (count(*) FILTER (label = 0) / count(*)) ** 2 - (count(*) FILTER (label = 1) / count(*)) ** 2 AS g
        FROM r GROUP BY feature)
    SELECT feature, n_values, if(whole.h - within.h < 1e-12, 0, whole.h - within.h) AS gain,
           CASE WHEN n_values > 1 THEN if((whole.h - within.h) / own < 1e-12, 0, (whole.h - within.h) / own) END AS gain_ratio,
           if(whole.g - within.g < 1e-12, 0, whole.g - within.g) AS gini_gain
    FROM whole JOIN within USING (feature)
"""
