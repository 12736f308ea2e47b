import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_sf
from tessera.operators.chisq import (
    chisq_scores,
    per_value_cells,
    select_fdr,
    select_fpr,
    select_fwe,
    select_percentile,
    select_top_k,
)
from tessera.operators.quantiles import approx_boundaries, bucket_of, exact_boundaries
from tessera.plans import respondents, topics


def _brute_chisq(pairs):
    """Pearson statistic and dof from (value, label) pairs."""
    n = len(pairs)
    vt = Counter(v for v, _ in pairs)
    lt = Counter(lab for _, lab in pairs)
    cells = Counter(pairs)
    stat = 0.0
    for v in vt:
        for lab in lt:
            e = vt[v] * lt[lab] / n
            stat += (cells.get((v, lab), 0) - e) ** 2 / e
    dof = (len(vt) - 1) * (len(lt) - 1)
    return (stat if dof else 0.0), dof


def test_survey_example(spark):
    # Made-up survey rows: id, gender, age, monthly salary, label.
    rows = [
        (1, 0.0, 18.0, 4000.0, 1), (2, 0.0, 19.0, 6000.0, 1), (3, 0.0, 22.0, 5000.0, 1),
        (4, 0.0, 28.0, 6000.0, 0), (5, 1.0, 29.0, 7000.0, 0), (6, 1.0, 26.0, 4000.0, 0),
        (7, 1.0, 21.0, 5000.0, 0), (8, 1.0, 19.0, 6000.0, 1),
    ]
    df = spark.createDataFrame(rows, "id int, gender double, age double, salary double, label int")
    got = {r["slot"]: r for r in chisq_scores(df, ["gender", "age", "salary"], "label").collect()}
    assert got[0]["statistic"] == pytest.approx(2.0)
    assert got[1]["statistic"] == pytest.approx(8.0)
    assert got[2]["statistic"] == pytest.approx(4 / 3)
    assert [got[s]["dof"] for s in range(3)] == [1, 6, 3]
    assert [got[s]["p_value"] for s in range(3)] == pytest.approx([0.157299, 0.238103, 0.721233], abs=1e-6)
    scores = [(s, got[s]["p_value"]) for s in range(3)]
    assert select_top_k(scores, 1) == [0]
    # Spark's own test agrees on this small table.
    vec = df.select(array_to_vector(F.array("gender", "age", "salary")).alias("f"), "label")
    spark_p = ChiSquareTest.test(vec, "f", "label", flatten=True).orderBy("featureIndex").collect()
    assert [r["pValue"] for r in spark_p] == pytest.approx([got[s]["p_value"] for s in range(3)], rel=1e-9)


def test_upper_tail_values():
    assert chi2_sf(2.0, 1) == pytest.approx(0.157299207, rel=1e-8)
    assert chi2_sf(0.0, 3) == 1.0
    assert chi2_sf(5.0, 0) == 1.0
    assert chi2_sf(10.0, 2) == pytest.approx(math.exp(-5.0), rel=1e-12)
    assert chi2_sf(1000.0, 2) == pytest.approx(math.exp(-500.0), rel=1e-10)
    assert 0.0 < chi2_sf(1300.0, 4) < 1e-270
    assert chi2_sf(3000.0, 2) == 0.0
    assert chi2_sf(1e6, 10000) == 0.0
    # Wilson-Hilferty: z = (1 - (1 - 2/(9k))) / sqrt(2/(9k)) for x = k = 10000.
    k = 10000.0
    z = (2 / (9 * k)) / math.sqrt(2 / (9 * k))
    assert chi2_sf(k, 10000) == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), abs=1e-5)


def test_selection_modes():
    scores = [(0, 0.04), (1, 0.001), (2, 0.3), (3, 0.02)]
    assert select_percentile(scores, 0.5) == [1, 3]
    assert select_fpr(scores, 0.05) == [0, 1, 3]
    assert select_fwe(scores, 0.05) == [1]
    # ranks: p(1)=0.001 <= 0.0125, p(2)=0.02 <= 0.025, p(3)=0.04 <= 0.0375 fails, p(4)=0.3 fails
    assert select_fdr(scores, 0.05) == [1, 3]
    assert select_fdr([(0, 0.9), (1, 0.8)], 0.05) == []
    assert select_top_k([(0, 0.0), (1, 0.0), (2, 0.1)], 1) == [0]


def test_respondent_scores_brute_force(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    rows = (spark.read.parquet(f"{src}/respondents.parquet")
            .dropna(subset=["gender", "age", "salary", "tier", "label"]).collect())
    got = {r["slot"]: r for r in respondents.chisq_scores_respondents(spark, src).collect()}
    for s, c in enumerate(["gender", "age", "salary", "tier"]):
        stat, dof = _brute_chisq([(float(r[c]), r["label"]) for r in rows])
        assert got[s]["statistic"] == pytest.approx(stat, rel=1e-9)
        assert got[s]["dof"] == dof
        assert got[s]["p_value"] == pytest.approx(chi2_sf(stat, dof), rel=1e-12)


def test_selectors_use_scores(spark, sf001):
    scores = [(r["slot"], r["p_value"]) for r in respondents.chisq_scores_respondents(spark, sf001).collect()]
    for fn, chooser in [
        (respondents.chisq_percentile_respondents, lambda s: select_percentile(s, 0.5)),
        (respondents.chisq_fpr_respondents, lambda s: select_fpr(s, 0.05)),
        (respondents.chisq_fdr_respondents, lambda s: select_fdr(s, 0.05)),
        (respondents.chisq_fwe_respondents, lambda s: select_fwe(s, 0.05)),
    ]:
        out = fn(spark, sf001)
        slots = chooser(scores)
        first = out.first()
        assert first["selected_slots"] == slots
        assert len(first["selected"]) == len(slots)
    best = min((p, s) for s, p in scores if s < 3)[1]
    chosen = respondents.respondent_chisq_job(spark, sf001).select("selected_slot").distinct().collect()
    assert [r["selected_slot"] for r in chosen] == [best]


def test_exact_boundaries_brute_force(spark):
    rng = np.random.default_rng(4)
    vals = np.concatenate([rng.integers(1, 120, 3000) * 500.0, np.full(1500, 3000.0), rng.uniform(0, 9e4, 50)])
    df = spark.createDataFrame([(float(v),) for v in vals], "salary double")
    got = exact_boundaries(df, "salary", 10, values_per_range=20)
    s = np.sort(vals)
    n = len(s)
    want = [float(s[math.ceil(k * n / 10) - 1]) for k in range(1, 10)]
    assert got == want
    approx = approx_boundaries(df, "salary", 10)
    for k, b in enumerate(approx, start=1):
        share = float((s <= b).mean())
        lo, hi = float((s < b).mean()), share
        assert lo - 0.01 <= k / 10 <= hi + 0.01
    buckets = df.select(bucket_of(F.col("salary"), got).alias("b")).collect()
    assert min(r["b"] for r in buckets) == 0 and max(r["b"] for r in buckets) <= 9


def test_bucketed_scores_brute_force(spark, sf001):
    rows = (spark.read.parquet(f"{sf001}/respondents.parquet")
            .dropna(subset=["gender", "age", "salary", "tier", "label"]).collect())
    sal = np.sort([r["salary"] for r in rows])
    n = len(sal)
    bounds = [float(sal[math.ceil(k * n / 10) - 1]) for k in range(1, 10)]
    got = {r["slot"]: r for r in respondents.bucketed_chisq_respondents(spark, sf001).collect()}
    bucket = [sum(r["salary"] > b for b in bounds) for r in rows]
    stat, dof = _brute_chisq([(float(b), r["label"]) for b, r in zip(bucket, rows)])
    assert got[2]["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got[2]["dof"] == dof
    assert got[2]["n_values"] == len(set(bucket))


def test_term_chisq_brute_force(spark, sf0001):
    got = topics.term_chisq_topics(spark, sf0001).collect()
    docs = topics._labelled_docs(spark, sf0001).select("topic", topics.tokens("body").alias("t")).collect()
    assert 0 < len(got) <= 50
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got[:5]:
        pairs = [(float(Counter(d["t"])[r["term"]]), d["topic"]) for d in docs]
        stat, dof = _brute_chisq(pairs)
        assert r["statistic"] == pytest.approx(stat, rel=1e-9)
        assert r["dof"] == dof
        assert r["doc_freq"] == sum(1 for v, _ in pairs if v > 0)
    ps = [r["p_value"] for r in got]
    assert ps == sorted(ps)


def test_term_chisq_counts_terms_within_a_post(spark, sf0001, monkeypatch):
    plans = []

    def cells_seen(cells):
        plans.append(cells._jdf.queryExecution().executedPlan().toString())
        return per_value_cells(cells)

    monkeypatch.setattr("tessera.operators.chisq.per_value_cells", cells_seen)
    topics.term_chisq_topics(spark, sf0001)
    assert len(plans) == 1 and not re.search(r"HashAggregate\(keys=\[post_id#\d+L, topic#", plans[0])


def test_term_chisq_of_odd_rows(spark, out_dir):
    # Made-up posts: an edited one, one that came twice, and ones without id, topic, text or words.
    old, new = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [
        (1, "tea", "oak oak", old), (1, "tea", "leaf leaf", new), (2, "tea", "leaf", new), (2, "tea", "leaf", new),
        (3, "wood", "oak", new), (None, "wood", "oak", new), (4, None, "leaf oak", new), (5, "wood", None, new), (6, "", "  ", new),
    ]
    schema = "post_id long, topic string, body string, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/posts.parquet")
    found = [tuple(r) for r in topics.term_chisq_topics(spark, out_dir).collect()]
    leaf, oak = _brute_chisq([(2.0, "tea"), (1.0, "tea"), *[(0.0, "wood")] * 3, (0.0, "")]), _brute_chisq([(0.0, "tea")] * 2 + [(1.0, "wood")] * 2 + [(0.0, "wood"), (0.0, "")])
    want = sorted([(chi2_sf(*leaf), 0, "leaf", leaf), (chi2_sf(*oak), 1, "oak", oak)])
    assert found == [(term, 2, pytest.approx(stat), dof, pytest.approx(p), i) for i, (p, _, term, (stat, dof)) in enumerate(want, 1)]
    spark.createDataFrame(rows[:1], schema).write.parquet(f"{out_dir}/single/posts.parquet")
    assert topics.term_chisq_topics(spark, f"{out_dir}/single").collect() == []


def test_tail_expression_matches_python_helper(spark):
    import random

    from tessera.functions.stats import chi2_upper_tail_expr

    rng = random.Random(3)
    cases = [(2.0, 1), (8.0, 6), (4 / 3, 3), (0.0, 3), (5.0, 0), (10.0, 2), (1000.0, 2), (1300.0, 4),
             (3000.0, 2), (352.5, 1), (120.1, 63), (96.2, 100)]
    cases += [(rng.uniform(0, 600), rng.randint(1, 200)) for _ in range(200)]
    big = [(10000.0, 10000), (rng.uniform(2000, 4000), 3000)]
    df = spark.createDataFrame(cases + big, "s double, k int")
    for r in df.select("s", "k", chi2_upper_tail_expr(F.col("s"), F.col("k")).alias("p")).collect():
        want = chi2_sf(r["s"], r["k"])
        tol = 1e-12 if r["k"] <= 200 else 1e-10
        if want < 1e-300:
            assert r["p"] < 1e-300
        else:
            assert r["p"] == pytest.approx(want, rel=tol), (r["s"], r["k"])


def test_approx_salary_bucket_laws(spark, sf001, out_dir):
    rows = respondents.approx_salary_buckets(spark, sf001, out_dir).collect()
    sal = np.array([r["salary"] for r in rows])
    bucket = np.array([r["bucket"] for r in rows])
    order = np.argsort(sal, kind="stable")
    assert np.all(np.diff(bucket[order]) >= 0)
    for v in np.unique(sal):
        assert len(set(bucket[sal == v])) == 1
    n = len(sal)
    for b in range(10):
        share = float((bucket == b).mean())
        single = max(float((sal == v).mean()) for v in np.unique(sal[bucket == b])) if share else 0.0
        assert 0.08 <= share <= 0.12 or single > 0.02, (b, share)
    assert n == spark.read.parquet(f"{sf001}/respondents.parquet").filter(F.col("salary").isNotNull()).count()


def test_approx_distinct_within_five_percent(spark, data_dir):
    from tessera.plans import species

    for scale in ("sf0.01", "odd"):
        src = f"{data_dir}/{scale}"
        valid = species._valid(spark, src)
        got = {r["slot"]: r["approx_distinct"] for r in species.approx_distinct_values_specimens(spark, src).collect()}
        for i, col in enumerate(species.MEASURES):
            exact = valid.select(col).distinct().count()
            assert abs(got[i] - exact) <= 0.05 * exact and got[i] >= 1, (scale, col, got[i], exact)
