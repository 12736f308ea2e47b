import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import MultiIndex, NegativeRules, fit_codebook, mined_negatives, whole_numbers

SCHEMA = "vec_id long, label int, vector array<double>"


def brute_force(rows, every, rules=NegativeRules()):
    found = []
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(v, x)), i, other) for i, other, x in rows if i != a)
        for minus_p, p, _ in [s for s in scored if s[2] == label][: rules.positives]:
            fit = [(i, -s) for s, i, other in scored if other != label and rules.low * -minus_p <= -100 * s <= rules.high * -minus_p]
            found += [(a, p, k + 1, i, -minus_p, s) for k, (i, s) in enumerate(fit[: rules.negatives])]
    return sorted(found)


def vectors(n, width=6, seed=4):
    # Made up for the test: small whole numbers, so that many scores tie.
    draw = np.random.default_rng(seed)
    return [(i, int(draw.integers(0, 4)), [float(x) for x in draw.integers(-3, 9, width)]) for i in range(n)]


@pytest.mark.parametrize("rules", [NegativeRules(), NegativeRules(codewords=3, sample=50, block=40)])
def test_equals_comparing_all_rows(spark, rules):
    rows = vectors(300)
    got = mined_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, rules)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_odd_rows_take_no_part(spark):
    rows = vectors(60)
    odd = [(None, 1, [9.0] * 6), (100, None, [9.0] * 6), (110, 1, None), (0, 99, [9.0] * 6), (120, 2, [])]
    got = mined_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force([*rows, (120, 2, [0.0] * 6)], 10)


def test_empty_table(spark):
    assert mined_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, float("nan")],), ([1.0, float("-inf")],), ([None, 1.0],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"))).collect()]
    assert got == [[128.0, -1.0], None, None, None, None, []]


def test_search_stops_once_nothing_better_can_follow():
    draw = np.random.default_rng(1)
    centres = draw.integers(-500, 500, (5, 8))
    points = (centres[draw.integers(0, 5, 2000)] + draw.integers(-3, 4, (2000, 8))).astype(float)
    index = MultiIndex(points, (fit_codebook(points[:, :4], 5), fit_codebook(points[:, 4:], 5)))
    visited = []
    cells = index.cells
    index.cells = lambda a: (visited.append(c) or c for c in cells(a))
    best = index.best(points[0], np.arange(2000), np.ones(2000, bool), np.array([[-np.inf, np.inf]]), 3, batch=1)[0]
    assert [s for s, _ in best] == sorted(points @ points[0], reverse=True)[:3]
    assert sum(end - start for _, start, end in visited) < 1500
    bounds = [b for b, _, _ in visited]
    assert bounds == sorted(bounds, reverse=True)
