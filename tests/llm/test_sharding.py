from collections import Counter

import pytest

from tessera.llm.sharding import Ring, assign_shards, load_bounds, settle_overflow, shard_documents

SCHEMA = "doc_id long, text string, shard string, position int"


def rows_of(n):
    # Rows made up for the test: null and repeated ids, null texts, equal rows.
    return [(i if i % 11 else None, f"text {i}" if i % 7 else None, "x", 1) for i in range(n)] + [(1, "same", "x", 1)] * 5


def dealt(spark, rows, **more):
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), **more).collect()
    assert sorted(map(str, (tuple(r.doc) for r in got))) == sorted(map(str, rows))
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    return got


@pytest.mark.parametrize("n", [1, 30, 1000])
def test_counts_differ_by_one_and_slots_have_no_gaps(spark, n):
    got = dealt(spark, rows_of(n), n_shards=7, virtual_nodes=16)
    sizes = Counter(r.shard for r in got)
    counts = [sizes[s] for s in range(7)]
    assert max(counts) - min(counts) <= 1


def test_empty_table(spark):
    assert dealt(spark, []) == []


def test_slack_bounds_loads_and_keeps_documents_in_place(spark):
    rows = [(i, f"t{i}", "", 0) for i in range(4000)]
    few = {r.doc.doc_id: r.shard for r in dealt(spark, rows, n_shards=8, slack=0.25)}
    more = {r.doc.doc_id: r.shard for r in dealt(spark, rows, n_shards=9, slack=0.25)}
    assert max(Counter(few.values()).values()) <= 4000 / 8 * 1.25
    moved = sum(few[i] != more[i] for i in few)
    assert moved < 0.3 * len(rows)  # dealing by remainder would move eight in nine


def test_overflow_continues_clockwise():
    # One shard owns the first arc with all keys; the next arcs' shards take the rest in order.
    assert settle_overflow([0, 1, 2], [9, 0, 0], load_bounds(9, 3, 0.0)) == [(0, 0, 3, 0, 0), (0, 3, 6, 1, 0), (0, 6, 9, 2, 0)]


def test_arc_is_the_next_point():
    ring = Ring([-5, 0, 9], [0, 1, 0])
    assert [ring.arc(x) for x in (-9, -5, -4, 9, 10)] == [0, 0, 1, 2, 0]


def test_documents_table(spark, sf001):
    got = shard_documents(spark, sf001).collect()
    counts = Counter(r.shard for r in got).values()
    assert len(counts) == 24 and max(counts) - min(counts) <= 1
