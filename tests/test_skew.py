"""Hot keys: one post with a third of all rows, one term in every document."""

import datetime as dt

from tessera.operators.text_features import term_stats
from tessera.sources.posts import POST_COLUMNS, compact_current, current_posts, merge_into_current


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_post_reduces_before_the_shuffle(spark, out_dir):
    t0 = dt.datetime(2026, 5, 1)
    # Made-up posts: post 1 is replayed 3,000 times (a third of the rows), plus one later edit.
    rows = [(1, 7, "orchard", "first body", t0, t0)] * 3000
    rows.append((1, 7, "orchard", "edited body", t0, t0 + dt.timedelta(days=2)))
    rows += [(i, 7, "kiln", f"post {i}", t0, t0 + dt.timedelta(hours=i)) for i in range(2, 6001)]
    posts = spark.createDataFrame(rows, "post_id bigint, channel_id bigint, topic string, body string, "
                                        "posted_at timestamp, ingested_at timestamp").repartition(8)
    cur = current_posts(posts)
    plan = _plan(cur)
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")  # partial below the shuffle
    got = {r["post_id"]: r["body"] for r in cur.collect()}
    assert len(got) == 6000 and got[1] == "edited body"
    merge_into_current(spark, posts, f"{out_dir}/t", "a")
    merge_into_current(spark, posts, f"{out_dir}/t", "b")
    compacted = compact_current(spark, f"{out_dir}/t", f"{out_dir}/t2")
    want = sorted(map(tuple, cur.select(*POST_COLUMNS).collect()))
    assert sorted(map(tuple, compacted.select(*POST_COLUMNS).collect())) == want


def test_term_in_every_document(spark):
    # Made-up lists: "the" in every list, other words rare.
    rows = [(i, ["the"] * 50 + [f"w{i % 97}"]) for i in range(4000)]
    df = spark.createDataFrame(rows, "list_id bigint, words array<string>").repartition(8)
    stats = term_stats(df, "words")
    assert "partial_count" in _plan(stats)
    got = {r["term"]: (r["doc_freq"], r["total"]) for r in stats.collect()}
    assert got["the"] == (4000, 200000)
    assert sum(t for _, t in got.values()) == 4000 * 51
