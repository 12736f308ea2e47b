import random

from pyspark.sql import functions as F

from tessera.plans import topics
from tessera.sources.posts import (
    POST_COLUMNS,
    accepted_posts,
    current_posts,
    merge_into_current,
    post_rejects,
    read_current_table,
)


def _brute_current(rows):
    best = {}
    for r in rows:
        key = (r["ingested_at"], (r["body"] is not None, r["body"] or ""),
               (r["topic"] is not None, r["topic"] or ""))
        if r["post_id"] not in best or key > best[r["post_id"]][0]:
            best[r["post_id"]] = (key, tuple(r[c] for c in POST_COLUMNS))
    return sorted(v for _, v in best.values())


def test_current_posts_brute_force(spark, data_dir):
    posts = spark.read.parquet(f"{data_dir}/odd/posts.parquet")
    got = sorted(tuple(r[c] for c in POST_COLUMNS) for r in current_posts(posts).collect())
    assert got == _brute_current(posts.collect())


def test_merge_in_slices_any_order_and_rerun(spark, data_dir, out_dir):
    posts = spark.read.parquet(f"{data_dir}/odd/posts.parquet")
    want = sorted(map(tuple, current_posts(posts).select(*POST_COLUMNS).collect()))
    slices = posts.randomSplit([1.0] * 4, seed=3)
    order = list(range(4))
    random.Random(5).shuffle(order)
    table = f"{out_dir}/current"
    for i in order:
        merge_into_current(spark, slices[i], table, f"s{i}")
    got = sorted(map(tuple, read_current_table(spark, table).select(*POST_COLUMNS).collect()))
    assert got == want
    merge_into_current(spark, posts, table, "rerun")
    again = sorted(map(tuple, read_current_table(spark, table).select(*POST_COLUMNS).collect()))
    assert again == want


def test_rejects_and_accepted_cover_current(spark, sf001):
    cur = current_posts(spark.read.parquet(f"{sf001}/posts.parquet"))
    rejected = post_rejects(cur)
    accepted = accepted_posts(cur)
    assert rejected.count() + accepted.count() == cur.count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_topic", "null_body"}


def test_seeded_split_independent_of_layout(spark, sf001):
    a = topics.seeded_split_posts(spark, sf001)
    b = a.repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = a.count()
    share = a.filter(F.col("part") == "train").count() / n
    assert abs(share - 0.6) < 0.05
