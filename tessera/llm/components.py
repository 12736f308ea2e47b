"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, not null).

    A component is named by its smallest node. In turn, each node's larger and smaller
    neighbours are linked to its smallest neighbour, until every node hangs directly
    on the smallest one. Smallest neighbours are aggregates and are joined back, so a
    node with very many edges is spread over tasks like any other. Each turn is stored,
    so lost executors never cost more than one.
    """
    edges = saved(_towards_smallest(edges.where("a != b")), "components")
    state = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = _towards_smallest(edges)
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _towards_smallest(moved.union(smallest.toDF("a", "b")))
