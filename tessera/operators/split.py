"""Train/test splits.

``seeded_split`` is reproducible on any layout: each row's side follows from
an MD5 hash of the seed and its key alone. ``random_split`` is the classic
independent coin per row, copies included; it follows from a hash of what tells
rows apart, so it too is the same however the rows are laid out.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash


def with_unit_hash(df: DataFrame, key: Column, seed: int = 11, out: str = "u") -> DataFrame:
    return df.withColumn(out, unit_hash(key, seed))


def part_of(u: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """The part a unit value falls in when [0, 1) is cut at cumulative weights."""
    total = float(sum(weights))
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(u < bound, F.lit(name)) if expr is None
                else expr.when(u < bound, F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def seeded_split(
    df: DataFrame,
    key: Column,
    weights: Sequence[float] = (0.6, 0.4),
    seed: int = 11,
    names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
    u_col: str = "u",
) -> DataFrame:
    """Add ``u`` and ``part``; the same rows land in each part on any cluster."""
    with_u = with_unit_hash(df, key, seed, u_col)
    return with_u.withColumn(part_col, part_of(F.col(u_col), list(weights), list(names)))


def seeded_parts(
    df: DataFrame, key: Column, weights: Sequence[float] = (0.6, 0.4), seed: int = 11
) -> list[DataFrame]:
    """The parts of :func:`seeded_split` as separate DataFrames."""
    names = [str(i) for i in range(len(weights))]
    split = seeded_split(df, key, weights, seed, names, part_col="_part", u_col="_u")
    return [split.filter(F.col("_part") == n).drop("_part", "_u") for n in names]


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int | None = None,
    names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
    row_id: Column | None = None,
) -> DataFrame:
    """Label each row with a part drawn independently with the given weights.

    ``row_id`` tells rows apart, such as a key or a place in a file; the split then needs no
    shuffle. Without it, equal rows are counted and then numbered, so that copies are drawn
    independently too. The same seed gives the same parts; without one, each call draws its own.
    """
    seed = random.getrandbits(63) if seed is None else seed
    if row_id is None:
        rows = [F.col(f"`{c}`") for c in df.columns]
        counted = df.groupBy(*rows).agg(F.count(F.lit(1)).alias("_copies"))
        df = counted.select(*rows, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
        row_id = F.struct(*rows, "_copy")
    # the top 53 bits of a hash as a number from 0 to 1
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / F.lit(2.0**53)
    return df.withColumn(part_col, part_of(u, list(weights), list(names))).drop("_copy")
