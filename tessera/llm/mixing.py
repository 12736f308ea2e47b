"""Mixing sources to target weights by weighted fair queueing.

The documents of each source queue in a shuffled order. Serving a document costs
its number of words, and its virtual finish time is the words its source has
served by then, divided by the source's target. All sources thus advance at the
speed of their targets, and sorting by finish time interleaves them in the wanted
proportions from the first document to the last. The budget is the sum of the
targets, so it is spent when the virtual time reaches 1; a source with less text
than its target starts again from the front of its queue.

The running word counts are summed in two steps, first by stretches of the
shuffled order and then inside each stretch, so one large source is spread over
many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import packed
from tessera.session import saved
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class MixRules:
    """``weights`` go to the sources in code-point order, repeating, null last.

    A source is served at most ``max_repeats`` times over. ``stretches`` is the number
    of parts (a power of two) that the queue of a source is cut into.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    max_repeats: int = 3
    stretches: int = 1024
    seed: int = 17


def source_targets(sizes: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source, size`` with any number of rows for a source. The words of
    all sources are shared by weight; a share stops at ``max_repeats`` times its
    source's words and the excess goes to the others by weight. So each target is
    the smaller of its limit and ``level * weight``, for the one level at which they
    add up: sources reach their limit in the order of limit over weight.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weights = F.array(*(F.lit(float(w)) for w in rules.weights))
    limit = rules.max_repeats * F.col("source_size")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weights[(F.row_number().over(in_order) - 1) % len(rules.weights)])
        .withColumn("ratio", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        # the level if exactly the sources before this one are at their limit
        .withColumn("level", (F.col("total") - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(later))
        # the first source that stays below its limit fixes the level
        .withColumn("place", F.row_number().over(by_ratio))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column, rules: MixRules = MixRules()) -> DataFrame:
    """Each document with its part in the mix.

    ``size`` is an expression over the columns of ``docs``: the words of a document.
    Returns ``doc`` (the input row as a struct) and ``mix``, a struct of

    - ``size, source_size`` (long) and ``target`` (double), the last two of its source
    - ``taken`` (long): its words in the mix, counting repeats. The document that a
      source is serving when the budget ends counts with the part served by then.
    - ``copies`` (int): whole copies of the document that come nearest to that
    - ``finish`` (double): virtual time at which its first copy ends; null without target

    Documents without words get nothing; null sources are one source; repeated rows
    queue like any others; an empty table gives no rows. The same rows give the same
    mix, however they are partitioned.
    """
    shuffled = F.xxhash64(F.lit(rules.seed), F.col("doc.doc_id"), F.col("doc.text"))
    queued = (
        packed(docs.withColumn("__size", size.cast("long")))
        .withColumn("place", shuffled)
        .withColumn("stretch", F.pmod("place", F.lit(rules.stretches)).cast("int"))
    )
    stretches = queued.groupBy(F.col("doc.source").alias("source"), F.col("stretch").alias("part")).agg(F.sum("doc.__size").alias("size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    targets = source_targets(stretches, rules)
    plan = starts.drop("size").join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    inside = Window.partitionBy("doc.source", "stretch").orderBy("place", "doc.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("start") + F.coalesce("inside", F.lit(0))
    n = F.col("doc.__size")
    # words of this document served in one round through the source's queue
    rounds = [F.greatest(F.lit(0.0), F.least(n.cast("double"), F.col("target") - k * F.col("source_size") - ahead)) for k in range(rules.max_repeats)]
    taken = sum(rounds, F.lit(0.0))
    return (
        queued.withColumn("inside", F.sum("doc.__size").over(inside))
        .join(plan, F.col("doc.source").eqNullSafe(F.col("source")) & (F.col("stretch") == F.col("part")))
        .select(
            F.col("doc").dropFields("__size").alias("doc"),
            F.struct(
                n.alias("size"),
                "source_size",
                "target",
                F.round(taken).cast("long").alias("taken"),
                F.when(n > 0, F.round(taken / n)).otherwise(0).cast("int").alias("copies"),
                F.when(F.col("target") > 0, (ahead + n) / F.col("target")).alias("finish"),
                (F.col("source_size") / F.when(F.col("target") > 0, F.col("target"))).alias("round_time"),
            ).alias("mix"),
        )
    )


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def mixed_documents(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The mix itself: whole documents, repeated as needed, sorted by virtual finish time."""
    served = mix_sources(docs, count_words(F.col("text")), rules).where("mix.copies > 0")
    copy = F.explode(F.sequence(F.lit(0), F.col("mix.copies") - 1))
    return (
        served.select("doc", "mix", copy.alias("copy"))
        .orderBy(F.col("mix.finish") + F.col("copy") * F.col("mix.round_time"), "doc.source", "doc.doc_id")
        .select("doc.*")
    )


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The part of every document of the ``documents`` table in the mix, in serving order."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text"), count_words(F.col("text")).alias("n_words")
    )
    plan = mix_sources(saved(docs, "document_mix"), F.col("n_words"))
    return plan.select("doc.doc_id", "doc.source", "mix.*").orderBy("finish", "doc_id")
