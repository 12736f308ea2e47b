"""Finding doubtful labels by comparing each document with the typical text of every label.

A label's vector is the sum of its documents' term weights. Documents and labels meet in
term slots, of which there is a fixed number, and the products are added up per document
and label. A document is taken out of its own label's vector by arithmetic on the sums, so
nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Similarities below this are 0, and labels this close to the nearest one are as near.
CLOSE = 1e-9


def _cosine(dot: Column, a_squared: Column, b_squared: Column) -> Column:
    cosine = F.when((a_squared > 0) & (b_squared > 0), dot / F.sqrt(a_squared) / F.sqrt(b_squared))
    return F.when(cosine >= CLOSE, cosine).otherwise(0.0)


def compared_with_labels(docs: DataFrame, weighted: DataFrame, key: str) -> DataFrame:
    """``key, label, label_similarity, nearest_label, nearest_similarity`` for each row of ``docs``.

    ``docs`` has ``key``, distinct, and ``label``, null for a document without one.
    ``weighted`` has ``key, slot, tf, weight``, the weights not 0. Similarity is the cosine of
    a document and the sum of a label's other documents; 0 if either is zero. Of equally near
    labels the first by code points is named, and none if the highest similarity is 0.
    """
    w = F.col("weight")
    owners = docs.select(key, F.col("label").alias("own"))
    terms = weighted.join(owners.where("own is not null"), key)
    sums = terms.groupBy(F.col("own").alias("label"), "slot").agg(F.sum(w).alias("total"), F.sum("tf").alias("tokens"))
    sums = sums.persist()
    labels = sums.groupBy("label").agg(F.sum(F.col("total") * F.col("total")).alias("label_squared"), F.sum("tokens").alias("label_tokens"))
    own = weighted.groupBy(key).agg(F.sum(w * w).alias("squared"), F.sum("tf").alias("tokens")).join(owners, key)
    # Executors hold the label vectors, at most one row for each label and slot. So the products,
    # by far the most rows here, are added up where their document is and never shuffled.
    vectors = F.broadcast(sums.select("label", "slot", "total"))
    dots = weighted.join(vectors, "slot").groupBy(key, "label").agg(F.sum(w * F.col("total")).alias("dot"))

    dot, squared, label_squared = F.col("dot"), F.col("squared"), F.col("label_squared")
    others = _cosine(dot - squared, squared, label_squared - 2 * dot + squared)
    # whole token counts tell exactly whether the label has other documents with weight
    alone = F.col("label_tokens") == F.col("tokens")
    is_own = F.col("label").eqNullSafe(F.col("own"))
    similarity = F.when(is_own & alone, 0.0).when(is_own, others).otherwise(_cosine(dot, squared, label_squared))
    each = dots.join(own, key).join(F.broadcast(labels), "label").select(key, F.col("label").alias("near"), is_own.alias("is_own"), similarity.alias("s"))
    each = each.withColumn("best", F.max("s").over(Window.partitionBy(key)))
    is_near = F.col("s") >= F.col("best") - CLOSE
    found = each.where(F.col("is_own") | is_near).groupBy(key).agg(
        F.max("best").alias("best"),
        F.max(F.when(F.col("is_own"), F.col("s"))).alias("own_similarity"),
        F.min(F.when(is_near, F.col("near"))).alias("near"),
    )
    best = F.coalesce("best", F.lit(0.0))
    return docs.join(found, key, "left").select(
        key,
        "label",
        F.when(F.col("label").isNotNull(), F.coalesce("own_similarity", F.lit(0.0))).alias("label_similarity"),
        F.when(best > 0, F.col("near")).alias("nearest_label"),
        best.alias("nearest_similarity"),
    )
