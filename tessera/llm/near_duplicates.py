"""Near-duplicate documents by MinHash, with every link confirmed on full shingle sets.

1. Each text becomes its set of hashed word shingles. Equal sets are one set from here on.
2. One-permutation hashing: a shingle's hash picks one of ``bins`` bins and competes there
   for the smallest value, so a signature costs one hash per shingle. Empty bins borrow
   from random others (optimal densification), which keeps the estimate unbiased.
3. Signatures are cut into bands; sets that agree in a band share a bucket. Each bucket
   links its members to one centre only, so a bucket of n sets gives n - 1 candidate
   edges, not n squared. The centre is the member with the fullest buckets: among edited
   copies that is the text they were made from, which is closer to each than they are
   to each other.
4. Candidate edges are confirmed on the full sets.
5. A star can miss a link between two members when one of them is unlike its centre. They
   then differ from the centre in some of the same shingles. So the members of stars that
   fell into several groups are compared once more, by what sets them apart from the centre.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import WORD, ascii_lower, let, packed
from tessera.llm.components import connected_components
from tessera.llm.memo import forget_last_used
from tessera.session import saved
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class NearRules:
    """Sets of ``width``-word shingles are linked from ``percent`` Jaccard similarity on.

    With 32 bands of 4 bins, a pair at 80 percent misses all buckets once in 20 million.
    """

    width: int = 5
    percent: int = 80
    bins: int = 128
    band: int = 4


def shingle_set(text: Column, width: int) -> Column:
    """Distinct hashes of all runs of ``width`` words; a shorter text is one shingle, one without words none."""
    text = F.coalesce(text, F.lit(""))
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(ascii_lower(text))

    def shingles(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        return (
            F.when(F.size(w) == 0, F.array().cast("array<long>"))
            .when(F.size(w) < width, F.array(F.xxhash64(F.size(w), w)))
            .otherwise(F.array_distinct(runs))
        )

    return let(F.regexp_extract_all(folded, F.lit(WORD), F.lit(0)), shingles)


def signatures(values: np.ndarray, lengths: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash of sets given as one array of 64-bit hashes; every set has a member."""
    empty = np.uint64(2**64 - 1)
    values = values.view(np.uint64)
    shift = np.uint64(64 - (bins - 1).bit_length())
    first = np.full(len(lengths) * bins, empty)
    at = np.repeat(np.arange(len(lengths)), lengths) * bins + (values >> shift).astype(np.int64)
    np.minimum.at(first, at, values & ((np.uint64(1) << shift) - np.uint64(1)))
    full = first.copy()
    missing = np.nonzero(first == empty)[0]
    draw = np.random.default_rng(11)  # the same bins to borrow from for every set
    while len(missing):
        lender = draw.integers(0, bins, bins)
        borrowed = first[missing // bins * bins + lender[missing % bins]]
        found = borrowed != empty
        full[missing[found]] = borrowed[found]
        missing = missing[~found]
    return full.reshape(-1, bins)


def band_keys(shingles: Column, rules: NearRules) -> Column:
    """One bucket key for each band of a set's signature; null for an empty set."""
    odd = np.uint64(0x9E3779B97F4A7C15)

    @F.arrow_udf("array<long>")
    def keys(sets: pa.Array) -> pa.Array:
        forget_last_used()
        lengths = sets.value_lengths().to_numpy(zero_copy_only=False)
        some = lengths > 0
        parts = signatures(sets.flatten().to_numpy(), lengths[some], rules.bins).reshape(int(some.sum()), rules.bins // rules.band, rules.band)
        mixed = np.arange(parts.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(parts), 1), np.uint64)
        for k in range(rules.band):
            mixed = (mixed ^ parts[:, :, k]) * odd
            mixed ^= mixed >> np.uint64(29)
        ends = np.concatenate([[0], np.cumsum(some * parts.shape[1])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(mixed.view(np.int64).ravel()))

    return keys(shingles)


def shingled(docs: DataFrame, rules: NearRules) -> DataFrame:
    """``doc_id, n, key, shingles, bands`` of each document; ``key`` names its set.

    The sets are stored with 31 bits of each hash, which tell the shingles of two texts apart.
    """
    sets = docs.select("doc_id", shingle_set(F.col("text"), rules.width).alias("shingles"))
    folded = F.aggregate("shingles", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
    return sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("n"),
        F.xxhash64(folded, F.size("shingles")).alias("key"),
        F.transform("shingles", lambda x: x.bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("shingles"),
        band_keys(F.col("shingles"), rules).alias("bands"),
    )


def star_edges(sets: DataFrame) -> DataFrame:
    """Candidate edges from each bucket's centre ``a`` to its other members ``b``.

    The centre is the member that meets most others, counted over all its buckets.
    """
    members = sets.select("key", "bands").where("n > 0").dropDuplicates(["key"]).select("key", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(members.join(sizes, "bucket"), "near_duplicates")
    met = members.groupBy("key").agg(F.sum("size").alias("met"))
    centres = members.join(met, "key").groupBy("bucket").agg(F.max_by("key", F.struct("met", "key")).alias("centre"))
    return members.join(centres, "bucket").where("key != centre").select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()


def likely_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is one of ``keys``, and a few others.

    The last 26 bits of the keys go to every task as bitmaps, 8 MB at most for any number of keys.
    So the other rows are left out where they are read and never shuffled.
    """
    place, group = F.col("key").bitwiseAND(F.lit(2**15 - 1)).cast("int"), F.shiftright("key", 15).bitwiseAND(F.lit(2**11 - 1))
    bitmaps = keys.groupBy(group.alias("bitmap_group")).agg(F.bitmap_construct_agg(place.cast("long")).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), group == F.col("bitmap_group")).where(F.getbit(byte, place % 8) == 1).select(rows.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets (``key, shingles``) are similar enough."""
    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges with the groups ``a_group, b_group`` of their ends; a node without links is its own group."""
    a, b = groups.toDF("a", "a_group"), groups.toDF("b", "b_group")
    joined = edges.join(a, "a", "left").join(b, "b", "left")
    return joined.withColumns({"a_group": F.coalesce("a_group", "a"), "b_group": F.coalesce("b_group", "b")})


def split_stars(edges: DataFrame) -> DataFrame:
    """All edges of the stars with several members that do not all lie in one group."""
    cuts = F.count_if(F.col("a_group") != F.col("b_group"))
    split = edges.groupBy("a").agg(F.count("*").alias("n"), cuts.alias("cuts")).where("n > 1 and cuts > 0")
    return edges.join(split.select("a"), "a", "left_semi")


def pairs_in_stars(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of members of one star that lie in different groups but could be similar enough.

    ``edges`` are those of split stars, all of them tried. Take a member's difference from
    the centre: what it has more and what it lacks.

    - If two members are linked and one of them is not linked to the centre, their
      differences overlap. Else the centre would lie between them and be linked to both.
    - Linked sets differ from each other in at most ``room`` shingles. So all but ``room``
      of a member's difference is shared with its partner, and of any order of the
      difference they share one of the first ``room + 1``. Shingles in the difference of one
      group only come first, then rare ones.
    - For each shingle, only members outside its largest group are compared with the others.
    """
    hubs, members = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    apart = F.concat(F.array_except("b_set", "a_set"), F.array_except("a_set", "b_set"))
    room = F.floor(F.size("b_set") * (100 - percent) / percent + 1e-9)
    differing = edges.join(hubs, "a").join(members, "b").select("a", "b", F.col("b_group").alias("group"), room.alias("room"), apart.alias("apart"))
    each = saved(differing.withColumn("size", F.size("apart")).select("a", "b", "group", "room", "size", F.explode("apart").alias("shingle")), "near_duplicates")
    shared = each.groupBy("a", "shingle", "group").agg(F.count("*").alias("m")).groupBy("a", "shingle").agg(
        F.sum("m").alias("df"), F.count("*").alias("groups"), F.max_by("group", F.struct("m", "group")).alias("main")
    )
    known = each.join(shared.where("groups > 1"), ["a", "shingle"])
    first = (
        known.groupBy("a", "b", "group", "room", "size")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle", "main"))).alias("s"))
        .withColumn("length", F.least(F.col("room") + 1, F.col("size")) - (F.col("size") - F.size("s")))
        .where("length > 0")
    )
    prefix = F.posexplode(F.slice("s", 1, F.col("length").cast("int"))).alias("at", "e")
    entries = first.select("a", "b", "group", "room", "size", F.size("s").alias("known"), prefix).select(
        "a", "b", "group", "room", "size", "e.shingle", "e.main", (F.col("known") - F.col("at")).alias("rest")
    )
    others = entries.select("a", "shingle", *(F.col(c).alias(f"{c}_2") for c in ("b", "group", "room", "size", "rest")))
    near = 2 * F.least("rest", "rest_2") >= F.col("size") + F.col("size_2") - F.least("room", "room_2")
    met = entries.where("group != main").join(others, ["a", "shingle"]).where((F.col("group") != F.col("group_2")) & near)
    return met.select(F.least("b", "b_2").alias("a"), F.greatest("b", "b_2").alias("b")).distinct()


def near_groups(docs: DataFrame, rules: NearRules = NearRules()) -> tuple[DataFrame, DataFrame]:
    """Groups of near-duplicate documents.

    Returns ``(documents, groups)``: ``doc_id, n_shingles, key`` for each row of ``docs``,
    and ``key, group, component_id`` for each set, where ``component_id`` is the smallest
    document id of the group (null if all are). A document without words has no shingles
    and no group.
    """
    stored = saved(shingled(docs, rules), "near_duplicates")
    edges = saved(star_edges(stored), "near_duplicates")
    candidates = edges.select(F.col("a").alias("key")).union(edges.select("b"))
    sets = likely_among(stored.select("key", "shingles"), candidates).groupBy("key").agg(F.first("shingles").alias("shingles"))
    sets = saved(sets, "near_duplicates")
    links = saved(confirmed(edges, sets, rules.percent), "near_duplicates")
    split = saved(split_stars(with_groups(edges, connected_components(links))), "near_duplicates")
    across = saved(pairs_in_stars(split, sets, rules.percent), "near_duplicates")
    links = links.union(saved(confirmed(across, sets, rules.percent), "near_duplicates"))
    ids = stored.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("smallest"))
    named = ids.join(connected_components(links), F.col("key") == F.col("node"), "left").select("key", "smallest", F.coalesce("component", "key").alias("group"))
    smallest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return stored.select("doc_id", F.col("n").alias("n_shingles"), "key"), named.join(smallest, "group").select("key", "group", "component_id")


def first_of_each_group(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, and all without words.

    Of rows that share that id, one stays. An empty table gives no rows.
    """
    ids, groups = near_groups(docs, rules)
    first = ids.join(groups, "key").where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(F.min(F.struct("key", "doc_id")).alias("first"))
    first = saved(first.select(F.xxhash64("first.key", "first.doc_id").alias("place")), "near_duplicates")
    text = F.col("doc.text")
    some_word = F.coalesce(text, F.lit("")).rlike(WORD)
    rows = packed(docs)
    shingles = shingle_set(text, rules.width)
    key = let(shingles, lambda s: F.xxhash64(F.aggregate(s, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)), F.size(s)))
    # texts are shuffled once, by the place that the join and the removal of repeated rows share
    kept = rows.where(some_word).withColumn("place", F.xxhash64(key, "doc.doc_id")).join(first, "place", "left_semi").dropDuplicates(["place"])
    return kept.select("doc").union(rows.where(~some_word)).select("doc.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table, on two-word shingles."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    rows, groups = near_groups(docs, NearRules(width=2))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.join(groups, "key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
