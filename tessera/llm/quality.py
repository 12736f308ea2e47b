"""Quality rules: repetition and length limits, and divergence from the language.

A document is compared with references built from the whole corpus: for each
language, the shares of character classes and of its most common words. A text
far from its language (all capitals, symbol noise, tables, word lists) has a
large Jensen-Shannon distance and is rejected. Short texts have noisy
histograms, so each distance counts only from a minimum length on.

Everything runs as Spark SQL expressions inside one row; only the references
are aggregated. A language with too little text to tell what is usual in it is
compared with a reference pooled over all documents, so every text is judged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import let, packed, words
from tessera.session import saved
from tessera.sources.tables import read_table

# Character classes; what matches none of them counts as "other". Letters in lower case and white
# space make up most of a text, so they are removed first and the others counted in what is left.
LOWER = r"[a-z\p{Ll}\p{Lo}\p{M}]+"
SPACE = r"\s+"
NOT_UPPER = r"[^\p{Lu}\p{Lt}]+"
NOT_DIGIT = r"[^\p{N}]+"
NOT_MARK = r"[^.,;:!?'\"()\-]+"
SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``max_class_distance`` and ``max_word_distance`` are Jensen-Shannon distances
    (0 to 1) that hold from ``min_class_words`` and ``min_word_words`` words on. The
    word histogram of ``n`` words strays from its language by chance alone, by about
    ``1 / sqrt(n)``; ``word_allowance / sqrt(n)`` is added to its limit.
    ``common_words`` is the size of a language's word histogram. Its words are looked up in a table
    of ``slots`` places (a power of two) by their hash, so each has a place of its own. A language
    with fewer than ``min_language_words`` words is compared with the pooled reference.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    min_class_words: int = 50
    max_class_distance: float = 0.25
    min_word_words: int = 30
    max_word_distance: float = 0.26
    word_allowance: float = 1.7
    common_words: int = 40
    slots: int = 256
    min_language_words: int = 2000


def repeated_window_words(w: Column, width: int) -> Column:
    """Words of ``w`` inside a run of ``width`` words that the text has at least twice."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def same(x: Column, k: Column) -> Column:
                return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

            twice = F.filter(s, lambda x, k: ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))) | same(x, k + 1))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def union_length(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.when(k == 0, width).otherwise(F.least(F.lit(width), x - p[F.greatest(k - 1, F.lit(0))])))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return let(let(by_hash, starts), union_length)

    def hashes(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - width),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))),
        )

    windows = let(F.transform(w, lambda x: F.xxhash64(x)), hashes)
    repeats = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(w) < width, 0).otherwise(repeats).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def class_counts(text: Column) -> Column:
    """Characters of each class (lower, white space, upper, digits, marks, others), as an array."""

    def without(t: Column, pattern: str) -> Column:
        return F.regexp_replace(t, pattern, "")

    def counted(no_lower: Column, left: Column) -> Column:
        few = [F.length(without(left, other)) for other in (NOT_UPPER, NOT_DIGIT, NOT_MARK)]
        return let(
            F.array(F.length(text) - F.length(no_lower), F.length(no_lower) - F.length(left), *few),
            lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0), lambda a, x: a + x))),
        )

    counts = let(without(text, LOWER), lambda x: let(without(x, SPACE), lambda y: counted(x, y)))
    return counts.cast("array<double>")


def js_distance(pairs: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) from an array of ``(p, q)`` shares over all bins."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    doubled = F.aggregate(pairs, F.lit(0.0), lambda s, x: s + part(x["p"], x["q"]) + part(x["q"], x["p"]))
    return F.sqrt(F.greatest(doubled / 2, F.lit(0.0)))


def total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def slot(word_hash: Column, rules: QualityRules) -> Column:
    return word_hash.bitwiseAND(F.lit(rules.slots - 1)).cast("int")


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> tuple[DataFrame, DataFrame]:
    """Shares of character classes and of the most common words, by language and pooled.

    Returns ``(own, pooled)``: ``ref_lang`` and ``own``, for each language with enough words, and
    one row ``pooled`` over all documents. Both are structs of ``class_shares array<double>``,
    ``common array<long>`` (hashes of the common words, each in its slot, 0 in the others) and
    ``common_shares array<double>`` (their shares, in the same slots).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    classes = docs.select("lang", class_counts(text).alias("c")).groupBy("lang").agg(F.array(*(F.sum(F.col("c")[i]) for i in range(6))).alias("c"))
    occurrences = docs.select("lang", F.explode(words(F.lower("text"))).alias("word"))
    counted = saved(occurrences.groupBy("lang", F.xxhash64("word").alias("h")).agg(F.count("*").alias("n")), "quality_words")

    def references(word_counts: DataFrame, class_sums: DataFrame, pooled: bool) -> DataFrame:
        # The most frequent word of each slot, so at most `slots` rows a language; then the most frequent of these.
        by_slot = word_counts.groupBy("lang", slot(F.col("h"), rules).alias("slot")).agg(F.sum("n").alias("all"), F.max(F.struct("n", "h")).alias("top"))
        by_lang = by_slot.groupBy("lang").agg(F.sum("all").alias("n"), F.sort_array(F.collect_list("top"), asc=False).alias("top"))
        common = F.slice("top", 1, rules.common_words).alias("top")
        sums = class_sums.toDF("class_lang", "c")
        return by_lang.join(sums, F.col("lang").eqNullSafe(F.col("class_lang"))).select("lang", F.lit(pooled).alias("is_pooled"), "n", common, F.transform("c", lambda x: x / total("c")).alias("class_shares"))

    classes = saved(classes, "quality_classes")
    everything = F.lit(None).cast("string").alias("lang")
    all_words = counted.groupBy("h").agg(F.sum("n").alias("n")).select(everything, "h", "n")
    all_classes = classes.groupBy().agg(F.array(*(F.sum(F.col("c")[i]) for i in range(6))).alias("c")).select(everything, "c")
    stored = saved(references(counted, classes, False).unionByName(references(all_words, all_classes, True)), "quality")

    def placed(value: Callable[[Column], Column], none: Column) -> Column:
        places = F.transform("top", lambda x: slot(x["h"], rules).cast("long"))
        return let(places, lambda p: F.transform(F.sequence(F.lit(0), F.lit(rules.slots - 1)), lambda i: F.coalesce(value(F.get("top", (F.array_position(p, i.cast("long")) - 1).cast("int"))), none)))

    reference = F.struct(
        "class_shares",
        placed(lambda x: x["h"], F.lit(0).cast("long")).alias("common"),
        placed(lambda x: x["n"] / F.col("n"), F.lit(0.0)).alias("common_shares"),
    )
    own = stored.where(~F.col("is_pooled") & (F.col("n") >= rules.min_language_words)).select(F.col("lang").alias("ref_lang"), reference.alias("own"))
    return own, stored.where("is_pooled").select(reference.alias("pooled"))


def word_pairs(w: Column, common: Column, shares: Column, rules: QualityRules) -> Column:
    """``(p, q)`` for each common word in a text, for all other common words, and for the rest,
    of the text's words and the reference."""
    n = F.size(w)

    def pairs(found: Column) -> Column:
        # found: hashes of the common words in the text, equal ones side by side
        def shared(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda at, k: F.struct(
                    ((F.coalesce(F.get(starts, k + 1), F.size(found)) - at) / n).alias("p"),
                    F.get(shares, slot(F.get(found, at), rules)).alias("q"),
                ),
            )

        def others(own: Column) -> Column:
            absent = F.struct(F.lit(0.0).alias("p"), F.greatest(total(shares) - total(own["q"]), F.lit(0.0)).alias("q"))
            rest = F.struct(((n - F.size(found)) / n).alias("p"), F.greatest(1 - total(shares), F.lit(0.0)).alias("q"))
            return F.concat(own, F.array(absent, rest))

        starts = F.filter(F.transform(found, lambda x, i: F.when((i == 0) | (F.get(found, i - 1) != x), i)), lambda i: i.isNotNull())
        return let(let(starts, shared), others)

    hashes = F.transform(w, lambda x: F.xxhash64(F.lower(x)))
    return let(F.sort_array(F.filter(hashes, lambda h: F.get(common, slot(h, rules)) == h)), pairs)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each document with its counts and verdict.

    Returns ``doc`` (the input row as a struct) and ``quality``, a struct of
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``class_distance, word_distance`` (double, null where the text is too short), ``base_failed`` and ``kept`` (boolean).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. A null text counts as one
    without words, so it fails. Null languages form a language of their own.
    Repeated rows are judged alike and all returned; an empty table gives no rows.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    own, pooled = language_references(docs.select("text", "lang"), rules)
    joined = (
        packed(docs)
        .join(own, F.col("doc.lang").eqNullSafe(F.col("ref_lang")), "left")
        .join(F.broadcast(pooled), F.lit(True), "left")  # one row
        .select("doc", F.coalesce("own", "pooled").alias("r"))
        .select("doc", "r.*")
    )

    def measured(w: Column) -> Column:
        n = F.size(w)
        classes = F.when(
            (n >= rules.min_class_words) & F.col("class_shares").isNotNull(),
            let(class_counts(text), lambda c: js_distance(F.zip_with(c, "class_shares", lambda x, q: F.struct((x / F.length(text)).alias("p"), q.alias("q"))))),
        )
        common = F.when(
            (n >= rules.min_word_words) & F.col("common").isNotNull(),
            js_distance(word_pairs(w, F.col("common"), F.col("common_shares"), rules)),
        )
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_window_words(w, rules.window).alias("n_repeat_words"),
            classes.alias("class_distance"),
            common.alias("word_distance"),
        )

    q = F.col("m")
    failed = (q["n_words"] < rules.min_words) | (100 * q["n_repeat_words"] > rules.max_repeat_percent * q["n_words"])
    word_limit = rules.max_word_distance + rules.word_allowance / F.sqrt(q["n_words"])
    near = (F.coalesce(q["class_distance"], F.lit(0.0)) <= rules.max_class_distance) & (
        q["word_distance"].isNull() | (q["word_distance"] <= word_limit)
    )
    # As a generated row, the measures are computed once: a filter on the verdict is not
    # merged with them into one expression that repeats them for each use.
    return joined.select("doc", F.explode(F.array(let(words(text), measured))).alias("m")).select(
        "doc", q.withField("base_failed", failed).withField("kept", ~failed & near).alias("quality")
    )


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judge_quality(docs, rules).where("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document in the ``documents`` table."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc.doc_id", "quality.*")
