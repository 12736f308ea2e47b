"""Jobs over token lists: count vocabularies, count vectors and word vectors.

Each ``word_lists`` row is one document; rows that share a ``list_id`` are
copies and count once per copy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.neighbours import nearest_by_cosine
from tessera.operators.text_features import (
    count_vectorize_long,
    fit_vocabulary,
    hashing_tf_long,
    tfidf_long,
    vocabulary_frame,
)
from tessera.operators.word2vec import (
    embed_with_table,
    fit_word2vec,
    saved_fit,
    vectors_frame,
)
from tessera.functions.hashing import utc_instant
from tessera.functions.text import drop_null_elements
from tessera.plans import topics
from tessera.session import run_dir
from tessera.sources.tables import read_table

CUTOFF = "2026-07-01"
WORD2VEC_SEED = 42


def _lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "word_lists")


def _before(df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return df.filter(F.col("made_at") < utc_instant(cutoff))


def _from(df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return df.filter(F.col("made_at") >= utc_instant(cutoff))


# --- count vocabularies -------------------------------------------------------------------


def count_vocabulary_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 3 terms by total count among terms in at least 2 lists."""
    vocab = fit_vocabulary(_lists(spark, source_dir), "words", 3, 2)
    return vocabulary_frame(spark, vocab)


def count_vocabulary_large(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 2,000 terms found in at least 0.1% of lists, by total count."""
    vocab = fit_vocabulary(_lists(spark, source_dir), "words", 2000, 0.001)
    return vocabulary_frame(spark, vocab)


def count_vector_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the size-3, min-df-2 vocabulary, save it, and count its terms in
    every list: ``list_id, term_index, term, count``."""
    base = run_dir(spark, "count_vector_job", out_dir)
    lists = _lists(spark, source_dir)
    vocab = fit_vocabulary(lists, "words", 3, 2)
    vocabulary_frame(spark, vocab).write.parquet(f"{base}/vocabulary")
    saved = spark.read.parquet(f"{base}/vocabulary").select("term_index", "term")
    counts = count_vectorize_long(lists, "words", ["list_id"], vocab)
    return counts.join(F.broadcast(saved), "term_index").select("list_id", "term_index", "term", "count")


def count_vectorize_new_lists(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vocabulary fitted on lists made before July, counted in later lists."""
    base = run_dir(spark, "count_vectorize_new_lists", out_dir)
    lists = _lists(spark, source_dir)
    vocab = fit_vocabulary(_before(lists), "words", 3, 2)
    vocabulary_frame(spark, vocab).write.parquet(f"{base}/vocabulary")
    return count_vectorize_long(_from(lists), "words", ["list_id"], vocab)


# --- word vectors -------------------------------------------------------------------------------


def word2vec_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The word vectors that ``word2vec_job`` embeds with."""
    fit = saved_fit(spark, _lists(spark, source_dir), "words", WORD2VEC_SEED)
    return spark.read.parquet(f"{fit}/word_vectors")


def word2vec_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit word vectors on all lists, save them as ``word, vector``, and
    write each list's mean vector."""
    base = run_dir(spark, "word2vec_job", out_dir)
    lists = _lists(spark, source_dir)
    vectors = word2vec_vectors(spark, source_dir)
    vectors.write.parquet(f"{base}/word_vectors")
    means = embed_with_table(lists, "list_id", "words", vectors, 3).select("list_id", "vector")
    lists.select("list_id").join(means, "list_id").write.parquet(f"{base}/list_vectors")
    return spark.read.parquet(f"{base}/list_vectors")


def word2vec_embed_new_lists(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on lists made before July, save the vectors, embed later lists
    with unseen words counting as zero vectors."""
    base = run_dir(spark, "word2vec_embed_new_lists", out_dir)
    lists = _lists(spark, source_dir)
    model = fit_word2vec(spark, _before(lists), "words", WORD2VEC_SEED)
    vectors_frame(model).write.parquet(f"{base}/word_vectors")
    table = spark.read.parquet(f"{base}/word_vectors")
    later = _from(lists).select("list_id", "words")
    per_list = embed_with_table(later, "list_id", "words", table, 3)
    return later.select("list_id").join(per_list, "list_id").select(
        "list_id", "n_tokens", "n_unknown", "vector")


def similar_words_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` words closest in meaning to each term of the large vocabulary, by the saved word vectors."""
    base = run_dir(spark, "similar_words_job", out_dir)
    vectors = word2vec_vectors(spark, source_dir)
    terms = count_vocabulary_large(spark, source_dir).select(F.col("term").alias("word"))
    nearest = nearest_by_cosine(terms.join(vectors, "word"), vectors, "word", "vector", k)
    nearest.select(F.col("word").alias("term"), "rank", F.col("neighbour").alias("word"), "similarity").write.parquet(f"{base}/neighbours")
    return spark.read.parquet(f"{base}/neighbours")


# --- models learned from posts --------------------------------------------------------------


def _lower_tokens(words: str) -> Column:
    """A list's elements in lower case, as posts are tokenised; nulls are left out."""
    return F.transform(drop_null_elements(words), F.lower)


def word_lists_tfidf(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF of every token list with the slot weights of posts, so that both share one feature space.

    The weights are fitted on posts alone, saved, loaded and applied.
    """
    base = run_dir(spark, "word_lists_tfidf", out_dir)
    topics.idf_weights_posts(spark, source_dir).write.parquet(f"{base}/slot_weights")
    lists = _lists(spark, source_dir).select("list_id", _lower_tokens("words").alias("tokens"))
    return tfidf_long(hashing_tf_long(lists, "tokens", ["list_id"]), spark.read.parquet(f"{base}/slot_weights")).select("list_id", "slot", "tf", "weight")


def name_list_topics(model_path: str, lists: DataFrame) -> DataFrame:
    """``list_id, channel_id, n_tokens, predicted_topic`` by a saved topic model; nothing is fitted."""
    hasher, *rest = PipelineModel.load(model_path).stages[1:]  # lists are split already
    tokens = lists.select("list_id", "channel_id", _lower_tokens("words").alias(hasher.getInputCol()))
    scored = PipelineModel([hasher, *rest]).transform(tokens)
    return scored.select("list_id", "channel_id", F.size(hasher.getInputCol()).alias("n_tokens"), "predicted_topic")


def word_list_topics_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn topics from labelled posts, save the model, then load it to name a topic for every token list."""
    base = run_dir(spark, "word_list_topics_job", out_dir)
    topics.fit_topic_logreg(spark, source_dir, f"{base}/topics")
    name_list_topics(f"{base}/topics/model", _lists(spark, source_dir)).write.parquet(f"{base}/list_topics")
    return spark.read.parquet(f"{base}/list_topics")


# --- result SQL (DuckDB) --------------------------------------------------------------------
# Independent statements of the vocabulary and count-vector jobs over the raw
# ``word_lists`` table, used to test the jobs.

_LIST_TERMS_SQL = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS rid, list_id, made_at,
               list_filter(coalesce(words, []::VARCHAR[]), lambda x: x IS NOT NULL) AS w
        FROM word_lists {where}),
    terms AS (SELECT rid, list_id, unnest(w) AS term FROM docs),
    stats AS (SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total FROM terms GROUP BY term),
    vocab AS (
        SELECT (row_number() OVER (ORDER BY total DESC, term ASC) - 1)::INTEGER AS term_index,
               term, doc_freq, total
        FROM stats WHERE doc_freq >= {min_df}
        ORDER BY total DESC, term ASC LIMIT {size})
"""

COUNT_VOCABULARY_LISTS_SQL = _LIST_TERMS_SQL.format(where="", min_df="2", size="3") + r"""
    SELECT term_index, term, doc_freq, total FROM vocab
"""

COUNT_VOCABULARY_LARGE_SQL = _LIST_TERMS_SQL.format(
    where="", min_df="0.001 * (SELECT count(*) FROM word_lists)", size="2000") + r"""
    SELECT term_index, term, doc_freq, total FROM vocab
"""

COUNT_VECTORS_SQL = _LIST_TERMS_SQL.format(where="", min_df="2", size="3") + r"""
    SELECT t.list_id, v.term_index, v.term, count(*) AS count
    FROM terms t JOIN vocab v ON t.term = v.term
    GROUP BY t.rid, t.list_id, v.term_index, v.term
"""

COUNT_VECTORS_NEW_LISTS_SQL = r"""
    WITH fit AS (""" + _LIST_TERMS_SQL.format(
    where="WHERE made_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'", min_df="2", size="3") + r"""
        SELECT term_index, term FROM vocab),
    later AS (
        SELECT row_number() OVER () AS rid, list_id,
               list_filter(coalesce(words, []::VARCHAR[]), lambda x: x IS NOT NULL) AS w
        FROM word_lists WHERE made_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
    lt AS (SELECT rid, list_id, unnest(w) AS term FROM later)
    SELECT lt.list_id, fit.term_index, count(*) AS count
    FROM lt JOIN fit ON lt.term = fit.term
    GROUP BY lt.rid, lt.list_id, fit.term_index
"""

LIST_TFIDF_SQL = r"""
    WITH w AS (""" + topics.IDF_WEIGHTS_SQL + r"""),
    docs AS (SELECT row_number() OVER () AS rid, list_id, words FROM word_lists),
    tokens AS (SELECT rid, list_id, lower(x) AS term FROM (SELECT rid, list_id, unnest(words) AS x FROM docs) WHERE x IS NOT NULL),
    terms AS (SELECT DISTINCT term FROM tokens),""" + topics.duckdb_slots("terms") + r""",
    tf AS (SELECT rid, list_id, slot, count(*) AS tf FROM tokens JOIN slots USING (term) GROUP BY ALL)
    SELECT list_id, slot, tf, tf * idf AS weight FROM tf JOIN w USING (slot) WHERE idf <> 0
"""
