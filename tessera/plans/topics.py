"""Jobs over posts: current table, tokens, TF-IDF, topic indexing and topic
classifiers.

Every job reads the ``posts`` table from ``source_dir`` and reduces it to
current versions with a partial aggregate before anything else.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import space_words, tokens
from tessera.operators.classify import accuracy, fit_converged, logistic_regression
from tessera.operators.evaluate import class_quality
from tessera.operators.label_audit import compared_with_labels
from tessera.operators.split import seeded_split
from tessera.operators.text_features import NUM_SLOTS, hashing_tf_long, idf_table, tfidf_long
from tessera.functions.hashing import utc_instant
from tessera.session import run_dir
from tessera.sources.posts import (
    count_posts,
    current_bodies,
    current_posts,
    merge_into_current,
    post_rejects,
    read_current_table,
)
from tessera.plans.text_models import depth_report, fit_text_classifier, hashed, holdout
from tessera.sources.tables import read_table

SPLIT_SEED = 11
POSTS_PER_TASK = 20_000


def _posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "posts")


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_posts(_posts(spark, source_dir))


# --- current table -----------------------------------------------------------


def posts_current(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every posts row into a fresh current-posts table and read it back.

    The merge is keyed by ``post_id``; merging the same rows again leaves the
    table unchanged.
    """
    table = f"{run_dir(spark, 'posts_current', out_dir)}/current"
    merge_into_current(spark, _posts(spark, source_dir), table, "initial")
    return read_current_table(spark, table)


def post_rejects_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine of current posts unusable as labelled text."""
    path = f"{run_dir(spark, 'post_rejects', out_dir)}/quarantine"
    post_rejects(_current(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def seeded_split_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current posts cut 60/40 by an MD5 hash of the seed and the post id."""
    cur = _posts(spark, source_dir).select("post_id").distinct()
    return seeded_split(cur, F.col("post_id"), (0.6, 0.4), SPLIT_SEED).select(
        "post_id", "u", "part"
    )


# --- tokens and TF-IDF ---------------------------------------------------------


def tokenize_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_bodies(_posts(spark, source_dir))
    return cur.select("post_id", tokens("body").alias("tokens"))


def split_words_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_bodies(_posts(spark, source_dir))
    return cur.select("post_id", space_words("body").alias("words"))


def hashing_tf_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = tokenize_posts(spark, source_dir)
    return hashing_tf_long(docs, "tokens", ["post_id"], NUM_SLOTS)


def _slot_weights(spark: SparkSession, source_dir: str, posts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Persisted long-form tf of current posts and the slot weight table.

    The number of documents is counted from the ``post_id`` column alone, of ``posts``
    where a caller keeps a table of them;
    the text is read, reduced, tokenised and hashed once, into the compact
    ``post_id, slot, tf`` table that both the weights and the weighting use.
    The caller unpersists ``tf``.
    """
    n_docs = count_posts(_posts(spark, source_dir) if posts is None else posts)
    docs = tokenize_posts(spark, source_dir)
    tf = hashing_tf_long(docs, "tokens", ["post_id"], NUM_SLOTS).persist()
    return tf, idf_table(spark, tf, n_docs, NUM_SLOTS)


def idf_weights_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    tf, weights = _slot_weights(spark, source_dir)
    out = spark.createDataFrame(weights.collect(), weights.schema)
    tf.unpersist()
    return out


def posts_tfidf_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long-form TF-IDF of current posts over 2,000 hashed slots.

    Writes the slot weights (for later scoring) and the ``post_id, slot, tf,
    weight`` table, and returns the latter.
    """
    base = run_dir(spark, "posts_tfidf_job", out_dir)
    tf, weights = _slot_weights(spark, source_dir)
    weights.write.parquet(f"{base}/slot_weights")
    saved = spark.read.parquet(f"{base}/slot_weights")
    tfidf_long(tf, saved).select("post_id", "slot", "tf", "weight").write.parquet(f"{base}/tfidf")
    tf.unpersist()
    return spark.read.parquet(f"{base}/tfidf")


# --- topic index -------------------------------------------------------------------


def fit_topic_index(labelled: DataFrame, col: str = "topic", handle_invalid: str = "error"):
    """Labels by row count descending, ties by label ascending."""
    return StringIndexer(
        inputCol=col, outputCol=f"{col}_index", stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(labelled)


def topic_index_roundtrip_job(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index every non-null topic row, decode the index back, save the labels."""
    base = run_dir(spark, "topic_index_roundtrip_job", out_dir)
    rows = _posts(spark, source_dir).filter(F.col("topic").isNotNull()).select("post_id", "topic")
    model = fit_topic_index(rows)
    model.write().save(f"{base}/topic_index")
    labels = spark.createDataFrame(
        [(i, t) for i, t in enumerate(model.labels)], "topic_index int, topic string"
    )
    labels.write.parquet(f"{base}/labels")
    decode = IndexToString(inputCol="topic_index", outputCol="decoded_topic")
    return decode.transform(model.transform(rows)).select(
        "post_id", "topic", "topic_index", "decoded_topic"
    )


def topic_index_unseen(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       cutoff: str = "2026-10-01") -> DataFrame:
    """Fit the topic index on rows before ``cutoff``, apply it to later rows;
    unseen topics get the overflow index L and a null decoded topic."""
    base = run_dir(spark, "topic_index_unseen", out_dir)
    posts = _posts(spark, source_dir).filter(F.col("topic").isNotNull())
    cut = utc_instant(cutoff)
    model = fit_topic_index(posts.filter(F.col("ingested_at") < cut), handle_invalid="keep")
    model.write().save(f"{base}/topic_index")
    n_labels = len(model.labels)
    later = posts.filter(F.col("ingested_at") >= cut).select("post_id", "ingested_at", "topic")
    indexed = model.transform(later)
    labels = F.array(*[F.lit(x) for x in model.labels]) if n_labels else F.array().cast("array<string>")
    idx = F.col("topic_index")
    return indexed.select(
        "post_id", "ingested_at", "topic", idx.alias("topic_index"),
        F.when(idx < n_labels, F.get(labels, idx.cast("int"))).alias("decoded_topic"),
    )


# --- topic classifiers ----------------------------------------------------------------


def _labelled_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_posts(_posts(spark, source_dir), ["topic", "body"])
    return cur.filter(F.col("topic").isNotNull())


def topic_holdout_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each held-out post's topic from TF-IDF of its body with a tree.

    Split 70/30 on post id with seed 11; IDF weights from training documents
    only; topics indexed over all documents. Saves the slot weights, label
    list, tree and the accuracy report, writes the test predictions and
    returns them.
    """
    base = run_dir(spark, "topic_holdout_job", out_dir)
    return holdout(spark, _labelled_docs(spark, source_dir), "post_id", "topic", "body",
                   "predicted_topic", (0.7, 0.3), SPLIT_SEED, base, "tree")


def topic_tfidf_logreg(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topics of held-out posts from TF-IDF with a multinomial logistic model
    without intercept or penalty; split 60/40 on post id with seed 11."""
    return fit_topic_logreg(spark, source_dir, run_dir(spark, "topic_tfidf_logreg", out_dir))


def fit_topic_logreg(spark: SparkSession, source_dir: str, base: str) -> DataFrame:
    """Fit the logistic topic model, save it with its slot weights and labels under ``base``
    and return its predictions of held-out posts."""
    return holdout(spark, _labelled_docs(spark, source_dir), "post_id", "topic", "body",
                   "predicted_topic", (0.6, 0.4), SPLIT_SEED, base, "logreg")


def topic_tree_depth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout accuracy of the TF-IDF topic tree for depths 1 to 10, on the
    split, slot weights and topic index of the topic holdout job, to see
    where the default depth of 5 stands."""
    return depth_report(spark, _labelled_docs(spark, source_dir), "post_id", "topic", "body",
                        (0.7, 0.3), SPLIT_SEED, list(range(1, 11)))


def language_holdout_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each held-out document's language from TF-IDF of its text with
    a tree; the topic job's recipe over the ``documents`` table."""
    base = run_dir(spark, "language_holdout_job", out_dir)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull())
    return holdout(spark, docs, "doc_id", "lang", "text", "predicted_lang", (0.7, 0.3), SPLIT_SEED, base)


def _report(scored: DataFrame, label: str, prediction: str, path: str) -> None:
    accuracy(scored, label, prediction).write.parquet(path)


# --- where labels and predictions are doubtful ---------------------------------------------------


def topic_label_audit_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare every current post with the typical text of each topic.

    Finds doubtful labels and suggests topics for unlabelled posts. Topics that differ in case
    or outer spaces only are one label. Writes the audit table and a report of how many
    labelled posts lie nearest another label.
    """
    base = run_dir(spark, "topic_label_audit_job", out_dir)
    label = F.lower(F.trim("topic"))
    docs = current_posts(_posts(spark, source_dir), ["topic"]).select("post_id", F.when(label != "", label).alias("label")).persist()
    tf, weights = _slot_weights(spark, source_dir, docs)
    weights = weights.persist()
    compared_with_labels(docs, tfidf_long(tf, weights), "post_id").write.parquet(f"{base}/audit")
    for kept in (weights, tf, docs):
        kept.unpersist()
    audit = spark.read.parquet(f"{base}/audit")
    labelled = audit.where("label is not null")
    elsewhere = F.count_if(F.col("nearest_label") != F.col("label"))
    labelled.agg(F.count("*").alias("n_labelled"), elsewhere.alias("n_nearest_elsewhere")).write.parquet(f"{base}/report")
    return audit


def topic_quality_by_kind(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision, recall and F1 of the topic tree for each topic and kind of channel.

    A post without a channel, or with one that is not listed, counts under the null kind.
    """
    base = run_dir(spark, "topic_quality_by_kind", out_dir)
    predicted = holdout(spark, _labelled_docs(spark, source_dir), "post_id", "topic", "body",
                        "predicted_topic", (0.7, 0.3), SPLIT_SEED, base, "tree")
    topics = [r["topic"] for r in spark.read.parquet(f"{base}/labels").collect()]
    channels = read_table(spark, source_dir, "channels").select("channel_id", "kind")
    posts = current_posts(_posts(spark, source_dir), ["channel_id"])
    rows = predicted.join(posts, "post_id").join(channels, "channel_id", "left")
    return class_quality(rows, "kind", "topic", "predicted_topic", topics)


# --- term statistics ---------------------------------------------------------------------


def approx_top_terms_posts(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of current posts with their counts.

    Counts are exact, which meets any approximation bound: each partition
    combines its own tokens before the shuffle, so the network carries at most
    one row per distinct term and partition, and the top ``k`` is a
    distributed take-ordered.
    """
    toks = tokenize_posts(spark, source_dir).select(F.explode("tokens").alias("term"))
    counts = toks.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("term").asc()).limit(k)


def post_keywords_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each current post, by TF-IDF over the words themselves.

    Words in a single post only, or in all of them, are no keywords. Equal weights are ranked
    by word. Writes and returns the keywords table.
    """
    base = run_dir(spark, "post_keywords_job", out_dir)
    posts = _posts(spark, source_dir)
    n_docs = count_posts(posts)
    # Partitions of a bounded number of posts, so that a task needs as much memory for a large table as for a small one.
    parts = max(spark.sparkContext.defaultParallelism, n_docs // POSTS_PER_TASK + 1)
    bodies = current_bodies(posts.select("post_id", "ingested_at", "body").repartition(parts, "post_id"))
    words = bodies.select("post_id", F.explode(tokens("body")).alias("term")).where("term != ''")
    words.groupBy("post_id", "term").agg(F.count("*").alias("tf")).write.parquet(f"{base}/term_counts")
    counts = spark.read.parquet(f"{base}/term_counts")
    # counted on each partition first, so a word in every post is one row of it
    counts.groupBy("term").agg(F.count("*").alias("df")).where("df >= 2").write.parquet(f"{base}/document_frequencies")
    df = spark.read.parquet(f"{base}/document_frequencies")
    # Words in more than a thousandth of the posts make up most of all text, but are at most a thousand
    # times as many as a post has on average. Executors hold them; only rows of rarer words move to their word.
    common = F.broadcast(df.where(F.col("df") > n_docs / 1000))
    rare = df.where(F.col("df") <= n_docs / 1000).repartition(parts, "term")
    rest = counts.join(common, "term", "left_anti").repartition(parts, "term")
    with_df = counts.join(common, "term").unionByName(rest.join(rare, "term"))
    weight = F.col("tf") * F.log((n_docs + 1.0) / (F.col("df") + 1.0))
    weighted = with_df.withColumn("weight", weight).where("weight > 0").repartition(parts, "post_id")
    order = Window.partitionBy("post_id").orderBy(F.desc(F.round("weight", 9)), "term")
    ranked = weighted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    ranked.select("post_id", "rank", "term", "tf", "df", "weight").write.parquet(f"{base}/keywords")
    return spark.read.parquet(f"{base}/keywords")


def term_chisq_topics(
    spark: SparkSession, source_dir: str, n_candidates: int = 1000, keep: int = 50
) -> DataFrame:
    """Rank the most frequent terms by chi-square dependence on the topic.

    Candidates are the ``n_candidates`` terms with the largest total count
    among terms in at least 2 documents. A term's count in a document (0
    included) is its category. The ``keep`` strongest by p-value, ties by
    candidate order, are returned with their rank.
    """
    from tessera.operators.chisq import (
        label_totals_of,
        per_value_cells,
        scores_from_values,
        zero_value_rows,
    )
    from tessera.operators.text_features import count_vectorize_long, term_stats, vocabulary_frame

    docs = _labelled_docs(spark, source_dir).select(
        "post_id", "topic", tokens("body").alias("tokens")).persist()
    totals, n = label_totals_of(docs, "topic")
    stats = term_stats(docs, "tokens")
    cands = (
        stats.filter(F.col("doc_freq") >= 2)
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(n_candidates)
        .collect()
    )
    vocab = [(r["term"], int(r["doc_freq"]), int(r["total"])) for r in cands]
    # A post's counts come from its own token list, so its terms are not grouped by post again.
    per_doc = count_vectorize_long(docs, "tokens", ["topic"], vocab)
    cells = per_doc.groupBy(
        F.col("term_index").alias("slot"), F.col("count").cast("double").alias("value"), F.col("topic").alias("label")
    ).agg(F.count(F.lit(1)).alias("o"))
    cells = cells.persist()
    seen = cells.groupBy("slot", "label").agg(F.sum("o").alias("s"))
    per_value = per_value_cells(cells).unionByName(zero_value_rows(seen, totals, n))
    scores = scores_from_values(per_value, totals, n).withColumnRenamed("slot", "term_index")
    ranked = (
        scores.join(F.broadcast(vocabulary_frame(spark, vocab)), "term_index")
        .orderBy(F.col("p_value").asc(), F.col("term_index").asc())
        .limit(keep)
    )
    order = Window.orderBy(F.col("p_value").asc(), F.col("term_index").asc())
    out = ranked.select(
        "term", "doc_freq", "statistic", "dof", "p_value",
        F.row_number().over(order).cast("int").alias("rank"),
    )
    result = spark.createDataFrame(out.collect(), out.schema)
    cells.unpersist()
    docs.unpersist()
    return result


# --- word-vector topic model ----------------------------------------------------------------


def topic_word2vec_logreg(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Topics of held-out posts from the mean word vector of their
    space-split words (vectors fitted on training posts only) with a
    multinomial logistic model without intercept or penalty."""
    from tessera.operators.word2vec import fit_word2vec, vectors_frame

    base = run_dir(spark, "topic_word2vec_logreg", out_dir)
    docs = seeded_split(_labelled_docs(spark, source_dir), F.col("post_id"), (0.6, 0.4), SPLIT_SEED)
    docs = docs.select("post_id", "topic", space_words("body").alias("words"), "part").persist()
    train = docs.filter(F.col("part") == "train")
    test = docs.filter(F.col("part") == "test")
    w2v = fit_word2vec(spark, train, "words", seed=42)
    w2v.write().save(f"{base}/word2vec")
    vectors_frame(w2v).write.parquet(f"{base}/word_vectors")
    embed = w2v.setInputCol("words").setOutputCol("features")
    index = fit_topic_index(train)
    # The fit passes over these rows hundreds of times. They are three values and a label each,
    # so one partition for each core holds them, and a pass starts no more tasks than that.
    train_x = index.transform(embed.transform(train)).select("features", "topic_index").coalesce(spark.sparkContext.defaultParallelism)
    lr = fit_converged(logistic_regression(
        "features", "topic_index", family="multinomial", fit_intercept=False, max_iter=5000, tol=1e-10
    ), train_x)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=index.labels)
    model = PipelineModel([embed, lr, decode])
    model.write().save(f"{base}/model")
    model.transform(test).select("post_id", "topic", "predicted_topic").write.parquet(
        f"{base}/predictions")
    docs.unpersist()
    out = spark.read.parquet(f"{base}/predictions")
    _report(out, "topic", "predicted_topic", f"{base}/accuracy")
    return out


# --- saved-model scoring ---------------------------------------------------------------------


def train_topic_model(spark: SparkSession, posts: DataFrame, model_path: str) -> None:
    """Fit the TF-IDF tree on every current, labelled post of ``posts`` and
    save it, ready to map ``body`` to ``predicted_topic``."""
    docs = current_posts(posts, ["topic", "body"]).filter(F.col("topic").isNotNull())
    docs_tf = hashed(docs, "body", ["post_id", "topic"]).persist()
    model = fit_text_classifier(docs_tf, docs_tf, "body", "topic", "predicted_topic", "tree")
    model.pipeline.write().save(model_path)
    docs_tf.unpersist()


def score_with_saved_model(model_path: str, docs: DataFrame) -> DataFrame:
    """``post_id, predicted_topic`` from a saved topic model; nothing is
    refitted, so a body always gets the same prediction."""
    model = PipelineModel.load(model_path)
    return model.transform(docs.select("post_id", "body")).select("post_id", "predicted_topic")


def score_posts_saved_model(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, cutoff: str = "2026-10-01"
) -> DataFrame:
    """Train on posts that arrived before ``cutoff`` and save the model; then,
    as a separate step that only loads it, score current posts that arrived
    on or after ``cutoff`` and write the predictions."""
    base = run_dir(spark, "score_posts_saved_model", out_dir)
    cut = utc_instant(cutoff)
    posts = _posts(spark, source_dir)
    train_topic_model(spark, posts.filter(F.col("ingested_at") < cut), f"{base}/model")
    # a post's current version is its latest, so earlier rows cannot matter for those that arrived later
    later = current_bodies(posts.filter(F.col("ingested_at") >= cut))
    score_with_saved_model(f"{base}/model", later).write.parquet(f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


# --- result SQL (DuckDB) --------------------------------------------------------------------
# Independent statements of what some of these jobs return, over the raw
# ``posts`` table, used to test the jobs.

CURRENT_POSTS_SQL = r"""
    SELECT post_id, channel_id, topic, body, posted_at, ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id
            ORDER BY ingested_at DESC, body DESC NULLS LAST, topic DESC NULLS LAST) AS rn
        FROM posts)
    WHERE rn = 1
"""

POST_REJECTS_SQL = r"""
    WITH cur AS (""" + CURRENT_POSTS_SQL + r""")
    SELECT post_id, channel_id, topic, body,
           CASE WHEN topic IS NULL THEN 'null_topic' ELSE 'null_body' END AS reason
    FROM cur
    WHERE topic IS NULL OR body IS NULL
"""

SEEDED_SPLIT_POSTS_SQL = r"""
    WITH cur AS (""" + CURRENT_POSTS_SQL + r"""),
    h AS (
        SELECT post_id,
               ('0x' || substr(md5('11:' || post_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
        FROM cur)
    SELECT post_id, u, CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS part FROM h
"""

SPACE_WORDS_SQL = r"""
    WITH cur AS (""" + CURRENT_POSTS_SQL + r""")
    SELECT post_id,
           CASE WHEN body IS NULL THEN []::VARCHAR[]
                WHEN rtrim(body, ' ') = '' AND body <> '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(body, ' '), ' ') END AS words
    FROM cur
"""

TOPIC_INDEX_ROUNDTRIP_SQL = r"""
    WITH r AS (SELECT post_id, topic FROM posts WHERE topic IS NOT NULL),
    l AS (
        SELECT topic, (row_number() OVER (ORDER BY count(*) DESC, topic ASC) - 1)::DOUBLE AS topic_index
        FROM r GROUP BY topic)
    SELECT r.post_id, r.topic, l.topic_index, l.topic AS decoded_topic
    FROM r JOIN l ON r.topic = l.topic
"""

TOPIC_INDEX_UNSEEN_SQL = r"""
    WITH fit AS (
        SELECT topic FROM posts
        WHERE topic IS NOT NULL AND ingested_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
    l AS (
        SELECT topic, (row_number() OVER (ORDER BY count(*) DESC, topic ASC) - 1)::DOUBLE AS topic_index
        FROM fit GROUP BY topic),
    n AS (SELECT count(*)::DOUBLE AS n_labels FROM l),
    later AS (
        SELECT post_id, ingested_at, topic FROM posts
        WHERE topic IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00')
    SELECT later.post_id, later.ingested_at, later.topic,
           coalesce(l.topic_index, (SELECT n_labels FROM n)) AS topic_index,
           l.topic AS decoded_topic
    FROM later LEFT JOIN l ON later.topic = l.topic
"""

TOPIC_DAILY_COUNTS_SQL = r"""
    SELECT (posted_at AT TIME ZONE 'UTC')::DATE AS day, topic, count(*) AS n_rows
    FROM posts GROUP BY ALL
"""

# Tokens: lower-case, drop trailing ASCII white space, split at each ASCII
# white-space character; only-white-space bodies give [] and null gives [].
def duckdb_tokens(col: str) -> str:
    low = f"lower({col})"
    stripped = f"rtrim({low}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (
        f"CASE WHEN {low} IS NULL THEN []::VARCHAR[] "
        f"WHEN {stripped} = '' AND {low} <> '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '[ \\t\\n\\x0B\\f\\r]') END"
    )


TOKENS_SQL = r"""
    WITH cur AS (""" + CURRENT_POSTS_SQL + r""")
    SELECT post_id, """ + duckdb_tokens("body") + r""" AS tokens
    FROM cur
"""


# Hashed slot of a term: MurmurHash3 x86 32-bit of its UTF-8 bytes with seed
# 42, read as signed, non-negative remainder modulo 2000. Blocks are folded
# with list_reduce in unsigned 64-bit arithmetic reduced modulo 2^32.
def _mul32(a: str, c: int) -> str:
    return f"(({a}) * {c}::UBIGINT) % 4294967296"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295)"


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h(h: str, k: str) -> str:
    return f"(({_mul32(_rotl32(f'xor({h}, {_mix_k(k)})', 13), 5)}) + 3864292196) % 4294967296"


def duckdb_slots(terms: str) -> str:
    """``term, slot`` for every term of the relation ``terms`` (column ``term``)."""

    def byte(j: int) -> str:
        return f"substr(hx, 2 * (4 * (n // 4) + {j}) + 1, 2)"

    return rf"""
    b AS (SELECT term, octet_length(encode(term)) AS n, hex(encode(term)) AS hx FROM {terms}),
    k AS (
        SELECT term, n,
               list_transform(range(0, n // 4), lambda j: ('0x' || substr(hx, 8 * j + 7, 2) || substr(hx, 8 * j + 5, 2)
                   || substr(hx, 8 * j + 3, 2) || substr(hx, 8 * j + 1, 2))::UBIGINT) AS blocks,
               CASE n % 4 WHEN 1 THEN ('0x' || {byte(0)})::UBIGINT
                          WHEN 2 THEN ('0x' || {byte(1)} || {byte(0)})::UBIGINT
                          WHEN 3 THEN ('0x' || {byte(2)} || {byte(1)} || {byte(0)})::UBIGINT END AS tail
        FROM b),
    h AS (
        SELECT term, n, tail,
               list_reduce(list_prepend(42::UBIGINT, blocks), lambda acc, x: {_mix_h('acc', 'x')}) AS hb
        FROM k),
    t AS (
        SELECT term,
               xor(CASE WHEN tail IS NULL THEN hb ELSE xor(hb, {_mix_k('tail')}) END, n::UBIGINT) AS h0
        FROM h),
    f1 AS (SELECT term, {_mul32('xor(h0, h0 >> 16)', 0x85EBCA6B)} AS h1 FROM t),
    f2 AS (SELECT term, {_mul32('xor(h1, h1 >> 13)', 0xC2B2AE35)} AS h2 FROM f1),
    f3 AS (SELECT term, xor(h2, h2 >> 16) AS h3 FROM f2),
    slots AS (
        SELECT term,
               ((((CASE WHEN h3 >= 2147483648 THEN h3::BIGINT - 4294967296 ELSE h3::BIGINT END) % 2000) + 2000)
                % 2000)::INTEGER AS slot
        FROM f3)"""


HASHED_TF_SQL = r"""
    WITH tok AS (""" + TOKENS_SQL + r"""),
    doc_terms AS (SELECT post_id, unnest(tokens) AS term FROM tok),
    terms AS (SELECT DISTINCT term FROM doc_terms),""" + duckdb_slots("terms") + r"""
    SELECT d.post_id, s.slot, count(*) AS tf
    FROM doc_terms d JOIN slots s ON d.term = s.term
    GROUP BY d.post_id, s.slot
"""

IDF_WEIGHTS_SQL = r"""
    WITH tf AS (""" + HASHED_TF_SQL + r"""),
    n AS (SELECT count(DISTINCT post_id) AS n FROM posts),
    d AS (SELECT slot, count(*) AS df FROM tf GROUP BY slot),
    r AS (SELECT range::INTEGER AS slot FROM range(2000))
    SELECT r.slot, coalesce(d.df, 0) AS doc_freq, n.n AS num_docs,
           ln((n.n + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
    FROM r LEFT JOIN d ON r.slot = d.slot CROSS JOIN n
"""

TFIDF_SQL = r"""
    WITH tf AS (""" + HASHED_TF_SQL + r"""),
    w AS (""" + IDF_WEIGHTS_SQL + r""")
    SELECT tf.post_id, tf.slot, tf.tf, tf.tf * w.idf AS weight
    FROM tf JOIN w ON tf.slot = w.slot
    WHERE tf.tf * w.idf <> 0
"""

TOP_TERMS_SQL = r"""
    WITH tok AS (""" + TOKENS_SQL + r"""),
    terms AS (SELECT unnest(tokens) AS term FROM tok)
    SELECT term, count(*) AS approx_count FROM terms
    GROUP BY term ORDER BY approx_count DESC, term ASC LIMIT 100
"""

POST_KEYWORDS_SQL = r"""
    WITH tok AS (""" + TOKENS_SQL + r"""),
    tf AS (SELECT post_id, term, count(*) AS tf FROM (SELECT post_id, unnest(tokens) AS term FROM tok) WHERE term <> '' GROUP BY ALL),
    n AS (SELECT count(DISTINCT post_id) AS n FROM posts),
    d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
    w AS (SELECT post_id, term, tf, df, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN d USING (term), n WHERE df >= 2)
    SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term))::INTEGER AS rank, term, tf, df, weight
    FROM w WHERE weight > 0 QUALIFY rank <= 10
"""
