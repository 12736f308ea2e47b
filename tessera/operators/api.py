"""The operator set with one signature per operation.

DataFrame in, DataFrame out; operators that learn also return the fitted
Spark model (or what it learned, as a DataFrame) so it can score other tables.
Defaults are the parameters of the classic MLlib examples this library
re-expresses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDF, IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import drop_null_elements, space_words, tokens, tokens_sql
from tessera.operators import chisq as _chisq
from tessera.operators import classify as _classify
from tessera.operators import encode as _encode
from tessera.operators import evaluate as _evaluate
from tessera.operators import impurity as _impurity
from tessera.operators import neighbours as _neighbours
from tessera.operators import pca as _pca
from tessera.operators import pruning as _pruning
from tessera.operators import selection as _selection
from tessera.operators import split as _split
from tessera.operators import text_features as _text
from tessera.operators import vectors as _vectors
from tessera.operators import word2vec as _w2v
from tessera.sources import text_files as _text_files

scan_labeled_text = _text_files.scan_labeled_text
accuracy = _classify.accuracy
roc_auc = _evaluate.roc_auc
threshold_report = _evaluate.threshold_report
class_quality = _evaluate.class_quality
cross_validated = _evaluate.cross_validated
split_criteria = _impurity.split_criteria
prune_tree = _pruning.prune_tree
nearest_by_cosine = _neighbours.nearest_by_cosine
FeatureSelection = _selection.FeatureSelection
tree_nodes = _classify.tree_nodes
assemble_features = _vectors.assemble_features


# --- preparing rows ------------------------------------------------------------------------


def encode_label(df: DataFrame, col: str, mapping: Mapping[str, float], default: float,
                 out: str = "label") -> DataFrame:
    """Listed strings to class numbers, any other string to ``default``."""
    return df.withColumn(out, _encode.encode_label(col, mapping, default))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int | None = None,
                 row_id: str | Column | None = None) -> list[DataFrame]:
    """Disjoint, exhaustive random parts of about the given shares.

    A ``row_id`` that tells rows apart saves counting equal rows, and with it a shuffle.
    """
    names = [str(i) for i in range(len(weights))]
    key = F.col(row_id) if isinstance(row_id, str) else row_id
    tagged = _split.random_split(df, weights, seed, names, "_part", key)
    return [tagged.filter(F.col("_part") == n).drop("_part") for n in names]


def seeded_split(df: DataFrame, key: str | Column, weights: Sequence[float] = (0.6, 0.4),
                 seed: int = 11) -> list[DataFrame]:
    """Reproducible parts: the same rows on any cluster layout."""
    k = F.col(key) if isinstance(key, str) else key
    return _split.seeded_parts(df, k, weights, seed)


def prediction_report(df: DataFrame, cols: Sequence[str], order_by: Sequence[str],
                      n: int | None = 30) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (all rows if ``n`` is None)."""
    ordered = df.select(*cols).orderBy(*order_by)
    return ordered.limit(n) if n is not None else ordered


# --- text features --------------------------------------------------------------------------


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at each ASCII white-space character."""
    return df.withColumn(out, tokens(col))


def split_words(df: DataFrame, col: str, sep: str = " ", out: str = "words") -> DataFrame:
    """Split at each literal ``sep``, keeping case."""
    return df.withColumn(out, space_words(col, sep))


def hashing_tf(df: DataFrame, col: str, num_features: int = _text.NUM_SLOTS, out: str = "tf") -> DataFrame:
    """Raw term counts per hashed slot, as a sparse vector."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(df)


def idf_weights(spark: SparkSession, df: DataFrame, col: str):
    """Fit IDF on a term-count vector column; returns the model and a
    ``slot, doc_freq, num_docs, idf`` table."""
    model = IDF(inputCol=col, outputCol=f"{col}_idf").fit(df)
    idf = model.idf.toArray()
    rows = [(i, int(model.docFreq[i]), int(model.numDocs), float(idf[i])) for i in range(len(idf))]
    return model, spark.createDataFrame(rows, "slot int, doc_freq bigint, num_docs bigint, idf double")


def tfidf(df: DataFrame, col: str, num_features: int = _text.NUM_SLOTS, out: str = "tfidf"):
    """Text to TF-IDF vectors; returns the fitted pipeline and the scored rows.

    The pipeline starts from the text column, so once saved and loaded it weights new text.
    """
    split = SQLTransformer(statement=f"SELECT *, {tokens_sql(f'`{col}`')} AS _tokens FROM __THIS__")
    hasher = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol=out).fit(hasher.transform(split.transform(df)))
    tidy = SQLTransformer(statement="SELECT * EXCEPT (_tokens, _tf) FROM __THIS__")
    model = PipelineModel([split, hasher, idf, tidy])
    return model, model.transform(df)


def count_vocabulary(spark: SparkSession, df: DataFrame, col: str, vocab_size: int = 3,
                     min_df: float = 2) -> DataFrame:
    """``term_index, term, doc_freq, total`` of the most frequent terms among
    those in at least ``min_df`` documents (a share when below 1)."""
    return _text.vocabulary_frame(spark, _text.fit_vocabulary(df, col, vocab_size, min_df))


def count_vectorize(df: DataFrame, col: str, vocabulary: DataFrame | Sequence[str], out: str = "counts") -> DataFrame:
    """Per-document counts of vocabulary terms as a sparse vector."""
    if isinstance(vocabulary, DataFrame):
        terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    else:
        terms = list(vocabulary)
    clean = df.withColumn("_w", drop_null_elements(col))
    model = _text.count_vectorizer([(t, 0, 0) for t in terms], "_w", out)
    return model.transform(clean).drop("_w")


def word2vec_fit(spark: SparkSession, df: DataFrame, col: str, vector_size: int = 3,
                 min_count: int = 0, seed: int = 42, num_partitions: int | None = None):
    """Skip-gram vectors; returns the model and a ``word, vector`` table."""
    model = _w2v.fit_word2vec(spark, df, col, seed, num_partitions,
                              vectorSize=vector_size, minCount=min_count)
    return model, _w2v.vectors_frame(model)


def word2vec_embed(df: DataFrame, col: str, model, out: str = "vector") -> DataFrame:
    """Mean word vector per document, unknown words counting as zero."""
    return _w2v.mean_vectors(model, df, col, out)


# --- encoding and reduction ---------------------------------------------------------------


def string_index(df: DataFrame, col: str, out: str | None = None, handle_invalid: str = "error"):
    """Category to 0-based index, most frequent first; returns model and rows."""
    model = _encode.fit_string_index(df, col, out, handle_invalid)
    return model, model.transform(df)


def index_to_string(df: DataFrame, col: str, labels: Sequence[str] | None = None,
                    out: str | None = None) -> DataFrame:
    return _encode.index_to_string(df, col, out or f"{col}_label", labels)


def vector_index(df: DataFrame, col: str, max_categories: int = 4, out: str | None = None):
    """Slots with at most ``max_categories`` values recoded as categories;
    returns the model, its ``slot, value, category`` map and the rows."""
    model = _encode.fit_vector_index(df, col, out or f"{col}_indexed", max_categories)
    return model, _encode.category_maps_frame(df.sparkSession, model), model.transform(df)


def pca_project(spark: SparkSession, df: DataFrame, cols: str | Sequence[str], k: int = 1, out: str = "pc"):
    """Top ``k`` axes (``axis, slot, loading, explained``) and rows with their
    uncentred projections as an array; ``cols`` is a list of numeric columns
    or the name of a vector column."""
    wide, names = _slots(df, cols)
    axes, explained = _pca.fit_axes(wide, names, k)
    projected = wide.withColumn(out, _pca.project_all(names, axes)).select(*df.columns, out)
    return _pca.axes_frame(spark, axes, explained), projected


# --- chi-square selection ---------------------------------------------------------------------


def _vector_size(df: DataFrame, features: str) -> int:
    """Slots of a vector column, from its metadata or else from its first vector."""
    size = df.schema[features].metadata.get("ml_attr", {}).get("num_attrs")
    if size is None:
        row = df.where(F.col(features).isNotNull()).select(features).first()
        if row is None:
            raise ValueError(f"column {features} has no vector and no metadata that tells its size")
        size = len(row[0])
    return int(size)


def _slots(df: DataFrame, features: str | Sequence[str]) -> tuple[DataFrame, list[str]]:
    if isinstance(features, str):
        arr = _vectors.to_array(features)
        d = _vector_size(df, features)
        names = [f"_f{i}" for i in range(d)]
        return df.select("*", *[F.get(arr, i).alias(n) for i, n in enumerate(names)]), names
    return df, list(features)


def chisq_scores(df: DataFrame, features: str | Sequence[str], label: str) -> DataFrame:
    """``slot, n_values, statistic, dof, p_value``; every distinct value of a
    slot is a category."""
    wide, names = _slots(df, features)
    return _chisq.chisq_scores(wide, names, label)


def _select(df, features, label, choose) -> DataFrame:
    wide, names = _slots(df, features)
    scores = _chisq.chisq_scores(wide, names, label).select("slot", "p_value").collect()
    slots = choose([(int(r["slot"]), float(r["p_value"])) for r in scores])
    chosen, values = _chisq.selected_values(names, slots)
    return wide.select(*df.columns, chosen, values)


def chisq_top_k(df, features, label, k: int = 1) -> DataFrame:
    return _select(df, features, label, lambda s: _chisq.select_top_k(s, k))


def chisq_percentile(df, features, label, fraction: float) -> DataFrame:
    return _select(df, features, label, lambda s: _chisq.select_percentile(s, fraction))


def chisq_fpr(df, features, label, alpha: float) -> DataFrame:
    return _select(df, features, label, lambda s: _chisq.select_fpr(s, alpha))


def chisq_fdr(df, features, label, alpha: float) -> DataFrame:
    return _select(df, features, label, lambda s: _chisq.select_fdr(s, alpha))


def chisq_fwe(df, features, label, alpha: float) -> DataFrame:
    return _select(df, features, label, lambda s: _chisq.select_fwe(s, alpha))


# --- classification ------------------------------------------------------------------------------


def logreg_binary(train: DataFrame, test: DataFrame, features: str = "features", label: str = "label"):
    """Two-class model with intercept and no penalty; returns model and scores."""
    model = _classify.logistic_regression(features, label).fit(train)
    return model, model.transform(test)


def logreg_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Per-class probabilities as an array beside each prediction."""
    return model.transform(df).withColumn("probability", vector_to_array("probability"))


def logreg_multinomial(train: DataFrame, test: DataFrame, num_classes: int = 3,
                       features: str = "features", label: str = "label"):
    """K-class model without intercept or penalty; labels must be 0..K-1."""
    bad = train.filter(~F.col(label).isin([float(c) for c in range(num_classes)])).limit(1).count()
    if bad:
        raise ValueError(f"labels must be 0 .. {num_classes - 1}")
    model = _classify.logistic_regression(features, label, family="multinomial", fit_intercept=False).fit(train)
    return model, model.transform(test)


def tree_classify(train: DataFrame, test: DataFrame, features: str = "features", label: str = "label",
                  seed: int = 11):
    """Gini tree (depth 5, 32 bins); returns model and scores."""
    model = _classify.tree_classifier(features, label, seed).fit(train)
    return model, model.transform(test)


def tree_pipeline(df: DataFrame, key: str | Column, features: Sequence[str], label: str,
                  weights: Sequence[float] = (0.7, 0.3), seed: int = 11, max_categories: int = 4):
    """Index label and features on all rows, split by hash, fit a tree on the
    first part, predict and decode the rest; returns the fitted pipeline, the
    scored test rows and their accuracy."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(df)
    index = _encode.fit_string_index(assembled, label, "_label")
    cats = _encode.fit_vector_index(assembled, "_raw", "_features", max_categories)
    labelled = cats.transform(index.transform(assembled))
    train, test = seeded_split(labelled, key, weights, seed)[:2]
    tree = _classify.tree_classifier("_features", "_label", seed).fit(train)
    decode = IndexToString(inputCol="prediction", outputCol=f"predicted_{label}", labels=list(index.labels))
    model = PipelineModel([VectorAssembler(inputCols=list(features), outputCol="_raw"), cats, tree, decode])
    scored = decode.transform(tree.transform(test)).drop("_raw", "_features", "_label",
                                                          "rawPrediction", "probability")
    return model, scored, accuracy(scored, label, f"predicted_{label}")


def logreg_pipeline(df: DataFrame, key: str | Column, features: Sequence[str], label: str,
                    mapping: Mapping[str, float], default: float,
                    weights: Sequence[float] = (0.6, 0.4), seed: int = 11):
    """Encode the label, split by hash, fit the multinomial model without
    intercept, predict; returns model, scored test rows and accuracy."""
    rows = assemble_features(encode_label(df, label, mapping, default, "_y"), features, "_x")
    train, test = seeded_split(rows, key, weights, seed)[:2]
    k = int(max(list(mapping.values()) + [default])) + 1
    model, scored = logreg_multinomial(train, test, k, "_x", "_y")
    return model, scored, accuracy(scored, "_y", "prediction")
