"""Fit a topic model on comments and find each commenter's dominant topic."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.lists import items
from leadloom.functions.names import words
from leadloom.models.fitting import prepare_training_data
from leadloom.operators.ordered import top_rows
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize

LANGUAGES = ("english", "dutch", "french")
# Number of hash buckets for words. This bounds the size of each person's document and of all
# collected or broadcast data, regardless of vocabulary size.
NUM_FEATURES = 1 << 16
# A word is topical if its users repeat it at least this many times as often as expected by chance.
# Other words are treated as filler and down-weighted.
MIN_LOYALTY = 1.5
PHRASING_WEIGHT = 0.02

_LABEL_WORDS = 5


def _count_word_occurrences(comments: DataFrame) -> DataFrame:
    """Count the comments containing each word per person, and add the word's ``feature`` index."""
    return (
        comments.select(
            "profile_key", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .groupBy("profile_key", "word")
        .agg(F.expr("count(*) AS uses"))
        # Match the index that HashingTF assigns to the integer hash(word).
        .withColumn("feature", F.expr(f"pmod(hash(hash(word)), {NUM_FEATURES})"))
    )


def _vocabulary(
    word_counts: DataFrame, commenters: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return each word with its ``weight`` and the number of ``people`` who used it.

    When data is sparse, stop words default to filler and all other words to topical.
    """
    stop_words = {
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    stop_words_sql = ", ".join(
        f"'{word}'" for word in ["", *sorted(filter(str.isalpha, stop_words))]
    )
    is_filler = f"returns + IF(word IN ({stop_words_sql}), -2, 0.5) < {MIN_LOYALTY} * share * chances"
    return (
        lookup_join(word_counts, commenters, ["profile_key"])
        .groupBy("word", "feature")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("sum(uses) AS uses"),
            F.expr("sum(uses / comments * (uses - 1)) AS returns"),
            F.expr("sum(uses / comments * (comments - 1)) AS chances"),
        )
        .withColumn("share", F.col("uses") / commenters.agg(F.sum("comments")).scalar())
        .withColumn("weight", F.when(F.expr(is_filler), PHRASING_WEIGHT).otherwise(1.0))
        .select("word", "feature", "people", "weight")
    )


def _feature_weights(vocabulary: DataFrame) -> np.ndarray:
    """Return the mean word weight per feature, weighted by ``people``; 0 for unused features."""
    mean_weight = F.expr("sum(people * weight) / sum(people) AS weight")
    used_features = vocabulary.groupBy("feature").agg(mean_weight).toArrow()
    weights = np.zeros(NUM_FEATURES)
    weights[used_features["feature"].to_numpy()] = used_features["weight"].to_numpy()
    return weights


def _fit_topics(
    word_counts: DataFrame, weights: np.ndarray, topics: int, seed: int
) -> np.ndarray:
    """Fit LDA and return expected counts, with one row per feature and one column per topic."""
    documents = (
        word_counts.groupBy("profile_key", "feature")
        .agg(F.expr("min(hash(word)) AS term"))
        .groupBy("profile_key")
        .agg(F.collect_list("term").alias("terms"))
    )
    hashing_tf = HashingTF(numFeatures=NUM_FEATURES, inputCol="terms", outputCol="used")
    hashed = hashing_tf.transform(documents)
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="used", outputCol="features"
    )
    corpus = materialize(prepare_training_data(scaler.transform(hashed), "features"))
    lda = LDA(k=topics, seed=seed, optimizer="em", maxIter=18, docConcentration=[1.1])
    # Scale smoothing by the mean weight: it also covers unused features and would otherwise
    # dominate a small corpus.
    lda.setTopicConcentration(1 + 0.1 * float(weights.mean()))
    return lda.fit(corpus).topicsMatrix().toArray()


def _with_topics(rows: DataFrame, model: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Join each row to its feature's ``weight`` and topic distribution, ``parts``."""
    used_features = np.flatnonzero(weights)
    distributions = list(
        model[used_features] / model[used_features].sum(axis=1, keepdims=True)
    )
    lookup = pa.table(
        {
            "feature": used_features,
            "weight": weights[used_features],
            "parts": distributions,
        }
    )
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(lookup)), "feature")


def _topic_shares(
    word_counts: DataFrame, model: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Compute each person's array of topic ``shares`` from their weighted word counts.

    The denominator is at least 1, so people who only use filler words get very small shares.
    """
    total = "greatest(sum(uses * weight), 1)"
    shares = [
        f"sum(uses * weight * parts[{topic}]) / {total}"
        for topic in range(model.shape[1])
    ]
    by_person = _with_topics(word_counts, model, weights).groupBy("profile_key")
    return by_person.agg(F.expr(f"array({', '.join(shares)}) AS shares"))


def _topic_labels(
    vocabulary: DataFrame, model: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Label each ``topic`` with its top words from the full vocabulary."""
    ranked = (
        vocabulary.selectExpr("word", "feature", "people * weight AS mass")
        .transform(_with_topics, model, weights)
        .selectExpr("word", "mass", "posexplode(parts) AS (topic, part)")
        .transform(
            top_rows,
            ["topic"],
            [F.expr("round(-mass * part, 6)"), "word"],
            _LABEL_WORDS,
        )
    )
    sorted_words = "sort_array(collect_list(struct(place, word))).word"
    return ranked.groupBy("topic").agg(
        F.expr(f"array_join({sorted_words}, ', ') AS topic_words")
    )


def _merge_topics(model: np.ndarray, shares: DataFrame, topics: int) -> np.ndarray:
    """Merge topics by commenter co-occurrence until ``topics`` remain, then sort largest first."""
    num_fitted = model.shape[1]
    products = (
        shares.selectExpr("shares", "posexplode(shares) AS (topic, share)")
        .groupBy("topic")
        .agg(*[F.expr(f"sum(share * shares[{other}])") for other in range(num_fitted)])
    )
    cooccurrence = np.array(sorted(products.collect()))[:, 1:]
    groups = np.eye(num_fitted)
    while len(groups) > topics:
        observed = groups @ cooccurrence @ groups.T
        expected = np.outer(observed.sum(axis=0), observed.sum(axis=0)) / observed.sum()
        row_indices, col_indices = np.triu_indices(len(groups), 1)
        best_pair = np.argmax((observed - expected)[row_indices, col_indices])
        groups[row_indices[best_pair]] += groups[col_indices[best_pair]]
        groups = np.delete(groups, col_indices[best_pair], axis=0)
    merged_model = model @ groups.T
    return merged_model[:, np.argsort(-merged_model.sum(axis=0))]


def commenter_topics(
    records: DataFrame,
    topics: int = 8,
    languages: Sequence[str] = LANGUAGES,
    seed: int = 0,
) -> DataFrame:
    """Return each commenter's dominant ``topic``, its top words and its ``share`` of their text.

    Topics come from latent Dirichlet allocation (LDA). Each document is one person's distinct
    words, because single comments are too short to train on and deduplication caps the influence
    of prolific commenters. LDA often conflates two themes, so twice as many topics are fitted and
    then merged. Every word of every comment is used. The topic is null only for people who share
    no word with anyone else. Those who only wrote reactions like "Well put!" have a share near 0.
    """
    raw_comments = records.select(
        "profile_key", F.explode(items("comments")).alias("text")
    )
    comments = materialize(raw_comments.distinct())
    commenters = comments.groupBy("profile_key").agg(F.expr("count(*) AS comments"))
    word_counts = materialize(_count_word_occurrences(comments))
    vocabulary = materialize(_vocabulary(word_counts, commenters, languages))
    weights = _feature_weights(vocabulary)
    if not weights.any():
        return commenters.selectExpr(
            "*",
            "int(NULL) AS topic",
            "string(NULL) AS topic_words",
            "double(NULL) AS share",
        )
    initial_model = _fit_topics(word_counts, weights, 2 * topics, seed)
    model = _merge_topics(
        initial_model, _topic_shares(word_counts, initial_model, weights), topics
    )
    shared_words = lookup_join(
        word_counts, vocabulary.filter("people > 1"), ["word"], "left_semi"
    )
    dominant_topics = (
        _topic_shares(word_counts, model, weights)
        .join(shared_words.select("profile_key").distinct(), "profile_key")
        .selectExpr("*", "int(array_position(shares, array_max(shares))) - 1 AS topic")
        .join(F.broadcast(_topic_labels(vocabulary, model, weights)), "topic")
        .selectExpr(
            "profile_key",
            "topic",
            "topic_words",
            "round(array_max(shares), 4) AS share",
        )
    )
    return commenters.join(dominant_topics, "profile_key", "left")
