"""Suggest a review status for each person using a classifier trained on past decisions."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.names import words
from leadloom.models.fitting import with_class_probabilities
from leadloom.operators.decisions import ROUTES, with_latest_decision
from leadloom.operators.rollup import count_columns, summarize_leads, summarize_records
from leadloom.workspace import materialize

STATUSES = tuple(ROUTES)

_HASHED_FEATURES = 2**14


def _feature_tokens() -> Column:
    """Tokenize the title, headline and company, and add degree and activity bucket tokens."""
    text_tokens = words(F.concat_ws(" ", "job_title", "headline", "company_name"))
    activity_tokens = [
        F.expr(f"concat('{name}=', int(log2(1 + {name})))") for name in count_columns()
    ]
    return F.array_union(
        text_tokens,
        F.array(F.expr("concat_ws('=', 'degree', degree)"), *activity_tokens),
    )


def suggest_statuses(
    engagements: DataFrame, leads: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return a ``predicted_status`` and its ``confidence`` for each person.

    A quarter of the labeled people are held out for testing. The split is based on a hash of the
    profile key, so it is stable across runs.
    """
    headline = F.expr(
        "max_by(occupation, IF(occupation <> '', record_id, NULL)) AS headline"
    )
    people = materialize(
        summarize_records(engagements, extra=[headline])
        .join(summarize_leads(leads), "profile_key", "left")
        .transform(with_latest_decision, decisions)
        .withColumn("label", F.when(F.col("status").isin(*STATUSES), F.col("status")))
        .select(
            "profile_key",
            F.expr("""CASE WHEN label IS NULL THEN 'open'
                        WHEN md5(profile_key) < '4' THEN 'test'
                        ELSE 'train' END AS split"""),
            "label",
            _feature_tokens().alias("traits"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    features_df = hashing_tf.transform(people)
    statuses = F.lit(list(STATUSES))
    train_df = features_df.filter("split = 'train'").withColumn(
        "target", F.array_position(statuses, F.col("label")) - 1
    )
    if train_df.isEmpty():
        scored = people.withColumn("probabilities", F.lit(None).cast("array<double>"))
    else:
        scored = with_class_probabilities(
            train_df, features_df, len(STATUSES), penalty=0.005, standardize=False
        )
    confidence = F.array_max("probabilities")
    predicted_index = F.array_position("probabilities", confidence).cast("int")
    return scored.select(
        "profile_key",
        "split",
        "label",
        F.element_at(statuses, predicted_index).alias("predicted_status"),
        F.round(confidence, 6).alias("confidence"),
    )


def status_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline of the majority training label."""
    majority_label = (
        suggestions.filter("split = 'train'").agg(F.mode("label", True)).scalar()
    )
    return (
        suggestions.filter("split = 'test'")
        .withColumn("commonest", majority_label)
        .selectExpr(
            "count(*) AS test_people",
            "avg(int(predicted_status = label)) AS accuracy",
            "avg(int(commonest = label)) AS baseline_accuracy",
        )
    )
