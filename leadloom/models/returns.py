"""Forecast who will engage again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import days_between, utc_instant
from leadloom.models.fitting import with_class_probabilities, with_features
from leadloom.operators.ordered import running_total, with_window_measures
from leadloom.workspace import materialize

# Engagement frequency, recency and tenure.
_FEATURES = [
    "ln(past.records)",
    "ln(1 + past.last_30_days)",
    "ln(1 + past.last_90_days)",
    "past.silence",
    "ln(1 + past.silence)",
    "ln(1 + past.tenure)",
    "ln(1 + past.tenure - past.silence)",
]


def _aggregate_history(offset_days: int) -> Column:
    """Aggregate a person's records as of ``offset_days`` before the cutoff."""
    age = f"IF(age > {offset_days}, age - {offset_days}, NULL)"
    return F.expr(f"""struct(count({age}) AS records,
                   count_if({age} <= 30) AS last_30_days,
                   count_if({age} <= 90) AS last_90_days,
                   min({age}) AS silence,
                   max({age}) AS tenure)""")


def forecast_returns(
    records: DataFrame, cutoff: str, horizon_days: int = 60
) -> DataFrame:
    """Predict the ``probability`` that each person seen before ``cutoff`` returns in the horizon.

    The model is trained on a snapshot from one horizon earlier, whose outcomes were known by the
    cutoff. Later records are only used to populate the ``returned`` column.
    """
    people = materialize(
        records.withColumn("age", days_between("seen", utc_instant(cutoff)))
        .groupBy("profile_key")
        .agg(
            _aggregate_history(0).alias("past"),
            F.expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS returned"),
            _aggregate_history(horizon_days).alias("earlier_past"),
            F.expr(f"bool_or(age > 0 AND age <= {horizon_days}) AS returned_earlier"),
        )
        .filter("past.records > 0")
    )
    train_df = people.filter("earlier_past.records > 0").selectExpr(
        "earlier_past AS past", "int(returned_earlier) AS target"
    )
    return with_class_probabilities(
        with_features(train_df, _FEATURES),
        with_features(people, _FEATURES),
        2,
        penalty=0.01,
    ).selectExpr(
        "profile_key",
        "past.records AS past_records",
        "returned",
        "round(probabilities[1], 6) AS probability",
    )


def ranking_quality(forecast: DataFrame) -> DataFrame:
    """Compute the forecast's ROC ``auc``, using ``returned`` as the label."""
    counts_by_score = materialize(
        forecast.groupBy(F.expr("0 AS everyone"), "probability").agg(
            F.expr("count_if(returned) AS back"),
            F.expr("count_if(NOT returned) AS gone"),
        )
    )
    ranked = with_window_measures(
        counts_by_score, ["everyone"], ["probability"], not_above=running_total("gone")
    )
    return ranked.selectExpr(
        "sum(back + gone) AS people",
        "sum(back) AS returned",
        "try_divide(sum(back * (not_above - gone / 2)), double(sum(back)) * sum(gone)) AS auc",
    )
