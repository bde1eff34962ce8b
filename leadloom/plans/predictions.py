"""ML jobs. Those with a holdout set write ``quality`` metrics alongside their ``predictions``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from leadloom.models import crm_links, recommendations, returns, statuses
from leadloom.models.communities import find_communities
from leadloom.models.segments import segment_people
from leadloom.models.topics import commenter_topics
from leadloom.operators.records import keyed_records, post_links, timed_records
from leadloom.operators.rollup import person_names, build_rollup
from leadloom.sources.outputs import publish
from leadloom.sources.tables import read_table, read_tables
from leadloom.workspace import materialize, resolve_output_dir, releases_steps

_log = logging.getLogger(__name__)


def _report_quality_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Publish and log a single row of model evaluation metrics."""
    published = publish(metrics, f"{output_dir}/quality")
    if _log.isEnabledFor(logging.INFO):
        _log.info("Quality on held-out data: %s", published.first().asDict())


@releases_steps
def disposition_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a status for each engaged person using a classifier trained on past decisions."""
    output_dir = resolve_output_dir(spark, output_dir)
    inputs = read_tables(spark, data_dir, "engagements", "leads", "dispositions")
    predictions = publish(
        statuses.suggest_statuses(*inputs), f"{output_dir}/predictions"
    )
    _report_quality_metrics(statuses.status_accuracy(predictions), output_dir)
    return predictions


@releases_steps
def reengagement_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2024-10-01",
    horizon_days: int = 60,
) -> DataFrame:
    """Predict each person's probability of re-engaging ``horizon_days`` from ``cutoff`` (UTC) or sooner."""
    output_dir = resolve_output_dir(spark, output_dir)
    records = timed_records(read_table(spark, data_dir, "engagements"))
    forecast = returns.forecast_returns(records, cutoff, horizon_days)
    published = publish(forecast, f"{output_dir}/predictions")
    _report_quality_metrics(returns.ranking_quality(published), output_dir)
    return published


@releases_steps
def post_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 5,
    holdout: float = 0.125,
) -> DataFrame:
    """Recommend posts for each person using collaborative filtering.

    The fraction ``holdout`` of interactions is excluded from training and used to measure recall.
    Set it to 0 to ensure that no one is recommended a post they have already engaged with.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    engagements = read_table(spark, data_dir, "engagements")
    interactions = materialize(
        recommendations.with_holdout(post_links(engagements), holdout)
    )
    predictions, popular = recommendations.recommend(
        interactions.filter("NOT hidden").drop("hidden"), count
    )
    published = publish(predictions, f"{output_dir}/predictions")
    _report_quality_metrics(
        recommendations.holdout_hits(published, popular, interactions.filter("hidden")),
        output_dir,
    )
    return published


@releases_steps
def crm_link_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Link each CRM record to the most likely engaged person based on name and company."""
    output_dir = resolve_output_dir(spark, output_dir)
    engagements, leads, crm = read_tables(
        spark, data_dir, "engagements", "leads", "crm_people"
    )
    links = crm_links.link_crm_rows(engagements, leads, crm, min_confidence)
    published = publish(links, f"{output_dir}/predictions")
    _report_quality_metrics(
        crm_links.link_quality(published, person_names(engagements), crm), output_dir
    )
    return published


def engager_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment people by their like and comment activity on each page."""
    return segment_people(
        build_rollup(*read_tables(spark, data_dir, "engagements", "leads")), segments
    )


def audience_communities(
    spark: SparkSession, data_dir: str, *, communities: int = 16, passes: int = 4
) -> DataFrame:
    """Detect communities in the engagement graph of people and posts."""
    edges = materialize(post_links(read_table(spark, data_dir, "engagements")))
    return find_communities(edges, communities, passes)


def comment_topics(spark: SparkSession, data_dir: str, *, topics: int = 8) -> DataFrame:
    """Extract topics from comments and return each commenter's dominant topic."""
    return commenter_topics(
        keyed_records(read_table(spark, data_dir, "engagements")), topics
    )
