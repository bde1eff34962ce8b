"""Lead review jobs: engagement history, review queues and disposition reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import decisions, history, review
from leadloom.operators.network import exchanges
from leadloom.operators.records import keyed_records, timed_records
from leadloom.operators.rollup import count_columns, build_rollup
from leadloom.operators.timeline import person_events
from leadloom.sources.csv_files import write_csv
from leadloom.sources.outputs import publish
from leadloom.sources.tables import (
    read_unsuppressed_engagements,
    read_table,
    read_tables,
)
from leadloom.workspace import materialize, resolve_output_dir


def _engaged_keys(engagements: DataFrame) -> DataFrame:
    return keyed_records(engagements).select("profile_key").distinct()


def lead_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Join engagements, leads, CRM and messages into a CSV ``report`` with one row per person."""
    output_dir = resolve_output_dir(spark, output_dir)
    engagements = read_unsuppressed_engagements(spark, data_dir, output_dir)
    related_tables = read_tables(spark, data_dir, "leads", "crm_people", "messages")
    report = materialize(
        review.build_wide_report(engagements, *related_tables).drop(*leave_out)
    )
    write_csv(report, f"{output_dir}/report")
    return report


def lead_review_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shown_reasons: Sequence[str] = decisions.VISIBLE_REASONS,
) -> DataFrame:
    """Write ``review_list`` with each person's CRM presence, prior contact and latest decision."""
    output_dir = resolve_output_dir(spark, output_dir)
    engagements = read_unsuppressed_engagements(spark, data_dir, output_dir)
    table_names = ("leads", "crm_people", "connections", "messages", "dispositions")
    worksheet = review.build_review_worksheet(
        engagements, *read_tables(spark, data_dir, *table_names), shown_reasons
    )
    return publish(worksheet, f"{output_dir}/review_list")


def review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    shown_reasons: Sequence[str] = decisions.VISIBLE_REASONS,
) -> DataFrame:
    """Return engaged people, excluding those disqualified for a reason not in ``shown_reasons``."""
    engagements, leads, dispositions = read_tables(
        spark, data_dir, "engagements", "leads", "dispositions"
    )
    people = decisions.with_latest_decision(
        build_rollup(engagements, leads), dispositions
    )
    profile_columns = (
        "full_name",
        "degree",
        "job_title",
        "company_name",
        "last_seen_date",
    )
    return decisions.hide_disqualified(people, shown_reasons).select(
        "profile_key", *profile_columns, *count_columns(), "status", "reason"
    )


def route_by_disposition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each engaged person a route and write the ``routes`` table, partitioned by route."""
    engagements, dispositions = read_tables(
        spark, data_dir, "engagements", "dispositions"
    )
    routed = decisions.with_latest_decision(
        _engaged_keys(engagements), dispositions
    ).select("profile_key", "route", "decision_id", "status", "reason")
    return publish(routed, f"{resolve_output_dir(spark, output_dir)}/routes", ["route"])


def contact_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each engaged person was already contacted via a connection or direct message."""
    engagements, connections, messages = read_tables(
        spark, data_dir, "engagements", "connections", "messages"
    )
    return review.with_contact_status(_engaged_keys(engagements), connections, messages)


def lead_priority_score(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2025-01-01",
    half_life_days: float = 30.0,
) -> DataFrame:
    """Rank leads without a decision by descending priority score at the UTC timestamp ``as_of``."""
    engagements, dispositions = read_tables(
        spark, data_dir, "engagements", "dispositions"
    )
    return review.rank_undecided_leads(
        timed_records(engagements), dispositions, as_of, half_life_days
    )


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people reaching the review, contact and CRM stages, by their first page and month."""
    table_names = (
        "engagements",
        "dispositions",
        "connections",
        "messages",
        "crm_people",
    )
    return review.build_conversion_funnel(*read_tables(spark, data_dir, *table_names))


def engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per like or comment."""
    return history.actions(keyed_records(read_table(spark, data_dir, "engagements")))


def comment_post_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commented posts and comment texts for each record."""
    return history.comments_by_post(read_table(spark, data_dir, "engagements"))


def previous_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each person's first record and link every later record to the previous one."""
    return history.with_previous_record(
        timed_records(read_table(spark, data_dir, "engagements"))
    )


def occupation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to each person's headline, which often indicate a new job."""
    return history.headline_changes(
        timed_records(read_table(spark, data_dir, "engagements"))
    )


def previous_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the decision in effect for that person when the record was observed."""
    engagements, dispositions = read_tables(
        spark, data_dir, "engagements", "dispositions"
    )
    return decisions.with_prior_decision(keyed_records(engagements), dispositions)


def disposition_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each person's decision history into periods with the same status and reason."""
    return decisions.status_periods(read_table(spark, data_dir, "dispositions"))


def reengaged_after_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who re-engaged after being disqualified or marked for nurturing."""
    engagements, dispositions = read_tables(
        spark, data_dir, "engagements", "dispositions"
    )
    return decisions.reengaged_people(timed_records(engagements), dispositions)


def outreach_follow_through(
    spark: SparkSession, data_dir: str, *, window_days: int = 14
) -> DataFrame:
    """Check if each outreach decision led to a message within ``window_days``, and to a reply."""
    dispositions, messages = read_tables(spark, data_dir, "dispositions", "messages")
    return decisions.outreach_outcomes(
        dispositions, materialize(exchanges(messages)), window_days
    )


def person_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List connection, engagement, message, decision and CRM events in order per engaged person."""
    table_names = "engagements", "messages", "connections", "dispositions", "crm_people"
    return person_events(*read_tables(spark, data_dir, *table_names))
