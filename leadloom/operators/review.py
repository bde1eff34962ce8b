"""Worksheets and reports that a sales team uses to review engaged profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.lists import item_count
from leadloom.functions.times import days_between, month_start, scrape_time, utc_instant
from leadloom.operators.crm import (
    with_account_presence,
    with_crm_match,
    with_crm_presence,
)
from leadloom.operators.decisions import (
    VISIBLE_REASONS,
    hide_disqualified,
    with_latest_decision,
)
from leadloom.operators.history import latest_visits
from leadloom.operators.messages import person_totals, summarize_messages
from leadloom.operators.network import one_to_one_messages
from leadloom.operators.ordered import with_row_index
from leadloom.operators.records import (
    TIMELINE_ORDER,
    keyed_records,
    timed_records,
    with_history_dates,
)
from leadloom.operators.rollup import (
    LIST_COLUMNS,
    PROFILE_COLUMNS,
    attach_leads,
    find_hot_profiles,
    count_columns,
    first_non_null_by_source,
    build_rollup,
    summarize_leads,
    summarize_records,
)
from leadloom.workspace import materialize


def with_contact_status(
    people: DataFrame, connections: DataFrame, messages: DataFrame
) -> DataFrame:
    """Add ``connected_since``, ``first_message_on`` and ``contacted`` (true if either is set)."""
    connection_dates = connections.groupBy("profile_key").agg(
        F.expr("min(connected_on) AS connected_since")
    )
    first_message_dates = (
        one_to_one_messages(messages)
        .selectExpr("explode(array(sender_key, recipient_key)) AS profile_key", "sent")
        .groupBy("profile_key")
        .agg(F.expr("to_date(min(sent)) AS first_message_on"))
    )
    return (
        people.join(connection_dates, "profile_key", "left")
        .join(first_message_dates, "profile_key", "left")
        .withColumn(
            "contacted",
            F.expr("coalesce(connected_since, first_message_on) IS NOT NULL"),
        )
    )


def build_wide_report(
    engagements: DataFrame, leads: DataFrame, crm: DataFrame, messages: DataFrame
) -> DataFrame:
    """Build the rollup with each profile's headline, lead history, CRM match and message totals."""
    lead_date_cols = ("first_engagement", "last_engagement")
    hot_keys = find_hot_profiles(engagements)
    people = attach_leads(
        summarize_records(
            engagements, extra=[first_non_null_by_source("occupation")], busy=hot_keys
        ),
        summarize_leads(with_history_dates(leads), columns=lead_date_cols),
    ).join(person_totals(summarize_messages(messages)), "profile_key", "left")
    return with_crm_match(people, crm).select(
        "profile_key",
        *PROFILE_COLUMNS,
        "occupation",
        *lead_date_cols,
        "last_commented_at",
        *LIST_COLUMNS,
        *count_columns(),
        "crm_name",
        "add_time",
        "org_name",
        "messages_sent",
        "last_sent",
        "messages_received",
        "last_received",
    )


def build_review_worksheet(
    engagements: DataFrame,
    leads: DataFrame,
    crm: DataFrame,
    connections: DataFrame,
    messages: DataFrame,
    decisions: DataFrame,
    visible_reasons: Sequence[str] = VISIBLE_REASONS,
) -> DataFrame:
    """Build the per-profile review worksheet, excluding profiles hidden as disqualified.

    Joins on ``profile_key`` run first to reuse one partitioning; joins on name and company follow.
    """
    return (
        build_rollup(engagements, leads)
        .transform(with_latest_decision, decisions)
        .transform(hide_disqualified, visible_reasons)
        .transform(with_contact_status, connections, messages)
        .join(latest_visits(timed_records(engagements)), "profile_key", "left")
        .transform(with_crm_presence, crm)
        .transform(with_account_presence, crm)
        .select(
            "profile_key",
            "full_name",
            "degree",
            "job_title",
            "company_name",
            "in_crm",
            "account_in_crm",
            "connected_since",
            "first_message_on",
            "latest_seen_at",
            "is_first",
            "previous_seen_at",
            "previous_source",
            "status",
            "reason",
            "route",
        )
    )


def rank_undecided_leads(
    records: DataFrame, decisions: DataFrame, as_of: str, half_life_days: float = 30
) -> DataFrame:
    """Rank profiles without a decision by their likes and comments, with exponential time decay."""
    as_of_ts = utc_instant(as_of)
    decay = F.pow(F.lit(0.5), days_between("seen", as_of_ts) / half_life_days)
    scores = (
        records.filter((F.col("seen") < as_of_ts) & F.expr("profile_key <> ''"))
        .withColumn("actions", item_count("posts_url") + item_count("comments"))
        .groupBy("profile_key")
        .agg(
            F.expr("sum(actions) AS actions"),
            F.sum(F.col("actions") * decay).alias("score"),
        )
        .join(decisions.select("profile_key").distinct(), "profile_key", "left_anti")
    )
    # Floating-point sums can differ between retries, so materialize the scores before sorting.
    ranked = with_row_index(
        materialize(scores), [F.desc("score"), "profile_key"], "position"
    )
    return ranked.selectExpr(
        "profile_key", "actions", "score", "position + 1 AS priority"
    )


def build_conversion_funnel(
    engagements: DataFrame,
    decisions: DataFrame,
    connections: DataFrame,
    messages: DataFrame,
    crm: DataFrame,
) -> DataFrame:
    """Count profiles at each stage from engagement to CRM, by first-touch source and month."""
    stages = {
        "engaged": "true",
        "reviewed": "decision_id IS NOT NULL",
        "qualified": "status IN ('outreach', 'nurture_cold')",
        "contacted": "contacted",
        "in_crm": "in_crm",
    }
    conditions = list(stages.values())
    stage_counts = [
        F.expr(f"count_if({' AND '.join(conditions[:depth])}) AS {stage}")
        for depth, stage in enumerate(stages, 1)
    ]
    first_record = F.min(
        F.when(F.isnotnull("seen"), F.struct(*TIMELINE_ORDER, "source"))
    )
    return (
        keyed_records(engagements)
        .withColumn("seen", scrape_time("seen_at"))
        .groupBy("profile_key")
        .agg(first_non_null_by_source("full_name"), first_record.alias("first"))
        .filter("first IS NOT NULL")
        .transform(with_latest_decision, decisions)
        .transform(with_contact_status, connections, messages)
        .transform(with_crm_presence, crm)
        .withColumns(
            {
                "first_source": F.col("first.source"),
                "first_month": month_start("first.seen"),
            }
        )
        .groupBy("first_source", "first_month")
        .agg(*stage_counts)
    )
