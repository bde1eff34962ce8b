"""Review decisions: current status, history, routing and outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.lists import item_count
from leadloom.functions.times import days, scrape_time
from leadloom.operators.ordered import (
    as_of_join,
    next_row,
    previous_row,
    row_number,
    with_window_measures,
)
from leadloom.operators.skew import find_hot_keys, salted_join
from leadloom.workspace import materialize

# Maps each review status to its route. Any other status routes to review.
ROUTES = {"outreach": "action", "nurture_cold": "crm", "disqualified": "hidden"}

# Disqualification reasons that keep a person visible.
VISIBLE_REASONS = ("potential_employee",)

DECISION_ORDER = ("decided_at", "decision_id")


def route() -> Column:
    """Map the ``status`` column to a ``route``."""
    cases = " ".join(
        f"WHEN '{status}' THEN '{target}'" for status, target in ROUTES.items()
    )
    return F.expr(f"CASE status {cases} ELSE 'review' END AS route")


def latest_decisions(decisions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest decision per key, breaking ties by id, along with any ``extra_aggs``."""
    return (
        decisions.filter("profile_key IS NOT NULL")
        .groupBy("profile_key")
        .agg(
            F.max(F.struct(*DECISION_ORDER, "status", "reason")).alias("latest"),
            *extra_aggs,
        )
        .selectExpr("* EXCEPT (latest)", "latest.*")
    )


def with_latest_decision(people: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add each person's latest decision (null if there is none) and the resulting ``route``."""
    return people.join(latest_decisions(decisions), "profile_key", "left").select(
        "*", route()
    )


def hide_disqualified(
    decided: DataFrame, shown_reasons: Sequence[str] = VISIBLE_REASONS
) -> DataFrame:
    """Filter out disqualified people unless their reason is in ``shown_reasons``."""
    if isinstance(shown_reasons, str):
        raise ValueError("Give the reasons to show as a list")
    has_shown_reason = F.col("reason").isin(list(shown_reasons))
    return decided.filter(F.expr("NOT status <=> 'disqualified'") | has_shown_reason)


def with_prior_decision(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """As-of join each keyed record to the latest decision made before it was seen."""
    events = records.select(
        "profile_key", "record_id", scrape_time("seen_at").alias("seen")
    )
    distinct_decisions = decisions.filter("profile_key IS NOT NULL").distinct()
    return as_of_join(
        events,
        distinct_decisions,
        ["profile_key"],
        ("seen", "record_id"),
        DECISION_ORDER,
        "decision",
    ).select(
        "record_id",
        "profile_key",
        "decision.decision_id",
        "decision.decided_at",
        "decision.status",
        "decision.reason",
    )


def status_periods(decisions: DataFrame) -> DataFrame:
    """Merge each person's consecutive equal decisions into contiguous SCD Type 2 periods."""
    distinct_decisions = decisions.filter("profile_key IS NOT NULL").distinct()
    period_starts = materialize(
        with_window_measures(
            distinct_decisions,
            ["profile_key"],
            DECISION_ORDER,
            before=previous_row("status", "reason"),
            still_to_come=row_number(backward=True),
        )
        .filter("NOT before <=> struct(status, reason)")
        .drop("before")
    )
    return with_window_measures(
        period_starts,
        ["profile_key"],
        DECISION_ORDER,
        period_no=row_number(),
        after=next_row("decided_at", "still_to_come"),
    ).selectExpr(
        "profile_key",
        "CAST(period_no AS INT) AS period_no",
        "status",
        "reason",
        "decided_at AS valid_from",
        "after.decided_at AS valid_to",
        "after IS NULL AS is_current",
        "still_to_come - coalesce(after.still_to_come, 0) AS decisions",
    )


def reengaged_people(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarize activity of disqualified or cold-nurture people seen since their last decision."""
    deprioritized = latest_decisions(decisions).filter(
        "status IN ('disqualified', 'nurture_cold')"
    )
    activity = records.select(
        "profile_key",
        "record_id",
        "seen",
        item_count("posts_url").alias("likes"),
        item_count("comments").alias("comments"),
    )
    return (
        salted_join(activity, deprioritized, find_hot_keys(activity, ["profile_key"]))
        .filter("seen > decided_at")
        .groupBy("profile_key", "status", "reason", "decided_at")
        .agg(
            F.expr("count(*) AS records_since"),
            F.expr("sum(likes) AS likes_since"),
            F.expr("sum(comments) AS comments_since"),
            F.expr("to_date(max(seen)) AS last_seen_on"),
        )
    )


def outreach_outcomes(
    decisions: DataFrame, messages: DataFrame, window_days: int = 14
) -> DataFrame:
    """Find each outreach decision's first outbound message within ``window_days``, and its reply."""
    outreach_decisions = (
        decisions.filter("status = 'outreach' AND profile_key <> ''")
        .select("profile_key", *DECISION_ORDER)
        .distinct()
    )
    message_order = ("sent", "message_id")
    outbound = messages.selectExpr(
        "recipient_key AS profile_key", "sender_key", *message_order
    )
    inbound = messages.selectExpr(
        "sender_key AS profile_key", "recipient_key AS sender_key", *message_order
    )
    within_window = F.col("opening.sent") <= F.col("decided_at") + days(window_days)
    first_messages = materialize(
        as_of_join(
            outreach_decisions,
            outbound,
            ["profile_key"],
            DECISION_ORDER,
            message_order,
            "opening",
            forward=True,
            inclusive=True,
        )
        .withColumn("opening", F.when(within_window, F.col("opening")))
        .select("decision_id", "profile_key", "opening.*")
    )
    return as_of_join(
        first_messages,
        inbound,
        ["profile_key", "sender_key"],
        ("sent", "decision_id"),
        message_order,
        "reply",
        forward=True,
    ).selectExpr(
        "decision_id",
        "profile_key",
        "message_id",
        "sent AS messaged_at",
        "reply.sent AS replied_at",
        """CASE WHEN sent IS NULL THEN 'not_messaged'
                WHEN reply IS NULL THEN 'no_reply'
                ELSE 'replied' END AS outcome""",
    )
