"""Conversation analytics: reply times, unanswered conversations and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.keys import profile_key
from leadloom.functions.times import (
    parse_message_time,
    month_start,
    seconds_between,
    utc_instant,
    whole_days_between,
)
from leadloom.operators.ordered import previous_row, row_number, with_window_measures
from leadloom.operators.skew import lookup_join


def conversation_messages(messages: DataFrame) -> DataFrame:
    """Add ``sent`` and ``sender_key``, keeping messages with a conversation id and a valid time."""
    return messages.withColumns(
        {"sent": parse_message_time("sent_at"), "sender_key": profile_key("sender_url")}
    ).filter("conversation_id IS NOT NULL AND sent IS NOT NULL")


def _messages_with_sender(messages: DataFrame) -> DataFrame:
    return conversation_messages(messages).filter("sender_key <> ''")


def replies(messages: DataFrame) -> DataFrame:
    """Return messages that follow another sender's in a conversation, with ``delay`` in seconds."""
    valid_messages = _messages_with_sender(messages).select(
        "conversation_id", "sent", "message_id", "sender_key"
    )
    previous = previous_row("sender_key", "sent")
    return (
        with_window_measures(
            valid_messages, ["conversation_id"], ["sent", "message_id"], before=previous
        )
        .filter("sender_key <> before.sender_key")
        .withColumn("delay", seconds_between("before.sent", "sent"))
        .drop("before")
    )


def reply_times(reply_messages: DataFrame) -> DataFrame:
    """Count each person's :func:`replies` and compute their exact median and maximum delay.

    The median uses ascending and descending row numbers, because Spark's built-in exact median
    holds all of a person's delays in memory.
    """
    ranked = with_window_measures(
        reply_messages,
        ["sender_key"],
        ["delay", "message_id"],
        from_fastest=row_number(),
        from_slowest=row_number(backward=True),
    )
    return ranked.groupBy(F.expr("sender_key AS profile_key")).agg(
        F.expr("count(*) AS replies"),
        F.expr("count(DISTINCT conversation_id) AS conversations"),
        F.expr(
            "avg(IF(abs(from_fastest - from_slowest) <= 1, delay, NULL)) AS median_seconds"
        ),
        F.expr("max(delay) AS max_seconds"),
    )


def monthly_reply_quantiles(
    reply_messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly p50, p90 and p99 reply delays with a bounded, mergeable quantile sketch."""
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        reply_messages.groupBy(month_start("sent").alias("month"))
        .agg(F.expr("count(*) AS replies"), quantiles.alias("delays"))
        .selectExpr(
            "month",
            "replies",
            "delays[0] AS p50_seconds",
            "delays[1] AS p90_seconds",
            "delays[2] AS p99_seconds",
        )
    )


def single_sender_conversations(messages: DataFrame) -> DataFrame:
    """Return single-sender conversations and their days unanswered as of the archive's end."""
    valid_messages = _messages_with_sender(messages)
    archive_end = valid_messages.agg(F.max("sent")).scalar()
    return (
        valid_messages.groupBy("conversation_id")
        .agg(
            F.expr("min(sender_key) AS sender_key"),
            F.expr("max(sender_key) AS other_key"),
            F.expr(
                "max_by(recipient_urls, struct(sent, message_id)) AS recipient_urls"
            ),
            F.expr("count(*) AS message_count"),
            F.expr("min(sent) AS first_sent_at"),
            F.expr("max(sent) AS last_sent_at"),
        )
        .filter("sender_key = other_key")
        .drop("other_key")
        .withColumn("waiting_days", whole_days_between("last_sent_at", archive_end))
    )


def message_intervals(messages: DataFrame) -> DataFrame:
    """Convert each message to a zero-length activity interval at its send time."""
    return conversation_messages(messages).selectExpr(
        "conversation_id",
        "sent AS started_at",
        "sent AS ended_at",
        "sender_key",
        "1L AS message_count",
    )


def sessionize_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge activity intervals into sessions, splitting on gaps longer than ``gap_seconds``.

    Returns one interval per session and sender, which can be unioned with later activity and
    sessionized again. Intervals that start in the same ``gap_seconds`` time bucket always share a
    session, so the window runs over buckets and is bounded by time span, not message volume.
    """
    bucket_keys = ["conversation_id", "slot"]
    bounds = [
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
    ]
    total = F.expr("sum(message_count) AS message_count")
    start_seconds = seconds_between(utc_instant("0001-01-01"), "started_at")
    bucketed = intervals.withColumn("slot", F.floor(start_seconds / gap_seconds))

    window = Window.partitionBy("conversation_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.count_if(
        seconds_between(previous_end, "started_at") > gap_seconds
    ).over(window)
    by_session = Window.partitionBy("conversation_id", "session")
    session_bounds = (
        bucketed.groupBy(*bucket_keys)
        .agg(*bounds)
        .withColumn("session", session_id)
        .select(
            *bucket_keys,
            F.min("started_at").over(by_session),
            F.max("ended_at").over(by_session)
        )
        .toDF(*bucket_keys, "started_at", "ended_at")
    )
    return (
        lookup_join(
            bucketed.groupBy(*bucket_keys, "sender_key").agg(total),
            session_bounds,
            bucket_keys,
            "inner",
        )
        .groupBy("conversation_id", "started_at", "ended_at", "sender_key")
        .agg(total)
    )


def summarize_sessions(intervals: DataFrame) -> DataFrame:
    """Count messages and identified senders per session from :func:`sessionize_intervals`."""
    return intervals.groupBy("conversation_id", "started_at", "ended_at").agg(
        F.expr("sum(message_count) AS message_count"),
        F.expr("count_if(sender_key <> '') AS senders"),
    )
