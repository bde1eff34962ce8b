"""Incremental updates to the message summary and conversation sessions from a message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import utc_instant
from leadloom.operators.conversations import (
    message_intervals,
    sessionize_intervals,
    summarize_sessions,
)
from leadloom.operators.messages import profile_message_stats, summary_rows
from leadloom.operators.skew import lookup_join
from leadloom.streaming.runner import for_each_batch
from leadloom.streaming.table import BatchTable, keep_latest_batch_per_key
from leadloom.workspace import materialize

_SUMMARY_SCHEMA = """profile string, name string, messages_sent bigint, last_sent string,
    messages_received bigint, last_received string, batch_id bigint"""
_SESSIONS_SCHEMA = """conversation_id string, started_at timestamp_ntz, ended_at timestamp_ntz,
    sender_key string, message_count bigint"""


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def maintain_summary(messages: DataFrame, output_dir: str) -> DataFrame:
    """Update the message summary. Each batch upserts the rows of the affected profiles."""
    summary_table = BatchTable(
        messages.sparkSession,
        f"{output_dir}/summary",
        _SUMMARY_SCHEMA,
        keep_latest_batch_per_key("profile"),
    )

    def process_batch(updated_stats: DataFrame, batch_id: int) -> None:
        summary_table.add(
            _with_batch_id(summary_rows(updated_stats), batch_id), batch_id
        )

    for_each_batch(profile_message_stats(messages), output_dir, process_batch)
    return summary_table.read().drop("batch_id")


def _net_activity(rows: DataFrame) -> DataFrame:
    """Sum message counts per interval and sender, dropping rows that retractions cancel out."""
    grouped = rows.groupBy("conversation_id", "started_at", "ended_at", "sender_key")
    return grouped.agg(F.expr("sum(message_count) AS message_count")).filter(
        "message_count <> 0"
    )


def maintain_sessions(
    messages: DataFrame, output_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Update each conversation's sessions, split on inactivity longer than ``gap_minutes``.

    Spark's session windows only emit once a watermark closes them, whereas this includes open
    sessions and lets an arbitrarily late message merge two. Sessions are therefore stored per
    sender, sorted by time. Each batch retracts and recomputes those within the gap of its messages.
    """
    sort_columns = ["ended_at", "conversation_id", "sender_key"]
    location = f"{output_dir}/sessions"
    sessions_table = BatchTable(
        messages.sparkSession, location, _SESSIONS_SCHEMA, _net_activity, sort_columns
    )
    gap = f"INTERVAL {int(gap_minutes)} MINUTES"

    def read_affected_sessions(new_intervals: DataFrame, batch_id: int) -> DataFrame:
        bounds = new_intervals.selectExpr(
            f"string(min(started_at) - {gap})", f"string(max(ended_at) + {gap})"
        )
        since, until = map(utc_instant, bounds.first())
        overlaps_batch = (F.col("ended_at") >= since) & (F.col("started_at") <= until)
        conversation_ids = new_intervals.select("conversation_id").distinct()
        candidates = sessions_table.read(before=batch_id).filter(overlaps_batch)
        return materialize(
            lookup_join(candidates, conversation_ids, ["conversation_id"], "left_semi")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_intervals = materialize(message_intervals(batch))
        affected = (
            read_affected_sessions(new_intervals, batch_id)
            if batch_id
            else new_intervals.limit(0)
        )
        retractions = affected.withColumn("message_count", -F.col("message_count"))
        merged = sessionize_intervals(new_intervals.union(affected), gap_minutes * 60)
        sessions_table.add(_net_activity(merged.union(retractions)), batch_id)

    for_each_batch(messages, output_dir, process_batch)
    return summarize_sessions(sessions_table.read())
