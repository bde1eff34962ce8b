"""Build a sequentially numbered event timeline for each engaged person."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.keys import profile_key
from leadloom.functions.times import parse_crm_time, parse_message_time
from leadloom.operators.crm import with_crm_match
from leadloom.operators.ordered import row_number, with_window_measures
from leadloom.operators.records import timed_records
from leadloom.operators.rollup import person_names
from leadloom.operators.skew import lookup_join
from leadloom.workspace import materialize

# Event kinds, in tie-breaking order for events with the same timestamp.
EVENT_KINDS = (
    "connected",
    "engagement",
    "message_sent",
    "message_received",
    "decision",
    "crm_added",
)

_EVENT_COLUMNS = ("profile_key", "happened_at", "kind", "ref_id", "detail")


def _to_events(
    df: DataFrame, kind: str, event_time: Column | str, *ref_columns: Column | str
) -> DataFrame:
    return df.select("profile_key", event_time, F.lit(kind), *ref_columns).toDF(
        *_EVENT_COLUMNS
    )


def _message_events(messages: DataFrame) -> DataFrame:
    """Return a sender event and a recipient event for every one-to-one message."""
    unpivot_sql = "stack(2, sender_url, 'message_sent', recipient_urls, 'message_received') AS (url, kind)"
    return (
        messages.filter("NOT contains(recipient_urls, ',')")
        .select(
            F.expr(unpivot_sql),
            parse_message_time("sent_at").alias("at"),
            "message_id",
            "conversation_id",
        )
        .select(profile_key("url"), "at", "kind", "message_id", "conversation_id")
        .toDF(*_EVENT_COLUMNS)
    )


def person_events(
    engagements: DataFrame,
    messages: DataFrame,
    connections: DataFrame,
    decisions: DataFrame,
    crm: DataFrame,
) -> DataFrame:
    """Return each engaged person's events that have a valid timestamp, numbered by ``event_no``.

    ``ref_id`` is the id of the record, message, decision or CRM row, and ``detail`` is its page,
    conversation, status or organization, respectively.
    """
    people = materialize(person_names(engagements).filter("profile_key <> ''"))
    crm_matches = with_crm_match(people, crm)
    connected_at = F.col("connected_on").cast("timestamp_ntz")
    null_refs = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    unfiltered_events = [
        _to_events(connections, "connected", connected_at, *null_refs).distinct(),
        _message_events(messages),
        _to_events(
            decisions, "decision", "decided_at", "decision_id", "status"
        ).distinct(),
    ]
    engaged_events = [
        lookup_join(
            reduce(DataFrame.union, unfiltered_events),
            people,
            ["profile_key"],
            "left_semi",
        ),
        _to_events(
            timed_records(engagements), "engagement", "seen", "record_id", "source"
        ),
        _to_events(
            crm_matches, "crm_added", parse_crm_time("add_time"), "crm_id", "org_name"
        ),
    ]
    events = materialize(
        reduce(DataFrame.union, engaged_events)
        .filter("profile_key <> '' AND happened_at IS NOT NULL")
        .withColumn("turn", F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")))
    )
    order_by = ["happened_at", "turn", "ref_id"]
    numbered = with_window_measures(
        events, ["profile_key"], order_by, event_no=row_number()
    )
    return numbered.select("profile_key", "event_no", *_EVENT_COLUMNS[1:])
