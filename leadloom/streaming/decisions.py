"""Maintain routes and outreach results from a stream of review decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.functions.times import days, seconds_between
from leadloom.operators.decisions import latest_decisions, route
from leadloom.operators.records import timed_records
from leadloom.operators.skew import find_hot_keys, salted_join
from leadloom.streaming.history import HistoryTable
from leadloom.streaming.runner import deduplicate_stream, for_each_batch
from leadloom.streaming.table import BatchTable
from leadloom.workspace import materialize

_ROUTES_SCHEMA = """profile_key string, decision_id bigint, decided_at timestamp_ntz, status string,
    reason string, route string, decisions bigint"""
_EVENTS_SCHEMA = """is_decision boolean, id bigint, profile_key string, source string, at timestamp_ntz,
    period bigint, batch_id bigint"""
_PAIRS_SCHEMA = """decision_id bigint, record_id bigint, profile_key string, source string,
    delay_seconds bigint"""


def _merge_routes(rows: DataFrame) -> DataFrame:
    return latest_decisions(rows, F.expr("sum(decisions) AS decisions")).select(
        "profile_key",
        "decision_id",
        "decided_at",
        "status",
        "reason",
        route(),
        "decisions",
    )


def maintain_routes(decisions: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each person's latest decision and route, handling late and duplicate decisions."""
    routes = BatchTable(
        decisions.sparkSession, f"{output_dir}/routes", _ROUTES_SCHEMA, _merge_routes
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        routes.add(_merge_routes(batch.withColumn("decisions", F.lit(1))), batch_id)

    keyed_decisions = decisions.filter("profile_key IS NOT NULL")
    for_each_batch(
        deduplicate_stream(keyed_decisions, decisions.columns),
        output_dir,
        process_batch,
    )
    return routes.read()


def _join_records_to_outreach(
    records: DataFrame, outreach: DataFrame, window_days: int
) -> DataFrame:
    """Join each record to the decisions in the preceding window, salting detected hot keys."""
    join_keys = ["profile_key", "period"]
    windows = outreach.selectExpr(
        "profile_key",
        "explode(array(period, period + 1)) AS period",
        "id AS decision_id",
        "at AS decided",
    )
    hot_record_keys = find_hot_keys(records, join_keys)
    hot_window_keys = find_hot_keys(windows, join_keys)
    seen_at = F.col("at")
    decided_at = F.col("decided")
    return (
        salted_join(records, windows, hot_record_keys, "inner", hot_window_keys)
        .filter((seen_at > decided_at) & (seen_at <= decided_at + days(window_days)))
        .select(
            "decision_id",
            F.col("id").alias("record_id"),
            "profile_key",
            "source",
            seconds_between(decided_at, seen_at).alias("delay_seconds"),
        )
    )


def pair_outreach_with_engagement(
    engagements: DataFrame, decisions: DataFrame, output_dir: str, window_days: int = 14
) -> DataFrame:
    """Append every pair of an outreach decision and a record within ``window_days`` after it.

    Lateness is unbounded, so a stream-stream join would keep every row in state indefinitely.
    Instead, both streams are stored partitioned by window-length periods, and each batch reads
    only its own and adjacent periods.
    """
    spark = engagements.sparkSession
    events = HistoryTable(
        spark, f"{output_dir}/events", StructType.fromDDL(_EVENTS_SCHEMA), "period"
    )
    pairs = BatchTable(spark, f"{output_dir}/pairs", _PAIRS_SCHEMA)

    def join_events(records: DataFrame, outreach: DataFrame) -> DataFrame:
        return _join_records_to_outreach(
            records.filter("NOT is_decision"),
            outreach.filter("is_decision"),
            window_days,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch.distinct())
        # Safe to collect: the number of distinct periods is bounded by the date range.
        nearby_periods = batch_events.selectExpr(
            "explode(sequence(period - 1, period + 1))"
        )
        stored_events = events.read(
            period for (period,) in nearby_periods.distinct().collect()
        )
        # Deduplicate, because a replayed batch appends its events twice.
        prior_events = (
            stored_events.filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
            .distinct()
        )
        new_events = materialize(
            batch_events.join(prior_events, ["is_decision", "id"], "left_anti")
        )
        events.add(
            new_events.withColumn("batch_id", F.expr(f"{batch_id}L")).hint(
                "rebalance", "period"
            )
        )
        matches = join_events(new_events, new_events.unionByName(prior_events))
        pairs.add(
            (
                matches.union(join_events(prior_events, new_events))
                if batch_id
                else matches
            ),
            batch_id,
        )

    records = timed_records(engagements).selectExpr(
        "false AS is_decision", "record_id AS id", "profile_key", "source", "seen AS at"
    )
    outreach = decisions.filter("status = 'outreach'").dropna(
        subset=["profile_key", "decided_at"]
    )
    event_stream = records.union(
        outreach.selectExpr("true", "decision_id", "profile_key", "NULL", "decided_at")
    )
    period = F.expr(f"floor(unix_date(to_date(at)) / {int(window_days)})")
    for_each_batch(event_stream.withColumn("period", period), output_dir, process_batch)
    return pairs.read()
