"""Compute running totals, daily counts and alerts from a stream of scraped records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.functions.keys import profile_key
from leadloom.functions.lists import item_count, piece_count
from leadloom.functions.times import days, scrape_time
from leadloom.operators.audits import content_fingerprint
from leadloom.operators.ordered import keep_first_per_key
from leadloom.operators.records import keyed_leads, keyed_records
from leadloom.streaming.runner import deduplicate_stream, for_each_batch
from leadloom.streaming.table import BatchTable

_TOTALS_SCHEMA = """profile_key string, source string, records bigint, likes bigint, comments bigint,
    last_seen_at string"""
_DAILY_COUNTS_SCHEMA = """source string, day date, records bigint, likes bigint, comments bigint,
    late_records bigint"""
_SNAPSHOT_END_TIMES_SCHEMA = "snapshot_no int, seen timestamp_ntz"
_ALERTS_SCHEMA = """profile_key string, record_id bigint, snapshot_no int, source string,
    full_name string, job_title string, company_name string"""


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("profile_key", "source").agg(
        *[F.sum(name).alias(name) for name in ("records", "likes", "comments")],
        F.expr("max(last_seen_at) AS last_seen_at"),
    )


def maintain_totals(engagements: DataFrame, output_dir: str) -> DataFrame:
    """Maintain like and comment totals per person and source, ignoring duplicate records."""
    totals = BatchTable(
        engagements.sparkSession, f"{output_dir}/totals", _TOTALS_SCHEMA, _merge_totals
    )
    record_metrics = keyed_records(engagements).select(
        content_fingerprint(engagements).alias("fingerprint"),
        "profile_key",
        "source",
        null_to_zero(piece_count("posts_url")).alias("likes"),
        item_count("comments").alias("comments"),
        F.expr("seen_at AS last_seen_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals.add(_merge_totals(batch.withColumn("records", F.lit(1))), batch_id)

    for_each_batch(
        deduplicate_stream(record_metrics, record_metrics.columns),
        output_dir,
        process_batch,
    )
    return totals.read()


def _merge_daily_counts(rows: DataFrame) -> DataFrame:
    count_cols = ("records", "likes", "comments", "late_records")
    return rows.groupBy("source", "day").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def _snapshot_end_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("snapshot_no").agg(F.expr("max(seen) AS seen"))


def _watermarks(end_times: DataFrame) -> DataFrame:
    """For each snapshot (one per scrape), return the latest event time of all earlier snapshots."""
    return (
        end_times.agg(F.expr("collect_list(struct(snapshot_no, seen)) AS ends"))
        .selectExpr("ends", "explode(ends.snapshot_no) AS number")
        .selectExpr(
            "number AS snapshot_no",
            "array_max(filter(ends, e -> e.snapshot_no < number).seen) AS watermark",
        )
    )


def count_by_day(
    engagements: DataFrame, output_dir: str, grace_days: int = 7
) -> DataFrame:
    """Count records per source and day, storing those over ``grace_days`` late separately.

    The watermark advances per snapshot. Spark's built-in watermark advances per micro-batch, which
    would make the result depend on when the job runs, and it silently drops late rows.
    """
    spark = engagements.sparkSession
    end_times = BatchTable(
        spark,
        f"{output_dir}/snapshots",
        _SNAPSHOT_END_TIMES_SCHEMA,
        _snapshot_end_times,
    )
    late_records = BatchTable(spark, f"{output_dir}/late_records", engagements.schema)
    counts = BatchTable(
        spark, f"{output_dir}/counts", _DAILY_COUNTS_SCHEMA, _merge_daily_counts
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        end_times.add(_snapshot_end_times(batch), batch_id)
        is_late = F.col("seen") < F.col("watermark") - days(grace_days)
        watermarked = batch.join(
            F.broadcast(_watermarks(end_times.read())), "snapshot_no"
        )
        late_records.add(
            watermarked.filter(is_late).select(*engagements.columns), batch_id
        )
        on_time = F.when(is_late, 0).otherwise(1)
        increments = watermarked.select(
            "source",
            F.expr("to_date(seen) AS day"),
            on_time.alias("records"),
            (on_time * item_count("posts_url")).alias("likes"),
            (on_time * item_count("comments")).alias("comments"),
            (1 - on_time).alias("late_records"),
        )
        counts.add(_merge_daily_counts(increments), batch_id)

    timestamped = engagements.withColumn("seen", scrape_time("seen_at")).filter(
        "seen IS NOT NULL"
    )
    for_each_batch(timestamped, output_dir, process_batch)
    return counts.read()


def raise_new_lead_alerts(
    engagements: DataFrame,
    leads: DataFrame,
    contacts: DataFrame,
    crm: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Append one alert, with lead details, when someone not in contacts or the CRM first engages."""
    alerts = BatchTable(
        engagements.sparkSession, f"{output_dir}/alerts", _ALERTS_SCHEMA
    )
    known_keys = (
        contacts.select("profile_key")
        .union(crm.select(profile_key("crm_url")))
        .distinct()
    )
    lead_details = keep_first_per_key(
        keyed_leads(leads), ["profile_key"], ["lead_id"]
    ).select("profile_key", "job_title", "company_name")
    first_engagements = deduplicate_stream(
        keyed_records(engagements).filter("profile_key <> ''"),
        ["profile_key"],
        F.expr("min(struct(snapshot_no, record_id, source, full_name)) AS first"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_leads = batch.select("profile_key", "first.*").join(
            known_keys, "profile_key", "left_anti"
        )
        alerts.add(new_leads.join(lead_details, "profile_key", "left"), batch_id)

    for_each_batch(first_engagements, output_dir, process_batch)
    return alerts.read()
