"""Streaming jobs that read their input tables as file streams.

Each call processes new files and returns the job's output table. Call it again with the same
``output_dir`` to resume. ``files_per_batch`` splits a large backlog into smaller micro-batches;
jobs that need all of a snapshot's files in one batch do not support it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import PROTECTED_COLUMNS
from leadloom.plans import imports, upkeep
from leadloom.sources.filesystem import qualified
from leadloom.sources.outputs import VersionedOutput
from leadloom.sources.tables import read_contacts, read_table, read_tables, stream_table
from leadloom.streaming import decisions, engagement, messages
from leadloom.streaming.downloads import ResultLoader
from leadloom.streaming.sync import SnapshotSync
from leadloom.workspace import resolve_output_dir


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    from_snapshot: int | None = None,
    to_snapshot: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert scrape snapshots into ``contacts``, tolerating out-of-order and duplicate delivery.

    Each run rereads the table and writes a new version. ``contacts_dir`` points to a table that
    already reflects earlier runs, usually this job's own ``contacts`` including other jobs' changes;
    only new snapshots are applied to it. Otherwise, all are applied to the ``data_dir`` contacts.

    Snapshots outside ``from_snapshot`` to ``to_snapshot`` are deferred until a run includes them.
    """
    leads = read_table(spark, data_dir, "leads")
    snapshots = stream_table(spark, data_dir, "engagements", files_per_batch)
    sync = SnapshotSync(
        snapshots, leads, resolve_output_dir(spark, output_dir), protected
    )
    reads_own_output = bool(contacts_dir) and qualified(
        spark, contacts_dir
    ) == qualified(spark, sync.table)
    if reads_own_output and not VersionedOutput(spark, sync.table).versions():
        contacts_dir = None

    contacts = read_contacts(spark, data_dir, contacts_dir)
    sync.catch_up(from_snapshot, to_snapshot)
    if contacts_dir and reads_own_output and sync.is_applied():
        return contacts
    return sync.apply(contacts, only_new=bool(contacts_dir))


def stream_sync_with_maintenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    upkeep_after: int = 6,
    protected: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Sync snapshots into ``contacts``, interleaved with imports, ID backfills and tag merges.

    The stream pauses after snapshot ``upkeep_after`` for these three jobs, then resumes from their
    output. They run once per ``upkeep_after`` value, so a rerun only applies new snapshots.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dirs = (data_dir, output_dir)
    contacts_dir = f"{output_dir}/contacts"
    sync = partial(
        incremental_sync,
        spark,
        *job_dirs,
        contacts_dir=contacts_dir,
        protected=protected,
    )

    sync(to_snapshot=upkeep_after)
    maintenance_runs = VersionedOutput(spark, f"{output_dir}/upkeeps")
    if upkeep_after not in maintenance_runs.versions():
        with maintenance_runs.new_version(upkeep_after):
            imports.protected_upsert(
                spark, *job_dirs, contacts_dir=contacts_dir, protected=protected
            )
            upkeep.contact_id_backfill(spark, *job_dirs, contacts_dir=contacts_dir)
            upkeep.apply_contact_merges(spark, *job_dirs, contacts_dir=contacts_dir)
    return sync(from_snapshot=upkeep_after + 1)


def stream_result_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new result files into ``records`` and return the file ``ledger``."""
    responses = stream_table(spark, data_dir, "saved_responses", files_per_batch)
    loader = ResultLoader(responses, resolve_output_dir(spark, output_dir))
    loader.catch_up()
    return loader.ledger.read()


def stream_engagement_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain like and comment ``totals`` per person and page, deduplicating redeliveries."""
    records = stream_table(spark, data_dir, "engagements", files_per_batch)
    return engagement.maintain_totals(records, resolve_output_dir(spark, output_dir))


def stream_daily_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace_days: int = 7,
) -> DataFrame:
    """Maintain daily ``counts`` per page; write data past the grace period to ``late_records``."""
    records = stream_table(spark, data_dir, "engagements")
    return engagement.count_by_day(
        records, resolve_output_dir(spark, output_dir), grace_days
    )


def stream_new_lead_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append to ``alerts`` on the first engagement of a person not in the contacts or the CRM."""
    output_dir = resolve_output_dir(spark, output_dir)
    return engagement.raise_new_lead_alerts(
        SuppressionList.of(spark, output_dir).allowed(
            stream_table(spark, data_dir, "engagements")
        ),
        *read_tables(spark, data_dir, "leads", "contacts", "crm_people"),
        output_dir,
    )


def stream_message_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the ``summary`` of sent and received messages."""
    message_stream = stream_table(spark, data_dir, "messages", files_per_batch)
    return messages.maintain_summary(
        message_stream, resolve_output_dir(spark, output_dir)
    )


def stream_conversation_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each conversation by inactivity gap and maintain the ``sessions`` table."""
    message_stream = stream_table(spark, data_dir, "messages", files_per_batch)
    return messages.maintain_sessions(
        message_stream, resolve_output_dir(spark, output_dir), gap_minutes
    )


def stream_review_routes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each person's status and route in ``routes`` as decisions arrive."""
    disposition_stream = stream_table(spark, data_dir, "dispositions", files_per_batch)
    return decisions.maintain_routes(
        disposition_stream, resolve_output_dir(spark, output_dir)
    )


def stream_outreach_engagements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = 14,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to ``pairs`` each engagement that follows an outreach decision for the same person."""
    return decisions.pair_outreach_with_engagement(
        stream_table(spark, data_dir, "engagements", files_per_batch),
        stream_table(spark, data_dir, "dispositions", files_per_batch),
        resolve_output_dir(spark, output_dir),
        window_days,
    )
