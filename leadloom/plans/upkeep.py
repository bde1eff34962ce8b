"""Post-sync maintenance jobs: backfill host IDs, recover failed writes and merge duplicates."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import upkeep
from leadloom.operators.cleaning import normalize_missing
from leadloom.operators.records import keyed_records
from leadloom.operators.rollup import build_rollup
from leadloom.operators.skew import lookup_join
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import BATCH_SIZE, KEY, assign_batches, upsert
from leadloom.sources import host_calls
from leadloom.sources.outputs import publish
from leadloom.sources.requests import write_items
from leadloom.sources.tables import read_contacts, read_table, read_tables
from leadloom.workspace import materialize, resolve_output_dir, releases_steps


def _synced_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    engagements, leads = read_tables(spark, data_dir, "engagements", "leads")
    people = normalize_missing(build_rollup(engagements, leads, split_busy=True))
    return materialize(upsert(read_contacts(spark, data_dir), people))


@releases_steps
def contact_id_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
) -> DataFrame:
    """Backfill host-assigned IDs on newly created rows so that the next sync can update them.

    ``contacts_dir`` points to a sync's output table; if omitted, that table is computed. Writes a
    new version of ``contacts``, the ``learned_ids`` and the rows still ``pending``. Unparseable
    responses go to ``quarantine/answers`` and entries without a valid ID to ``quarantine/entries``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if contacts_dir:
        contacts = read_contacts(spark, data_dir, contacts_dir)
    else:
        contacts = _synced_contacts(spark, data_dir)
    calls = host_calls.confirmation_responses(read_table(spark, data_dir, "host_calls"))
    responses = host_calls.parse_call_responses(calls)
    malformed = responses.filter("NOT is_readable").drop(
        "is_readable", "rows", "rejected"
    )
    publish(malformed, f"{output_dir}/quarantine/answers")
    rows_without_id = (
        host_calls.confirmed_rows(responses).filter("row_id IS NULL").drop("row_id")
    )
    publish(rows_without_id, f"{output_dir}/quarantine/entries")

    resolved_ids = upkeep.resolve_row_ids(
        contacts, host_calls.id_observations(responses)
    )
    resolved_ids = publish(resolved_ids, f"{output_dir}/learned_ids")
    backfilled = publish(
        upkeep.backfill_row_ids(contacts, resolved_ids), f"{output_dir}/contacts"
    )
    publish(backfilled.filter("row_id IS NULL"), f"{output_dir}/pending")
    return upkeep.with_id_source(backfilled, resolved_ids)


@releases_steps
def host_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
) -> DataFrame:
    """Write a new version of ``contacts`` with the latest IDs and keys observed on the host.

    A sync from this table will not duplicate rows added by users or other tools, or overwrite rows
    they reassigned to another person. No rows are deleted, and tags and all other values are
    preserved. Returns the table with each row's reconciliation state, as stored in ``host_states``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    contacts = read_contacts(spark, data_dir, contacts_dir)
    observations = host_calls.read_id_observations(
        read_table(spark, data_dir, "host_calls")
    )
    latest = SuppressionList.of(spark, output_dir).allowed(
        upkeep.latest_observations(observations)
    )
    reconciled = upkeep.reconcile_with_host(contacts, materialize(latest))
    host_states = publish(reconciled, f"{output_dir}/host_states")
    publish(host_states.select(*contacts.columns), f"{output_dir}/contacts")
    return host_states


@releases_steps
def failed_write_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Determine each sent record's outcome and requeue failed writes that cannot create duplicates.

    Writes the ``outcomes`` and the retry ``requests``. Rejected and held ``items``, unparseable
    ``requests`` and ``keyless_items`` are written under ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    calls = read_table(spark, data_dir, "host_calls")
    requests = host_calls.parse_write_requests(calls)
    responses = host_calls.parse_call_responses(calls)
    items = host_calls.sent_items(requests)
    malformed = requests.filter("NOT is_readable").drop("is_readable", "rows", "items")
    publish(malformed, f"{output_dir}/quarantine/requests")
    publish(
        items.filter(f"coalesce({KEY}, '') = ''"),
        f"{output_dir}/quarantine/keyless_items",
    )

    host_results = host_calls.id_observations(responses), host_calls.rejections(
        responses
    )
    outcomes = publish(
        upkeep.write_outcomes(items, *host_results), f"{output_dir}/outcomes"
    )
    non_retryable = outcomes.filter("outcome IN ('rejected', 'held')")
    quarantined = lookup_join(
        non_retryable, responses.select("call_id", "response_body"), ["call_id"]
    )
    publish(quarantined, f"{output_dir}/quarantine/items")

    batches = assign_batches(
        outcomes.filter("outcome = 'resend'"), ["call_id", KEY], batch_size
    )
    write_items(batches, f"{output_dir}/requests")
    return outcomes.drop("item")


def duplicate_contact_merge(
    spark: SparkSession, data_dir: str, *, contacts_dir: str | None = None
) -> DataFrame:
    """Propose one surviving row per duplicate contact key, with the tags of all its duplicates."""
    return upkeep.merge_proposals(read_contacts(spark, data_dir, contacts_dir))


def apply_contact_merges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
) -> DataFrame:
    """Deduplicate ``contacts`` by key, merging the duplicates' tags, and write a new version.

    Removed rows are listed in ``merged_rows`` so that they can be deleted on the host.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    merged = upkeep.merge_duplicates(read_contacts(spark, data_dir, contacts_dir))
    duplicates = merged.filter("merged_into IS NOT NULL").select(
        "row_id", KEY, "merged_into"
    )
    publish(duplicates, f"{output_dir}/merged_rows")
    deduplicated = merged.filter("merged_into IS NULL").drop("merged_into")
    return publish(deduplicated, f"{output_dir}/contacts")


def host_duplicate_rows(
    spark: SparkSession, data_dir: str, *, contacts_dir: str | None = None
) -> DataFrame:
    """Find keys duplicated on the host by retried creates, with the IDs to keep and to delete."""
    calls = read_table(spark, data_dir, "host_calls")
    return upkeep.find_duplicate_host_rows(
        read_contacts(spark, data_dir, contacts_dir),
        host_calls.read_id_observations(calls),
        host_calls.requested_creates(calls),
    )


def host_key_drift(
    spark: SparkSession, data_dir: str, *, contacts_dir: str | None = None
) -> DataFrame:
    """Find contacts whose key was edited on the host, so updates would target the wrong person."""
    engagements, calls = read_tables(spark, data_dir, "engagements", "host_calls")
    return upkeep.detect_key_drift(
        read_contacts(spark, data_dir, contacts_dir),
        host_calls.read_id_observations(calls),
        keyed_records(engagements).select(KEY).distinct(),
    )
