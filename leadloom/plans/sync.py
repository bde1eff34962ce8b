"""Jobs that roll up engagement and sync it into the contacts table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import rollup
from leadloom.operators.cleaning import normalize_missing, require_columns
from leadloom.operators.ordered import keep_first_per_key, with_row_index
from leadloom.operators.records import SOURCES, keyed_leads, with_history_dates
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import (
    BATCH_SIZE,
    IS_PENDING,
    KEY,
    PROTECTED_COLUMNS,
    apply_changes,
    assign_batches,
    field_changes,
    plan_changes,
    plan_effective_changes,
    with_actions,
    select_writable,
)
from leadloom.plans.downloads import (
    load_listed_leads,
    load_listed_rows,
    load_scraped_records,
)
from leadloom.session import run_writes_concurrently
from leadloom.sources import listings, scrapes
from leadloom.sources.csv_files import read_csv, write_csv
from leadloom.sources.outputs import publish
from leadloom.sources.requests import read_request_items, write_requests
from leadloom.sources.tables import (
    read_unsuppressed_engagements,
    read_contacts,
    read_table,
    read_tables,
)
from leadloom.workspace import (
    materialize,
    resolve_output_dir,
    releases_steps,
    temporary_steps,
)


def engagement_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: Sequence[str] = SOURCES,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Return one row per engaged person with their profile, company, likes and comments.

    Columns in ``leave_out`` are not computed. If a person's comments are too large for one row,
    exclude the two list columns and use :func:`engagement_comment_rows` instead.
    """
    engagements, leads = read_tables(spark, data_dir, "engagements", "leads")
    return rollup.build_rollup(engagements, leads, sources, split_busy=True).drop(
        *leave_out
    )


def engagement_comment_rows(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return the rollup's comment links and texts as numbered rows, with no per-person limit."""
    return rollup.comment_rows(
        *read_tables(spark, data_dir, "engagements", "leads"), sources
    )


def enriched_engagements(
    spark: SparkSession, data_dir: str, *, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Enrich each scraped record with lead details and counts, for inspecting rollup inputs."""
    return rollup.enrich_records(
        *read_tables(spark, data_dir, "engagements", "leads"), sources
    )


def lead_history_dates(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Brussels"
) -> DataFrame:
    """Return each lead's first and last edit dates, in UTC and in the local time zone ``zone``."""
    utc_columns = ("first_engagement", "last_engagement")
    local_columns = ("first_local", "last_local")
    return (
        keyed_leads(read_table(spark, data_dir, "leads"))
        .transform(with_history_dates, "UTC", utc_columns)
        .transform(with_history_dates, zone, local_columns)
        .select(
            "lead_id", "profile_key", *rollup.LEAD_COLUMNS, *utc_columns, *local_columns
        )
    )


def _build_unsuppressed_rollup(
    spark: SparkSession, data_dir: str, output_dir: str, sources: Sequence[str]
) -> DataFrame:
    """Build the rollup, excluding records that match the suppression list in ``output_dir``."""
    engagements = read_unsuppressed_engagements(spark, data_dir, output_dir)
    return rollup.build_rollup(
        engagements, read_table(spark, data_dir, "leads"), sources, split_busy=True
    )


def _with_rollup_columns(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Add missing rollup columns to the contacts schema. Each new source adds two count columns."""
    return contacts.unionByName(people.limit(0), allowMissingColumns=True)


def _export_and_queue(
    people: DataFrame,
    key: str,
    protected: Sequence[str],
    batch_size: int,
    output_dir: str,
) -> DataFrame:
    """Write the export, requests and pending changes for a rollup with upsert actions.

    Returns the changes. Row indexes and batches are computed on the keys only; the value columns,
    including the comment lists, are joined back once.
    """
    people = materialize(people)
    payload_columns = (
        select_writable(people, key, protected).drop("action", "row_id").columns
    )
    is_sendable = f"string(`{key}`) <> '' AND NOT ({IS_PENDING})"
    keys = people.selectExpr(
        KEY, f"`{key}` AS _order", f"IF({is_sendable}, action, NULL) AS action"
    )
    batched_keys = assign_batches(
        with_row_index(keys, ["_order"], "row_index"), ["row_index"], batch_size
    )
    batched_rows = materialize(batched_keys.drop("_order", "action").join(people, KEY))

    export_columns = people.drop("action", "row_id").columns
    changes = select_writable(normalize_missing(batched_rows), key, protected)
    pending = changes.filter(IS_PENDING)
    sendable = changes.filter(f"NOT ({IS_PENDING})")
    writes = [
        partial(write_requests, sendable, payload_columns, f"{output_dir}/requests"),
        partial(
            write_csv,
            batched_rows.select("row_index", *export_columns),
            f"{output_dir}/export",
        ),
        partial(publish, pending.select(*payload_columns), f"{output_dir}/pending"),
    ]
    run_writes_concurrently(people.sparkSession, writes)
    return changes.select("action", "row_id", *payload_columns)


@releases_steps
def engagement_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sources: Sequence[str] = SOURCES,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Write the rollup to ``export`` as numbered CSV rows, then read them back and return them."""
    output_dir = resolve_output_dir(spark, output_dir)
    export_dir = f"{output_dir}/export"
    people = _build_unsuppressed_rollup(spark, data_dir, output_dir, sources).drop(
        *leave_out
    )
    indexed = with_row_index(people, [KEY], "row_index")
    write_csv(indexed, export_dir)
    return normalize_missing(read_csv(spark, export_dir, indexed.schema))


@releases_steps
def engagement_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
    sources: Sequence[str] = SOURCES,
    key: str = KEY,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    batch_size: int = BATCH_SIZE,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Roll up engagement and upsert it into the contacts table, preserving user-managed columns.

    Writes the CSV ``export``, the host ``requests`` and a new version of ``contacts``, which it
    returns. Set ``contacts_dir`` to resume from a previous run's table instead of the contacts in
    ``data_dir``. Changes to existing rows that have no ID yet are written to ``pending`` instead
    of being sent. Safe to rerun after an interruption.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    contacts = read_contacts(spark, data_dir, contacts_dir, key)
    people = _build_unsuppressed_rollup(spark, data_dir, output_dir, sources).drop(
        *leave_out
    )
    require_columns(people, [key], "The rollup")
    if key != KEY:
        people = keep_first_per_key(people, [key], [KEY])

    planned = with_actions(people, contacts, key)
    changes = _export_and_queue(planned, key, protected, batch_size, output_dir)
    merged = apply_changes(_with_rollup_columns(contacts, people), changes, key)
    return publish(merged, f"{output_dir}/contacts")


def changed_only_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
    sources: Sequence[str] = SOURCES,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    batch_size: int = BATCH_SIZE,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Sync only the rows that differ from the stored contacts, to conserve the host's API quota.

    Writes ``requests``, reads the items back and returns them with ``changed_columns``. Changed
    rows without an ID go to ``pending``. The new ``contacts`` version applies only the queued
    items. A run that resumes from it will not queue them again, so send them before that run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    contacts = read_contacts(spark, data_dir, contacts_dir)
    people = _build_unsuppressed_rollup(spark, data_dir, output_dir, sources).drop(
        *leave_out
    )
    payload = select_writable(people, KEY, protected)
    with temporary_steps(spark) as retain:
        changes = materialize(
            plan_effective_changes(normalize_missing(people), contacts, KEY, protected)
        )
        publish(
            changes.filter(IS_PENDING).drop("action", "row_id"), f"{output_dir}/pending"
        )
        sendable = changes.filter(f"NOT ({IS_PENDING})")
        batches = assign_batches(sendable, [KEY], batch_size)
        write_requests(batches, payload.columns, f"{output_dir}/requests")
        publish(
            apply_changes(_with_rollup_columns(contacts, people), sendable),
            f"{output_dir}/contacts",
        )
        column_changes = retain(sendable.select(KEY, "changed_columns"))
    items = read_request_items(spark, f"{output_dir}/requests", payload.schema).join(
        column_changes, KEY
    )
    metadata_columns = "action", "batch_no", "position", "row_id"
    return items.select(*metadata_columns, "changed_columns", *payload.columns)


def engagement_sync_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host: str = scrapes.RESULT_HOST,
    sources: Sequence[str] = SOURCES,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    batch_size: int = BATCH_SIZE,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Run the sync directly from raw downloads and return the queued updates and creates.

    Writes the CSV ``export`` and the ``requests``. Unparseable input goes to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    runs, responses = read_tables(spark, data_dir, "scrape_runs", "saved_responses")
    with temporary_steps(spark) as retain:
        scraped = load_scraped_records(runs, responses, output_dir, host)
        records = SuppressionList.of(spark, output_dir).allowed(scraped)
        leads = load_listed_leads(responses, output_dir)
        existing = load_listed_rows(responses, output_dir, ["row_id", KEY])

        sort_orders = scrapes.RECORD_ORDER, scrapes.LEAD_ORDER
        people = rollup.build_rollup(
            records, leads, sources, *sort_orders, split_busy=True
        )
        planned = with_actions(
            people.drop(*leave_out), existing, KEY, listings.ROW_ORDER
        )
        return retain(
            _export_and_queue(planned, KEY, protected, batch_size, output_dir)
        )


def sync_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return every stored field it would populate, clear or overwrite."""
    contacts = read_table(spark, data_dir, "contacts")
    changes = plan_changes(
        normalize_missing(engagement_rollup(spark, data_dir)), contacts
    )
    scalar_columns = [
        name
        for name in rollup.rollup_columns()
        if name not in (KEY, *rollup.LIST_COLUMNS)
    ]
    return field_changes(contacts, changes, scalar_columns)
