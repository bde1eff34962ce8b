"""Jobs that clean imported records and upsert them into the contacts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import cleaning
from leadloom.operators.suppression import SuppressionList
from leadloom.operators.upsert import (
    BATCH_SIZE,
    KEY,
    PROTECTED_COLUMNS,
    apply_changes,
    assign_batches,
    plan_changes,
    upsert,
)
from leadloom.sources.outputs import publish, read_published
from leadloom.sources.requests import read_request_items, write_requests
from leadloom.sources.tables import read_validated_table, read_contacts, read_table
from leadloom.workspace import materialize, resolve_output_dir, releases_steps

_IMPORT_COLUMNS = ("full_name", "job_title", "company_name", "score")


def clean_import_rows(
    spark: SparkSession, data_dir: str, *, key: str = KEY
) -> DataFrame:
    """Deduplicate imports to the first row per key and set empty and non-finite values to null."""
    imports = read_validated_table(spark, data_dir, "contact_imports", [key])
    return cleaning.clean_records(imports.drop("signals"), key, "import_id")


def sanitize_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinity with null in imported scores and signals, at any nesting depth."""
    imports = read_table(spark, data_dir, "contact_imports")
    return cleaning.sanitize_rows(imports.select("import_id", KEY, "score", "signals"))


def non_finite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag imported rows that are invalid in strict JSON and report the offending value."""
    return cleaning.audit_non_finite(
        read_table(spark, data_dir, "contact_imports"), "import_id"
    )


def import_json_payloads(
    spark: SparkSession, data_dir: str, *, protected: Sequence[str] = PROTECTED_COLUMNS
) -> DataFrame:
    """Serialize each imported row that has a key to strict JSON, excluding protected columns."""
    imports = cleaning.drop_null_keys(
        read_table(spark, data_dir, "contact_imports"), KEY
    )
    payloads = cleaning.with_json_payload(imports, ["import_id", *protected])
    return payloads.select("import_id", KEY, "payload", "null_members")


def _load_source_and_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    key: str,
    contacts_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    raw_imports = read_validated_table(spark, data_dir, "contact_imports", [key])
    imports = SuppressionList.of(spark, output_dir).allowed(raw_imports)
    contacts = read_contacts(spark, data_dir, contacts_dir, key)
    return (
        cleaning.clean_records(imports, key, "import_id").drop("dropped_repeats"),
        contacts,
    )


def _batched_changes(
    source: DataFrame, target: DataFrame, protected: Sequence[str], batch_size: int
) -> DataFrame:
    changes = materialize(plan_changes(source, target, KEY, protected))
    return assign_batches(changes, ["import_id"], batch_size)


def protected_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    contacts_dir: str | None = None,
    key: str = KEY,
    protected: Sequence[str] = PROTECTED_COLUMNS,
) -> DataFrame:
    """Upsert imports into a new ``contacts`` version and return the published table's main columns.

    Set ``contacts_dir`` to start from a table published by a previous job.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    source, contacts = _load_source_and_target(
        spark, data_dir, output_dir, key, contacts_dir
    )
    published = publish(
        upsert(contacts, source, key, protected), f"{output_dir}/contacts"
    )
    return published.select(
        "row_id", KEY, *_IMPORT_COLUMNS, "degree", "likes_company", "tags"
    )


@releases_steps
def upsert_request_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    protected: Sequence[str] = PROTECTED_COLUMNS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write imports as update and create ``requests``, then read back and return their items."""
    output_dir = resolve_output_dir(spark, output_dir)
    requests_path = f"{output_dir}/requests"
    source, contacts = _load_source_and_target(spark, data_dir, output_dir, KEY)
    payload_df = source.drop("import_id", *protected)
    batches = _batched_changes(source, contacts, protected, batch_size)
    write_requests(cleaning.sanitize_rows(batches), payload_df.columns, requests_path)
    return read_request_items(spark, requests_path, payload_df.drop("signals").schema)


def upsert_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stop_at: float = 0.5,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Simulate an interrupted batch upsert, restart it, and report the outcome for each key.

    The first attempt applies all update batches and the fraction ``stop_at`` of the create batches.
    The restart needs no saved progress: it replans against the published table, where keys that
    were already created are treated as updates.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    contacts_path = f"{output_dir}/contacts"
    source, contacts = _load_source_and_target(spark, data_dir, output_dir, KEY)
    source = source.drop("signals")

    batches = _batched_changes(source, contacts, PROTECTED_COLUMNS, batch_size)
    num_create_batches = (
        batches.filter("action = 'create'").agg(F.max("batch_no") + 1).scalar()
    )
    applied_changes = batches.filter(
        F.expr("action = 'update'")
        | (F.col("batch_no") < F.ceil(num_create_batches * stop_at))
    )
    publish(apply_changes(contacts, applied_changes), contacts_path)

    partial_contacts = read_published(spark, contacts_path, contacts.schema)
    retry_changes = materialize(plan_changes(source, partial_contacts))
    final_contacts = publish(
        apply_changes(partial_contacts, retry_changes), contacts_path
    )

    key_summary = final_contacts.groupBy(KEY).agg(
        F.expr("count(*) AS table_rows"),
        F.expr("max(struct(row_id, job_title, score, tags)) AS written"),
    )
    return (
        retry_changes.selectExpr(KEY, "action AS second_action")
        .join(applied_changes.selectExpr(KEY, "action AS first_action"), KEY, "left")
        .join(key_summary, KEY)
        .select(KEY, "first_action", "second_action", "table_rows", "written.*")
    )
