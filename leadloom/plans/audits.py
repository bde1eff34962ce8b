"""Data quality checks to run before or after a sync to detect lost, miscounted or missing data."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import audits
from leadloom.sources.outputs import publish
from leadloom.sources.schemas import TABLE_SCHEMAS
from leadloom.sources.tables import read_validated_table, read_table, read_tables
from leadloom.workspace import resolve_output_dir


def engagement_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate scraped records and return the errors of those that are quarantined.

    Writes accepted and quarantined rows to ``records`` in one pass, partitioned by ``verdict``.
    """
    engagements = read_validated_table(
        spark, data_dir, "engagements", TABLE_SCHEMAS["engagements"].names
    )
    validated = audits.with_validation_errors(engagements).selectExpr(
        "*", "IF(size(problems) = 0, 'accepted', 'quarantined') AS verdict"
    )
    published = publish(
        validated, f"{resolve_output_dir(spark, output_dir)}/records", ["verdict"]
    )
    return published.filter("verdict = 'quarantined'").select(
        "record_id", "source", "problems"
    )


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile URL in use with its resolved key and that key's variants."""
    engagements, messages, crm = read_tables(
        spark, data_dir, "engagements", "messages", "crm_people"
    )
    urls = (
        engagements.selectExpr("profile_url AS url")
        .union(messages.select("sender_url"))
        .union(crm.select("crm_url"))
    )
    return audits.resolve_urls(urls)


def profile_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find split identities and key collisions caused by query strings, case or blanks in URLs."""
    return audits.find_key_conflicts(read_table(spark, data_dir, "engagements"))


def contact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each key is in the scrapes, the contacts or both, and flag duplicate rows."""
    return audits.reconcile_contacts(
        *read_tables(spark, data_dir, "engagements", "contacts")
    )


def lead_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple lead rows and measure how join fan-out inflates their counts."""
    return audits.lead_fanout(*read_tables(spark, data_dir, "engagements", "leads"))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engaged people who are missing a connection degree, job title or company."""
    return audits.find_missing_attributes(
        *read_tables(spark, data_dir, "engagements", "leads")
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per scrape to detect truncation, corruption or bot traffic."""
    return audits.snapshot_health(read_table(spark, data_dir, "engagements"))
