"""Jobs that ingest raw downloads into tables and monitor download health.

Unreadable input is written to a table under ``quarantine`` in the output directory, and the job
continues without it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.messages import append_new_messages, summarize_messages
from leadloom.operators.records import keyed_leads
from leadloom.operators.rollup import LEAD_COLUMNS
from leadloom.sources import inbox, listings, scrapes
from leadloom.sources.outputs import publish, read_published
from leadloom.sources.responses import unreadable_responses
from leadloom.sources.tables import read_table, read_tables
from leadloom.workspace import resolve_output_dir, releases_steps


def _quarantine_unreadable(parsed: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Quarantine unreadable responses under ``name`` and return the input unfiltered."""
    publish(unreadable_responses(parsed), f"{output_dir}/quarantine/{name}")
    return parsed


def load_scraped_records(
    runs: DataFrame,
    responses: DataFrame,
    output_dir: str,
    host: str = scrapes.RESULT_HOST,
) -> DataFrame:
    """Load records from all runs. Quarantine bad ``result_files``, and ``runs`` with the cause."""
    runs_with_urls = scrapes.with_result_url(runs, host)
    files = _quarantine_unreadable(
        scrapes.parse_result_files(responses), output_dir, "result_files"
    )
    publish(scrapes.failed_runs(runs_with_urls, files), f"{output_dir}/quarantine/runs")
    return scrapes.scraped_records(runs_with_urls, files)


def load_listed_leads(responses: DataFrame, output_dir: str) -> DataFrame:
    """Load leads from all lists. Quarantine unreadable ``lead_lists``."""
    lead_lists = _quarantine_unreadable(
        scrapes.parse_lead_lists(responses), output_dir, "lead_lists"
    )
    return scrapes.listed_leads(lead_lists)


def load_inbox_messages(responses: DataFrame, output_dir: str) -> DataFrame:
    """Load messages from all inbox downloads. Quarantine unreadable ``inbox_pages``."""
    pages = _quarantine_unreadable(
        inbox.parse_inbox_pages(responses), output_dir, "inbox_pages"
    )
    return inbox.inbox_messages(pages)


def load_listed_rows(
    responses: DataFrame, output_dir: str, fields: Sequence[str] = listings.ALL_FIELDS
) -> DataFrame:
    """Load all listing rows. Quarantine bad ``listing_pages`` and incomplete ``listings``."""
    parsed = listings.parse_listing_pages(responses, fields)
    pages = _quarantine_unreadable(parsed, output_dir, "listing_pages")
    reachable_pages = listings.reachable_pages(pages)
    publish(
        listings.incomplete_listings(pages, reachable_pages),
        f"{output_dir}/quarantine/listings",
    )
    return listings.listed_rows(reachable_pages, fields)


def run_result_links(
    spark: SparkSession, data_dir: str, *, host: str = scrapes.RESULT_HOST
) -> DataFrame:
    """Extract the URL of the result file on ``host``, if any, from each scraper run's log."""
    runs = scrapes.with_result_url(read_table(spark, data_dir, "scrape_runs"), host)
    return runs.select("run_id", "source", "result_url")


def scrape_failure_streaks(
    spark: SparkSession, data_dir: str, *, host: str = scrapes.RESULT_HOST
) -> DataFrame:
    """Report each scraping agent's consecutive runs without results, and when it recovered."""
    runs = scrapes.with_result_url(read_table(spark, data_dir, "scrape_runs"), host)
    return scrapes.failure_streaks(runs)


@releases_steps
def scrape_result_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host: str = scrapes.RESULT_HOST,
) -> DataFrame:
    """Load each run's result file into the ``records`` table."""
    output_dir = resolve_output_dir(spark, output_dir)
    runs, responses = read_tables(spark, data_dir, "scrape_runs", "saved_responses")
    return publish(
        load_scraped_records(runs, responses, output_dir, host), f"{output_dir}/records"
    )


@releases_steps
def lead_list_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded lead lists, with their edit timestamps, into the ``leads`` table."""
    output_dir = resolve_output_dir(spark, output_dir)
    leads = load_listed_leads(
        read_table(spark, data_dir, "saved_responses"), output_dir
    )
    columns = [*scrapes.LEAD_ORDER, "slug", "profile_key", *LEAD_COLUMNS, "history_ms"]
    return publish(keyed_leads(leads).select(*columns), f"{output_dir}/leads")


@releases_steps
def inbox_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded inbox pages into the ``messages`` table."""
    output_dir = resolve_output_dir(spark, output_dir)
    messages = load_inbox_messages(
        read_table(spark, data_dir, "saved_responses"), output_dir
    )
    return publish(messages, f"{output_dir}/messages")


def inbox_export_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count sent and received messages per profile directly from the downloaded inbox pages."""
    responses = read_table(spark, data_dir, "saved_responses")
    messages = load_inbox_messages(responses, resolve_output_dir(spark, output_dir))
    return summarize_messages(messages, inbox.MESSAGE_ORDER)


@releases_steps
def inbox_archive_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Publish a new ``archive`` version, appending downloaded messages not yet archived.

    Set ``archive_dir`` to extend an archive from a previous run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    archive, responses = read_tables(spark, data_dir, "messages", "saved_responses")
    if archive_dir:
        archive = read_published(spark, archive_dir, archive.schema)
    incoming = load_inbox_messages(responses, output_dir)
    return publish(
        append_new_messages(archive, incoming, inbox.MESSAGE_ORDER),
        f"{output_dir}/archive",
    )


def inbox_download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inbox download's completeness and the page to resume from."""
    responses = read_table(spark, data_dir, "saved_responses")
    return inbox.download_gaps(responses, inbox.parse_inbox_pages(responses))


def contact_page_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fields: Sequence[str] = listings.ALL_FIELDS,
) -> DataFrame:
    """Read the selected fields of a hosted table by following each listing's pagination links."""
    responses = read_table(spark, data_dir, "saved_responses")
    return load_listed_rows(responses, resolve_output_dir(spark, output_dir), fields)


def contact_listing_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with truncated or cyclic pagination. A sync would duplicate the unread rows."""
    responses = read_table(spark, data_dir, "saved_responses")
    pages = listings.parse_listing_pages(responses, ["row_id"])
    return listings.incomplete_listings(pages, listings.reachable_pages(pages))
