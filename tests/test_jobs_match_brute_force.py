"""Compare exact jobs that have no SQL equivalent with plain Python reference implementations."""

import pytest

from leadloom.jobs import discover_jobs
from leadloom.plans.downloads import inbox_export_summary
from leadloom.plans.sync import engagement_sync_from_responses
from tests import brute_force
from tests.brute_force import renumber_rows
from tests.support import assert_same_rows, get_sql_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [
        "scrape_result_ingest",
        "stream_result_ingest",
        "lead_list_ingest",
        "inbox_page_ingest",
        "inbox_download_gaps",
        "inbox_archive_merge",
        "contact_page_scan",
        "contact_listing_problems",
        "sanitize_nested_values",
        "non_finite_audit",
        "crm_fuzzy_name_match",
        "message_network_rank",
        "introduction_paths",
        "profile_key_conflicts",
        "contact_id_backfill",
        "failed_write_recovery",
        "person_erasure",
        "erasure_suppression",
    ],
)
def test_job_matches_python_reference(spark, data_dir, empty_dir, job):
    expected = list(getattr(brute_force, job)(data_dir))

    assert_same_rows(discover_jobs()[job](spark, data_dir), expected)
    assert (not expected) == (data_dir == empty_dir)


def test_inbox_export_summary_matches_summary_of_ingested_messages(
    spark, data_dir, tmp_path
):
    downloaded = brute_force.inbox_page_ingest(data_dir)
    messages = renumber_rows(
        downloaded, "message_id", "fetch_id", "page_no", "position"
    )
    expected = get_sql_rows(
        "message_summary", write_tables(tmp_path, messages=messages)
    )

    assert_same_rows(inbox_export_summary(spark, data_dir), expected)


def test_sync_from_responses_matches_rollup_of_ingested_records(
    spark, data_dir, tmp_path
):
    ingested_dir = write_tables(
        tmp_path,
        engagements=renumber_rows(
            brute_force.scrape_result_ingest(data_dir),
            "record_id",
            "run_id",
            "position",
        ),
        leads=renumber_rows(
            brute_force.lead_list_ingest(data_dir), "lead_id", "response_id", "position"
        ),
    )
    contacts = brute_force.contact_page_scan(data_dir)
    row_ids = {
        row["profile_key"]: row["row_id"]
        for row in renumber_rows(contacts, "turn", "fetch_id", "page_index", "position")
    }
    expected = [
        {
            "action": "update" if person["profile_key"] in row_ids else "create",
            "row_id": row_ids.get(person["profile_key"]),
            **{name: None if value == "" else value for name, value in person.items()},
        }
        for person in get_sql_rows("engagement_rollup", ingested_dir)
        if person["profile_key"]
    ]

    assert_same_rows(engagement_sync_from_responses(spark, data_dir), expected)
