"""Test syncing from a table refreshed from its host. All rows and responses are synthetic."""

import json
from functools import partial

import pytest

from leadloom.plans import privacy, streams, sync, upkeep
from leadloom.sources.outputs import read_published
from tests.support import assert_same_rows, sent_bodies, url, write_tables


@pytest.fixture
def edited_dir(tmp_path) -> str:
    """Write inputs where the host has row 2 rekeyed from bo to cy and new di, eve and ana rows."""
    pages = [
        [(1, "ana"), (2, "bo"), (7, "di")],
        [(2, "cy"), (5, "di"), (6, "eve"), (9, "ana")],
    ]
    bodies = [
        {"results": [{"id": n, "profile_key": key} for n, key in page]}
        for page in pages
    ]
    return write_tables(
        tmp_path / "given",
        contacts=[
            {"row_id": n, "profile_key": key, "tags": f"tag{n}"}
            for n, key in enumerate(["ana", "bo", "fay"], 1)
        ],
        host_calls=[
            {
                "call_id": n,
                "action": "list",
                "status": 200,
                "response_body": json.dumps(body),
            }
            for n, body in enumerate(bodies)
        ],
        engagements=[
            {
                "record_id": n,
                "snapshot_no": 1,
                "source": "company",
                "profile_url": url(key),
            }
            for n, key in enumerate(["ana", "bo", "cy", "di"])
        ],
        erasure_requests=[{"request_id": 1, "profile_url": url("Eve")}],
    )


def test_sync_after_refresh_does_not_overwrite_rekeyed_rows_or_duplicate_added_rows(
    spark, edited_dir, tmp_path
):
    refreshed_df = upkeep.host_table_refresh(spark, edited_dir, str(tmp_path))
    sync.engagement_sync(
        spark, edited_dir, str(tmp_path), contacts_dir=f"{tmp_path}/contacts"
    )

    columns = "row_id", "profile_key", "tags", "host_state", "previous_key", "call_id"
    assert sorted(refreshed_df.select(*columns).collect()) == [
        (1, "ana", "tag1", "confirmed", None, 0),
        (2, "cy", "tag2", "rekeyed", "bo", 1),
        (3, "fay", "tag3", "unseen", None, None),
        (5, "di", None, "added", None, 1),
        (6, "eve", None, "added", None, 1),
    ]
    (updates,), (creates,) = sent_bodies(spark, tmp_path).values()
    assert {item["profile_key"]: item["id"] for item in updates} == {
        "ana": 1,
        "cy": 2,
        "di": 5,
    }
    assert [item["profile_key"] for item in creates] == ["bo"]


@pytest.mark.usefixtures("cluster_plans")
def test_refresh_backfills_ids_of_stream_created_rows_and_is_idempotent(
    spark, edited_dir, tmp_path
):
    job_dirs = (edited_dir, str(tmp_path))
    contacts_dir = f"{tmp_path}/contacts"
    refresh = partial(
        upkeep.host_table_refresh, spark, *job_dirs, contacts_dir=contacts_dir
    )
    streams.incremental_sync(spark, *job_dirs)

    created_df = refresh().filter("profile_url IS NOT NULL AND tags IS NULL")
    first_refresh_df = read_published(spark, contacts_dir)
    refresh()

    assert set(created_df.select("profile_url", "row_id", "host_state").collect()) == {
        (url("cy"), None, "pending"),
        (url("di"), 5, "identified"),
    }
    assert_same_rows(read_published(spark, contacts_dir), first_refresh_df)


def test_refresh_skips_host_row_of_suppressed_person(spark, edited_dir, tmp_path):
    privacy.erasure_suppression(spark, edited_dir, str(tmp_path))

    refreshed_df = upkeep.host_table_refresh(spark, edited_dir, str(tmp_path))

    assert {row.profile_key for row in refreshed_df.collect()} == {
        "ana",
        "cy",
        "di",
        "fay",
    }
