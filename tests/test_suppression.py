"""Tests that erasure subjects are suppressed in all later runs. All personal data is synthetic."""

from functools import partial
from hashlib import sha256

import pytest

from leadloom.jobs import discover_jobs
from leadloom.operators.suppression import SuppressionList
from leadloom.plans import streams, sync
from leadloom.plans.privacy import erasure_suppression, person_erasure
from leadloom.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import owners, find_suppression_key
from tests.support import assert_same_rows, collect_rows, table_rows, url, write_tables
from tests.test_erasure import get_erasure_subjects
from tests.test_streams import LandingZone


@pytest.fixture(scope="module")
def without_them_dir(awkward_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables without the erasure subjects' engagements and contact imports."""
    subjects = get_erasure_subjects(awkward_dir)
    tables = {name: table_rows(awkward_dir, name) for name in TABLE_SCHEMAS}
    filtered_tables = {
        "engagements": [
            row
            for row in tables["engagements"]
            if not find_suppression_key(row, subjects)
        ],
        "contact_imports": [
            row for row in tables["contact_imports"] if not owners(row) & subjects
        ],
    }
    assert all(
        0 < len(rows) < len(tables[name]) for name, rows in filtered_tables.items()
    )
    return write_tables(tmp_path_factory.mktemp("without"), **tables | filtered_tables)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    "name",
    [
        "engagement_sync",
        "changed_only_sync",
        "engagement_csv_export",
        "incremental_sync",
        "stream_new_lead_alerts",
        "protected_upsert",
        "upsert_request_batches",
        "lead_report",
        "lead_review_list",
        "nurture_crm_feed",
    ],
)
def test_job_excludes_suppressed_subjects(
    spark, awkward_dir, without_them_dir, tmp_path, name
):
    job = discover_jobs()[name]
    erasure_suppression(spark, awkward_dir, str(tmp_path))

    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), job(spark, without_them_dir)
    )


def test_sync_from_responses_excludes_suppressed_subjects(spark, sample_dir, tmp_path):
    def get_queued_subjects() -> set[str]:
        queued_rows = collect_rows(
            sync.engagement_sync_from_responses(spark, sample_dir, str(tmp_path))
        )
        return set().union(*map(owners, queued_rows)) & get_erasure_subjects(sample_dir)

    assert get_queued_subjects()
    erasure_suppression(spark, sample_dir, str(tmp_path))
    assert not get_queued_subjects()


def test_suppression_list_persists_deduplicated_digests_across_runs(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for run_no, urls in enumerate(
        [[url("Ana/?x"), None, ""], [url("ana"), url("b%6F")], []]
    ):
        requests = [{"profile_url": profile_url} for profile_url in urls]
        data_dir = write_tables(tmp_path / str(run_no), erasure_requests=requests)
        erasure_suppression(spark, data_dir, output_dir)

    expected = sorted((sha256(key).digest(),) for key in (b"ana", b"bo"))
    assert sorted(SuppressionList.of(spark, output_dir).digests.collect()) == expected
    assert (
        sorted(spark.read.parquet(f"{output_dir}/erasure/suppressed/v*").collect())
        == expected
    )


def test_erased_subject_is_not_restored_by_stream_state_or_new_snapshot(
    spark, tmp_path
):
    def make_snapshot(snapshot_no: int, *keys: str) -> list[dict]:
        common_fields = {"snapshot_no": snapshot_no, "source": "company"}
        return [
            {
                "record_id": 10 * snapshot_no + n,
                "profile_url": url(key),
                "comments": key,
                **common_fields,
            }
            for n, key in enumerate(keys)
        ]

    def collect_comments(df) -> dict[str, list[str]]:
        return dict(df.select("profile_key", "comment_texts").collect())

    requests = [{"request_id": 1, "profile_url": url("ana")}]
    input_dir = write_tables(tmp_path / "given", erasure_requests=requests)
    landing = LandingZone(tmp_path, input_dir, "engagements")
    run_sync = partial(
        streams.incremental_sync, spark, landing.data_dir, landing.output_dir
    )
    # The last two URLs belong to different people but collide on the same profile key.
    landing.deliver(
        "engagements", make_snapshot(1, "ana", "bo", "cy/?from=feed", "ana/?from=feed")
    )
    assert collect_comments(run_sync())["?from=feed"] == [
        "cy/?from=feed",
        "ana/?from=feed",
    ]

    person_erasure(spark, landing.data_dir, landing.output_dir)
    landing.deliver("engagements", make_snapshot(2, "ANA", "ana%20", "di"))

    expected = {"bo": ["bo"], "di": ["di"], "?from=feed": ["cy/?from=feed"]}
    assert (
        collect_comments(run_sync(contacts_dir=f"{landing.output_dir}/contacts"))
        == expected
    )
    assert collect_comments(run_sync()) == expected
    assert (
        spark.read.parquet(f"{landing.output_dir}/records/snapshot_no=2").count() == 1
    )
