"""Test job side outputs and the options that the reference comparisons leave at their defaults."""

import json
from pathlib import Path

from leadloom.plans import audits, crm, downloads, messages, review
from leadloom.sources.csv_files import read_csv
from leadloom.sources.outputs import VersionedOutput, read_published
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sql_rows,
    table_rows,
    write_tables,
)


def responses(kind: str, *entries: tuple) -> list[dict]:
    """Build synthetic saved responses, oldest first, from (fetch_id, url, page_no, body) tuples."""
    columns = ("fetch_id", "url", "page_no", "body")
    return [
        {"response_id": n, "kind": kind, **dict(zip(columns, e))}
        for n, e in enumerate(entries)
    ]


def test_runs_without_records_are_quarantined_with_their_cause(spark, tmp_path):
    urls = {
        name: f"https://store.test/{name}/result.json"
        for name in ("good", "lost", "cut")
    }
    logs = [*urls.values(), "https://files.example/good/result.json", None]
    data_dir = write_tables(
        tmp_path / "tables",
        scrape_runs=[{"run_id": n, "log_text": log} for n, log in enumerate(logs)],
        saved_responses=responses(
            "result",
            (1, urls["good"], 0, '[{"fullName": "named twice", "fullName": "Ana"}]'),
            (2, urls["cut"], 0, '[{"fullName": "Bo"}]'),
            (2, urls["cut"], 0, '[{"fullName": "Bo"}, {"fu'),
        ),
    )

    for _ in range(2):
        records_df = downloads.scrape_result_ingest(
            spark, data_dir, str(tmp_path), host="store.test"
        )

    assert records_df.select("run_id", "full_name").collect() == [(0, "Ana")]
    causes_df = read_published(spark, f"{tmp_path}/quarantine/runs").select(
        "run_id", "cause"
    )
    assert dict(causes_df.collect()) == {
        1: "no_response",
        2: "unreadable_body",
        3: "no_link",
        4: "no_link",
    }
    bodies_df = read_published(spark, f"{tmp_path}/quarantine/result_files").select(
        "body"
    )
    assert bodies_df.collect() == [('[{"fullName": "Bo"}, {"fu',)]


def test_unparseable_lead_lists_and_inbox_pages_are_quarantined_intact(
    spark, awkward_dir, tmp_path
):
    downloads.lead_list_ingest(spark, awkward_dir, str(tmp_path))
    downloads.inbox_export_summary(spark, awkward_dir, str(tmp_path))
    lead_lists = brute_force.get_latest_responses_by_url(awkward_dir, "leads")
    pages = {
        (r["fetch_id"], r["page_no"]): r
        for r in brute_force.responses(awkward_dir, "inbox")
    }

    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantine/lead_lists"),
        [
            row
            for row in lead_lists.values()
            if brute_force.parse_object_list(row["body"]) is None
        ],
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantine/inbox_pages"),
        [
            row
            for row in pages.values()
            if brute_force.parse_inbox_page(row["body"]) is None
        ],
    )


def test_incomplete_or_cyclic_pagination_is_reported(spark, tmp_path):
    def make_page(next_url: str | None) -> str:
        return json.dumps({"next": next_url, "results": [{"id": 1, "tags": "vip"}]})

    response_rows = responses(
        "contacts",
        *[(fetch_id, "first", 0, make_page("second")) for fetch_id in range(1, 6)],
        (1, "second", None, make_page(None)),
        (2, "second", None, make_page("first")),
        (3, "second", None, "<html>"),
        (4, "second", None, '{"error": "slow down"}'),
        (6, "second", None, make_page(None)),
    )
    data_dir = write_tables(tmp_path / "tables", saved_responses=response_rows)

    contacts_df = downloads.contact_page_scan(
        spark, data_dir, str(tmp_path), fields=["tags"]
    )

    assert contacts_df.columns == ["fetch_id", "page_index", "position", "tags"]
    assert contacts_df.count() == 7
    report_df = read_published(spark, f"{tmp_path}/quarantine/listings")
    assert dict(report_df.select("fetch_id", "problem").collect()) == {
        2: "loop",
        3: "unreadable_page",
        4: "error_page",
        5: "missing_page",
        6: "no_start",
    }


def test_inbox_archive_merge_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = collect_rows(
        downloads.inbox_archive_merge(spark, awkward_dir, str(tmp_path))
    )

    rerun_df = downloads.inbox_archive_merge(
        spark, awkward_dir, str(tmp_path), archive_dir=f"{tmp_path}/archive"
    )

    assert any(row["is_new"] for row in initial_rows)
    assert_same_rows(rerun_df, [{**row, "is_new": False} for row in initial_rows])


def test_validation_writes_each_record_intact_exactly_once(
    spark, awkward_dir, tmp_path
):
    flagged_df = audits.engagement_validation(spark, awkward_dir, str(tmp_path))
    version_dir = VersionedOutput(spark, f"{tmp_path}/records").current()
    accepted_df = spark.read.parquet(f"{version_dir}/verdict=accepted")
    quarantined_df = spark.read.parquet(f"{version_dir}/verdict=quarantined")

    assert_same_rows(quarantined_df.select(flagged_df.columns), flagged_df)
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("problems"),
        table_rows(awkward_dir, "engagements"),
    )


def test_crm_feed_preserves_existing_rows_and_creates_no_duplicates(
    spark, sample_dir, tmp_path
):
    feed_df = crm.nurture_crm_feed(spark, sample_dir, str(tmp_path))
    crm_df = read_published(spark, f"{tmp_path}/crm_people")

    rerun_df = crm.nurture_crm_feed(
        spark, sample_dir, str(tmp_path), crm_dir=f"{tmp_path}/crm_people"
    )

    assert_same_rows(
        crm_df.filter("crm_id IS NOT NULL"), table_rows(sample_dir, "crm_people")
    )
    assert (
        crm_df.filter("crm_id IS NULL").count()
        == feed_df.filter("action = 'create'").count()
        > 0
    )
    assert rerun_df.filter("action = 'exists'").count() == feed_df.count()
    assert_same_rows(read_published(spark, f"{tmp_path}/crm_people"), crm_df)


def test_routing_output_is_partitioned_by_route(spark, awkward_dir, tmp_path):
    review.route_by_disposition(spark, awkward_dir, str(tmp_path))
    partitions = Path(VersionedOutput(spark, f"{tmp_path}/routes").current()).glob(
        "route=*"
    )

    assert {p.name.removeprefix("route=") for p in partitions} == {
        "action",
        "crm",
        "hidden",
        "review",
    }


def test_lead_report_is_exported_to_csv(spark, awkward_dir, tmp_path):
    df = review.lead_report(spark, awkward_dir, str(tmp_path))

    assert_same_rows(
        read_csv(spark, f"{tmp_path}/report", df.schema), df.replace("", None)
    )


def test_shown_reasons_are_configurable(spark, sample_dir):
    routed_rows = get_sql_rows("route_by_disposition", sample_dir)

    for job, reasons in [
        (review.review_queue, []),
        (review.lead_review_list, ["competitor"]),
    ]:
        actual = (
            job(spark, sample_dir, shown_reasons=reasons)
            .select("profile_key")
            .collect()
        )
        expected = [
            r for r in routed_rows if r["route"] != "hidden" or r["reason"] in reasons
        ]
        assert sorted(key for [key] in actual) == sorted(
            row["profile_key"] for row in expected
        )


def test_message_rankings_are_sorted(spark, sample_dir):
    ranks = [
        (r.direction, r.place)
        for r in messages.message_rankings(spark, sample_dir).collect()
    ]

    assert ranks == sorted(ranks)
