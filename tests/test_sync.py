"""Tests for the rollup, sync and upsert jobs: worked examples, written outputs and reruns."""

import csv
import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from leadloom.operators.cleaning import clean_records
from leadloom.operators.upsert import upsert
from leadloom.plans import audits, imports, sync
from leadloom.sources.outputs import read_published
from leadloom.sources.tables import read_table
from leadloom.workspace import get_checkpoint_dir
from tests import brute_force
from tests.brute_force import nullify_non_finite
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    sent_bodies,
    get_sql_rows,
    table_rows,
    url,
    write_tables,
)


def rewrite_table(data_dir: str, name: str, transform) -> None:
    path = f"{data_dir}/{name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


@pytest.fixture
def example_dir(tmp_path) -> str:
    columns = (
        "record_id",
        "source",
        "profile_url",
        "degree",
        "posts_url",
        "comments",
        "seen_at",
    )
    records = [
        (
            1,
            "personal",
            url("rené"),
            "2nd",
            "p3 |",
            " Thanks | ",
            "2024-01-03T09:00:00Z",
        ),
        (
            2,
            "company",
            url("ren%C3%A9/"),
            None,
            "p1 | p2",
            "Nice | Agreed",
            "2024-01-05T10:00:00Z",
        ),
        (3, "company", url("c++"), "", "", None, "2024-01-02T08:00:00Z"),
        (4, "company", url("twice"), "1st", "p1", "Hi | Ho", None),
        (5, "personal", None, "1st", "p9", None, "2024-01-06T09:00:00Z"),
        (6, "events", url("c++"), "3rd", "p7", None, None),
    ]
    return write_tables(
        tmp_path / "tables",
        engagements=[dict(zip(columns, record)) for record in records],
        leads=[
            {"lead_id": 1, "slug": "ren%C3%A9", "job_title": "CTO"},
            {"lead_id": 2, "slug": "twice"},
            {"lead_id": 3, "slug": "twice", "job_title": "Buyer"},
        ],
        contacts=[
            {"row_id": 1, "profile_key": "c++", "degree": "old", "tags": "shadowed"},
            {
                "row_id": 2,
                "profile_key": "c++",
                "degree": "old",
                "job_title": "mine",
                "tags": "vip",
            },
            {"row_id": 3, "profile_url": url("twice"), "tags": "typed by hand"},
        ],
    )


def test_rollup_matches_worked_example(spark, example_dir):
    rollup_df = sync.engagement_rollup(spark, example_dir).orderBy("profile_key")

    assert rollup_df.select(
        "profile_key", "degree", "job_title", "last_seen_date"
    ).collect() == [
        ("c++", "", None, "2024-01-02"),
        ("rené", "2nd", "CTO", "2024-01-05"),
        ("twice", "1st", "Buyer", None),
    ]
    assert rollup_df.select(rollup_df.columns[-5:]).collect() == [
        ([], 1, 0, 0, 0),
        (["Nice", "Agreed", "Thanks"], 2, 2, 2, 1),
        (["Hi", "Ho", "Hi", "Ho"], 2, 0, 4, 0),
    ]


def test_source_order_determines_precedence_and_column_order(spark, example_dir):
    rollup_df = sync.engagement_rollup(
        spark, example_dir, sources=["personal", "company"]
    )

    assert rollup_df.columns[-2:] == ["comments_personal", "comments_company"]
    multi_source_row = rollup_df.filter("profile_key = 'rené'").first()
    assert multi_source_row.comment_texts == ["Thanks", "Nice", "Agreed"]


@pytest.mark.parametrize("sources", [[], "company", ["page", "PAGE"], ["a.b"]])
def test_rollup_rejects_invalid_source_labels(spark, example_dir, sources):
    with pytest.raises(ValueError, match="label"):
        sync.engagement_rollup(spark, example_dir, sources=sources)


def test_sync_respects_parameters_and_preserves_user_added_columns(
    spark, example_dir, tmp_path
):
    rewrite_table(
        example_dir,
        "contacts",
        lambda t: t.append_column("my notes", pa.array(["a", "b", "c"])),
    )

    result_df = sync.engagement_sync(
        spark,
        example_dir,
        str(tmp_path),
        sources=["company", "personal", "events"],
        protected=["tags", "job_title"],
        batch_size=1,
        leave_out=["comment_texts"],
    )

    selected_df = result_df.select(
        "row_id", "degree", "job_title", "likes_events", "tags", "my notes"
    )
    assert selected_df.orderBy("row_id", "degree").collect() == [
        (None, "1st", None, 0, None, None),
        (None, "2nd", None, 0, None, None),
        (1, "old", None, None, "shadowed", "a"),
        (2, None, "mine", 1, "vip", "b"),
        (3, None, None, None, "typed by hand", "c"),
    ]
    bodies = sent_bodies(spark, tmp_path)
    created_keys = [
        [item["profile_key"] for item in body] for body in bodies["2-create"]
    ]
    assert created_keys == [["rené"], ["twice"]]
    [[update]] = bodies["1-update"]
    assert (update["id"], update["degree"]) == (2, None)
    assert not {"job_title", "comment_texts"} & set(update)


def test_sync_with_custom_join_key(spark, example_dir):
    result_df = sync.engagement_sync(spark, example_dir, key="profile_url")

    matched_df = result_df.filter("row_id = 3").select("profile_key", "tags")
    assert matched_df.first() == ("twice", "typed by hand")
    assert result_df.count() == 5


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (sync.engagement_sync, "contacts", "profile_key"),
        (imports.protected_upsert, "contact_imports", "profile_key"),
        (imports.upsert_request_batches, "contact_imports", "profile_key"),
        (audits.engagement_validation, "engagements", "degree"),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, example_dir, tmp_path, job, table, column
):
    rewrite_table(example_dir, table, lambda t: t.drop_columns(column))

    with pytest.raises(ValueError, match=column):
        job(spark, example_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_sync_recovers_on_rerun(spark, sample_dir, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(sync, "publish", raise_interrupted)
        sync.engagement_sync(spark, sample_dir, str(tmp_path))

    result_df = sync.engagement_sync(spark, sample_dir, str(tmp_path))

    assert_same_rows(result_df, get_sql_rows("engagement_sync", sample_dir))
    bodies = sent_bodies(spark, tmp_path)
    assert list(bodies) == ["1-update", "2-create"]
    assert all(len(body) == 200 for batches in bodies.values() for body in batches[:-1])
    items = [
        {"id": None, **item}
        for batches in bodies.values()
        for b in batches
        for item in b
    ]
    expected = [
        row
        for row in get_sql_rows("synced_rows", sample_dir)
        if row.pop("scope") == "all"
    ]
    for row in expected:
        row["id"] = row.pop("row_id")
        del row["score"], row["tags"]
    assert_same_rows(items, expected)


def test_sync_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        sync.engagement_sync(spark, awkward_dir, str(tmp_path))
    )

    second_run_df = sync.engagement_sync(
        spark, awkward_dir, str(tmp_path), contacts_dir=f"{tmp_path}/contacts"
    )

    assert_same_rows(second_run_df, first_run_rows)
    bodies = sent_bodies(spark, tmp_path)
    assert bodies["1-update"] and not bodies["2-create"]
    assert all(item["id"] is not None for body in bodies["1-update"] for item in body)
    pending_keys = {
        row.profile_key
        for row in read_published(spark, f"{tmp_path}/pending").collect()
    }
    assert (
        pending_keys
        == {row["profile_key"] for row in first_run_rows if row["row_id"] is None}
        != set()
    )


def test_sync_rerun_leaves_no_duplicate_output_or_stale_checkpoints(
    spark, example_dir, tmp_path
):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:")) / "leadloom"
    initial_checkpoints = set(checkpoint_dir.glob("step-*"))
    output_dir = tmp_path / "out"
    for _ in range(2):
        sync.engagement_sync(spark, example_dir, str(output_dir))

    def read_part_files(subdir: str) -> list[list[str]]:
        return [
            part.read_text().splitlines()
            for part in (output_dir / subdir).rglob("part-*")
        ]

    row_indexes = [
        row["row_index"]
        for part in read_part_files("export")
        for row in csv.DictReader(part)
    ]
    assert sorted(row_indexes) == ["0", "1", "2"]
    request_lines = [line for part in read_part_files("requests") for line in part]
    assert len(request_lines) == len(set(request_lines)) > 0
    assert set(checkpoint_dir.glob("step-*")) == initial_checkpoints


@pytest.mark.usefixtures("cluster_plans")
def test_hot_key_arrays_are_complete_and_excluded_from_row_number_shuffles(
    spark, tmp_path, monkeypatch
):
    records = [
        {
            "record_id": 3000 - n,
            "source": "company",
            "profile_url": url(f"p{n}" if n % 3 else "busy"),
            "comments": f"{n}a | {n}b",
        }
        for n in range(3000)
    ]
    plans, original_write = [], DataFrame.write.fget
    write_spy = property(
        lambda df: plans.append(get_query_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", write_spy)

    sync.engagement_sync(
        spark, write_tables(tmp_path, engagements=records), f"{tmp_path}/out"
    )

    shuffles = re.findall(r"Exchange\nInput (.*)\nArguments: (.*)", "".join(plans))
    row_number_inputs = [
        columns
        for columns, partitioning in shuffles
        if re.search(r"range|\(action", partitioning)
    ]
    assert len(row_number_inputs) >= 2 and not re.search(
        "comment_(urls|texts)", "".join(row_number_inputs)
    )
    items = [
        item
        for body in sent_bodies(spark, tmp_path / "out")["2-create"]
        for item in body
    ]
    assert items[0]["comment_texts"] == [
        f"{n}{suffix}" for n in range(2997, -1, -3) for suffix in "ab"
    ]


def test_csv_export_overwrites_previous_export(
    spark, awkward_dir, example_dir, tmp_path
):
    sync.engagement_csv_export(spark, awkward_dir, str(tmp_path))

    assert sync.engagement_csv_export(spark, example_dir, str(tmp_path)).count() == 3


def test_upsert_preserves_schema_and_is_idempotent(spark, awkward_dir, tmp_path):
    imports.protected_upsert(spark, awkward_dir, str(tmp_path))
    target_df = read_published(spark, f"{tmp_path}/contacts")
    source_df = clean_records(
        read_table(spark, awkward_dir, "contact_imports"), "profile_key", "import_id"
    )

    assert target_df.schema == read_table(spark, awkward_dir, "contacts").schema
    assert_same_rows(upsert(target_df, source_df), target_df)


@pytest.mark.parametrize("stop_at", [0.0, 0.4, 1.0])
def test_resumed_upsert_matches_uninterrupted_upsert(
    spark, awkward_dir, tmp_path, stop_at
):
    imports.upsert_resume_after_stop(
        spark, awkward_dir, str(tmp_path), stop_at=stop_at, batch_size=50
    )
    expected = get_sql_rows("protected_upsert", awkward_dir)

    assert_same_rows(
        read_published(spark, f"{tmp_path}/contacts").select(*expected[0]), expected
    )


def test_import_requests_include_sanitized_signals_and_omit_tags(
    spark, awkward_dir, tmp_path
):
    imports.upsert_request_batches(spark, awkward_dir, str(tmp_path))
    raw_by_id = {
        row["import_id"]: row for row in table_rows(awkward_dir, "contact_imports")
    }
    expected_by_key = {
        r["profile_key"]: raw_by_id[r["import_id"]]
        for r in get_sql_rows("clean_import_rows", awkward_dir)
    }
    expected_fields = {
        "profile_key",
        "full_name",
        "job_title",
        "company_name",
        "score",
        "signals",
    }

    for subdir, batches in sent_bodies(spark, tmp_path).items():
        for item in (item for body in batches for item in body):
            assert set(item) == expected_fields | (
                {"id"} if subdir == "1-update" else set()
            )
            assert item["signals"] == nullify_non_finite(
                expected_by_key.pop(item["profile_key"])["signals"]
            )
    assert not expected_by_key


def test_json_payloads_round_trip(spark, data_dir):
    expected = []
    for row in nullify_non_finite(table_rows(data_dir, "contact_imports")):
        import_id = row.pop("import_id")
        _ = row.pop("tags")
        if row["profile_key"] is not None:
            key_fields = {"import_id": import_id, "profile_key": row["profile_key"]}
            expected.append(
                {
                    **key_fields,
                    "payload": row,
                    "null_members": [*row.values()].count(None),
                }
            )

    payloads = collect_rows(imports.import_json_payloads(spark, data_dir))

    assert_same_rows(
        [{**row, "payload": json.loads(row["payload"])} for row in payloads], expected
    )


def test_changed_only_sync_sends_each_change_once_and_defers_rows_without_id(
    spark, awkward_dir, tmp_path
):
    baseline_dir = brute_force.copy_with_snapshots(
        awkward_dir, range(6), tmp_path / "earlier"
    )
    baseline_rows = collect_rows(
        sync.engagement_sync(spark, baseline_dir, str(tmp_path))
    )
    expected_items = list(brute_force.changed_only_sync(awkward_dir, baseline_rows))
    source_by_key = {
        row["profile_key"]: row for row in brute_force.compute_sync_values(awkward_dir)
    }
    rows_without_id = [row for row in baseline_rows if row["row_id"] is None]
    deferred_keys = {
        row["profile_key"]
        for row in rows_without_id
        if row | source_by_key[row["profile_key"]] != row
    }
    expected_contacts = brute_force.upsert_rows(
        baseline_rows, [source_by_key[item["profile_key"]] for item in expected_items]
    )
    assert deferred_keys and 0 < len(expected_items) < len(source_by_key) - len(
        deferred_keys
    )

    for items in expected_items, []:
        options = {"output_dir": str(tmp_path), "contacts_dir": f"{tmp_path}/contacts"}
        assert_same_rows(sync.changed_only_sync(spark, awkward_dir, **options), items)
        assert_same_rows(
            read_published(spark, f"{tmp_path}/contacts"), expected_contacts
        )
        pending_df = read_published(spark, f"{tmp_path}/pending")
        assert {row.profile_key for row in pending_df.collect()} == deferred_keys
    assert sent_bodies(spark, tmp_path) == {"1-update": [], "2-create": []}


def test_changed_only_sync_ignores_changes_to_protected_columns(spark, tmp_path):
    def write_inputs(subdir: str, full_name: str, comments: str) -> str:
        record = {"source": "company", "full_name": full_name, "comments": "a | b"}
        records = [{**record, "profile_url": url("ana")}]
        records += [
            {**record, "profile_url": url(k), "comments": comments}
            for k in ("bo", "cy")
        ]
        contacts = [
            {"row_id": n, "profile_key": key}
            for n, key in enumerate(["ana", "bo", "cy"])
        ]
        return write_tables(tmp_path / subdir, engagements=records, contacts=contacts)

    sync.engagement_sync(spark, write_inputs("before", "Old", "a | b"), str(tmp_path))
    options = {
        "contacts_dir": f"{tmp_path}/contacts",
        "protected": ["full_name"],
        "batch_size": 1,
    }
    changes_df = sync.changed_only_sync(
        spark, write_inputs("after", "New", "b | a"), **options
    )

    assert "full_name" not in changes_df.columns
    assert sorted(
        changes_df.select("batch_no", "row_id", "changed_columns").collect()
    ) == [
        (0, 1, ["comment_texts"]),
        (1, 2, ["comment_texts"]),
    ]
