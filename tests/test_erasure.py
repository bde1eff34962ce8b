"""Test the outputs that erasure writes, replaces and reports. All test data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadloom.operators import erasure
from leadloom.plans import review, sync
from leadloom.plans.privacy import PERSONAL_TABLES, person_erasure
from leadloom.sources.csv_files import read_csv
from leadloom.sources.outputs import VersionedOutput, read_published
from tests.brute_force import owners, find_record_lists
from tests.support import collect_rows, sent_bodies, table_rows, url, write_tables


def listed(spark, output_dir, name: str) -> set:
    rows = read_published(spark, f"{output_dir}/erasure/{name}").collect()
    return {tuple(row) if len(row) > 1 else row[0] for row in rows}


def get_erasure_subjects(data_dir: str) -> set[str]:
    return set().union(*map(owners, table_rows(data_dir, "erasure_requests")))


def canonicalize_rows(rows) -> list[str]:
    return sorted(map(repr, rows))


def parsed(body: str | None, subjects: set[str] = frozenset()) -> object:
    """Parse a body and redact the subjects' records. Return invalid JSON unchanged."""
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return body
    for records in find_record_lists(value):
        placeholder = {} if records is value else None
        records[:] = [
            placeholder if isinstance(r, dict) and owners(r) & subjects else r
            for r in records
        ]
    return value


def test_erasure_removes_only_subject_records_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    subjects = get_erasure_subjects(awkward_dir)
    expected_unreadable = set()
    original_files = {file: file.read_bytes() for file in Path(awkward_dir).iterdir()}

    person_erasure(spark, awkward_dir, str(tmp_path))

    cleaned_dir = VersionedOutput(spark, f"{tmp_path}/tables").current()
    for name, body_columns in PERSONAL_TABLES.items():
        rows, cleaned_rows = table_rows(awkward_dir, name), table_rows(
            cleaned_dir, name
        )
        retained_rows = [row for row in rows if not owners(row) & subjects]
        assert canonicalize_rows(
            row | {c: parsed(row[c]) for c in body_columns} for row in cleaned_rows
        ) == (
            canonicalize_rows(
                row | {c: parsed(row[c], subjects) for c in body_columns}
                for row in retained_rows
            )
        )
        malformed = [
            (row, c)
            for row in rows
            for c in body_columns
            if row[c] and parsed(row[c]) is row[c]
        ]
        expected_unreadable |= {
            (name, next(iter(row.values())), c) for row, c in malformed
        }
    assert listed(spark, tmp_path, "unreadable_bodies") == expected_unreadable != set()
    for table, column in ("contacts", "row_id"), ("crm_people", "crm_id"):
        erased_ids = {
            row[column]
            for row in table_rows(awkward_dir, table)
            if owners(row) & subjects
        }
        assert listed(spark, tmp_path, f"{column}s") == erased_ids != set()
    assert original_files == {
        file: file.read_bytes() for file in Path(awkward_dir).iterdir()
    }
    rerun_df = person_erasure(spark, cleaned_dir, requests_dir=awkward_dir)
    assert {row.removed for row in rerun_df.collect()} == {0}


@pytest.fixture
def example_dir(tmp_path):
    ana = r'{"profile_key": "Ana?x"}'
    bo = '{"profileSlug":"bo","n":[1e400,0.10,"1"]}'
    message = f'{{"RECIPIENT PROFILE URLS": "{url("bo")}, {url("ana")}/"}}'
    bodies = [
        f' [{ana}, "{{", {bo}, [{ana}], {ana}]\n',
        f'{{"items": [{bo}, {ana}], "results": {ana}, "next": "n\\"", "count": 1.0}}',
        f'{{"elements": [7, {{"snapshotData": [{bo}]}}, {{"snapshotData": [{message}, {bo}]}}]}}',
        f'[ {bo}, {{"fullName": "ana", "profile_key": ["ana"]}} ]',
        f"[{ana}, ",
        '"ana"',
    ]
    rekeyed_rows = [(0, "ana"), (0, "bo"), (1, "bo"), (1, "ana")]
    list_response = json.dumps(
        {"results": [{"id": n, "profile_key": key} for n, key in rekeyed_rows]}
    )
    return write_tables(
        tmp_path / "given",
        saved_responses=[
            {"response_id": n, "body": body} for n, body in enumerate(bodies)
        ],
        host_calls=[
            {
                "call_id": 1,
                "action": "list",
                "status": 200,
                "response_body": list_response,
            }
        ],
        erasure_requests=[{"request_id": 1, "profile_url": url("ana")}],
    )


def test_redacted_body_preserves_other_values_and_positions(
    spark, example_dir, tmp_path
):
    original_bodies = [
        row["body"] for row in table_rows(example_dir, "saved_responses")
    ]
    bo = '{"profileSlug":"bo","n":[1e400,0.10,"1"]}'
    non_record = '{"profile_key":"Ana?x"}'

    report_df = person_erasure(spark, example_dir, str(tmp_path))

    rows = table_rows(
        VersionedOutput(spark, f"{tmp_path}/tables").current(), "saved_responses"
    )
    assert [
        row["body"] for row in sorted(rows, key=lambda row: row["response_id"])
    ] == [
        f'[{{}},"{{",{bo},[{non_record}],{{}}]',
        f'{{"items":[{bo},null],"results":{non_record},"next":"n\\"","count":1.0}}',
        f'{{"elements":[7,{{"snapshotData":[{bo}]}},{{"snapshotData":[null,{bo}]}}]}}',
        *original_bodies[3:],
    ]
    assert report_df.filter("table_name = 'saved_responses'").first()[2:] == (4, 6)
    assert listed(spark, tmp_path, "unreadable_bodies") == {
        ("saved_responses", 4, "body")
    }
    assert listed(spark, tmp_path, "unstored_row_ids") == {1}


def test_tables_are_not_published_when_subject_data_remains(
    spark, example_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        erasure, "without_records", lambda body_column, _: F.col(body_column)
    )

    with pytest.raises(RuntimeError, match="still in host_calls, saved_responses"):
        person_erasure(spark, example_dir, str(tmp_path))

    assert not VersionedOutput(spark, f"{tmp_path}/tables").versions()


def test_erasure_replaces_previous_outputs_and_lists_outdated_versions(
    spark, awkward_dir, tmp_path
):
    def read_outputs() -> dict[str, list[dict]]:
        bodies = sent_bodies(spark, tmp_path)
        return {
            **{
                n: collect_rows(read_csv(spark, f"{tmp_path}/{n}"))
                for n in ("export", "report")
            },
            "contacts": collect_rows(read_published(spark, f"{tmp_path}/contacts")),
            **{
                action: [item for body in bodies[action] for item in body]
                for action in bodies
            },
        }

    sync.engagement_sync(spark, awkward_dir, str(tmp_path), batch_size=5)
    review.lead_report(spark, awkward_dir, str(tmp_path))
    before = read_outputs()
    subjects = get_erasure_subjects(awkward_dir)
    versions = {folder.name for folder in tmp_path.glob("*/v*")}

    person_erasure(spark, awkward_dir, str(tmp_path), batch_size=5)

    for name, rows in read_outputs().items():
        retained_rows = [row for row in before[name] if not owners(row) & subjects]
        assert canonicalize_rows(rows) == canonicalize_rows(retained_rows) and 0 < len(
            retained_rows
        ) < len(before[name])
    outdated = list(map(Path, listed(spark, tmp_path, "outdated_folders")))
    assert {folder.name for folder in outdated} == versions and all(
        map(Path.exists, outdated)
    )
