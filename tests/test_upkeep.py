"""Tests for outputs and downstream effects of ID backfill, write recovery and merge proposals."""

import json

from leadloom.operators.upkeep import merge_proposals
from leadloom.plans import sync, upkeep
from leadloom.sources.outputs import read_published
from leadloom.sources.requests import read_request_bodies
from leadloom.sources.tables import read_table
from tests import brute_force
from tests.support import sent_bodies, url, write_tables


def entry(row_id: object, key: str) -> dict:
    return {"id": row_id, "profile_key": key}


def stored(spark, path, *columns) -> set:
    return set(read_published(spark, str(path)).select(*columns).collect())


def test_sync_updates_backfilled_ids_and_defers_rows_without_id(spark, tmp_path):
    # Synthetic host responses, one of which is truncated.
    responses = [
        ("create", json.dumps({"items": [entry(7, "ana"), entry("8", "bo")]})),
        ("create", '{"items": [{"id": 8, "profile_key": "bo"}'),
        ("list", json.dumps({"results": [entry(9, "cy"), entry(5, "unknown")]})),
    ]
    data_dir = write_tables(
        tmp_path,
        engagements=[
            {"source": "company", "profile_url": url(key)}
            for key in ("ana", "bo", "cy")
        ],
        host_calls=[
            {"call_id": call_id, "action": action, "status": 200, "response_body": body}
            for call_id, (action, body) in enumerate(responses)
        ],
    )
    output_dir = tmp_path / "out"
    contacts_dir = f"{tmp_path}/out/contacts"
    sync.engagement_sync(spark, data_dir, str(output_dir))

    for _ in range(2):
        upkeep.contact_id_backfill(
            spark, data_dir, str(output_dir), contacts_dir=contacts_dir
        )
        row_ids = stored(spark, contacts_dir, "profile_key", "row_id")
        assert row_ids == {("ana", 7), ("bo", None), ("cy", 9)}
    assert stored(spark, output_dir / "pending", "profile_key") == {("bo",)}
    assert stored(spark, output_dir / "quarantine/answers", "response_body") == {
        (responses[1][1],)
    }
    assert stored(spark, output_dir / "quarantine/entries", "call_id", "position") == {
        (0, 1)
    }

    sync.engagement_sync(spark, data_dir, str(output_dir), contacts_dir=contacts_dir)
    bodies = sent_bodies(spark, output_dir)
    assert [[item["id"] for item in body] for body in bodies["1-update"]] == [[7, 9]]
    assert not bodies["2-create"]


def test_recovery_requeues_only_retryable_items_once_and_unchanged(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result_df = upkeep.failed_write_recovery(
            spark, awkward_dir, str(tmp_path), batch_size=4
        )
        outcomes = result_df.collect()
    latest_attempts = {
        key: attempts[-1]
        for key, attempts in brute_force.group_attempts_by_key(awkward_dir).items()
    }

    for subdir, bodies in sent_bodies(spark, tmp_path).items():
        retry_keys = [
            r.profile_key
            for r in outcomes
            if (r.outcome, r.action) == ("resend", subdir[2:])
        ]
        assert retry_keys and all(len(body) <= 4 for body in bodies)
        queued_items = sorted(json.dumps(item) for body in bodies for item in body)
        assert queued_items == sorted(
            json.dumps(latest_attempts[key][2]) for key in retry_keys
        )
    quarantined_items = stored(
        spark, tmp_path / "quarantine/items", "profile_key", "status", "response_body"
    )
    assert quarantined_items == {
        (
            row.profile_key,
            row.status,
            latest_attempts[row.profile_key][0]["response_body"],
        )
        for row in outcomes
        if row.outcome in ("rejected", "held")
    }
    assert ("<html>",) in stored(
        spark, tmp_path / "quarantine/requests", "request_body"
    )
    assert ("{}",) in stored(spark, tmp_path / "quarantine/keyless_items", "item")


def test_applying_merge_proposals_leaves_no_further_proposals(spark, awkward_dir):
    contacts_df = read_table(spark, awkward_dir, "contacts")
    proposals_df = merge_proposals(contacts_df)
    replaced_ids_df = proposals_df.selectExpr(
        "explode(array_append(merged_row_ids, row_id)) AS row_id"
    )
    unchanged_df = contacts_df.join(replaced_ids_df, "row_id", "left_anti")
    merged_df = unchanged_df.union(proposals_df.select(contacts_df.columns))

    assert not proposals_df.isEmpty() and merge_proposals(merged_df).isEmpty()


def test_recovery_preserves_numeric_literals_in_single_line_json(spark, tmp_path):
    # Synthetic request body.
    numbers = "[0.12345678901234567890123,1e400,-0.0,1.50,1E+2,true,null]"
    item = rf'{{"profile_key":"n1 \"7\"\t\\","":"s","nested":{{"n":{numbers}}}}}'
    body = '\n{"items": [\n' + item.replace(",", ",\r\n\t") + "]}"
    calls = [{"call_id": 1, "action": "create", "status": 429, "request_body": body}]

    upkeep.failed_write_recovery(
        spark, write_tables(tmp_path, host_calls=calls), str(tmp_path)
    )

    queued_requests = read_request_bodies(spark, f"{tmp_path}/requests").collect()
    assert queued_requests == [("create", 0, f'{{"items":[{item}]}}')]


def test_detects_host_duplicates_and_key_drift(spark, tmp_path):
    # Synthetic host responses.
    list_responses = [
        [
            entry(20, "ana"),
            entry(21, "ana"),
            entry(22, "ana"),
            entry(2, "typo"),
            entry(3, "other"),
        ],
        [
            entry(22, "cy"),
            entry(20, "ana"),
            entry(2, "bo"),
            entry(1, "ana"),
            entry(4, "typed"),
        ],
    ]
    keys = ["ana", "bo", "cy", None]
    data_dir = write_tables(
        tmp_path,
        contacts=[{"row_id": n, "profile_key": key} for n, key in enumerate(keys, 1)],
        engagements=[{"source": "company", "profile_url": url("cy")}],
        host_calls=[
            {"call_id": n, "action": "list", "status": 200}
            | {"response_body": json.dumps({"results": rows})}
            for n, rows in enumerate(list_responses)
        ],
    )

    assert upkeep.host_duplicate_rows(spark, data_dir).collect() == [
        ("ana", 20, 21, 2, 0, 0)
    ]
    assert sorted(upkeep.host_key_drift(spark, data_dir).collect()) == [
        (3, "cy", "other", 0, True, 22),
        (4, None, "typed", 1, False, None),
    ]
