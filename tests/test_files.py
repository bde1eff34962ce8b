"""Test reading directly from raw JSON files. All records are synthetic."""

import json
from datetime import datetime, timezone

import pytest

from leadloom.operators.rollup import build_rollup
from leadloom.sources import files, inbox


def save(path, value) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(value, indent=1, ensure_ascii=False), encoding="utf-8")
    return str(path)


def test_rollup_from_result_files_and_a_lead_list(spark, tmp_path):
    def make_record(text: str) -> dict:
        return {"profileUrl": "https://social.example/in/rené/", "comments": text}

    save(tmp_path / "shop" / "result-10.json", [make_record("third")])
    save(
        tmp_path / "shop" / "result-9.json",
        [make_record("first"), make_record("second")],
    )
    paths = {
        "shop": str(tmp_path / "shop"),
        "owner": save(tmp_path / "o.json", [make_record("last")]),
    }
    lead_list_path = save(
        tmp_path / "leads.json", [{"profileSlug": "ren%C3%A9", "companyId": 7}]
    )

    [person] = build_rollup(
        files.read_scrapes(spark, paths),
        files.read_lead_lists(spark, lead_list_path),
        list(paths),
        files.FILE_ORDER,
        files.FILE_ORDER,
    ).collect()

    assert person.comment_texts == ["first", "second", "third", "last"]
    assert (person.company_id, person.comments_shop, person.comments_owner) == (
        "7",
        3,
        1,
    )


def test_invalid_file_raises_error_with_filename(spark, tmp_path):
    with pytest.raises(ValueError, match="error.json"):
        files.read_lead_lists(
            spark, save(tmp_path / "error.json", {"error": "slow down"})
        )


def test_inbox_download_page_number_and_fetch_time_come_from_file_metadata(
    spark, tmp_path
):
    for download, page in [("a", 0), ("a", 1), ("a", 2), ("b", 1)]:
        body = {
            "paging": {"total": 2},
            "elements": [{"snapshotData": [{"TO": download}]}],
        }
        save(tmp_path / download / f"page {page} of inbox.json", body)

    responses_df = files.read_responses(spark, str(tmp_path), "inbox")

    messages_df = inbox.inbox_messages(inbox.parse_inbox_pages(responses_df))
    assert sorted(messages_df.select("recipient_name", "page_no").collect()) == [
        ("a", 0),
        ("a", 1),
    ]
    age = datetime.now(timezone.utc) - responses_df.first().fetched_at.replace(
        tzinfo=timezone.utc
    )
    assert 0 <= age.total_seconds() < 600
