"""Check that streaming jobs match batch results regardless of micro-batch splits and restarts."""

import re
import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from leadloom.plans import streams, sync, upkeep
from leadloom.session import session_settings
from leadloom.sources.outputs import VersionedOutput, publish, read_published
from leadloom.sources.schemas import TABLE_SCHEMAS
from leadloom.sources.tables import read_table, stream_table
from leadloom.streaming.downloads import ResultLoader
from leadloom.streaming.runner import deduplicate_stream, for_each_batch
from leadloom.streaming.table import BATCHES_PER_COMPACTION_KEY, BatchTable
from tests import brute_force
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    sent_bodies,
    get_sql_rows,
    table_rows,
    url,
    write_tables,
)


class LandingZone:
    """A copy of the input tables with ``streamed_tables`` replaced by empty landing directories."""

    def __init__(self, base_dir: Path, source_dir: str, *streamed_tables: str):
        self.data_dir = str(base_dir / "tables")
        self.output_dir = str(base_dir / "output")
        self._numbers = count()
        dir_names = [f"{name}.parquet" for name in streamed_tables]
        shutil.copytree(
            source_dir, self.data_dir, ignore=shutil.ignore_patterns(*dir_names)
        )
        for name in dir_names:
            Path(self.data_dir, name).mkdir()

    def deliver(self, table_name: str, rows: list[dict]) -> None:
        path = f"{self.data_dir}/{table_name}.parquet/{next(self._numbers)}.parquet"
        pq.write_table(build_arrow_table(table_name, rows), path)

    def lose_last_commit(self) -> None:
        """Delete the last commit log entry to simulate a crash between batch write and commit."""
        commits_dir = Path(self.output_dir, "progress", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_random_thirds(data_dir: str, table_name: str) -> list[list[dict]]:
    rows = table_rows(data_dir, table_name)
    Random(0).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def read_snapshot_rows(data_dir: str, *snapshots: int) -> list[dict]:
    return [
        row
        for row in table_rows(data_dir, "engagements")
        if row["snapshot_no"] in snapshots
    ]


@pytest.fixture(autouse=True)
def frequent_compaction(spark):
    with session_settings(spark, {BATCHES_PER_COMPACTION_KEY: "2"}):
        yield


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (streams.stream_engagement_totals, ["engagements"], "engagement_totals"),
        (streams.stream_message_summary, ["messages"], "message_summary"),
        (streams.stream_conversation_sessions, ["messages"], "conversation_sessions"),
        (streams.stream_review_routes, ["dispositions"], "review_routes"),
        (
            streams.stream_outreach_engagements,
            ["engagements", "dispositions"],
            "outreach_engagements",
        ),
    ],
)
def test_result_is_independent_of_micro_batch_boundaries(
    spark, awkward_dir, tmp_path, job, tables, statement
):
    landing = LandingZone(tmp_path, awkward_dir, *tables)
    assert job(spark, landing.data_dir, landing.output_dir).isEmpty()

    for batch_index in range(3):
        for name in tables:
            landing.deliver(
                name, split_into_random_thirds(awkward_dir, name)[batch_index]
            )
        result_df = job(spark, landing.data_dir, landing.output_dir)
        if batch_index == 1:
            landing.lose_last_commit()

    assert_same_rows(result_df, get_sql_rows(statement, awkward_dir))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_daily_engagement, "daily_engagement"),
        (streams.stream_new_lead_alerts, "new_lead_alerts"),
    ],
)
def test_handles_one_or_more_snapshots_per_batch(
    spark, awkward_dir, tmp_path, job, statement
):
    landing = LandingZone(tmp_path, awkward_dir, "engagements")

    for snapshots in [(1,), (2, 5), (6,)]:
        landing.deliver("engagements", read_snapshot_rows(awkward_dir, *snapshots))
        result_df = job(spark, landing.data_dir, landing.output_dir)
        landing.lose_last_commit()

    assert_same_rows(result_df, get_sql_rows(statement, awkward_dir))


def test_deduplicates_across_batches_with_same_timestamp(spark, tmp_path):
    input_dir, emitted = tmp_path / "landed", []
    input_dir.mkdir()

    def record_batch(batch_df, batch_id):
        emitted.append(sorted(row.value for row in batch_df.collect()))

    def fail_batch(batch_df, batch_id):
        raise OSError("stopped")

    def run_stream(batch_handler):
        deduplicated_df = deduplicate_stream(
            spark.readStream.text(str(input_dir)), ["value"]
        )
        for_each_batch(deduplicated_df, str(tmp_path), batch_handler)

    (input_dir / "0").write_text("ana\nbo")
    (input_dir / "1").write_text("ana")
    run_stream(record_batch)
    (input_dir / "2").write_text("ana\ncy")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(fail_batch)
    first_log, second_log = (tmp_path / "progress" / "offsets" / name for name in "01")
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    second_log.write_text(
        timestamp_re.sub(
            timestamp_re.search(first_log.read_text())[0], second_log.read_text()
        )
    )
    second_log.with_name(".1.crc").unlink(missing_ok=True)
    run_stream(record_batch)

    assert emitted == [["ana", "bo"], ["cy"]]


def test_duplicate_delivery_within_one_run_is_counted_once(
    spark, awkward_dir, tmp_path
):
    landing = LandingZone(tmp_path, awkward_dir, "dispositions")
    for _ in range(2):
        landing.deliver("dispositions", table_rows(awkward_dir, "dispositions"))

    routes_df = streams.stream_review_routes(spark, landing.data_dir, files_per_batch=1)

    assert_same_rows(routes_df, get_sql_rows("review_routes", awkward_dir))


def test_reads_input_partitioned_by_snapshot(spark, awkward_dir, tmp_path):
    engagements_df = read_table(spark, awkward_dir, "engagements")
    engagements_df.write.partitionBy("snapshot_no").parquet(
        f"{tmp_path}/engagements.parquet"
    )

    counts_df = streams.stream_daily_engagement(spark, str(tmp_path))

    assert_same_rows(counts_df, get_sql_rows("daily_engagement", awkward_dir))


def test_missing_input_dir_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_message_summary(spark, str(tmp_path / "nowhere"))


def test_late_records_are_quarantined_intact(spark, awkward_dir, tmp_path):
    streams.stream_daily_engagement(spark, awkward_dir, str(tmp_path))
    timestamped_rows = [
        row for row in get_sql_rows("parsed_records", awkward_dir) if row["seen"]
    ]
    late_ids = {
        row["record_id"]
        for row in timestamped_rows
        for other in timestamped_rows
        if other["snapshot_no"] < row["snapshot_no"]
        and other["seen"] - row["seen"] > timedelta(7)
    }

    assert_same_rows(
        BatchTable(
            spark, f"{tmp_path}/late_records", TABLE_SCHEMAS["engagements"]
        ).read(),
        [
            row
            for row in table_rows(awkward_dir, "engagements")
            if row["record_id"] in late_ids
        ],
    )


def make_snapshot_rows(snapshot_no: int, *profile_keys: str) -> list[dict]:
    base_row = {
        "snapshot_no": snapshot_no,
        "source": "company",
        "full_name": f"v{snapshot_no}",
    }
    return [
        {"record_id": 100 * snapshot_no + n, "profile_url": url(key), **base_row}
        for n, key in enumerate(profile_keys)
    ]


def summary(contacts_df) -> list[tuple]:
    return sorted(
        contacts_df.select("profile_key", "row_id", "full_name", "tags").collect()
    )


def test_incremental_sync_preserves_ids_tags_and_deletions_between_runs(
    spark, tmp_path
):
    # Synthetic response from the host API.
    response_body = '{"items": [{"id": 7, "profile_key": "bo"}]}'
    source_dir = write_tables(
        tmp_path / "given",
        contacts=[{"row_id": 1, "profile_key": "ana"}],
        host_calls=[
            {
                "call_id": 1,
                "action": "create",
                "status": 200,
                "response_body": response_body,
            }
        ],
    )
    landing = LandingZone(tmp_path, source_dir, "engagements")
    job_dirs = (landing.data_dir, landing.output_dir)
    contacts_dir = f"{landing.output_dir}/contacts"
    landing.deliver("engagements", make_snapshot_rows(2, "ana", "bo", "cy", "di", "ed"))
    streams.incremental_sync(spark, *job_dirs, contacts_dir=contacts_dir)

    upkeep.contact_id_backfill(spark, *job_dirs, contacts_dir=contacts_dir)
    edits = {"tags": F.lit("vip"), "full_name": F.lit("x")}
    publish(
        read_published(spark, contacts_dir)
        .withColumns(edits)
        .filter("profile_key <> 'di'"),
        contacts_dir,
    )
    # Corrupt snapshot 2: the next run does not need it, so it must not read these files.
    snapshot_files = list(
        Path(landing.output_dir).glob("records/snapshot_no=2/*.parquet")
    )
    original_contents = [file.read_bytes() for file in snapshot_files]
    for file in snapshot_files:
        file.write_bytes(b"damaged")
    landing.deliver(
        "engagements",
        make_snapshot_rows(3, "bo", "cy", "flo") + make_snapshot_rows(1, "ana", "di"),
    )
    second_run = summary(
        streams.incremental_sync(spark, *job_dirs, contacts_dir=contacts_dir)
    )

    assert snapshot_files and second_run == [
        ("ana", 1, "x", "vip"),
        ("bo", 7, "v3", "vip"),
        ("cy", None, "v3", "vip"),
        ("ed", None, "x", "vip"),
        ("flo", None, "v3", None),
    ]
    for file, content in zip(snapshot_files, original_contents):
        file.write_bytes(content)
    publish(
        read_published(spark, contacts_dir).filter("profile_key <> 'flo'"), contacts_dir
    )
    landing.lose_last_commit()
    landing.deliver("engagements", make_snapshot_rows(2, "ana", "bo", "cy", "di", "ed"))
    assert (
        summary(streams.incremental_sync(spark, *job_dirs, contacts_dir=contacts_dir))
        == second_run[:-1]
    )

    versions = VersionedOutput(spark, contacts_dir).folders()
    streams.incremental_sync(spark, *job_dirs, contacts_dir=contacts_dir)
    assert VersionedOutput(spark, contacts_dir).folders() == versions
    sync.engagement_sync(spark, *job_dirs, contacts_dir=contacts_dir)
    assert [item["id"] for item in sent_bodies(spark, job_dirs[1])["1-update"][0]] == [
        1,
        7,
    ]


def test_incremental_sync_upserts_all_snapshots_into_current_input_contacts(
    spark, tmp_path
):
    landing = LandingZone(tmp_path, write_tables(tmp_path / "given"), "engagements")
    landing.deliver("engagements", make_snapshot_rows(1, "ana", "bo"))
    streams.incremental_sync(spark, landing.data_dir, landing.output_dir)

    contacts = build_arrow_table(
        "contacts", [{"row_id": 5, "profile_key": "ana", "tags": "edited"}]
    )
    pq.write_table(contacts, f"{landing.data_dir}/contacts.parquet")
    result_df = streams.incremental_sync(spark, landing.data_dir, landing.output_dir)

    assert summary(result_df) == [("ana", 5, "v1", "edited"), ("bo", None, "v1", None)]


def test_sync_preserves_maintenance_between_snapshots_and_is_idempotent(
    spark, data_dir, awkward_dir, tmp_path
):
    maintenance_after = 2 if data_dir == awkward_dir else 6
    output_dir = str(tmp_path / "output")
    expected = brute_force.stream_sync_with_upkeep(
        data_dir, tmp_path, maintenance_after
    )

    for _ in range(2):
        result_df = streams.stream_sync_with_maintenance(
            spark, data_dir, output_dir, upkeep_after=maintenance_after
        )
        assert_same_rows(result_df, expected)


def test_retried_download_replaces_previous_records_even_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    landing = LandingZone(tmp_path, awkward_dir, "saved_responses")
    for batch_rows in split_into_random_thirds(awkward_dir, "saved_responses"):
        landing.deliver("saved_responses", batch_rows)
    stream_df = stream_table(
        spark, landing.data_dir, "saved_responses", files_per_batch=1
    )
    loader = ResultLoader(stream_df, landing.output_dir)

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(loader.ledger, "add", crash)
        loader.catch_up()
    loader.catch_up()

    expected_ledger = list(brute_force.stream_result_ingest(awkward_dir))
    assert_same_rows(loader.ledger.read(), expected_ledger)
    counts_df = loader.records.read().groupBy("response_id").count()
    assert dict(counts_df.collect()) == {
        f["response_id"]: f["records"] for f in expected_ledger if f["records"]
    }
    assert_same_rows(
        loader.quarantine.read().select("response_id"),
        [
            {"response_id": file["response_id"]}
            for file in expected_ledger
            if not file["readable"]
        ],
    )
