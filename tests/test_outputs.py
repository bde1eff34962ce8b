"""Test atomic output writes, lossless round trips and use of the shared checkpoint directory."""

import csv
import json
import math
from functools import partial
from pathlib import Path
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest

from leadloom.session import run_writes_concurrently
from leadloom.sources.csv_files import read_csv, write_csv
from leadloom.sources.outputs import VersionedOutput, publish, read_published
from leadloom.sources.requests import build_request_bodies, write_requests
from leadloom.workspace import (
    materialize,
    get_checkpoint_dir,
    replace_materialized,
    temporary_steps,
)
from tests.support import assert_same_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    location = str(tmp_path)
    publish(spark.range(3), location)
    with pytest.raises(Exception, match="disk on fire"):
        publish(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('disk on fire')) AS id"
            ),
            location,
        )
    assert read_published(spark, location).count() == 3

    publish(read_published(spark, location).union(spark.range(2)), location)
    assert read_published(spark, location).count() == 5


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for num_rows in (1, 2):
        publish(spark.range(num_rows), str(tmp_path))

    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_missing_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "nothing"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")

    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_tables_are_deleted_unless_kept(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    existing_df = materialize(spark.range(3))
    with temporary_steps(spark) as keep:
        first_df = materialize(existing_df)
        second_df = replace_materialized(first_df, first_df)
        assert exists(second_df) and not exists(first_df)
        result_df = keep(second_df)

    assert exists(existing_df) and not exists(second_df) and result_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_csv_round_trips_arbitrary_text_with_spark_and_python_readers(spark, tmp_path):
    tokens = [*'",\\\r\n\t #;=é🚀 \x00\x85\ufeff', '""', "\r\n", "null", "\\N", "007"]
    rng = Random(0)

    def make_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    rows = [
        (make_text(), rng.choice([None, make_text()]), [make_text(), ""], make_text())
        for _ in range(3000)
    ]
    rows += [(None, None, [], None), ("long" * 30_000, None, None, "x")]
    df = spark.createDataFrame(
        rows, "a string, b string, items array<string>, c string"
    )
    location = str(tmp_path / "new" / "folder")

    write_csv(df, location)

    assert_same_rows(read_csv(spark, location, df.schema), df)
    parsed_rows = []
    for part_file in Path(VersionedOutput(spark, location).current()).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            parsed_rows += [(row["a"], row["c"]) for row in csv.DictReader(file)]
    assert sorted(parsed_rows) == sorted((a or "", c or "") for a, _, _, c in rows)


def test_request_body_lists_items_in_order_with_explicit_nulls(spark):
    batches_df = spark.createDataFrame(
        [(0, 1, "b", None), (0, 0, "a", 1.5)],
        "batch_no long, position int, key string, score double",
    )

    [(_, body)] = build_request_bodies(batches_df, ["key", "score"]).collect()

    assert json.loads(body) == {
        "items": [{"key": "a", "score": 1.5}, {"key": "b", "score": None}]
    }


def test_request_body_rejects_non_finite_numbers(spark):
    batches_df = spark.createDataFrame(
        [(0, 0, [1.0, math.inf])], "batch_no long, position int, weights array<double>"
    )

    with pytest.raises(Exception, match=r"root\.weights\[1\] = inf"):
        build_request_bodies(batches_df, ["weights"]).collect()


def test_update_without_id_raises_and_preserves_previous_outbox(spark, tmp_path):
    def write_update(row_id_expr: str) -> None:
        exprs = ["'update' AS action", "0 AS batch_no", "0 AS position", "'a' AS key"]
        write_requests(
            spark.range(1).selectExpr(*exprs, row_id_expr), ["key"], str(tmp_path)
        )

    write_update("id AS row_id")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="needs the id"):
        write_update("nullif(id, 0) AS row_id")

    assert set(tmp_path.rglob("*")) == paths_before


def test_concurrent_writes_finish_before_raising_and_inherit_job_group(spark):
    barrier, job_groups = Barrier(3, timeout=60), []

    def write(fails: bool) -> None:
        barrier.wait()
        if fails:
            raise OSError("disk full")
        spark.range(3).count()
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "sync")
    with pytest.raises(OSError, match="disk full"):
        run_writes_concurrently(
            spark, [partial(write, fails) for fails in (True, False, False)]
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert job_groups == ["sync", "sync"]
