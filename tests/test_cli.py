"""Test running jobs from the command line."""

import pytest

from leadloom import cli
from leadloom.jobs import discover_jobs
from leadloom.sources.outputs import read_published


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_publishes_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = ["--data-dir", awkward_dir, "--result-dir", str(tmp_path)]

    cli.main(
        [
            "upsert_request_batches",
            *path_args,
            "--batch-size",
            "7",
            "--protected",
            "score",
        ]
    )

    items_df = read_published(spark, str(tmp_path))
    assert "tags" in items_df.columns and "score" not in items_df.columns
    assert items_df.agg({"batch_size": "max"}).first() == (7,)
