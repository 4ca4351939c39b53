"""Tests for the command-line interface."""

import pytest

from polyloom import cli
from polyloom.jobs.registry import discover_jobs
from polyloom.streaming.runner import Pacing


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_parses_arguments_by_parameter_type():
    settings = [
        "output=2025",
        "more_than=5",
        "horizon=7 days",
        'pacing={"files_per_batch": 2}',
    ]
    assert cli.parse_job_arguments(discover_jobs()["error_burst_alerts"], settings) == {
        "output": "2025",
        "more_than": 5,
        "horizon": "7 days",
        "pacing": Pacing(files_per_batch=2),
    }


def test_unknown_argument_error_lists_valid_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_pages", "--data", "anywhere", "--set", "size=3"])
    assert "top_pages takes limit, not size" in capsys.readouterr().err


def test_run_saves_result(spark, sample_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output_path = str(tmp_path / "pages.parquet")
    cli.main(
        [
            "run",
            "top_pages",
            "--data",
            sample_shop,
            "--set",
            "limit=2",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 2
