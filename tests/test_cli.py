"""Tests for the command-line interface."""

import pytest

from rollbook import cli
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "largest_cohorts",
            "--data-dir",
            odd_dir,
            "--places",
            "2",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path).select("place")) == [(1,), (2,)]


def test_result_is_printed_and_published(warehouse, odd_dir, capsys):
    cli.main(
        [
            "clean_opportunities",
            "--data-dir",
            odd_dir,
            "--warehouse-dir",
            warehouse.root,
        ]
    )
    assert "Data Intern" in capsys.readouterr().out and warehouse.has("opportunities")


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "etl_master_refresh" in capsys.readouterr().out
