"""Tests for the command-line interface."""

from datetime import date, datetime, timezone

import pytest

from sportello.cli import build_parser, main
from sportello.jobs import discover_jobs
from tests.support import assert_matches_definition


def test_job_reads_source_and_writes_target_and_output(
    spark, awkward, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    options = ["--source", awkward, "--target", warehouse.root, "--output", output_path]
    main(["package_performance_rebuild", "--as-of", "2024-08-30", *options])
    assert warehouse.exists("dm_pacchetto_performance")
    assert_matches_definition(
        spark.read.parquet(output_path), "package_performance_rebuild", awkward
    )


def test_as_of_date_defaults_to_today():
    before = datetime.now(timezone.utc).date()
    as_of = (
        build_parser().parse_args(["customer_account_kpis", "--source", "raw"]).as_of
    )
    assert (
        isinstance(as_of, date) and before <= as_of <= datetime.now(timezone.utc).date()
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
