"""Tests for the command-line interface."""

import datetime

import pytest

from cubeloom.cli import main
from cubeloom.jobs import discover_jobs
from tests.support import make_cell, make_entry, collect_sorted_rows, version


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in discover_jobs() if name not in help_text] == []


def test_options_are_passed_to_job(spark, extracts, tmp_path):
    folder = extracts(
        cube_analyse=[make_cell(4, "Budget"), make_cell(5, "Budget", periode="2025-04")]
    )
    output_path = str(tmp_path / "answer")
    options = [
        "--measure",
        "Budget",
        "--last-month",
        "2025-03",
        "--output",
        output_path,
    ]
    assert main(["governed_question", folder, *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "imputation", "total"
    ) == [("P1", 4)]


def test_governed_question_defaults_to_current_version(spark, extracts, tmp_path):
    current_year = datetime.date.today().year
    versions = [
        version(f"{year}-01") for year in range(current_year - 1, current_year + 2)
    ]
    cells = [
        make_cell(v["annee"], version_fpm=v["child"], periode=v["currentmonth"])
        for v in versions
    ]
    folder = extracts(cube_analyse=cells, dim_version_fpm=versions)
    output_path = str(tmp_path / "answer")
    assert main(["governed_question", folder, "--output", output_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "total") == [
        (current_year,)
    ]


@pytest.mark.usefixtures("spark")
def test_streaming_job_runs_and_prints_result(extracts, capsys):
    folder = extracts(cube_updates=[make_entry(1, 0, 123.5)])
    assert main(["stream_latest_cells", folder, "--files-per-batch", "1"]) == 0
    assert "123.5" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_known_error_prints_message_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert (
        main(
            ["adhoc_sql", str(tmp_path), "--built", "absent", "--statement", "SELECT 1"]
        )
        == 1
    )
    assert "absent.analyse is not built" in capsys.readouterr().err
