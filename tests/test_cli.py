"""Tests for the CLI, run in the shared test Spark session."""

import os
import uuid

import pytest

from forecourt.cli import build_parser
from tests.builders import write_upload_files


@pytest.fixture
def forecourt(spark, capsys):
    def invoke(*argv: str) -> str:
        args = build_parser().parse_args(argv)
        args.command(spark, args)
        return capsys.readouterr().out

    return invoke


def test_runs_with_relative_root_are_queryable_from_another_database(
    forecourt, tmp_path
):
    def make_deployment_args() -> list[str]:
        return [
            "--root",
            os.path.relpath(tmp_path / "prices"),
            "--database",
            f"cli_{uuid.uuid4().hex}",
        ]

    for run_date, price in (("2024-01-01", 100), ("2024-01-02", 104)):
        upload_dir = write_upload_files(
            tmp_path / "up", {"a.csv": f"make,country,price\nKia,KR,{price}"}
        )
        output = forecourt(
            "run",
            *make_deployment_args(),
            "--uploads",
            upload_dir,
            "--run-date",
            run_date,
            "--threshold-pct",
            "3",
        )
    assert "|Kia |KR     |104.0    |100.0         |4.0       |" in output

    statement = "SELECT sum(price + avg_price) FROM landing JOIN summary USING (make) WHERE make = :make"
    assert "412.0" in forecourt(
        "sql", statement, "--parameter", "make", "Kia", *make_deployment_args()
    )


def test_run_in_place_with_custom_csv_dialect(forecourt, tmp_path):
    options = [
        "--root",
        str(tmp_path / "prices"),
        "--database",
        f"cli_{uuid.uuid4().hex}",
        "--csv-option",
        "sep",
        ";",
    ]
    for run_date, price in (("2024-01-01", 100), ("2024-01-02", 200)):
        upload_dir = write_upload_files(
            tmp_path / "up",
            {f"{run_date}/a.csv": f"price;country;make;model\n{price};KR;Kia;GT"},
        )
        output = forecourt(
            "run-in-place", *options, "--uploads", upload_dir, "--run-date", run_date
        )
    assert "|Kia |KR     |150.0    |100.0         |50.0      |" in output


def test_query_exports_results_to_csv(forecourt, sample_dir, tmp_path):
    forecourt(
        "query",
        "price_movers_preview",
        "--data-dir",
        sample_dir,
        "--results-path",
        str(tmp_path),
    )
    exported_csv = next((tmp_path / "price_movers_preview").glob("*.csv")).read_text()
    assert exported_csv.startswith("make,country,avg_price,prev_avg_price,pct_change\n")


def test_query_accepts_only_known_arguments(forecourt, sample_dir):
    command = ("query", "daily_snapshot", "--data-dir", sample_dir, "--set")
    assert "2030-05-06" in forecourt(*command, "run_date", "2030-05-06")
    with pytest.raises(ValueError, match="no optional argument"):
        forecourt(*command, "colour", "red")


def test_summary_path_is_required(forecourt):
    with pytest.raises(ValueError, match="summary_path is required"):
        forecourt("repair")
