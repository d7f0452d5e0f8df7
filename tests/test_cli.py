from datetime import date
from pathlib import Path

import pytest

from tests.support import write_raw_tables, tuples
from tillhouse.cli import main
from tillhouse.jobs import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_jobs_md_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in jobs_doc] == []


def test_options_are_passed_to_job(spark, sample, tmp_path):
    assert (
        main(
            [
                "finance_payroll_sweep",
                sample,
                "--today",
                "2020-02-29",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert tuples(spark.read.parquet(str(tmp_path / "out")), "finance_date")[-1] == (
        date(2020, 2, 29),
    )


def test_accepts_conventions_as_json(spark, tmp_path):
    hire = {"employee_id": 1, "hire_date": "start 2025-06-30"}
    source_dir = write_raw_tables(tmp_path / "in", gd_hr_joins=[hire])
    options = [
        "--target",
        str(tmp_path / "out"),
        "--today",
        "2025-06-30",
        "--conventions",
        '{"clean_hr": true}',
    ]
    assert main(["warehouse_build", source_dir, *options]) == 0
    assert tuples(spark.table("analytics.dim_finance"), "active_employee_count") == [
        (1,)
    ]


def test_failed_checks_and_load_errors_return_nonzero_exit_code(spark, sample, broken):
    assert main(["source_freshness", sample, "--now", "2025-04-01"]) == 0
    assert main(["source_freshness", sample, "--now", "2026-01-01"]) == 1
    assert main(["stg_orders", broken]) == 1
