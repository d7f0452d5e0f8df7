"""Tests for persistent catalog objects: intermediate views, the default table location, and the data dictionary."""

from datetime import date

import pytest
from tests.support import assert_matches_sql, assert_same_rows, write_raw_tables
from tillhouse.dates import TODAY
from tillhouse.marts.conventions import CORRECTED
from tillhouse.marts.definitions import MARTS, build_mart
from tillhouse.plans.layers import intermediate_layer_views
from tillhouse.plans.publishing import dim_employee
from tillhouse.quality.outcome import overall_status
from tillhouse.quality.tables import dq_report
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import create_scratch_dir


@pytest.fixture
def unpublished(spark, tmp_path):
    """Clear published tables from the catalog. The schema is relocated first, as dropping it deletes its directory."""
    spark.sql("CREATE SCHEMA IF NOT EXISTS analytics")
    spark.sql(f"ALTER SCHEMA analytics SET LOCATION '{tmp_path}/nowhere'")
    spark.sql("DROP SCHEMA analytics CASCADE")


def test_mart_views_are_visible_in_new_session_despite_load_errors(spark, broken):
    intermediate_layer_views(spark, broken)
    new_session = spark.newSession()
    assert new_session.conf.get("spark.sql.globalTempDatabase") == "global_temp"
    for name, mart in MARTS.items():
        view = f"intermediate.{mart.view}"
        assert new_session.catalog.getTable(view).tableType == "VIEW"
        assert (
            new_session.table(view).dtypes
            == build_mart(name, load_shop(spark, broken), TODAY).dtypes
        )
        assert_matches_sql(new_session.table(view), name, broken)


def test_views_apply_same_conventions_as_tables(spark, messy):
    intermediate_layer_views(spark, messy, conventions=CORRECTED)
    for name in ("dim_client", "dim_sku", "dim_finance"):
        expected_df = build_mart(name, load_shop(spark, messy), TODAY, CORRECTED)
        assert_same_rows(
            spark.table(f"intermediate.{MARTS[name].view}").collect(),
            expected_df.collect(),
        )


def test_views_reflect_new_rows_and_use_current_date_when_today_is_none(
    spark, tmp_path
):
    expenses = [
        {"expense_date": day, "expense_type": "hr", "expense_amount": "1"}
        for day in ("2025-01-01", "2999-01-01")
    ]
    source_dir = write_raw_tables(tmp_path, gd_expenses=expenses[:1])
    intermediate_layer_views(spark, source_dir, today=None)
    max_date_query = (
        "SELECT max(finance_date), current_date() FROM intermediate.int_finance"
    )
    assert spark.sql(max_date_query).first()[0] == date(2025, 1, 1)
    write_raw_tables(source_dir, gd_expenses=expenses[1:])
    max_date, today = spark.sql(max_date_query).first()
    assert max_date == today


def test_tables_default_to_warehouse_dir_and_scratch_run_leaves_catalog_unchanged(
    spark, unpublished, messy, empty
):
    published_count = dim_employee(spark, messy).count()
    dim_employee(spark, empty, create_scratch_dir(spark))
    employee_df = spark.table("analytics.dim_employee")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    assert employee_df.count() == published_count > 0 and all(
        warehouse_dir.removeprefix("file:") in file for file in employee_df.inputFiles()
    )


def test_dq_report_publishes_input_once_then_checks_stored_tables(
    spark, unpublished, empty, tmp_path
):
    dim_employee(spark, empty, tmp_path / "home")
    source_dir = write_raw_tables(tmp_path / "in", gd_hr_joins=[{"employee_id": 1}])
    assert overall_status(dq_report(spark, source_dir)) == "pass"
    write_raw_tables(source_dir, gd_hr_joins=[{"employee_id": 1}])
    report_df = dq_report(spark, source_dir)
    assert overall_status(report_df) == "pass"
    assert all(f"{tmp_path}/home/analytics/" in file for file in report_df.inputFiles())
    dim_employee(spark, source_dir)
    assert overall_status(dq_report(spark, source_dir)) == "fail"
