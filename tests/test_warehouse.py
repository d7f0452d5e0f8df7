import json
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    write_raw_tables,
    get_file_mtimes,
    run_reference_sql,
    tuples,
)
from tillhouse.dates import CHECKED_AT, TODAY
from tillhouse.marts.conventions import CORRECTED
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.finance import CalendarFullWarning
from tillhouse.plans.backfill import MonthlyOrders, fact_order_month_backfill
from tillhouse.plans.extract import Extract, session_sample_extract
from tillhouse.plans.publishing import (
    dim_finance,
    fact_order,
    resume_build,
    warehouse_build,
)
from tillhouse.plans.restatement import finance_restatement
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.freshness import WEB_THRESHOLDS, source_freshness
from tillhouse.quality.outcome import overall_status
from tillhouse.quality.tables import (
    detect_schema_drift,
    dq_consistency,
    dq_failing_keys,
    dq_report,
    schema_drift,
)
from tillhouse.sources.declared import SYNCED_AT_COLUMN, WEB_TABLES
from tillhouse.sources.parquet import MissingColumnError, read_source
from tillhouse.staging.base import BASE_VIEWS
from tillhouse.staging.load_errors import LoadErrorWarning, report_load_errors
from tillhouse.staging.shop import load_shop


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory):
    target = tmp_path_factory.mktemp("warehouse")
    assert all(row.published for row in warehouse_build(spark, messy, target).collect())
    return target


def test_all_three_layers_can_be_queried_by_name(spark, messy, built):
    for name, mart in MARTS.items():
        assert_matches_sql(spark.table(f"analytics.{name}"), name, messy)
        assert (
            spark.table(f"intermediate.{mart.view}").dtypes
            == spark.table(f"analytics.{name}").dtypes
        )
    assert_matches_sql(spark.table("intermediate.int_sku"), "dim_sku", messy)
    assert_matches_sql(spark.table("base.base_orders"), "stg_orders", messy)
    assert all(
        spark.catalog.getTable(f"base.{view.name}").tableType == "VIEW"
        for view in BASE_VIEWS
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("analytics.fact_order")
    )


def test_dim_finance_is_stored_in_date_order(built):
    files = sorted(get_file_mtimes(built / "analytics" / "dim_finance"))
    days = [
        day for file in files for day in pq.read_table(file)["finance_date"].to_pylist()
    ]
    assert days == sorted(days) and days[-1] == TODAY


def test_dq_checks_read_published_tables_without_modifying_them(
    spark, messy, empty, built, tmp_path
):
    mtimes_before = get_file_mtimes(built / "analytics")
    for job in (dq_report, dq_failing_keys, dq_failing_keys, schema_drift):
        assert_matches_sql(job(spark, empty, built), job.__name__, messy)
    assert overall_status(dq_report(spark, empty, built)) == "fail"
    assert overall_status(dq_report(spark, empty, tmp_path)) == "pass"
    assert get_file_mtimes(built / "analytics") == mtimes_before


def test_consistency_check_allows_orphans_and_fails_on_stale_table(spark, tmp_path):
    orders = [{"order_id": 1, "session_id": 1}, {"order_id": 2, "session_id": 404}]
    source_dir = write_raw_tables(
        tmp_path / "in",
        web_orders=orders,
        web_sessions=[{"session_id": 1, "client_id": "a"}],
    )
    assert overall_status(dq_consistency(spark, source_dir, tmp_path / "out")) == "pass"

    write_raw_tables(
        source_dir,
        web_orders=[{"tax_rate": "7%"}],
        web_sessions=[{"session_id": 2, "client_id": "b"}],
    )
    with pytest.warns(LoadErrorWarning):
        Warehouse(spark, tmp_path / "out").refresh(
            source_dir, TODAY, ["fact_session", "dim_client"]
        )
    failed_df = dq_consistency(spark, source_dir, tmp_path / "out").filter(
        "status = 'fail'"
    )
    assert tuples(failed_df, "model", "against") == [
        ("dim_client", "latest refresh"),
        ("fact_session", "dim_client"),
    ]


def test_single_table_build_uses_given_conventions(spark, tmp_path):
    tables = {
        "web_orders": [{"order_id": 1}],
        "gd_returns": [{"order_id": "1", "is_refunded": "true"}],
    }
    result_df = fact_order(
        spark, write_raw_tables(tmp_path / "in", **tables), tmp_path / "out", CORRECTED
    )
    assert tuples(result_df, "is_refunded_flag") == [(1,)]


def test_warns_when_date_spine_hits_row_limit_before_today(spark, tmp_path):
    hires = [
        {"employee_id": 1, "hire_date": "1990-01-01"},
        {"employee_id": 2, "hire_date": "2025-01-01"},
    ]
    with pytest.warns(CalendarFullWarning, match="2017-05-18"):
        assert (
            dim_finance(
                spark,
                write_raw_tables(tmp_path / "in", gd_hr_joins=hires),
                tmp_path / "out",
            ).count()
            == 10_000
        )


def test_schema_drift_reports_undocumented_columns_and_ignores_case(spark):
    df = spark.sql("SELECT 1 AS Known, NULL AS extra")
    expected = [
        ("t", "extra", "undocumented", 1),
        ("t", "gone", "missing", None),
        ("t", "known", "ok", 0),
    ]
    assert tuples(detect_schema_drift("t", df, ["KNOWN", "gone"])) == expected


def test_load_error_blocks_publishing_of_dependent_tables_only(spark, tmp_path):
    source_dir = write_raw_tables(tmp_path / "in", **generate_messy_tables(3))
    warehouse = Warehouse(spark, tmp_path / "out")
    table_names = ["fact_session", "dim_client"]
    assert not warehouse.refresh(source_dir, TODAY, table_names).failed
    clients_before = run_reference_sql("dim_client", source_dir)

    write_raw_tables(
        source_dir,
        web_orders=[{"order_id": 1, "tax_rate": "7%"}],
        web_sessions=[{"session_id": 9999, "client_id": "new"}],
    )
    with pytest.warns(LoadErrorWarning, match="web_orders.tax_rate"):
        refresh = warehouse.refresh(source_dir, TODAY, table_names)

    assert refresh.failed and refresh.held_back == ["dim_client"]
    assert json.loads((tmp_path / "out/runs/00000002-outcome.json").read_text())[
        "failed"
    ]
    assert_same_rows(spark.table("analytics.dim_client").collect(), clients_before)
    assert_matches_sql(
        spark.table("analytics.fact_session"), "fact_session", source_dir
    )
    assert_matches_sql(refresh.rows["dim_client"], "dim_client", source_dir)


def test_load_errors_count_only_invalid_values(spark, tmp_path):
    expenses = [
        ("hr", "12-15"),
        ("hr", "100000000"),
        ("hr", "$5"),
        (" ", "n/a"),
        ("hr", " "),
    ]
    tables = {
        "web_item_views": [
            {"add_to_cart_quantity": value, "price_per_unit": value}
            for value in (1, None, 1e16, float("nan"))
        ],
        "web_orders": [
            {"tax_rate": rate, "shipping_cost": "free"} for rate in (None, ".06", "")
        ],
        "gd_expenses": [
            {"expense_type": expense_type, "expense_amount": amount}
            for expense_type, amount in expenses
        ],
    }
    with pytest.warns(LoadErrorWarning):
        errors = report_load_errors(
            load_shop(spark, write_raw_tables(tmp_path, **tables)), tables
        )
    counts = {error.column: error.rows for error in errors}
    assert counts == {
        "add_to_cart_quantity": 1,
        "price_per_unit": 2,
        "tax_rate": 1,
        "expense_amount": 2,
    }


def test_missing_column_fails_before_any_write(spark, tmp_path):
    quits_path = tmp_path / "in" / "gd_hr_quits.parquet"
    quits_path.parent.mkdir()
    pq.write_table(pa.table({"employee_id": [1]}), quits_path)
    with pytest.raises(MissingColumnError, match="gd_hr_quits.*quit_date"):
        warehouse_build(spark, write_raw_tables(tmp_path / "in"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_failed_refresh_resumes_with_missing_tables(spark, tmp_path):
    class FailingWarehouse(Warehouse):
        def write(self, name, df):
            failing_col = F.expr(
                "if(client_id = '500', raise_error('power cut'), total_orders)"
            )
            return super().write(
                name,
                (
                    df.withColumn("total_orders", failing_col)
                    if name == "dim_client"
                    else df
                ),
            )

    source_dir = write_raw_tables(tmp_path / "in", **generate_messy_tables(4))
    target = tmp_path / "out"
    with pytest.raises(PySparkException, match="power cut"):
        FailingWarehouse(spark, target).refresh(source_dir, TODAY, one_at_a_time=True)
    warehouse = Warehouse(spark, target)
    assert [name for name in MARTS if warehouse.table(name).exists()] == [
        "dim_employee",
        "fact_session",
        "fact_order",
    ]

    def resume_and_get_run_ids():
        run_id_by_table = dict(
            tuples(
                resume_build(spark, source_dir, target), "table_name", "built_in_run"
            )
        )
        return [run_id_by_table[name] for name in MARTS]

    assert resume_and_get_run_ids() == [1, 1, 1, 2, 2, 2]
    for name in MARTS:
        assert_matches_sql(warehouse.table(name).read(), name, source_dir)
    mtimes_after_resume = get_file_mtimes(target)
    assert (
        resume_and_get_run_ids() == [1, 1, 1, 2, 2, 2]
        and get_file_mtimes(target) == mtimes_after_resume
    )
    write_raw_tables(source_dir, web_page_views=[{"session_id": 1}])
    assert resume_and_get_run_ids() == [1, 4, 1, 2, 2, 2]


def test_backfill_is_idempotent_and_writes_only_target_partition(
    spark, messy, tmp_path
):
    fact_order_month_backfill(spark, messy, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        fact_order_month_backfill(spark, messy, tmp_path),
        "fact_order_month_backfill",
        messy,
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        file.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    } == {"order_month=2024-11-01"}


def test_backfill_clears_partition_when_its_orders_move_to_another_month(
    spark, tmp_path
):
    initial_orders = [{"order_id": 1, "order_at": "2024-11-01"}, {"order_id": 2}]
    source_dir = write_raw_tables(tmp_path / "in", web_orders=initial_orders)
    orders = MonthlyOrders(spark, tmp_path / "out")
    orders.store(load_shop(spark, source_dir))
    write_raw_tables(source_dir, web_orders=[{"order_id": 1, "order_at": "2024-10-31"}])
    orders.backfill(load_shop(spark, source_dir), date(2024, 11, 15))
    assert tuples(orders.table.read(), "order_id", "order_month") == [("2", None)]


def test_restatement_preserves_closed_period_figures(spark, tmp_path):
    expense = {
        "expense_date": "2024-11-30",
        "expense_type": "hr",
        "expense_amount": "5",
        SYNCED_AT_COLUMN: "2024-11-30",
    }
    source_dir = write_raw_tables(tmp_path / "in", gd_expenses=[expense])
    assert finance_restatement(spark, source_dir, tmp_path / "out").isEmpty()
    write_raw_tables(source_dir, gd_expenses=[expense])
    restated_df = finance_restatement(spark, source_dir, tmp_path / "out")
    assert tuples(restated_df, "closed_costs", "current_costs", "profit_change") == [
        (5, 10, -5)
    ]


def test_extract_samples_complete_sessions_deterministically_by_id(
    spark, sample, tmp_path
):
    sampled_rows = tuples(session_sample_extract(spark, sample, tmp_path))
    sampled_ids = [int(row[0]) for row in sampled_rows]
    conn = connect_duckdb(sample)
    population = {
        key
        for table in WEB_TABLES
        for (key,) in conn.sql(f"SELECT session_id FROM {table}").fetchall()
    } - {None}
    assert abs(len(sampled_ids) - 0.1 * len(population)) <= 1.5 * len(population) ** 0.5
    for col_index, table in enumerate(WEB_TABLES, start=1):
        expected = conn.sql(
            f"FROM {table} WHERE session_id IN {tuple(sampled_ids)}"
        ).fetchall()
        assert_same_rows(
            read_source(spark, Extract(spark, tmp_path).source_dir(), table).collect(),
            expected,
        )
        assert sum(row[col_index] for row in sampled_rows) == len(expected)

    other_source_dir = write_raw_tables(
        tmp_path / "other",
        web_orders=[{"session_id": key} for key in [None, *population]],
    )
    assert tuples(session_sample_extract(spark, other_source_dir), "session_id") == [
        row[:1] for row in sampled_rows
    ]


def test_extract_can_be_regenerated_after_failed_run(spark, tmp_path):
    source_dir = write_raw_tables(
        tmp_path / "in", web_orders=[{"session_id": key} for key in range(50)]
    )
    assert session_sample_extract(spark, source_dir, tmp_path, share=0.0).isEmpty()
    extract = Extract(spark, tmp_path)
    previous_dir = extract.source_dir()
    with pytest.raises(PySparkException, match="disk full"):
        extract.replace(
            {
                "web_orders": spark.range(1).selectExpr(
                    "int(raise_error('disk full')) AS session_id"
                )
            }
        )
    assert extract.source_dir() == previous_dir
    assert session_sample_extract(spark, source_dir, tmp_path, share=1.0).count() == 50


@pytest.mark.parametrize(
    "age, status",
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(days=1), "pass"),
        (timedelta(days=1, microseconds=1), "warn"),
        (timedelta(days=3), "warn"),
        (timedelta(days=3, microseconds=1), "error"),
    ],
)
def test_freshness_threshold_triggers_only_when_exceeded(spark, tmp_path, age, status):
    source_dir = write_raw_tables(
        tmp_path,
        web_orders=[{SYNCED_AT_COLUMN: CHECKED_AT - age}],
        web_sessions=[{SYNCED_AT_COLUMN: CHECKED_AT}],
    )
    report_df = source_freshness(
        spark,
        source_dir,
        limits={"web_orders": WEB_THRESHOLDS, "web_sessions": WEB_THRESHOLDS},
    )
    assert overall_status(report_df) == status
