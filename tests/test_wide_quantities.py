"""Tests for quantities of up to 38 digits. Decimal overflow fails a job only if it affects an output value."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from tests.support import write_raw_tables, tuples
from tillhouse.jobs import all_jobs
from tillhouse.plans.publishing import fact_order, fact_session
from tillhouse.sketches.order_values import approx_order_value_quantiles

JOBS_USING_QUANTITIES = """
    warehouse_build intermediate_layer_views fact_order_month_backfill finance_restatement schema_drift
    convention_impact fact_order_merge fact_session_merge dim_sku_merge order_joined order_is_refunded sku_item_orders
    sku_item_orders_returns sku_sales_counted_once top_skus_monthly order_revenue_allocation stream_abandoned_carts
    revenue_reconciliation sku_demand_forecast session_conversion_model order_return_model order_anomaly_scores
""".split()


def cart(session_id, *quantities, price=1.0):
    view = {
        "session_id": session_id,
        "item_name": "stray",
        "item_view_at": "2030-01-01",
        "price_per_unit": price,
    }
    return [{**view, "add_to_cart_quantity": quantity} for quantity in quantities]


def test_totals_beyond_64_bits_are_exact_despite_overflow_in_other_sessions(
    spark, tmp_path
):
    views = (
        cart(1, 1e19, 1) + cart(2, 1e19, -1e19, 3) + cart(404, 9e37, 9e37, price=5.0)
    )
    source_dir = write_raw_tables(
        tmp_path,
        web_orders=[{"session_id": 1}],
        web_sessions=[{"session_id": 2}],
        web_item_views=views,
    )
    assert tuples(
        fact_order(spark, source_dir), "total_units_ordered", "gross_item_revenue"
    ) == [(10**19 + 1,) * 2]
    assert tuples(fact_session(spark, source_dir), "total_add_to_cart_quantity") == [
        (3,)
    ]


@pytest.mark.parametrize(
    "views",
    [cart(1, 9e37, 9e37, price=None), cart(1, 1, 9e37)],
    ids=["units", "revenue"],
)
def test_output_sum_overflow_fails_run_and_preserves_table(spark, tmp_path, views):
    source_dir = write_raw_tables(tmp_path / "in", web_orders=[{"session_id": 1}])
    fact_order(spark, source_dir, tmp_path / "out")
    with pytest.raises(PySparkException, match="exceeds 38 digits"):
        fact_order(
            spark, write_raw_tables(source_dir, web_item_views=views), tmp_path / "out"
        )
    assert tuples(spark.table("analytics.fact_order"), "total_units_ordered") == [(0,)]


@pytest.mark.parametrize(
    "name, is_ordered",
    [
        ("sku_cart_funnel", False),
        ("stream_abandoned_carts", False),
        ("top_skus_monthly", True),
    ],
)
def test_cart_value_overflow_fails_only_reports_that_output_it(
    spark, tmp_path, name, is_ordered
):
    def run_report(subdir, has_order):
        views = [
            row | {"item_view_at": "2024-06-01"} for row in cart(1, 1e21, price=9e15)
        ]
        orders = [{"session_id": 1, "order_at": "2024-06-01"}] * has_order
        return all_jobs()[name](
            spark,
            write_raw_tables(
                tmp_path / subdir, web_item_views=views, web_orders=orders
            ),
        )

    assert all(
        row.abandoned_value == 0
        for row in run_report("harmless", not is_ordered).collect()
    )
    with pytest.raises(PySparkException, match="exceeds 38 digits"):
        run_report("returned", is_ordered).drop("units").collect()


def test_quantile_of_large_decimals_preserves_precision(spark, tmp_path):
    views = [
        row
        for key in (1, 2, 3)
        for row in cart(key, key * 1e15) + cart(key, 1, price=0.01)
    ]
    orders = [
        {"order_id": key, "session_id": key, "order_at": "2024-06-01"}
        for key in (1, 2, 3)
    ]
    quantiles_df = approx_order_value_quantiles(
        spark, write_raw_tables(tmp_path, web_orders=orders, web_item_views=views)
    )
    assert tuples(quantiles_df, "p50") == [(Decimal("2000000000000000.01"),)] * 2
