"""Test non-obvious business rules of the published tables against small, hand-computed examples."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import write_raw_tables, tuples
from tillhouse.dates import TODAY
from tillhouse.marts.conventions import ALL_REFUND_WORDS, Conventions
from tillhouse.marts.definitions import build_mart
from tillhouse.staging.shop import load_shop


@pytest.fixture
def build(spark, tmp_path):
    def make_mart_query(**tables):
        shop = load_shop(spark, write_raw_tables(tmp_path, **tables))
        return lambda name, *columns, **overrides: tuples(
            build_mart(name, shop, TODAY, Conventions(**overrides)), *columns
        )

    return make_mart_query


def order(order_id, session_id, **overrides):
    return {
        "order_id": order_id,
        "session_id": session_id,
        "order_at": "2025-06-30 10:00",
        **overrides,
    }


def added(session_id, item_name, quantity, price, **overrides):
    return {
        "session_id": session_id,
        "item_name": item_name,
        "add_to_cart_quantity": quantity,
        "price_per_unit": price,
        **overrides,
    }


def make_employee_row(employee_id, hire_date, annual_salary="365"):
    return {
        "employee_id": employee_id,
        "hire_date": hire_date,
        "annual_salary": annual_salary,
    }


def make_expense_row(expense_date, expense_type="other", expense_amount="1"):
    return {
        "expense_date": expense_date,
        "expense_type": expense_type,
        "expense_amount": expense_amount,
    }


def test_refund_flag_matches_yes_for_orders_and_true_for_skus(build):
    query_mart = build(
        web_orders=[order(1, 1), order(2, 2), order(3, 3)],
        web_item_views=[added(1, "a", 1, 5), added(2, "b", 1, 5), added(3, "c", 1, 5)],
        gd_returns=[
            {"order_id": order_id, "is_refunded": flag}
            for order_id, flag in {"1": "YES", "2": "True", "3": "yes "}.items()
        ],
    )
    assert query_mart("fact_order", "order_id", "is_refunded_flag") == [
        ("1", 1),
        ("2", 0),
        ("3", 0),
    ]
    assert query_mart("dim_sku", "item_name", "returned_units") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
    ]
    assert query_mart(
        "fact_order", "net_item_revenue", order_refund_words=ALL_REFUND_WORDS
    ) == [(0,), (0,), (5,)]
    assert query_mart("dim_sku", "net_revenue", sku_refund_words=ALL_REFUND_WORDS) == [
        (0,),
        (0,),
        (5,),
    ]


def test_full_cart_is_attributed_to_every_order_in_session(build):
    query_mart = build(
        web_orders=[order(1, 1), order(2, 1)],
        web_item_views=[added(1, "a", 3, 10), added(1, "b", 1, 20)],
    )
    assert query_mart("fact_order", "gross_item_revenue", "avg_price_per_unit") == [
        (50, 15.0),
        (50, 15.0),
    ]
    assert query_mart("dim_finance", "gross_revenue") == [(100,)]


def test_cart_removals_affect_session_metrics_but_not_sales(build):
    query_mart = build(
        web_sessions=[{"session_id": 1}],
        web_orders=[order(1, 1)],
        web_item_views=[
            added(1, "a", 2.5, 10, remove_from_cart_quantity=2),
            added(1, "a", -1, 10),
            added(1, "a", 0.4, 10),
        ],
    )
    assert (
        query_mart("fact_order", "total_units_ordered")
        == query_mart("dim_sku", "net_units_sold")
        == [(3,)]
    )
    cart_columns = (
        "total_add_to_cart_quantity",
        "total_remove_from_cart_quantity",
        "add_to_cart_events",
    )
    assert query_mart("fact_session", *cart_columns) == [(2, 2, 1)]


def test_multiple_return_rows_fan_out_sku_sales_but_not_orders(build):
    query_mart = build(
        web_orders=[order(1, 1), order(2, 2)],
        web_item_views=[added(1, "a", 1, 10), added(2, "a", 1, 50)],
        gd_returns=[
            {"order_id": "1", "is_refunded": flag} for flag in ("true", "no", "no")
        ]
        + [{"order_id": "02"}] * 2,
    )
    assert query_mart("fact_order", "gross_item_revenue") == [(10,), (50,)]
    assert query_mart("dim_sku") == [("a", 4, 1, 3, 20.0, 70)]


def test_null_price_gives_zero_order_revenue_and_null_sku_revenue_unless_refunded(
    build,
):
    query_mart = build(
        web_orders=[order(1, 1), order(2, 2)],
        web_item_views=[added(1, "kept", 1, None), added(2, "refunded", 1, None)],
        gd_returns=[{"order_id": "2", "is_refunded": "true"}],
    )
    assert query_mart("fact_order", "gross_item_revenue", "avg_price_per_unit") == [
        (0, None),
        (0, None),
    ]
    assert query_mart("dim_sku", "item_name", "net_revenue") == [
        ("kept", None),
        ("refunded", 0),
    ]


def test_sku_sales_count_every_distinct_order_version(build):
    versions = [
        order(1, 1, shipping_cost=cost) for cost in ("7.5", "7.50", "10", "free", "n/a")
    ]
    query_mart = build(web_orders=versions, web_item_views=[added(1, "a", 1, 10)])
    assert query_mart("fact_order", "shipping_cost") == [(Decimal("7.50"),)]
    assert query_mart("dim_sku", "gross_units_sold") == [(3,)]


def test_order_deduplication_keeps_smallest_non_null_client_and_sorts_ids_as_strings(
    build,
):
    query_mart = build(
        web_sessions=[
            {"session_id": 1},
            {"session_id": 9, "client_id": "7"},
            {"session_id": 10, "client_id": "7"},
        ],
        web_orders=[order(1, 1), order(1, 9), order(1, 10)],
    )
    assert query_mart("fact_order", "session_id", "client_id") == [("10", "7")]


def test_shared_session_credits_both_clients_and_multi_session_order_counts_once(build):
    session_clients = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c")]
    query_mart = build(
        web_sessions=[
            {"session_id": session_id, "client_id": client_id}
            for session_id, client_id in session_clients
        ],
        web_orders=[order(1, 1), order(2, 1), order(2, 2), order(2, 3)],
    )
    assert query_mart("dim_client", "client_id", "total_orders") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]
    assert query_mart("fact_order", "client_id") == [("a",), ("a",)]


def test_session_with_null_timestamp_is_latest_by_default(build):
    query_mart = build(
        web_sessions=[
            {
                "session_id": 1,
                "client_id": "a",
                "session_at": "unknown",
                "os": "untimed",
            },
            {
                "session_id": 2,
                "client_id": "a",
                "session_at": "2025-01-01",
                "os": "timed",
            },
        ]
    )
    assert query_mart("dim_client", "os", "last_session_at") == [
        ("untimed", datetime(2025, 1, 1))
    ]
    assert query_mart("dim_client", "os", untimed_sessions_win=False) == [("timed",)]


def test_anonymous_visitors_share_one_null_client_row(build):
    query_mart = build(
        web_sessions=[{"session_id": 1, "os": "iOS", "session_at": "2025-01-01"}],
        web_orders=[order(1, 1)],
    )
    assert query_mart("dim_client") == [(*[None] * 9, 0)]


def test_session_attributes_are_aggregated_per_column(build):
    query_mart = build(
        web_sessions=[
            {"session_id": 1, "ip": "a", "os": "z"},
            {"session_id": 1, "ip": "z", "os": "a"},
        ]
    )
    assert query_mart("fact_session", "ip", "os") == [("a", "a")]


def test_payroll_excludes_hire_date_embedded_in_text_unless_hr_is_cleaned(build):
    query_mart = build(
        gd_hr_joins=[
            make_employee_row(1, "2025-06-30"),
            make_employee_row(2, "start 2025-06-30"),
        ]
    )
    assert query_mart("dim_finance", "active_employee_count") == [(1,)]
    assert query_mart("dim_finance", "active_employee_count", clean_hr=True) == [(2,)]


def test_duplicate_quits_inflate_payroll_not_headcount_and_unparseable_quit_stays_active(
    build,
):
    quits = [
        {"employee_id": 1, "quit_date": day}
        for day in ("2025-06-28", "2025-06-28", "2025-06-29", "left 2025-06-28")
    ]
    query_mart = build(
        gd_hr_joins=[make_employee_row(1, "2025-06-28")],
        gd_hr_quits=quits,
        gd_expenses=[make_expense_row("2025-06-30")],
    )
    daily_rows = query_mart(
        "dim_finance",
        "finance_date",
        "active_employee_count",
        "estimated_payroll_expense",
    )
    assert [metrics for _, *metrics in daily_rows] == [[1, 4.0], [1, 2.0], [1, 1.0]]
    assert query_mart("dim_employee", "employee_id") == [(1,)] * 4


def test_payroll_includes_hire_and_quit_dates_and_uses_365_days_in_leap_year(build):
    query_mart = build(
        gd_hr_joins=[
            make_employee_row(1, "2024-02-29"),
            make_employee_row(2, "2024-03-01"),
        ],
        gd_hr_quits=[
            {"employee_id": 1, "quit_date": "2024-02-29"},
            {"employee_id": 2, "quit_date": "2024-02-28"},
        ],
    )
    assert query_mart("dim_finance", "finance_date", "estimated_payroll_expense") == [
        (date(2024, 2, 28), 0.0),
        (date(2024, 2, 29), 1.0),
        (date(2024, 3, 1), 0.0),
    ]


def test_estimated_costs_replace_hr_expenses_with_payroll(build):
    query_mart = build(
        web_orders=[order(1, 1, shipping_cost="2")],
        web_item_views=[added(1, "a", 1, 100)],
        gd_expenses=[
            make_expense_row("2025-06-30", " HR ", "$30"),
            make_expense_row("2025-06-30", "Tech Tool", "8"),
            make_expense_row("2025-06-30", "travel"),
        ],
        gd_hr_joins=[make_employee_row(1, "2025-06-30", "3650")],
    )
    assert query_mart(
        "dim_finance",
        "total_costs_booked",
        "total_costs_estimated",
        "booked_profit",
        "estimated_profit",
    ) == [(40, 20.0, 60, 80.0)]


@pytest.mark.parametrize(
    "bill_dates, first, length",
    [
        (["2025-06-01", "2025-06-10"], date(2025, 6, 1), 10),
        (["2025-06-29", "2025-09-30"], date(2025, 6, 29), 2),
        (["1990-01-01", "2025-06-30"], date(1990, 1, 1), 10_000),
        (["2025-07-01", None], None, 0),
    ],
)
def test_date_spine_is_contiguous_and_ends_at_today_or_row_limit(
    build, bill_dates, first, length
):
    query_mart = build(gd_expenses=[make_expense_row(day) for day in bill_dates])
    assert query_mart("dim_finance", "finance_date") == [
        (first + timedelta(offset),) for offset in range(length)
    ]


def test_future_and_unmatched_quits_do_not_extend_date_spine(build):
    quits = [
        {"employee_id": 1, "quit_date": "2025-07-01"},
        {"employee_id": 2, "quit_date": "2025-06-01"},
    ]
    query_mart = build(
        gd_hr_joins=[make_employee_row(1, "2025-06-20")], gd_hr_quits=quits
    )
    assert query_mart("dim_finance", "finance_date") == [(date(2025, 6, 20),)]
