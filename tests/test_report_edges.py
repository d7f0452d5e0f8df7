"""Test report edge cases against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import write_raw_tables, tuples
from tillhouse.reports.browsing import (
    conversion_funnel_daily,
    crawler_sessions,
    item_view_visits,
    page_conversion,
)
from tillhouse.reports.clients import (
    client_cohort_retention,
    client_order_sequence,
    client_rfm_scores,
)
from tillhouse.reports.finance import (
    expenses_by_type_monthly,
    pnl_monthly,
    revenue_trend_daily,
)
from tillhouse.reports.items import (
    sku_abc_classes,
    sku_cart_funnel,
    sku_price_history,
    sku_price_response,
    sku_sales_counted_once,
    top_skus_monthly,
)
from tillhouse.reports.orders import (
    order_refund_status,
    order_revenue_allocation,
    order_version_conflicts,
    return_lag_monthly,
    revenue_reconciliation,
    sales_by_state_and_payment,
)
from tillhouse.reports.staff import (
    employee_spells,
    employee_survival,
    headcount_monthly,
    payroll_daily_by_city,
    payroll_daily_clean_hr,
    salary_bands,
)

NOON = datetime(2024, 6, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_raw_tables(tmp_path, **tables))


def views(session_id, *times, **values):
    return [{"session_id": session_id, "item_view_at": ts, **values} for ts in times]


def make_order_rows(session_id, times):
    return [
        {"session_id": session_id, "order_id": order_id, "order_at": ts}
        for order_id, ts in times.items()
    ]


def make_sales_tables(*sales):
    """Build raw tables with one single-unit order per (client, order time, item, price) tuple."""
    return {
        "web_sessions": [
            {"session_id": key, "client_id": sale[0]} for key, sale in enumerate(sales)
        ],
        "web_orders": [
            {"session_id": key, "order_id": key, "order_at": sale[1]}
            for key, sale in enumerate(sales)
        ],
        "web_item_views": [
            {
                "session_id": key,
                "item_name": sale[2],
                "price_per_unit": sale[3],
                "add_to_cart_quantity": 1,
            }
            for key, sale in enumerate(sales)
        ],
    }


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(run):
    gap = timedelta(minutes=30)
    df = run(
        item_view_visits,
        web_item_views=views(
            1, NOON, NOON, NOON + gap, NOON + 2 * gap + ONE_MICROSECOND, None
        ),
    )
    actual = tuples(df, "visit_number", "ended_at", "item_views")
    assert actual == [(1, NOON + gap, 3), (2, NOON + 2 * gap + ONE_MICROSECOND, 1)]


def test_crawler_rate_window_is_end_exclusive_and_duration_uses_whole_seconds(run):
    start = NOON + timedelta(seconds=45)
    minute = timedelta(seconds=60)
    min_span = timedelta(days=1, seconds=1)
    item_views = views(1, *[start] * 29, start + minute) + views(
        2, *[start] * 29, start + minute - ONE_MICROSECOND
    )
    item_views += views(3, NOON, NOON + min_span - ONE_MICROSECOND) + views(
        4, NOON, NOON + min_span
    )
    df = run(crawler_sessions, web_item_views=item_views)
    actual = tuples(df, "session_id", "peak_minute_views", "span_seconds", "too_fast")
    assert actual == [("2", 30, 59, True), ("4", 1, 86_401, False)]


def test_rfm_ties_share_lower_score(run):
    end_of_today = "2025-06-30 23:59:59"
    sales = [
        ("a", "2025-06-20", "x", 1),
        ("b", "2025-06-29", "x", 2),
        ("c", "2025-06-29", "x", 2),
    ]
    sales += [
        ("d", end_of_today, "x", 2),
        ("e", end_of_today, "x", 2),
        ("e", "2025-01-01", "x", 1),
    ]
    df = run(
        client_rfm_scores, **make_sales_tables(*sales, ("f", "2025-07-01", "x", 9))
    )
    actual = tuples(df, "client_id", "recency_score", "frequency_score", "money_score")
    assert actual == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 2),
        ("c", 2, 1, 2),
        ("d", 4, 1, 2),
        ("e", 4, 5, 5),
    ]


def test_abc_class_changes_when_preceding_share_reaches_threshold(run):
    prices = {"a": 79.99, "b": 0, "c": 5.01, "d": 5, "e": 5, "f": 5}
    df = run(
        sku_abc_classes,
        **make_sales_tables(*(("x", NOON, *sale) for sale in prices.items())),
    )
    assert tuples(df, "item_name", "abc_class") == [
        ("a", "A"),
        ("c", "A"),
        ("d", "B"),
        ("e", "B"),
        ("f", "C"),
    ]


def test_abc_class_b_starts_at_exactly_eighty_percent_preceding_share(run):
    df = run(
        sku_abc_classes, **make_sales_tables(("x", NOON, "a", 80), ("x", NOON, "b", 20))
    )
    assert tuples(df, "place", "cumulative_share", "abc_class") == [
        (1, 0.8, "A"),
        (2, 1.0, "B"),
    ]


def test_quit_on_rehire_date_ends_new_employment_spell(run):
    hire_dates = ("2020-01-01", "from 2020-01-01", "2021-01-01", "2026-01-01")
    hires = [{"employee_id": 1, "hire_date": day} for day in hire_dates]
    quits = [
        {"employee_id": 1, "quit_date": day}
        for day in ("2019-12-31", "2021-01-01", "2021-06-01")
    ]
    df = run(employee_spells, gd_hr_joins=hires, gd_hr_quits=quits)
    assert tuples(df, "spell_number", "end_date", "has_quit") == [
        (1, date(2020, 12, 31), False),
        (2, date(2021, 1, 1), True),
        (3, None, False),
    ]


def test_opening_headcount_includes_employee_quitting_on_first_of_month(run):
    hires = [{"employee_id": key, "hire_date": "2025-04-30"} for key in (1, 2)]
    quits = [
        {"employee_id": 1, "quit_date": "2025-04-30"},
        {"employee_id": 2, "quit_date": "2025-05-01"},
    ]
    actual = tuples(run(headcount_monthly, gd_hr_joins=hires, gd_hr_quits=quits))
    assert [row[2:] for row in actual] == [
        (0, 2, 1, 1, 0.5),
        (1, 0, 1, 0, 1.0),
        (0, 0, 0, 0, None),
    ]


def test_salary_bands_interpolate_and_include_employee_quitting_today(run):
    salaries = ["100", "200", "200", "600", "0", "900"]
    hires = [
        {"employee_id": key, "hire_date": "2025-01-01", "annual_salary": pay}
        for key, pay in enumerate(salaries)
    ]
    quits = [
        {"employee_id": 3, "quit_date": "2025-06-30"},
        {"employee_id": 5, "quit_date": "2025-06-29"},
    ]
    df = run(salary_bands, gd_hr_joins=hires, gd_hr_quits=quits)
    actual = tuples(
        df, "employee_id", "salary_rank", "band_low", "band_median", "band_high"
    )
    assert actual == [
        (key, rank, 175, 200, 300) for key, rank in enumerate([4, 2, 2, 1])
    ]


def test_cart_allocation_breaks_timestamp_ties_by_lexicographic_order_id(run):
    later = NOON + timedelta(hours=2)
    orders = make_order_rows(1, {9: NOON, 10: NOON, 11: later, 12: None})
    cart_rows = views(
        1,
        NOON,
        NOON + ONE_MICROSECOND,
        later,
        later + ONE_MICROSECOND,
        None,
        add_to_cart_quantity=1,
        price_per_unit=2,
    )
    df = run(order_revenue_allocation, web_orders=orders, web_item_views=cart_rows)
    actual = tuples(df, "order_id", "allocated_units", "excess_revenue")
    assert actual == [("10", 1, 8), ("11", 2, 6), ("12", 0, 10), ("9", 0, 10)]


def test_return_lag_uses_inclusive_bounds_and_ignores_negative_lags(run):
    orders = [{"order_id": key, "order_at": NOON} for key in range(6)]
    lags = [(0, -1), (0, 7), (1, 8), (2, 30), (3, 31), (4, -1)]
    returns = [
        {"order_id": str(key), "returned_at": NOON.date() + timedelta(days=lag)}
        for key, lag in lags
    ]
    df = run(return_lag_monthly, web_orders=orders, gd_returns=returns)
    assert tuples(df) == [(NOON.date(), 6, 5, 5 / 6, 1, 3, 19)]


def test_only_lenient_refund_rule_accepts_padded_flags(run):
    returns = [
        {"order_id": key, "is_refunded": flag}
        for key, flag in [("1", "YES"), ("2", " true"), ("3 ", "yes")]
    ]
    df = run(
        order_refund_status,
        web_orders=[{"order_id": key} for key in (1, 2, 3)],
        gd_returns=returns,
    )
    assert tuples(df) == [
        ("1", 1, True, False, True, True),
        ("2", 1, False, False, False, True),
        ("3", 0, False, False, False, False),
    ]


def test_session_sharing_timestamp_with_two_orders_is_attributed_to_first(run):
    sessions = [
        {
            "session_id": key,
            "client_id": "a",
            "session_at": str(NOON + key * ONE_MICROSECOND),
        }
        for key in (0, 1)
    ]
    orders = make_order_rows(0, {9: NOON, 10: NOON, 5: "2024-06-02"})
    df = run(client_order_sequence, web_sessions=sessions, web_orders=orders)
    actual = tuples(
        df, "order_number", "order_id", "days_since_previous", "sessions_before"
    )
    assert actual == [(1, "10", None, 1), (2, "9", 0, 0), (3, "5", 1, 1)]


def test_price_history_breaks_ties_by_higher_price_and_spans_days_without_views(run):
    prices = [(1, 5), (1, 6), (9, 6), (9, 0), (9, 0), (10, 4.995)]
    item_views = [
        {"item_name": "a", "item_view_at": f"2024-06-{day:02}", "price_per_unit": price}
        for day, price in prices
    ]
    actual = tuples(
        run(sku_price_history, web_item_views=item_views),
        "last_day",
        "price",
        "item_views",
        "previous_price",
    )
    assert actual == [(date(2024, 6, 9), 6, 3, None), (date(2024, 6, 10), 5, 1, 6)]


def test_previous_rank_can_exceed_ten_but_uses_only_prior_month(run):
    may_sales = [("x", "2024-05-31", item, 1) for item in "abcdefghijkl"]
    df = run(
        top_skus_monthly,
        **make_sales_tables(
            *may_sales, ("x", "2024-06-01", "l", 1), ("x", "2024-08-01", "l", 1)
        ),
    )
    actual = tuples(df, "order_month", "place", "item_name", "previous_place")
    assert [row[2:] for row in actual] == [
        *((item, None) for item in "abcdefghij"),
        ("l", 12),
        ("l", None),
    ]


def test_funnel_rounds_half_unit_up_and_requires_cart_for_conversion(run):
    sessions = [
        {"session_id": key, "session_at": "2024-06-01", "os": " iOS"}
        for key in (1, 2, 3, 4)
    ]
    item_views = [
        {"session_id": key, "add_to_cart_quantity": quantity}
        for key, quantity in {1: 0.5, 2: 0.49, 3: 1}.items()
    ]
    orders = [{"session_id": 1}, {"session_id": 2}]
    df = run(
        conversion_funnel_daily,
        web_sessions=sessions,
        web_item_views=item_views,
        web_orders=orders,
    )
    assert tuples(df) == [(NOON.date(), "ios", 4, 3, 2, 1, 1, 0.25)]


def test_page_names_are_normalized_before_counting_single_page_sessions(run):
    session_pages = [(1, "Home"), (1, " home"), (2, "home"), (2, ""), (None, "home")]
    page_views = [{"session_id": key, "page_name": name} for key, name in session_pages]
    df = run(
        page_conversion,
        web_page_views=page_views,
        web_orders=[{"session_id": 2}, {"session_id": 404}],
    )
    assert tuples(df) == [("home", 3, 2, 1, 1, 0.5, 1), ("unknown", 1, 1, 0, 1, 1, 2)]


def test_cohort_retention_includes_inactive_months_and_excludes_future_orders(run):
    sales = [
        ("a", "2025-04-30", "x", 4),
        ("b", "2025-04-01", "x", 2),
        ("a", "2025-06-30 23:59:59", "x", 2),
    ]
    actual = tuples(
        run(
            client_cohort_retention,
            **make_sales_tables(*sales, ("b", "2025-07-01", "x", 9)),
        )
    )
    assert [row[1:] for row in actual] == [
        (0, 2, 2, 1, 6, 3),
        (1, 2, 0, 0, 0, 3),
        (2, 2, 1, 0.5, 2, 4),
    ]


def test_ytd_profit_resets_in_january_and_yoy_ratio_requires_prior_year_revenue(run):
    sales = [
        ("a", "2023-12-31", "x", 2),
        ("a", "2024-12-31", "x", 3),
        ("a", "2025-01-01", "x", 5),
    ]
    df = run(pnl_monthly, **make_sales_tables(*sales))
    actual = [
        row[1:]
        for row in tuples(
            df, "finance_month", "day_count", "profit_year_to_date", "revenue_ratio"
        )
    ]
    assert len(actual) == 14 and actual[:2] + actual[-2:] == [
        (1, 2, None),
        (31, 0, None),
        (31, 3, 1.5),
        (1, 5, None),
    ]


def test_revenue_at_exactly_double_or_half_baseline_is_normal(run):
    revenues = [10] * 56 + [20, 20.01, 5, 4.99]
    sales = [
        ("a", NOON + timedelta(days=day), "x", revenue)
        for day, revenue in enumerate(revenues)
    ]
    actual = [
        row[-2:]
        for row in tuples(run(revenue_trend_daily, **make_sales_tables(*sales)))
    ]
    assert actual[55:] == [
        (None, "normal"),
        (10, "normal"),
        (10, "spike"),
        (10, "normal"),
        (10, "slump"),
    ]


def test_undated_future_and_tab_padded_expenses_are_reported_as_excluded(run):
    rows = [
        (None, "hr", "1"),
        ("2025-06-30", " HR", "2"),
        ("2025-06-30", "hr\t", "-2"),
        ("2025-07-01", "hr", "4"),
    ]
    expenses = [
        {"expense_date": day, "expense_type": kind, "expense_amount": amount}
        for day, kind, amount in rows
    ]
    actual = [
        row[1:] for row in tuples(run(expenses_by_type_monthly, gd_expenses=expenses))
    ]
    assert actual == [
        ("hr", 1, 1, 1, 1),
        ("hr", 1, 2, 0, None),
        ("hr\t", 1, -2, -2, None),
        ("hr", 1, 4, 4, 1),
    ]


def test_sales_total_is_separate_from_unknown_state_and_counts_distinct_clients(run):
    tables = make_sales_tables(("a", NOON, "x", 10), ("a", NOON, "x", 30))
    tables["web_orders"][0] |= {"state": " North", "tax_rate": ".25"}
    df = run(sales_by_state_and_payment, **tables).filter("payment_method IS NULL")
    actual = tuples(df, "state", "order_count", "client_count", "sales_tax")
    assert actual == [(None, 2, 1, 2.5), ("north", 1, 1, 2.5), ("unknown", 1, 1, 0)]


def test_abandoned_cart_counts_duplicate_adds_and_ignores_removals(run):
    cart_fields = {
        "item_name": "a",
        "add_to_cart_quantity": 1.5,
        "remove_from_cart_quantity": 2,
        "price_per_unit": 3,
    }
    item_views = (
        views(1, NOON, **cart_fields)
        + views(2, NOON, NOON, **cart_fields)
        + views(3, NOON, item_name="b")
    )
    df = run(sku_cart_funnel, web_item_views=item_views, web_orders=[{"session_id": 1}])
    assert tuples(df) == [("a", 2, 2, 1, 12, 1, 0.5), ("b", 1, 0, 0, 0, 0, None)]


def test_sku_sales_exclude_emptied_carts_and_use_max_price(run):
    cart_events = [
        (1, 2, 0, 3),
        (1, 1, 1, 5),
        (1, -4, -4, 9),
        (2, 1, 1, 5),
        (3, 2, 0, 5),
    ]
    columns = (
        "session_id",
        "add_to_cart_quantity",
        "remove_from_cart_quantity",
        "price_per_unit",
    )
    item_views = [dict(zip(columns, event), item_name="a") for event in cart_events]
    orders = [{"session_id": key, "order_id": key} for key in (1, 1, 2, 3)]
    refund = {"order_id": "3", "is_refunded": " True "}
    df = run(
        sku_sales_counted_once,
        web_item_views=item_views,
        web_orders=orders,
        gd_returns=[refund, refund],
    )
    assert tuples(df) == [("a", 2, 4, 2, 0.5, 10)]


def test_price_response_requires_thirty_views_and_five_percent_price_range(run):
    item_prices = {
        "enough": [100] * 29 + [105],
        "too few": [100] * 28 + [105, 0],
        "too narrow": [100] * 29 + [104.99],
    }
    item_views = [
        {"item_name": item, "price_per_unit": price}
        for item, prices in item_prices.items()
        for price in prices
    ]
    assert tuples(run(sku_price_response, web_item_views=item_views)) == [
        ("enough", 30, 0, 0, 0, None)
    ]


def test_version_conflicts_ignore_equal_parsed_costs_but_flag_null_mismatches(run):
    versions = [
        (1, NOON, "7.5"),
        (1, NOON, "7.499"),
        (2, NOON, "7.5"),
        (2, None, "free"),
    ]
    versions += [(3, "2024-06-01 23:59:59", None), (3, "2024-06-02", None)]
    orders = [
        {"order_id": key, "order_at": ts, "shipping_cost": cost}
        for key, ts, cost in versions
    ]
    df = run(order_version_conflicts, web_orders=orders)
    assert tuples(df) == [
        ("2", 2, "order_at_ts,shipping_cost", 0, False),
        ("3", 2, "order_at_ts", None, True),
    ]


def test_revenue_reconciles_with_one_unrefunded_return_but_not_duplicates(run):
    rows = [("0", "no"), ("1", "no"), ("1", "no"), ("2", "yes"), ("3", "true")]
    returns = [{"order_id": key, "is_refunded": flag} for key, flag in rows]
    df = run(
        revenue_reconciliation,
        **make_sales_tables(*[("a", NOON, "x", 5)] * 4),
        gd_returns=returns,
    )
    assert tuples(df) == [
        ("1", 5, 10, 5, 1, 2, 0, 0),
        ("2", 0, 5, 5, 1, 1, 1, 0),
        ("3", 5, 0, -5, 1, 1, 0, 1),
    ]


def test_city_payroll_includes_only_days_with_active_employees(run):
    rows = [
        (1, "2025-06-26", "Aby"),
        (1, "2025-06-26", "Aby"),
        (2, "2025-06-30", "Aby"),
        (None, "2025-06-30", None),
    ]
    hires = [
        {"employee_id": key, "hire_date": day, "city": city, "annual_salary": "365"}
        for key, day, city in rows
    ]
    df = run(
        payroll_daily_by_city,
        gd_hr_joins=hires,
        gd_hr_quits=[{"employee_id": 1, "quit_date": "2025-06-26"}],
    )
    assert [(day.day, *rest) for day, *rest in tuples(df)] == [
        (26, "Aby", 1, 2),
        (30, None, 0, 1),
        (30, "Aby", 1, 1),
    ]


def test_clean_payroll_extracts_embedded_dates_and_replaces_salary_on_raise(run):
    rows = [
        (1, "from 2025-06-28", "365"),
        (2, "2025-06-29", "730"),
        (2, "2025-06-30", "1460"),
    ]
    hires = [
        {"employee_id": key, "hire_date": day, "annual_salary": pay}
        for key, day, pay in rows
    ]
    actual = [row[1:] for row in tuples(run(payroll_daily_clean_hr, gd_hr_joins=hires))]
    assert actual == [(1, 1, 0, 0), (2, 3, 1, 2), (2, 5, 1, 6)]


def test_survival_keeps_tied_tenures_at_risk_and_censors_future_quits(run):
    hires = [{"employee_id": key, "hire_date": "2025-06-20"} for key in range(4)]
    quit_dates = ["2025-06-20", "2025-06-30", "2025-07-01"]
    quits = [
        {"employee_id": key, "quit_date": day} for key, day in enumerate(quit_dates)
    ]
    actual = [
        row[1:]
        for row in tuples(run(employee_survival, gd_hr_joins=hires, gd_hr_quits=quits))
    ]
    assert actual == [(0, 4, 1, pytest.approx(0.75)), (10, 3, 1, pytest.approx(0.5))]
