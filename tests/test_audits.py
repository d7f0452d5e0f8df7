"""Tests for data quality audits beyond the key constraint checks. The malformed ids and amounts are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import assert_same_rows, write_raw_tables, tuples
from tillhouse.dates import TODAY
from tillhouse.marts.conventions import CORRECTED, Conventions
from tillhouse.marts.definitions import MARTS, build_mart
from tillhouse.quality.consistency import check_consistency
from tillhouse.quality.impact import compare_columns, convention_impact
from tillhouse.quality.misreadings import misread_expenses, mistyped_returns
from tillhouse.staging.shop import load_shop


def make_purchase_tables(key, price):
    return {
        "web_sessions": [{"session_id": key, "client_id": str(key)}],
        "web_orders": [{"order_id": key, "session_id": key, "order_at": "2025-06-30"}],
        "web_item_views": [
            {"session_id": key, "add_to_cart_quantity": 1, "price_per_unit": price}
        ],
    }


def test_return_with_malformed_id_is_matched_to_its_order(spark, tmp_path):
    for key in (10, 20, 30, 40):
        write_raw_tables(tmp_path, **make_purchase_tables(key, key))
    refund_flags = {
        "#10": "yes",
        "010": "no",
        "20.0": "no",
        "30 ": "yes",
        "30": "yes",
        "40": "no",
        "4.0": "yes",
        "40.5": "yes",
    }
    write_raw_tables(
        tmp_path,
        gd_returns=[
            {"order_id": raw_id, "is_refunded": flag}
            for raw_id, flag in refund_flags.items()
        ],
    )
    expected = [
        ("10", "#10", 2, True, 10),
        ("20", "20.0", 1, False, 0),
        ("30", "30 ", 1, True, 0),
    ]
    assert tuples(mistyped_returns(spark, tmp_path)) == expected


def test_only_credits_and_decimal_commas_are_reported_as_misparsed(spark, tmp_path):
    amounts = [
        "($7.25)",
        "(-7.25)",
        "€1.234,50",
        "7,5 EUR",
        "(2,00)",
        "$1,234.50",
        "1,234",
        "n/a (none)",
        None,
    ]
    expenses = [
        {"expense_date": "2024-05-09", "expense_type": "hr", "expense_amount": amount}
        for amount in amounts
    ]
    month = date(2024, 5, 1)
    assert tuples(
        misread_expenses(spark, write_raw_tables(tmp_path, gd_expenses=expenses))
    ) == [
        (
            month,
            "decimal comma",
            2,
            Decimal("76.23"),
            Decimal("1242.00"),
            Decimal("-1165.77"),
        ),
        (month, "parentheses", 1, Decimal("7.25"), Decimal("-7.25"), Decimal("14.50")),
        (month, "parentheses and decimal comma", 1, 200, -2, 202),
    ]


def test_consistency_check_detects_tables_from_different_loads(spark, tmp_path):
    earlier_shop = load_shop(
        spark, write_raw_tables(tmp_path / "earlier", **make_purchase_tables(1, 5))
    )
    later_shop = load_shop(
        spark,
        write_raw_tables(
            write_raw_tables(tmp_path / "later", **make_purchase_tables(1, 5)),
            **make_purchase_tables(2, 7)
        ),
    )
    tables = {
        name: build_mart(
            name, later_shop if name == "fact_order" else earlier_shop, TODAY
        )
        for name in MARTS
    }
    assert tuples(
        check_consistency(tables),
        "model",
        "column_name",
        "checked",
        "failures",
        "status",
    ) == [
        ("dim_finance", "gross_revenue", 1, 1, "fail"),
        ("dim_finance", "net_revenue", 1, 1, "fail"),
        ("dim_finance", "shipping_cost", 1, 0, "pass"),
        ("fact_order", "client_id", 2, 1, "fail"),
        ("fact_order", "session_id", 2, 1, "fail"),
        ("fact_session", "client_id", 1, 0, "pass"),
    ]


def test_changed_added_and_removed_rows_count_as_differences(spark):
    schema = "key string, size int, colour string"
    before_df = spark.createDataFrame(
        [(None, 1, None), ("a", 2, "red"), ("gone", None, None)], schema
    )
    after_df = spark.createDataFrame(
        [(None, 1, None), ("a", None, "red"), ("new", 9, "blue")], schema
    )
    expected = [
        ("colour", 4, 2, None, None),
        ("key", 4, 2, None, None),
        ("size", 4, 3, 3.0, 10.0),
    ]
    assert tuples(compare_columns(before_df, after_df, "key")) == expected


def test_convention_impact_matches_row_by_row_comparison(spark, broken):
    shop, expected = load_shop(spark, broken), []
    for name in ("fact_order", "dim_client", "dim_sku", "dim_finance"):
        mart_dfs = [
            build_mart(name, shop, TODAY, conventions)
            for conventions in (Conventions(), CORRECTED)
        ]
        before, after = (
            {row[MARTS[name].key]: row for row in df.collect()} for df in mart_dfs
        )
        keys = before.keys() | after.keys()
        for column in mart_dfs[0].columns:
            unchanged_count = sum(
                before[key][column] == after[key][column]
                for key in before.keys() & after.keys()
            )
            if unchanged_count < len(keys):
                expected.append((name, column, len(keys), len(keys) - unchanged_count))
    assert {row[0] for row in expected} == {
        "fact_order",
        "dim_client",
        "dim_sku",
        "dim_finance",
    }
    assert_same_rows(
        [row[:4] for row in convention_impact(spark, broken).collect()], expected
    )
