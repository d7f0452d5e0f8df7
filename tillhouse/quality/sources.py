"""Audit the raw sources for data quality issues that the published tables silently tolerate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.operators.joins import union_all
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.staging.shop import load_shop

SOURCE_KEYS = {
    "web_sessions": "session_id",
    "web_orders": "order_id",
    "gd_returns": "order_id",
    "gd_hr_joins": "employee_id",
    "gd_hr_quits": "employee_id",
}

# Each child table uses its parent's key column as the foreign key.
PARENT_TABLES = {
    "web_item_views": "web_sessions",
    "web_page_views": "web_sessions",
    "web_orders": "web_sessions",
    "gd_returns": "web_orders",
    "gd_hr_quits": "gd_hr_joins",
}

PARSE_CHECKS: dict[tuple[str, str], Callable[[str], str]] = {
    (
        "web_sessions",
        "session_at",
    ): lambda column: f"{parsing.read_time(column)} IS NOT NULL",
    ("web_orders", "shipping_cost"): parsing.is_number,
    ("web_orders", "tax_rate"): parsing.is_number,
    ("gd_expenses", "expense_amount"): lambda column: parsing.is_number(
        parsing.strip_currency(column)
    ),
    (
        "gd_hr_joins",
        "hire_date",
    ): lambda column: f"{parsing.read_date(column)} IS NOT NULL",
    (
        "gd_hr_quits",
        "quit_date",
    ): lambda column: f"{parsing.read_date(column)} IS NOT NULL",
}


def audit_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with counts of null, duplicate and conflicting keys."""
    variants = df.groupBy(*df.columns).count()
    key_counts = variants.groupBy(F.col(key).alias("key")).agg(
        F.sum("count").alias("lines"), F.count("*").alias("variants")
    )
    return key_counts.selectExpr(
        "zeroifnull(sum(lines)) AS row_count",
        "zeroifnull(sum(lines) FILTER (WHERE key IS NULL)) AS null_key_rows",
        "count(key) AS distinct_keys",
        "count(key) FILTER (WHERE lines > 1) AS repeated_keys",
        "count(key) FILTER (WHERE variants > 1) AS conflicting_keys",
        "zeroifnull(max(lines) FILTER (WHERE key IS NOT NULL)) AS max_rows_per_key",
    )


def audit_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a single row counting null and orphaned foreign keys. Both sides are reduced to distinct keys before the join."""
    parent_keys = parent_df.select(
        F.col(key).cast(child_df.schema[key].dataType), F.lit(True).alias("is_known")
    ).distinct()
    references = child_df.groupBy(key).count().join(parent_keys, key, "left")
    return references.selectExpr(
        "zeroifnull(sum(count)) AS child_rows",
        f"zeroifnull(sum(count) FILTER (WHERE {key} IS NULL)) AS null_key_rows",
        f"zeroifnull(sum(count) FILTER (WHERE {key} IS NOT NULL AND is_known IS NULL)) AS orphan_rows",
        f"count({key}) FILTER (WHERE is_known IS NULL) AS orphan_keys",
    )


def audit_parsing(
    df: DataFrame, column: str, is_parseable: Callable[[str], str]
) -> DataFrame:
    """Return a single row with counts of null, blank, parseable and unparseable values in a string column."""
    status_expr = f"""CASE WHEN {column} IS NULL THEN 'null' WHEN trim({column}) = '' THEN 'blank'
                       WHEN {is_parseable(column)} THEN 'readable' ELSE 'unreadable' END"""
    classified = df.selectExpr(column, f"{status_expr} AS verdict")
    # Group by value only for unparseable rows, so partial aggregation collapses the rest before the shuffle.
    status_counts = classified.groupBy(
        "verdict", F.expr(f"if(verdict = 'unreadable', {column}, NULL) AS text")
    ).count()
    return status_counts.selectExpr(
        *[
            f"zeroifnull(sum(count) FILTER (WHERE verdict = '{status}')) AS {status}_rows"
            for status in ("null", "blank", "readable", "unreadable")
        ],
        "min_by(text, struct(-count, text)) FILTER (WHERE text IS NOT NULL) AS top_unreadable",
    )


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting keys per source, before they cause join fan-out downstream.

    Returns one row per keyed source. A key is conflicting if its rows differ in any raw column except the sync timestamp.
    """
    shop = load_shop(spark, source_dir)
    return union_all(
        audit_keys(shop.raw(table).drop(SYNCED_AT_COLUMN), key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, key in SOURCE_KEYS.items()
    )


def source_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source that reference an unknown session, order or employee.

    The published tables silently drop these rows or leave them unmatched. Returns one row per child table, with counts
    of null foreign keys, orphaned rows and distinct orphaned keys.
    """
    shop = load_shop(spark, source_dir)
    return union_all(
        audit_orphans(
            shop.raw(child), shop.raw(parent), SOURCE_KEYS[parent]
        ).selectExpr(f"'{child}' AS child_table", f"'{parent}' AS parent_table", "*")
        for child, parent in PARENT_TABLES.items()
    )


def source_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw values that cannot be parsed as their expected timestamp, date or numeric type.

    Returns one row per string column, with each value counted as null, blank, parseable or unparseable. The most
    frequent unparseable value is included, as it usually points to the root cause.
    """
    shop = load_shop(spark, source_dir)
    return union_all(
        audit_parsing(shop.raw(table), column, check).selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for (table, column), check in PARSE_CHECKS.items()
    )
