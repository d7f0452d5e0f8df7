"""Detect manually entered values that the cleaning rules silently accept or ignore, but that misstate the financials.

The cleaning rules of the published tables are left unchanged so that their figures stay comparable. These jobs report
which rows to correct in the source spreadsheets, and the financial impact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.amounts import as_money, money_sum
from tillhouse.functions.text import matches_any
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.conventions import ORDER_REFUND_WORDS
from tillhouse.marts.orders import build_order_revenues
from tillhouse.staging import rules
from tillhouse.staging.shop import load_shop

# Matches an ID with surrounding spaces, a '#' prefix, leading zeros, or the '.0' suffix that spreadsheets add.
DECORATED_ID_PATTERN = r"\A *#?0*([0-9]+)(?:[.]0+)? *\z"

# In accounting notation, parentheses denote a credit.
PARENTHESES_PATTERN = r"\A *[(].*[)] *\z"
# A final comma followed by only one or two digits cannot be a thousands separator.
DECIMAL_COMMA_PATTERN = r"[0-9],[0-9]{1,2}[^0-9.,]*\z"


def match_mistyped_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Normalize malformed order IDs in the returns and join those returns to the order table."""
    normalized_id = F.regexp_extract("typed_id", DECORATED_ID_PATTERN, 1)
    normalized_returns = returns.withColumnRenamed("order_id", "typed_id").withColumn(
        "order_id", normalized_id
    )
    mistyped = (
        normalized_returns.filter("order_id <> '' AND order_id <> typed_id")
        .groupBy("order_id")
        .agg(
            F.min("typed_id").alias("typed_id"),
            F.count("*").alias("return_lines"),
            F.max(matches_any("is_refunded", ORDER_REFUND_WORDS)).alias(
                "says_refunded"
            ),
        )
    )
    overstated = as_money(F.when(F.col("says_refunded"), F.col("net_item_revenue")))
    return mistyped.join(orders, "order_id").select(
        *mistyped.columns, overstated.alias("overstated_revenue")
    )


def find_misparsed_amounts(raw_expenses: DataFrame) -> DataFrame:
    """Read each booked amount a second time, heeding parentheses and decimal commas, and sum up where that differs."""
    is_credit, has_comma = (
        F.col("expense_amount").rlike(pattern)
        for pattern in (PARENTHESES_PATTERN, DECIMAL_COMMA_PATTERN)
    )
    normalized = F.when(has_comma, F.translate("expense_amount", ",.", ".")).otherwise(
        F.col("expense_amount")
    )
    amount = F.expr(parsing.read_cents(parsing.strip_currency("respelled")))
    causes = F.when(is_credit, "parentheses"), F.when(has_comma, "decimal comma")
    return (
        raw_expenses.filter(rules.IS_COMPLETE_EXPENSE)
        .filter(is_credit | has_comma)
        .withColumns({"respelled": normalized, "booked": F.expr(rules.EXPENSE_AMOUNT)})
        .withColumn("meant", F.when(is_credit, -F.abs(amount)).otherwise(amount))
        .filter("booked <> meant")
        .groupBy(
            truncate_to_month("expense_date").alias("expense_month"),
            F.concat_ws(" and ", *causes).alias("cause"),
        )
        .agg(
            F.count("*").alias("line_count"),
            money_sum("booked").alias("booked_amount"),
            money_sum("meant").alias("meant_amount"),
            money_sum("booked - meant").alias("overstated_amount"),
        )
    )


def mistyped_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders whose returns go unmatched because of a malformed order ID ('#9503', '09503', '9503.0').

    Returns one row per order, with the minimum malformed ID and the number of affected return lines. If any of them is
    marked as refunded, ``overstated_revenue`` is the net revenue that the order table still reports for the order.
    """
    shop = load_shop(spark, source_dir)
    return match_mistyped_returns(shop.returns, build_order_revenues(shop))


def misread_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report incorrectly parsed expense amounts, aggregated by month and cause.

    Cleaning keeps only digits, periods and minus signs, so the credit '($7.25)' is booked as a cost, and '1.234,50' as
    1.23. ``overstated_amount`` is the booked minus the intended amount; it is negative when expenses are understated.
    """
    return find_misparsed_amounts(load_shop(spark, source_dir).raw("gd_expenses"))
