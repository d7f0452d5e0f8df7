"""SKU table: units sold and returned, average price and net revenue per item.

A cart row counts once for every distinct version of every order in its session, times the order's return lines.
To avoid materializing that join fan-out, each session gets a weight by which its cart amounts are multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import as_money, raise_on_overflow
from tillhouse.functions.text import matches_any
from tillhouse.marts.carts import build_cart_lines, aggregate_cart_lines
from tillhouse.marts.conventions import SKU_REFUND_WORDS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import Shop, load_shop, with_string_ids

INTERMEDIATE_SUM_COLUMNS = ("price_sum", "priced_rows", "kept_value")

SALES_EXPRS = {
    "gross_units_sold": f"{raise_on_overflow('units')} * times",
    "returned_units": "units * times_refunded",
    "price_sum": "price_sum * times",
    "priced_rows": "priced_rows * times",
    "kept_value": f"if(times = times_refunded, 0, {raise_on_overflow('cart_value')} * (times - times_refunded))",
}

FIGURES = (
    "bigint(gross_units_sold) AS gross_units_sold",
    "bigint(returned_units) AS returned_units",
    "bigint(gross_units_sold - returned_units) AS net_units_sold",
    "try_divide(double(price_sum), priced_rows) AS avg_price_per_unit",
    "if(priced_rows > 0 OR returned_units > 0, kept_value, NULL) AS net_revenue",
)


def compute_version_weights(
    orders: DataFrame,
    returns: DataFrame,
    refund_words: Sequence[str] = SKU_REFUND_WORDS,
) -> DataFrame:
    """Compute each distinct order row's cart multipliers: total (``times``) and refunded (``times_refunded``)."""
    return_counts = returns.groupBy("order_id").agg(
        F.count("*").alias("times"),
        F.count_if(matches_any("is_refunded", refund_words)).alias("times_refunded"),
    )
    versions = orders.distinct().selectExpr(
        "cast(order_id AS string) AS order_id", "session_id"
    )
    return lookup_join(versions, return_counts, "order_id").fillna(
        {"times": 1, "times_refunded": 0}
    )


def build_sales_lines(cart_lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Multiply the cart lines of sessions with orders by their session weights. All output measures are additive."""
    weighted = lookup_join(
        cart_lines,
        sum_by_key(weights.drop("order_id"), "session_id"),
        "session_id",
        "inner",
    )
    return weighted.selectExpr(
        "session_id",
        "item_name",
        *(f"{expr} AS {name}" for name, expr in SALES_EXPRS.items()),
    )


def aggregate_sales_by_item(sales: DataFrame) -> DataFrame:
    """Sum the output of ``build_sales_lines`` to one row per item."""
    return sum_by_key(sales.drop("session_id"), "item_name")


def with_sku_metrics(totals: DataFrame) -> DataFrame:
    """Select the SKU table columns, followed by the intermediate sums they are derived from.

    Revenue is null, not 0, for an item that was never priced and never refunded.
    """
    return totals.selectExpr("item_name", *FIGURES, *INTERMEDIATE_SUM_COLUMNS)


def build_sku_table(
    shop: Shop, refund_words: Sequence[str] = SKU_REFUND_WORDS
) -> DataFrame:
    """Build the SKU table from the full shop dataset."""
    weights = compute_version_weights(shop.orders, shop.returns, refund_words)
    return with_sku_metrics(
        aggregate_sales_by_item(
            build_sales_lines(build_cart_lines(shop.cart_rows), weights)
        )
    ).drop(*INTERMEDIATE_SUM_COLUMNS)


def sku_item_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cart totals and the distinct order row count per session and item, for sessions with orders."""
    shop = load_shop(spark, source_dir)
    version_counts = (
        shop.orders.distinct()
        .groupBy("session_id")
        .agg(F.count("*").alias("order_versions"))
    )
    ordered_items = lookup_join(
        aggregate_cart_lines(build_cart_lines(shop.cart_rows)),
        version_counts,
        "session_id",
        "inner",
    )
    return with_string_ids(ordered_items).selectExpr(
        "session_id",
        "item_name",
        f"{raise_on_overflow('units')} AS units",
        f"if(priced_rows > 0, {raise_on_overflow('cart_value')}, NULL) AS cart_value",
        "order_versions",
        "units * order_versions AS units_sold",
    )


def sku_item_orders_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the per-item contribution of each session with orders to the SKU table, accounting for return lines."""
    shop = load_shop(spark, source_dir)
    sales = build_sales_lines(
        aggregate_cart_lines(build_cart_lines(shop.cart_rows)),
        compute_version_weights(shop.orders, shop.returns),
    )
    return with_string_ids(sales).select(
        "session_id",
        "item_name",
        "gross_units_sold",
        "returned_units",
        as_money("kept_value").alias("net_revenue"),
    )
