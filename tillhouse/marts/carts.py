"""Cart lines: add-to-cart activity per session, as additive measures that can be aggregated in any order.

Orders have no line items. An order is assumed to contain everything its session added to the cart; removals are
ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_or_null

CART_VALUE_EXPR = "try_multiply(units_added, zeroifnull(price)) AS cart_value"
"""The value of a cart row: 0 if the price is missing, null on overflow."""

LINE_EXPRS = (
    "session_id",
    "item_name",
    "units_added AS units",
    CART_VALUE_EXPR,
    "price AS price_sum",
    "if(price IS NULL, 0L, 1L) AS priced_rows",
)

CART_AGGS = (
    "count(DISTINCT item_name) AS unique_items_ordered",
    f"{sum_or_null('units')} AS total_units_ordered",
    "try_divide(double(sum(price_sum)), sum(priced_rows)) AS avg_price_per_unit",
    f"{sum_or_null('cart_value')} AS gross_item_revenue",
)


def build_cart_lines(cart_rows: DataFrame) -> DataFrame:
    """Return one line per cart row, with mean price stored as a sum and count. Units and value are null on overflow."""
    return cart_rows.selectExpr(*LINE_EXPRS)


def aggregate_cart_lines(cart_lines: DataFrame) -> DataFrame:
    """Aggregate cart lines to one row per session and item."""
    aggs = [F.expr(sum_or_null(name)).alias(name) for name in ("units", "cart_value")]
    aggs += [F.sum(name).alias(name) for name in ("price_sum", "priced_rows")]
    return (
        cart_lines.filter("session_id IS NOT NULL")
        .groupBy("session_id", "item_name")
        .agg(*aggs)
    )


def aggregate_carts_by_session(cart_lines: DataFrame) -> DataFrame:
    """Compute the size and value of each session's cart. The mean price is per cart row, not weighted by units."""
    return cart_lines.groupBy("session_id").agg(*map(F.expr, CART_AGGS))
