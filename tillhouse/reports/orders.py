"""Order reports: version conflicts, refund and revenue reconciliation, sales and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    MONEY_TYPE,
    as_money,
    money_sum,
    safe_divide,
    sum_or_null,
)
from tillhouse.functions.text import label, matches_any
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.carts import CART_VALUE_EXPR, build_cart_lines
from tillhouse.marts.conventions import (
    ALL_REFUND_WORDS,
    ORDER_REFUND_WORDS,
    SKU_REFUND_WORDS,
)
from tillhouse.marts.orders import build_order_revenues, build_order_table
from tillhouse.marts.skus import SALES_EXPRS, compute_version_weights
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.ordered import asof_join_sum
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import Shop, load_shop, with_string_ids
from tillhouse.storage.scratch import materialize


def find_version_conflicts(orders: DataFrame) -> DataFrame:
    """Find orders with conflicting versions. A column differs if its min and max differ or it is only partly null."""
    diff_exprs = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(set(orders.columns) - {"order_id"})
    )
    conflicts = (
        orders.filter("order_id IS NOT NULL")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
            F.expr(
                f"cast(max(shipping_cost) - min(shipping_cost) AS {MONEY_TYPE}) AS shipping_spread"
            ),
            F.expr(
                "coalesce(date(min(order_at_ts)) < date(max(order_at_ts)), false) AS moves_day"
            ),
        )
    )
    return with_string_ids(conflicts.filter("versions > 1"))


def count_return_lines(returns: DataFrame) -> DataFrame:
    """Count return lines per order ID, in total and matching each refund rule."""
    return returns.groupBy("order_id").agg(
        F.count("*").alias("return_lines"),
        F.count_if(matches_any("is_refunded", ORDER_REFUND_WORDS)).alias("yes_lines"),
        F.count_if(matches_any("is_refunded", SKU_REFUND_WORDS)).alias("true_lines"),
        F.count_if(matches_any(F.trim("is_refunded"), ALL_REFUND_WORDS)).alias(
            "refund_lines"
        ),
    )


def flag_refund_status(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Derive non-null refund flags for each distinct order ID from its return lines."""
    order_ids = with_string_ids(orders.select("order_id").dropna()).distinct()
    return_counts = order_ids.join(
        count_return_lines(returns), "order_id", "left"
    ).fillna(0)
    return return_counts.selectExpr(
        "order_id",
        "return_lines",
        "yes_lines > 0 AS is_refunded",
        "true_lines > 0 AS refunded_for_sku",
        "(yes_lines > 0) <> (true_lines > 0) AS rules_disagree",
        "refund_lines > 0 AS refunded_either",
    )


def reconcile_revenue(shop: Shop, orders: DataFrame) -> DataFrame:
    """Compare each order's contribution to item table revenue with ``orders`` and return the mismatches."""
    carts = (
        build_cart_lines(shop.cart_rows)
        .groupBy("session_id")
        .agg(F.expr(sum_or_null("cart_value")).alias("cart_value"))
    )
    weights = compute_version_weights(shop.orders, shop.returns).filter(
        "order_id IS NOT NULL"
    )
    sku_revenues = (
        lookup_join(weights, carts.withColumn("has_cart", F.lit(True)), "session_id")
        .groupBy("order_id")
        .agg(
            money_sum(f"if(has_cart, {SALES_EXPRS['kept_value']}, 0)").alias(
                "sku_revenue"
            ),
            F.expr("count(*) AS order_versions"),
        )
    )
    return (
        orders.selectExpr("order_id", "net_item_revenue AS order_revenue")
        .join(sku_revenues, "order_id")
        .filter("order_revenue <> sku_revenue")
        .join(count_return_lines(shop.returns), "order_id", "left")
        .selectExpr(
            "order_id",
            "order_revenue",
            "sku_revenue",
            "sku_revenue - order_revenue AS difference",
            "order_versions",
            *[
                f"zeroifnull({name}) AS {name}"
                for name in ("return_lines", "yes_lines", "true_lines")
            ],
        )
    )


def allocated_revenue(orders: DataFrame, cart_rows: DataFrame) -> DataFrame:
    """Allocate each cart row to the first order in its session placed at or after the row's timestamp."""
    valid_orders = materialize(
        orders.filter("order_id IS NOT NULL").selectExpr(
            "order_id",
            "session_id",
            "order_at_ts AS at",
            "gross_item_revenue AS session_revenue",
        )
    )
    # Overflowing values become null here. If the session has an order, computing its revenue has already failed the job.
    cart_events = with_string_ids(cart_rows).selectExpr(
        "session_id", "item_view_at AS at", "units_added", CART_VALUE_EXPR
    )
    cart_events = semi_join(cart_events, valid_orders.select("session_id").distinct())
    allocations = asof_join_sum(
        cart_events,
        valid_orders.drop("session_revenue"),
        "session_id",
        "at",
        "order_id",
    )
    return valid_orders.join(allocations, "order_id", "left").select(
        "order_id",
        F.zeroifnull("units_added").cast("long").alias("allocated_units"),
        as_money("cart_value").alias("allocated_revenue"),
        "session_revenue",
        (F.col("session_revenue") - as_money("cart_value")).alias("excess_revenue"),
    )


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Cube sales by state and payment method, pre-aggregating per client so the four grouping sets expand fewer rows."""
    sales = orders.filter("order_id IS NOT NULL").select(
        label("state").alias("state"),
        label("payment_method").alias("payment_method"),
        "client_id",
        F.lit(1).alias("orders"),
        "is_refunded_flag",
        "net_item_revenue",
        "shipping_cost",
        F.expr("net_item_revenue * zeroifnull(tax_rate) AS tax"),
    )
    return (
        sum_by_key(sales, "state", "payment_method", "client_id")
        .cube("state", "payment_method")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("is_refunded_flag").alias("refunded_orders"),
            F.count_distinct("client_id").alias("client_count"),
            money_sum("net_item_revenue").alias("net_revenue"),
            money_sum("shipping_cost").alias("shipping_cost"),
            F.sum("tax").alias("sales_tax"),
        )
        .filter("order_count > 0")
    )


def compute_return_lags(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute return rates and lags per order month.

    Spark's exact median keeps a count per distinct value. Lags are whole days, so its state stays small.
    """
    order_dates = (
        with_string_ids(orders.dropna(subset=["order_id", "order_at_ts"]))
        .groupBy("order_id")
        .agg(F.expr("date(min(order_at_ts)) AS order_date"))
    )
    return_dates = returns.selectExpr(
        "order_id", "returned_date", "true AS came_back"
    ).distinct()
    lags = (
        order_dates.join(return_dates, "order_id", "left")
        .withColumn("days", F.datediff("returned_date", "order_date"))
        .groupBy("order_id", "order_date")
        .agg(
            F.expr("any(came_back) AS came_back"),
            F.expr("min(days) FILTER (WHERE days >= 0) AS lag"),
        )
    )
    return lags.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(came_back) AS returned_orders"),
        safe_divide("count(came_back)", "count(*)").alias("return_rate"),
        F.expr("count_if(lag <= 7) AS within_7_days"),
        F.expr("count_if(lag <= 30) AS within_30_days"),
        F.expr("median(lag) AS median_lag_days"),
    )


def order_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders with conflicting versions. The order table keeps one version, while item sales count all of them.

    Returns one row per order, with the differing columns, the shipping cost spread and whether the order date changes.
    """
    return find_version_conflicts(load_shop(spark, source_dir).orders)


def order_refund_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each order's refund status under the order table's rule and the item table's rule.

    The order table matches 'yes' and the item table matches 'true', so they often disagree. ``refunded_either`` accepts
    both values and ignores surrounding spaces.
    """
    shop = load_shop(spark, source_dir)
    return flag_refund_status(shop.orders, shop.returns)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders whose net revenue differs between the order table and the item table.

    The count columns explain the difference: multiple versions or return lines fan out item sales, and the two
    tables match different ``is_refunded`` values.
    """
    shop = load_shop(spark, source_dir)
    return reconcile_revenue(shop, build_order_revenues(shop))


def order_revenue_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each session's cart to its orders by timestamp, without double counting cart rows.

    Each cart row is assigned to the first order placed at or after it. The order table credits every order with the
    whole cart, and ``excess_revenue`` is the amount by which that exceeds the allocation.
    """
    shop = load_shop(spark, source_dir)
    return allocated_revenue(build_order_revenues(shop), shop.cart_rows)


def sales_by_state_and_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders, clients, revenue, shipping and sales tax by state and payment method, with all subtotals.

    Both dimensions are trimmed and case-normalized, and missing values become 'unknown'. Null marks a subtotal.
    """
    return build_sales_cube(build_order_table(load_shop(spark, source_dir)))


def return_lag_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of returned orders and the days from order to return, per order month.

    Every return line counts, refunded or not. Lag is measured to the first return on or after the order date.
    """
    shop = load_shop(spark, source_dir)
    return compute_return_lags(shop.orders, shop.returns)
