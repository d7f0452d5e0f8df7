"""Item reports: sales, carts, rankings and prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum, raise_on_overflow, safe_divide
from tillhouse.functions.text import matches_any
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.carts import build_cart_lines, aggregate_cart_lines
from tillhouse.marts.conventions import ALL_REFUND_WORDS
from tillhouse.marts.skus import build_sku_table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_running_values
from tillhouse.operators.picking import top_per_key
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import materialize

# Cumulative revenue thresholds, in percent. An item gets the first class whose threshold higher-ranked items have not reached.
ABC_LIMITS = {"A": 80, "B": 95}

MIN_VIEWS_FOR_SLOPE = 30
MIN_PRICE_RANGE = "1.05"


def compute_deduplicated_sales(shop: Shop) -> DataFrame:
    """Compute sales per item. Orders and returns only flag a session as buying or refunded, so duplicates have no effect."""
    refund_lines = shop.returns.filter(
        matches_any(F.trim("is_refunded"), ALL_REFUND_WORDS)
    )
    refunds = refund_lines.selectExpr("order_id", "true AS refunded").distinct()
    orders = shop.orders.selectExpr(
        "session_id", "cast(order_id AS string) AS order_id"
    )
    buying_sessions = (
        lookup_join(orders, refunds, "order_id")
        .groupBy("session_id")
        .agg(F.expr("any(refunded) AS refunded"))
    )
    net_cart_items = (
        shop.item_views.filter(
            "item_name IS NOT NULL AND (is_cart_row OR units_removed > 0)"
        )
        .groupBy("session_id", "item_name")
        .agg(
            F.expr(
                "try_sum(greatest(units_added, 0) - greatest(units_removed, 0)) AS units"
            ),
            F.expr("max(price) FILTER (WHERE is_cart_row) AS price"),
        )
        .filter("units > 0 OR units IS NULL")
    )
    return (
        lookup_join(net_cart_items, buying_sessions, "session_id", "inner")
        .withColumn("units", F.expr(raise_on_overflow("units")))
        .groupBy("item_name")
        .agg(
            F.expr("count(*) AS buying_sessions"),
            F.expr("bigint(sum(units)) AS units_sold"),
            F.expr("bigint(sum(if(refunded, units, 0))) AS returned_units"),
            safe_divide("sum(if(refunded, units, 0))", "sum(units)").alias(
                "return_rate"
            ),
            money_sum("if(refunded, 0, units * price)").alias("net_revenue"),
        )
    )


def build_cart_funnel(item_views: DataFrame, ordering_sessions: DataFrame) -> DataFrame:
    """Build the cart funnel per item. Only cart rows, a small fraction of all views, are joined to the orders."""
    views = item_views.dropna(subset=["session_id", "item_name"])
    view_stats = views.groupBy("item_name").agg(
        F.count_distinct("session_id").alias("viewing_sessions")
    )
    carts = aggregate_cart_lines(build_cart_lines(views.filter("is_cart_row")))
    cart_stats = (
        lookup_join(
            carts, ordering_sessions.withColumn("ordered", F.lit(True)), "session_id"
        )
        .groupBy("item_name")
        .agg(
            F.count("*").alias("carting_sessions"),
            F.count("ordered").alias("ordering_sessions"),
            money_sum(f"if(ordered, 0, {raise_on_overflow('cart_value')})").alias(
                "abandoned_value"
            ),
        )
    )
    return (
        view_stats.join(cart_stats, "item_name", "left")
        .fillna(0)
        .withColumns(
            {
                "cart_rate": safe_divide("carting_sessions", "viewing_sessions"),
                "abandon_rate": safe_divide(
                    "carting_sessions - ordering_sessions", "carting_sessions"
                ),
            }
        )
    )


def aggregate_sales_by_month(cart_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate units and revenue by item and the month of each session's first order."""
    session_months = (
        orders.filter("order_at_ts IS NOT NULL")
        .groupBy("session_id")
        .agg(truncate_to_month(F.min("order_at_ts")).alias("order_month"))
    )
    return (
        lookup_join(
            build_cart_lines(cart_rows).filter("item_name IS NOT NULL"),
            session_months,
            "session_id",
            "inner",
        )
        .groupBy("order_month", "item_name")
        .agg(
            F.sum("units").alias("units"),
            money_sum(raise_on_overflow("cart_value")).alias("revenue"),
        )
    )


def rank_best_sellers(sales: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` items per month from the output of ``aggregate_sales_by_month``.

    The previous month's rank is computed by counting higher-ranked items, which avoids a full sort of each month.
    """
    top_items = top_per_key(
        sales, ["order_month"], [F.desc("revenue"), "item_name"], places
    )
    previous_sales = sales.withColumn("order_month", F.add_months("order_month", 1))
    top_item_previous_sales = previous_sales.join(
        top_items.select("order_month", "item_name"), ["order_month", "item_name"]
    )
    comparison_sales = previous_sales.selectExpr(
        "order_month", "item_name AS rival", "revenue AS rival_revenue"
    )
    previous_ranks = (
        lookup_join(comparison_sales, top_item_previous_sales, "order_month", "inner")
        .filter(
            "rival_revenue > revenue OR rival_revenue = revenue AND rival <= item_name"
        )
        .groupBy("order_month", "item_name")
        .agg(F.expr("int(count(*)) AS previous_place"))
    )
    monthly_totals = sales.groupBy("order_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    return (
        top_items.join(monthly_totals, "order_month")
        .join(previous_ranks, ["order_month", "item_name"], "left")
        .withColumns(
            {
                "units": F.col("units").cast("long"),
                "revenue_share": safe_divide("revenue", "month_revenue"),
            }
        )
        .select(
            "order_month",
            "place",
            "item_name",
            "units",
            "revenue",
            "revenue_share",
            "previous_place",
        )
    )


def assign_abc_classes(skus: DataFrame) -> DataFrame:
    """Rank items by net revenue and assign ABC classes. The running sum is distributed across tasks."""
    item_revenue = skus.filter("item_name IS NOT NULL AND net_revenue > 0").selectExpr(
        "item_name", "net_revenue", "-net_revenue AS descending"
    )
    ranked = with_running_values(
        item_revenue,
        [],
        ["descending", "item_name"],
        sums={"place": "1L", "so_far": "net_revenue"},
    )
    when_clauses = " ".join(
        f"WHEN 100 * (so_far - net_revenue) < {percent} * total THEN '{name}'"
        for name, percent in ABC_LIMITS.items()
    )
    return ranked.withColumn(
        "total", item_revenue.select(F.sum("net_revenue")).scalar()
    ).select(
        "item_name",
        "net_revenue",
        "place",
        safe_divide("so_far", "total").alias("cumulative_share"),
        F.expr(f"CASE {when_clauses} ELSE 'C' END AS abc_class"),
    )


def build_price_periods(item_views: DataFrame) -> DataFrame:
    """Build constant-price periods per item. Views are aggregated to one row per item and day before the window sort."""
    daily_prices = (
        item_views.filter("item_name IS NOT NULL AND item_view_at IS NOT NULL")
        .groupBy("item_name", F.to_date("item_view_at").alias("day"), "price")
        .count()
        .filter("price > 0")
        .groupBy("item_name", "day")
        .agg(
            F.expr("max(struct(count, price)).price AS price"),
            F.sum("count").alias("views"),
        )
    )
    item_window = Window.partitionBy("item_name")
    price_changed = (
        ~F.lag("price").over(item_window.orderBy("day")).eqNullSafe(F.col("price"))
    )
    return (
        daily_prices.withColumn("changes", price_changed)
        .withColumn("period", F.count_if("changes").over(item_window.orderBy("day")))
        .groupBy("item_name", "period")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("price").alias("price"),
            F.sum("views").alias("item_views"),
        )
        .withColumn(
            "previous_price", F.lag("price").over(item_window.orderBy("period"))
        )
        .drop("period")
    )


def fit_price_response(item_views: DataFrame) -> DataFrame:
    """Fit a least-squares regression per item, using moments that are partially aggregated before the shuffle."""
    views = item_views.filter("item_name IS NOT NULL AND price > 0").selectExpr(
        "item_name", "price", "ln(price) AS x", "if(is_cart_row, 1D, 0D) AS y"
    )
    return (
        views.groupBy("item_name")
        .agg(
            F.expr("count(*) AS item_views"),
            F.expr("avg(y) AS cart_rate"),
            F.expr("if(min(y) = max(y), 0D, regr_slope(y, x)) AS slope"),
            F.expr("avg(x) AS mean_x"),
            F.expr(f"max(price) >= {MIN_PRICE_RANGE} * min(price) AS price_varies"),
        )
        .filter(f"price_varies AND item_views >= {MIN_VIEWS_FOR_SLOPE}")
        .selectExpr(
            "item_name",
            "item_views",
            "cart_rate",
            "slope",
            "cart_rate - slope * mean_x AS intercept",
            "try_divide(slope, cart_rate) AS elasticity",
        )
    )


def sku_sales_counted_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deduplicated item sales, avoiding the double counting in the item table.

    Each ordering session counts once, regardless of how many orders, versions and return lines it has. Units removed
    from the cart are subtracted, and both 'yes' and 'true' indicate a refund. Revenue uses the highest price at which
    the session added the item.
    """
    return compute_deduplicated_sales(load_shop(spark, source_dir))


def sku_cart_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions that view each item, add it to the cart and place an order.

    Distinguishes items that are rarely added to the cart from those abandoned at checkout. ``abandoned_value`` is the
    item's value in the carts of sessions that never ordered.
    """
    shop = load_shop(spark, source_dir)
    return build_cart_funnel(shop.item_views, shop.ordering_sessions)


def top_skus_monthly(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Report each month's top items by revenue, with their revenue share and previous month's rank.

    A cart counts once, in the month of its session's first order; refunds are ignored. The previous rank is computed
    over all items, so it also shows how far a new entry has moved up.
    """
    shop = load_shop(spark, source_dir)
    return rank_best_sellers(
        materialize(aggregate_sales_by_month(shop.cart_rows, shop.orders)), places
    )


def sku_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify items as A (the first 80% of net revenue), B (up to 95%) or C (the rest) for inventory planning.

    An item that crosses a threshold stays in the higher class. Items without revenue are excluded.
    """
    return assign_abc_classes(
        materialize(
            build_sku_table(load_shop(spark, source_dir)).select(
                "item_name", "net_revenue"
            )
        )
    )


def sku_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each item's price history from item views, as the shop keeps no price list.

    The daily price is the most frequently displayed price (the highest on a tie), so coupons do not start a new period.
    Days without views do not end a period.
    """
    return build_price_periods(load_shop(spark, source_dir).item_views)


def sku_price_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress each item's add-to-cart probability on the log of the displayed price.

    ``slope`` and ``intercept`` define the least-squares fit, and ``elasticity`` is the slope divided by the cart rate.
    Only items with at least 30 views and a price spread of at least 5% are fitted.
    """
    return fit_price_response(load_shop(spark, source_dir).item_views)
