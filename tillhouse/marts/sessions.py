"""Session table: one row per browsing session with its page, item and cart activity.

Views are first converted to partial aggregates, which can be merged in any order. The full build merges them by
session; the incremental build stores them per session and name, so that distinct counts stay exact across batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum, raise_on_overflow, sum_or_null
from tillhouse.marts.orders import build_order_table
from tillhouse.staging.shop import Shop, load_shop, with_string_ids

CART_COUNT_COLUMNS = (
    "total_add_to_cart_quantity",
    "total_remove_from_cart_quantity",
    "add_to_cart_events",
    "remove_from_cart_events",
)
ITEM_COUNT_COLUMNS = ("total_item_views", "unique_items_viewed", *CART_COUNT_COLUMNS)
ITEM_TIME_COLUMNS = ("first_item_view_at", "last_item_view_at")
PAGE_COUNT_COLUMNS = ("total_page_views", "unique_pages_viewed")

DETAIL_COLUMNS = ("client_id", "session_at_ts", "ip", "os")

ITEM_COUNT_EXPRS = (
    "session_id",
    "item_name",
    "1L AS total_item_views",
    "zeroifnull(units_added) AS total_add_to_cart_quantity",
    "zeroifnull(units_removed) AS total_remove_from_cart_quantity",
    "if(is_cart_row, 1L, 0L) AS add_to_cart_events",
    "if(units_removed > 0, 1L, 0L) AS remove_from_cart_events",
    "item_view_at AS first_item_view_at",
    "item_view_at AS last_item_view_at",
)

_ADDED_QUANTITY_COLUMN = "total_add_to_cart_quantity"

ITEM_COUNT_AGGS = (
    "sum(total_item_views) AS total_item_views",
    f"{sum_or_null(_ADDED_QUANTITY_COLUMN, rows='total_item_views')} AS {_ADDED_QUANTITY_COLUMN}",
    *(
        f"sum({name}) AS {name}"
        for name in CART_COUNT_COLUMNS
        if name != _ADDED_QUANTITY_COLUMN
    ),
    "min(first_item_view_at) AS first_item_view_at",
    "max(last_item_view_at) AS last_item_view_at",
)

_FLAGS = {
    "has_page_view": "total_page_views",
    "has_item_view": "total_item_views",
    "has_add_to_cart": "add_to_cart_events",
}


def item_columns(quantity_type: str = "bigint") -> list[str]:
    """Return select expressions for the output item metrics, handling sessions with no item aggregates."""
    count_exprs = {name: f"zeroifnull({name})" for name in ITEM_COUNT_COLUMNS}
    count_exprs[_ADDED_QUANTITY_COLUMN] = (
        f"cast(nvl2(total_item_views, {raise_on_overflow(_ADDED_QUANTITY_COLUMN)}, 0) AS {quantity_type})"
    )
    return [
        *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
        *ITEM_TIME_COLUMNS,
    ]


def session_columns(quantity_type: str = "bigint") -> list[str]:
    """Return the session table's select expressions, applied to session details joined with activity."""
    page_exprs = [f"zeroifnull({name}) AS {name}" for name in PAGE_COUNT_COLUMNS]
    flag_exprs = [
        f"if({count_column} > 0, 1, 0) AS {flag}"
        for flag, count_column in _FLAGS.items()
    ]
    return [
        "session_id",
        *DETAIL_COLUMNS,
        *page_exprs,
        *item_columns(quantity_type),
        *flag_exprs,
    ]


def session_details(sessions: DataFrame) -> DataFrame:
    """Return the minimum of each detail column per session ID. Values may come from different source rows."""
    return sessions.groupBy("session_id").agg(
        *[F.min(name).alias(name) for name in DETAIL_COLUMNS]
    )


def build_page_counts(page_views: DataFrame) -> DataFrame:
    """Convert each page view to a partial aggregate row."""
    return page_views.selectExpr("session_id", "page_name", "1L AS total_page_views")


def build_item_counts(item_views: DataFrame) -> DataFrame:
    """Convert each item view to a partial aggregate row, treating null quantities as 0."""
    return item_views.selectExpr(*ITEM_COUNT_EXPRS)


def item_count_aggregates() -> list[Column]:
    """Return expressions that merge partial item aggregates. The results can be merged again."""
    return list(map(F.expr, ITEM_COUNT_AGGS))


def aggregate_page_activity(page_counts: DataFrame) -> DataFrame:
    """Count page views and distinct pages per session."""
    return page_counts.groupBy("session_id").agg(
        F.sum("total_page_views").alias("total_page_views"),
        F.count_distinct("page_name").alias("unique_pages_viewed"),
    )


def aggregate_item_activity(item_counts: DataFrame) -> DataFrame:
    """Aggregate item views, distinct items and cart changes per session.

    A distinct count shuffles one row per session and name. Computing it separately from the sums keeps those rows
    narrow, which halves the runtime. Both results are partitioned by session, so joining them needs no shuffle.
    """
    by_session = item_counts.groupBy("session_id")
    distinct_counts = by_session.agg(
        F.count_distinct("item_name").alias("unique_items_viewed")
    )
    joined = by_session.agg(*item_count_aggregates()).join(
        distinct_counts, "session_id"
    )
    return joined.select("session_id", *ITEM_COUNT_COLUMNS, *ITEM_TIME_COLUMNS)


def build_session_facts(
    sessions: DataFrame,
    page_counts: DataFrame,
    item_counts: DataFrame,
    quantity_type: str = "bigint",
) -> DataFrame:
    """Build the session table rows from sessions and partial aggregates. Views with no matching session are dropped.

    All three inputs are aggregated by session, so the joins need no extra shuffle and have no key skew.
    """
    return _with_activity(
        sessions,
        aggregate_page_activity(page_counts),
        aggregate_item_activity(item_counts),
        quantity_type,
    )


def build_session_facts_from_aggregates(
    sessions: DataFrame, page_counts: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Like ``build_session_facts``, for aggregates with one row per session and name, which need no distinct count."""
    page_aggs = F.sum("total_page_views").alias("total_page_views"), F.count(
        "page_name"
    ).alias("unique_pages_viewed")
    item_aggs = *item_count_aggregates(), F.count("item_name").alias(
        "unique_items_viewed"
    )
    return _with_activity(
        sessions,
        page_counts.groupBy("session_id").agg(*page_aggs),
        item_counts.groupBy("session_id").agg(*item_aggs),
        "bigint",
    )


def _with_activity(
    sessions: DataFrame,
    page_activity: DataFrame,
    item_activity: DataFrame,
    quantity_type: str,
) -> DataFrame:
    joined = (
        session_details(sessions)
        .join(page_activity, "session_id", "left")
        .join(item_activity, "session_id", "left")
    )
    return with_string_ids(joined).selectExpr(*session_columns(quantity_type))


def build_session_table(shop: Shop, quantity_type: str = "bigint") -> DataFrame:
    """Build the session table from the full shop dataset."""
    return build_session_facts(
        shop.sessions,
        build_page_counts(shop.page_views),
        build_item_counts(shop.item_views),
        quantity_type,
    )


def aggregate_orders_by_session(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order metrics for every session from the order table, where each order belongs to only one session."""
    order_metrics = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.min("order_at_ts").alias("first_order_at"),
            F.max("order_at_ts").alias("last_order_at"),
            money_sum("shipping_cost").alias("total_shipping_cost"),
        )
    )
    session_ids = with_string_ids(sessions.select("session_id")).distinct()
    return session_ids.join(order_metrics, "session_id", "left").selectExpr(
        "session_id",
        "zeroifnull(total_orders) AS total_orders",
        "first_order_at",
        "last_order_at",
        "zeroifnull(total_shipping_cost) AS total_shipping_cost",
        "if(total_orders > 0, 1, 0) AS has_order",
    )


def session_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each session's client ID, start time, IP address and operating system."""
    return with_string_ids(session_details(load_shop(spark, source_dir).sessions))


def session_page_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count page views and distinct pages per session ID in the page view feed."""
    return with_string_ids(
        aggregate_page_activity(
            build_page_counts(load_shop(spark, source_dir).page_views)
        )
    )


def session_item_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate item views and cart changes per session ID in the item view feed."""
    item_counts = build_item_counts(load_shop(spark, source_dir).item_views)
    # Wrap the join key in a struct to make the join null-safe.
    activity = aggregate_item_activity(
        item_counts.withColumn("session_id", F.struct("session_id"))
    )
    return with_string_ids(
        activity.selectExpr("session_id.session_id", *item_columns("decimal(38,0)"))
    )


def session_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order metrics specified in the session table's documentation."""
    shop = load_shop(spark, source_dir)
    return aggregate_orders_by_session(shop.sessions, build_order_table(shop))
