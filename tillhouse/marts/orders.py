"""Order table: one row per order with its client, cart metrics, revenue and refund status.

Sessions, carts and returns are each aggregated to one row per join key before being joined to orders, so no join
fans out. Exact duplicate order rows need no separate pass, because deduplicating by order ID also removes them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import raise_on_overflow
from tillhouse.functions.text import matches_any
from tillhouse.marts.carts import build_cart_lines, aggregate_carts_by_session
from tillhouse.marts.conventions import ORDER_REFUND_WORDS
from tillhouse.operators.joins import lookup_join, semi_join
from tillhouse.operators.picking import first_per_key
from tillhouse.staging.shop import Shop, load_shop, with_string_ids

CHECKOUT_COLUMNS = (
    "client_name",
    "payment_info",
    "payment_method",
    "phone",
    "shipping_address",
    "shipping_cost",
    "state",
    "tax_rate",
)

DEDUP_SORT_COLUMNS = ("client_id", "session_id", "order_at_ts", *CHECKOUT_COLUMNS)
"""Deduplication keeps the first version of each order, sorted by these columns ascending with nulls last."""

METRIC_EXPRS = (
    "zeroifnull(unique_items_ordered) AS unique_items_ordered",
    f"nvl2(unique_items_ordered, {raise_on_overflow('total_units_ordered')}, 0) AS total_units_ordered",
    "avg_price_per_unit",
    f"nvl2(unique_items_ordered, {raise_on_overflow('gross_item_revenue')}, 0) AS gross_item_revenue",
    "returned_date",
    "zeroifnull(is_refunded_flag) AS is_refunded_flag",
    f"if(is_refunded_flag = 1, 0, nvl2(unique_items_ordered, {raise_on_overflow('gross_item_revenue')}, 0)) AS net_item_revenue",
)


def aggregate_refunds_by_order(
    returns: DataFrame, refund_words: Sequence[str] = ORDER_REFUND_WORDS
) -> DataFrame:
    """Return the earliest return date per order ID and whether any of its return lines was refunded."""
    return returns.groupBy("order_id").agg(
        F.min("returned_date").alias("returned_date"),
        F.max(matches_any("is_refunded", refund_words).cast("int")).alias(
            "is_refunded_flag"
        ),
    )


def resolve_session_clients(sessions: DataFrame) -> DataFrame:
    """Map each session to the client its orders are attributed to, using the smallest ID if there are several."""
    identified_sessions = sessions.filter(
        "session_id IS NOT NULL AND client_id IS NOT NULL"
    )
    return identified_sessions.groupBy("session_id").agg(
        F.min("client_id").alias("client_id")
    )


def deduplicate_order_versions(versions: DataFrame) -> DataFrame:
    """Keep one version per order, preferring a non-null client. All columns break ties for a deterministic result."""
    sort_order = [
        F.asc_nulls_last(name)
        for name in DEDUP_SORT_COLUMNS
        if name in versions.columns
    ]
    return first_per_key(versions, ["order_id"], sort_order)


def build_order_facts(
    orders: DataFrame,
    sessions: DataFrame,
    cart_lines: DataFrame,
    returns: DataFrame,
    refund_words: Sequence[str] = ORDER_REFUND_WORDS,
) -> DataFrame:
    """Build the order table rows. A session's entire cart is attributed to each of its orders."""
    deduplicated = deduplicate_order_versions(
        _join_session_details(orders, sessions, cart_lines)
    )
    return _select_order_metrics(
        deduplicated.join(
            aggregate_refunds_by_order(returns, refund_words), "order_id", "left"
        )
    )


def build_order_facts_for_subset(
    versions: DataFrame, sessions: DataFrame, cart_lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Run ``build_order_facts`` on all versions of a subset of orders, filtering other inputs before aggregation."""
    session_ids = versions.select("session_id").distinct()
    matching_returns = semi_join(
        returns, with_string_ids(versions.select("order_id")).distinct()
    )
    return build_order_facts(
        versions,
        semi_join(sessions, session_ids),
        semi_join(cart_lines, session_ids),
        matching_returns,
    )


def build_order_table(
    shop: Shop, refund_words: Sequence[str] = ORDER_REFUND_WORDS
) -> DataFrame:
    """Build the order table from the full shop dataset."""
    return build_order_facts(
        shop.orders,
        shop.sessions,
        build_cart_lines(shop.cart_rows),
        shop.returns,
        refund_words,
    )


def build_order_revenues(shop: Shop) -> DataFrame:
    """Build the order table without checkout columns, for jobs that need only the client, timestamp and revenue.

    These wide columns only break ties between otherwise identical versions, so dropping them changes no other
    value. Spark cannot prune them itself, and would read, parse and shuffle them for the sort.
    """
    return build_order_facts(
        shop.orders.drop(*CHECKOUT_COLUMNS),
        shop.sessions,
        build_cart_lines(shop.cart_rows),
        shop.returns,
    )


def get_deduplicated_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return deduplicated orders with their client IDs, for jobs that need neither carts nor returns."""
    return deduplicate_order_versions(
        with_string_ids(
            lookup_join(orders, resolve_session_clients(sessions), "session_id")
        )
    )


def _join_session_details(
    orders: DataFrame, sessions: DataFrame, cart_lines: DataFrame
) -> DataFrame:
    # All three inputs are aggregated by session, so joining them needs no extra shuffle. Only sessions with orders
    # are then joined to the wide order rows.
    session_details = (
        orders.select("session_id")
        .distinct()
        .join(resolve_session_clients(sessions), "session_id", "left")
        .join(aggregate_carts_by_session(cart_lines), "session_id", "left")
    )
    return with_string_ids(lookup_join(orders, session_details, "session_id"))


def _select_order_metrics(orders: DataFrame) -> DataFrame:
    checkout_columns = [name for name in CHECKOUT_COLUMNS if name in orders.columns]
    return orders.selectExpr(
        "order_id",
        "session_id",
        "client_id",
        "order_at_ts",
        *checkout_columns,
        *METRIC_EXPRS,
    )


def order_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the returns sheet to one row per order ID."""
    return aggregate_refunds_by_order(load_shop(spark, source_dir).returns)


def order_item_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size and value of each session's cart, whether or not an order was placed."""
    carts = with_string_ids(
        aggregate_carts_by_session(
            build_cart_lines(load_shop(spark, source_dir).cart_rows)
        )
    )
    return carts.withColumns(
        {
            name: F.expr(raise_on_overflow(name))
            for name in ("total_units_ordered", "gross_item_revenue")
        }
    )


def order_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every distinct order version with the order table's columns, before deduplication by order ID."""
    shop = load_shop(spark, source_dir)
    versions = _join_session_details(
        shop.orders.distinct(), shop.sessions, build_cart_lines(shop.cart_rows)
    )
    return _select_order_metrics(
        lookup_join(versions, aggregate_refunds_by_order(shop.returns), "order_id")
    )


def order_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated orders with their client IDs, without reading carts or returns."""
    shop = load_shop(spark, source_dir)
    deduplicated = get_deduplicated_orders(shop.orders, shop.sessions)
    return deduplicated.select(
        "order_id", "session_id", "client_id", "order_at_ts", *CHECKOUT_COLUMNS
    )


def order_is_refunded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order table with the boolean ``is_refunded`` column specified in its documentation."""
    return build_order_table(load_shop(spark, source_dir)).withColumn(
        "is_refunded", F.expr("is_refunded_flag = 1")
    )
