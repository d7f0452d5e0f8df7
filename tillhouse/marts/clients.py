"""The client table: one row per account with its latest device and its session and order history.

Orders are attributed to clients through sessions, and a session listed under several clients counts for all of them.
A shared session can therefore have many clients and many orders, so orders are pre-aggregated per session to avoid a
many-to-many join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, salted_join, semi_join
from tillhouse.operators.picking import greatest_row
from tillhouse.staging.shop import Shop, load_shop, with_string_ids

RECENCY_COLUMNS = ("session_at_ts", "session_id", "ip", "os")
"""Sort key for selecting the latest session row. The session ID is compared as a string."""

COLUMNS = (
    "client_id",
    "client_name",
    *(f"nvl2(client_id, latest.{name}, NULL) AS {name}" for name in ("ip", "os")),
    *(
        f"nvl2(client_id, {name}, NULL) AS {name}"
        for name in ("first_session_at", "last_session_at")
    ),
    "nvl2(client_id, zeroifnull(total_sessions), NULL) AS total_sessions",
    "first_order_at",
    "last_order_at",
    "zeroifnull(total_orders) AS total_orders",
)
"""Output columns. Anonymous visitors share a single row with null client and session attributes."""

SESSION_ORDER_AGGS = (
    "max(client_name) AS client_name",
    "min(order_at_ts) AS first_order_at",
    "max(order_at_ts) AS last_order_at",
)

ORDER_ROLLUP_AGGS = (
    "max(client_name) AS client_name",
    "min(first_order_at) AS first_order_at",
    "max(last_order_at) AS last_order_at",
    "sum(total_orders) AS total_orders",
)


def get_session_client_pairs(sessions: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(session_id, client_id)`` pairs."""
    identified_sessions = sessions.filter(
        "client_id IS NOT NULL AND session_id IS NOT NULL"
    )
    return identified_sessions.select("session_id", "client_id").distinct()


def count_sessions_by_client(session_clients: DataFrame) -> DataFrame:
    """Count sessions per client in the output of ``get_session_client_pairs``."""
    return session_clients.groupBy("client_id").agg(
        F.count("*").alias("total_sessions")
    )


def aggregate_client_visits(
    sessions: DataFrame, untimed_sessions_win: bool = True
) -> DataFrame:
    """Return each client's first and last session time and ``latest`` session row, as a struct ordered by recency."""
    return (
        with_string_ids(sessions)
        .groupBy("client_id")
        .agg(
            greatest_row(RECENCY_COLUMNS, nulls_win=untimed_sessions_win).alias(
                "latest"
            ),
            F.min("session_at_ts").alias("first_session_at"),
            F.max("session_at_ts").alias("last_session_at"),
        )
    )


def aggregate_client_orders(session_clients: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the name, first and last order time and order count of each client whose sessions have an order row.

    Orders are counted per session and then summed, which overcounts orders whose versions span several sessions.
    Only those multi-session orders are joined to clients individually, to subtract the overcount.
    """
    session_orders = orders.filter("session_id IS NOT NULL")
    order_session_pairs = (
        session_orders.filter("order_id IS NOT NULL")
        .select("order_id", "session_id")
        .distinct()
    )
    order_counts = order_session_pairs.groupBy("session_id").agg(
        F.count("*").alias("total_orders")
    )
    session_metrics = (
        session_orders.groupBy("session_id")
        .agg(*map(F.expr, SESSION_ORDER_AGGS))
        .join(order_counts, "session_id", "left")
    )

    multi_session_orders = semi_join(
        order_session_pairs,
        order_session_pairs.groupBy("order_id")
        .count()
        .filter("count > 1")
        .select("order_id"),
    )
    overcount = F.expr("count(*) - count(DISTINCT order_id) AS surplus")
    return (
        lookup_join(session_clients, session_metrics, "session_id", "inner")
        .groupBy("client_id")
        .agg(*map(F.expr, ORDER_ROLLUP_AGGS))
        .join(
            salted_join(multi_session_orders, session_clients, "session_id")
            .groupBy("client_id")
            .agg(overcount),
            "client_id",
            "left",
        )
        .withColumn(
            "total_orders", F.expr("zeroifnull(total_orders) - zeroifnull(surplus)")
        )
        .drop("surplus")
    )


def build_client_table(shop: Shop, untimed_sessions_win: bool = True) -> DataFrame:
    """Build the client table from all of the shop's data."""
    session_clients = get_session_client_pairs(shop.sessions)
    return (
        aggregate_client_visits(shop.sessions, untimed_sessions_win)
        .join(count_sessions_by_client(session_clients), "client_id", "left")
        .join(
            aggregate_client_orders(session_clients, shop.orders), "client_id", "left"
        )
        .selectExpr(*COLUMNS)
    )


def client_session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each client's first and last session time and session count. The null client groups anonymous visitors."""
    return (
        load_shop(spark, source_dir)
        .sessions.groupBy("client_id")
        .agg(
            F.min("session_at_ts").alias("first_session_at"),
            F.max("session_at_ts").alias("last_session_at"),
            F.count_distinct("session_id").alias("total_sessions"),
        )
    )


def client_latest_session(
    spark: SparkSession, source_dir: str, untimed_sessions_win: bool = True
) -> DataFrame:
    """Return the IP address and operating system from each client's latest session row."""
    visits = aggregate_client_visits(
        load_shop(spark, source_dir).sessions, untimed_sessions_win
    )
    return visits.select("client_id", "latest.ip", "latest.os")


def client_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the name and order history of each client with an order, even if all their order IDs are null."""
    shop = load_shop(spark, source_dir)
    return aggregate_client_orders(get_session_client_pairs(shop.sessions), shop.orders)
