"""Streaming jobs for orders: deduplication, session enrichment, return matching and burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import matches_any
from tillhouse.marts.conventions import ORDER_REFUND_WORDS
from tillhouse.marts.sessions import session_details
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.staging import base
from tillhouse.staging.shop import load_shop, with_string_ids
from tillhouse.storage.scratch import materialize, release, create_scratch_dir
from tillhouse.storage.tables import Table
from tillhouse.streaming.distinct import deduplicate_stream
from tillhouse.streaming.running import TriggerConfig, StreamJob

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_MIN_ORDERS = 3


def with_session_details(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich orders with session details, which must have one row per session to avoid join fan-out."""
    known_sessions = details.withColumn("is_known", F.lit(True))
    return with_string_ids(
        lookup_join(orders, known_sessions, "session_id")
    ).selectExpr(
        "order_id",
        "session_id",
        "order_at_ts",
        "is_known IS NOT NULL AS session_known",
        "client_id",
        "os",
        "session_at_ts",
    )


def aggregate_refund_states(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each order's refund status from the orders and returns streams.

    Aggregating their union keeps one small state row per order, whereas a stream-stream join would buffer every row.
    """
    order_events = with_string_ids(orders).selectExpr(
        "order_id", "order_at_ts", "true AS is_placed"
    )
    return_events = returns.select(
        "order_id",
        "returned_date",
        matches_any("is_refunded", ORDER_REFUND_WORDS).alias("refunded"),
    )
    return (
        union_all([order_events, return_events])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_at_ts").alias("order_at_ts"),
            F.min("returned_date").alias("returned_date"),
            F.max("is_placed").alias("is_placed"),
            F.max("refunded").alias("refunded"),
        )
        .selectExpr(
            "order_id",
            "order_at_ts",
            "returned_date",
            "if(refunded, 1, 0) AS is_refunded_flag",
            """CASE WHEN is_placed IS NULL THEN 'unmatched_return' WHEN refunded IS NULL THEN 'kept'
                    WHEN refunded THEN 'refunded' ELSE 'returned' END AS status""",
        )
    )


def detect_order_bursts(orders: DataFrame) -> DataFrame:
    """Return the sliding windows in which a session has at least ``BURST_MIN_ORDERS`` distinct orders.

    Structured Streaming does not support exact distinct counts, so order IDs and payments are deduplicated per session
    and window before counting.
    """
    windowed_orders = (
        orders.filter(
            "order_id IS NOT NULL AND session_id IS NOT NULL AND order_at_ts IS NOT NULL"
        )
        .withColumn("window", F.window("order_at_ts", BURST_WINDOW, BURST_SLIDE))
        .withColumn("window_start", F.col("window.start"))
    )
    group_keys = ["session_id", "window_start"]
    stacked_values = windowed_orders.selectExpr(
        *group_keys,
        "stack(2, order_id, NULL, NULL, payment_info) AS (new_id, new_payment)",
    )
    window_stats = (
        union_all(
            [
                windowed_orders.select(*group_keys, "order_at_ts"),
                deduplicate_stream(stacked_values),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            F.count("new_id").alias("order_count"),
            F.count("new_payment").alias("payment_count"),
            F.min("order_at_ts").alias("first_order_at"),
            F.max("order_at_ts").alias("last_order_at"),
        )
    )
    return with_string_ids(window_stats.filter(f"order_count >= {BURST_MIN_ORDERS}"))


def stream_orders_dedup(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean and deduplicate incoming orders, appending each distinct row exactly once.

    The output matches ``stg_orders``. Duplicates are detected across restarts, even if they arrive weeks later.
    """
    job = StreamJob(spark, source_dir, target, "orders_dedup", pace)
    return job.append(
        deduplicate_stream(job.shop.raw("web_orders").selectExpr(*base.ORDERS.columns))
    )


def stream_order_client_lookup(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each incoming order row with its session's client and device, and append it to the output.

    Sessions are snapshotted at job start and stored so that each micro-batch reads only the files for its session IDs.
    ``session_known`` is false for an order whose session is missing from the snapshot.
    """
    job = StreamJob(spark, source_dir, target, "order_client_lookup", pace)
    shop = load_shop(spark, source_dir)
    output_table = job.table("output")
    lookup_table = Table(spark, create_scratch_dir(spark), found_by="session_id")
    session_snapshot = lookup_table.replace(session_details(shop.sessions).drop("ip"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = materialize(batch_df)
        output_table.add(
            with_session_details(
                orders, lookup_table.rows_of(orders.select("session_id").distinct())
            ),
            batch_id,
        )
        release(orders)

    job.on_each_batch(
        job.shop.orders.select("order_id", "session_id", "order_at_ts"), process_batch
    )
    return (
        output_table.read()
        if output_table.exists()
        else with_session_details(shop.orders.limit(0), session_snapshot)
    )


def stream_order_returns(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each order's refund status, regardless of whether the order or its return arrives first.

    The status is 'kept', 'returned' or 'refunded'. A return is marked 'unmatched_return' until its order arrives.
    """
    job = StreamJob(spark, source_dir, target, "order_returns", pace)
    return job.upsert(
        aggregate_refund_states(job.shop.orders, job.shop.returns), ["order_id"]
    )


def stream_order_bursts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert an alert for each ten-minute window in which a session has three or more distinct orders.

    Each of those orders would count the whole cart as revenue. Windows slide every five minutes. ``payment_count``
    distinguishes repeated checkout submissions (one payment method) from card testing (several).
    """
    job = StreamJob(spark, source_dir, target, "order_bursts", pace)
    return job.upsert(
        detect_order_bursts(job.shop.orders), ["session_id", "window_start"]
    )
