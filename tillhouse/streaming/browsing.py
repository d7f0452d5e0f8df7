"""Streaming jobs for sessions and item views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum
from tillhouse.functions.times import truncate_to_hour
from tillhouse.marts.clients import RECENCY_COLUMNS
from tillhouse.marts.sessions import (
    item_count_aggregates,
    item_columns,
    build_item_counts,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.picking import greatest_row
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.staging.shop import with_string_ids
from tillhouse.streaming.distinct import deduplicate_stream
from tillhouse.streaming.running import TriggerConfig, StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def aggregate_hourly_demand(item_views_df: DataFrame) -> DataFrame:
    """Aggregate views, cart changes and cart value by hour and item. Accepts a batch or streaming DataFrame."""
    return (
        item_views_df.filter("item_view_at IS NOT NULL")
        .groupBy(truncate_to_hour("item_view_at").alias("hour_start"), "item_name")
        .agg(
            F.expr("count(*) AS item_views"),
            F.expr("bigint(sum(zeroifnull(units_added))) AS units_added"),
            F.expr("sum(zeroifnull(units_removed)) AS units_removed"),
            money_sum("cart_value").alias("cart_value"),
            F.expr(
                f"count_if({SYNCED_AT_COLUMN} - item_view_at > {LATE_ARRIVAL_THRESHOLD}) AS late_views"
            ),
        )
    )


def aggregate_live_item_activity(item_views_df: DataFrame) -> DataFrame:
    """Aggregate item and cart metrics by session.

    State has one row per session and one per (session, item name) pair, which avoids an unbounded set per session.
    """
    views_df = item_views_df.filter("session_id IS NOT NULL")
    distinct_items_df = deduplicate_stream(
        views_df.selectExpr("session_id", "item_name AS new_name")
    )
    metrics_df = (
        union_all([build_item_counts(views_df), distinct_items_df])
        .groupBy("session_id")
        .agg(F.count("new_name").alias("unique_items_viewed"), *item_count_aggregates())
    )
    return with_string_ids(metrics_df).selectExpr("session_id", *item_columns())


def get_latest_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return the latest session and first session timestamp for each client. State has one row per client."""
    return (
        with_string_ids(sessions_df.filter("client_id IS NOT NULL"))
        .groupBy("client_id")
        .agg(
            greatest_row(RECENCY_COLUMNS, nulls_win=False).alias("latest"),
            F.min("session_at_ts").alias("first_session_at"),
        )
        .selectExpr(
            "client_id",
            "latest.session_id",
            "latest.session_at_ts AS last_session_at",
            "latest.ip",
            "latest.os",
            "first_session_at",
        )
    )


def stream_item_demand_hourly(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert hourly counts of views and cart changes per item for real-time demand monitoring.

    A late-arriving row updates its event-time hour, and also counts in ``late_views`` if it is over 24 hours late. Rows
    with a null event timestamp are quarantined in the ``untimed`` directory.
    """
    job = StreamJob(spark, source_dir, target, "item_demand_hourly", pace)
    job.set_aside(
        "untimed", job.shop.raw("web_item_views").filter("item_view_at IS NULL")
    )
    return job.upsert(
        aggregate_hourly_demand(job.shop.item_views), ["hour_start", "item_name"]
    )


def stream_session_item_metrics(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each session's item and cart metrics as item views arrive.

    The metrics match those in the session table. Distinct item counts remain exact across micro-batches and restarts.
    """
    job = StreamJob(spark, source_dir, target, "session_item_metrics", pace)
    return job.upsert(aggregate_live_item_activity(job.shop.item_views), ["session_id"])


def stream_client_latest_session(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each client's latest IP address and operating system.

    Sessions are ordered by event time, so a late-arriving row never overwrites a newer one. Unlike in the client table,
    a session with a null timestamp never takes precedence over one with a timestamp.
    """
    job = StreamJob(spark, source_dir, target, "client_latest_session", pace)
    return job.upsert(get_latest_sessions(job.shop.sessions), ["client_id"])
