"""Streaming detection of abandoned carts: carts with no order within an hour of their last add-to-cart event."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import as_money, raise_on_overflow, sum_or_null
from tillhouse.functions.times import SECONDS_PER_HOUR, timestamp_literal, time_bucket
from tillhouse.marts.carts import CART_VALUE_EXPR
from tillhouse.operators.joins import union_all
from tillhouse.staging.shop import with_string_ids
from tillhouse.streaming.running import TriggerConfig, StreamJob

GRACE_SECONDS = SECONDS_PER_HOUR

_GRACE = f"INTERVAL {GRACE_SECONDS} SECONDS"


def aggregate_cart_activity(cart_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate each session into one cart row (null ``slot``) and one row per time bucket that contains an order.

    The bucket size equals the grace period, and a cart stays open for at least that long. If any order in a bucket is
    placed while the cart is open, so is the bucket's first or last order, so only those two timestamps are kept in
    state. A cart's units or value are null on overflow.
    """
    cart_events = cart_rows.selectExpr(
        "session_id", "item_view_at AS at", "units_added", CART_VALUE_EXPR
    )
    order_events = orders.selectExpr("session_id", "order_at_ts AS at").withColumn(
        "slot", time_bucket("at", GRACE_SECONDS)
    )
    return (
        union_all([cart_events, order_events])
        .filter("session_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("session_id", "slot")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.try_sum("units_added").alias("units"),
            F.expr(sum_or_null("cart_value", rows="units_added")).alias("cart_value"),
        )
    )


def find_carts_without_orders(activity: DataFrame) -> DataFrame:
    """Return carts from ``aggregate_cart_activity`` with no order between their first add-to-cart and deadline."""
    cart_struct = F.when(
        F.isnull("slot"), F.struct("first_at", "last_at", "units", "cart_value")
    )
    in_cart_window = " OR ".join(
        f"{time_col} BETWEEN cart.first_at AND cart.last_at + {_GRACE}"
        for time_col in ("first_at", "last_at")
    )
    return (
        activity.withColumn(
            "cart", F.max(cart_struct).over(Window.partitionBy("session_id"))
        )
        .filter("cart IS NOT NULL")
        .groupBy("session_id", "cart")
        .agg(F.expr(f"any(slot IS NOT NULL AND ({in_cart_window})) AS is_ordered"))
        .filter("NOT is_ordered")
        .selectExpr(
            "session_id",
            "cart.last_at AS last_added_at",
            "cart.units",
            "cart.cart_value",
        )
    )


def stream_abandoned_carts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    today: date = TODAY,
) -> DataFrame:
    """Maintain a table of carts without an order, and return those past their deadline by the end of ``today``.

    Rows are upserted as carts change and deleted when a late order arrives. The deadline is evaluated at read time,
    because no event arrives to trigger an update when a cart becomes abandoned.
    """
    job = StreamJob(spark, source_dir, target, "abandoned_carts", pace)
    activity_table = job.table(
        "activity", ["session_id", "slot"], found_by="session_id"
    )
    carts_table = job.table("table", ["session_id"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        draft = activity_table.draft(batch_df)
        activity_table.add_draft(draft)
        affected_sessions = draft.rows.select("session_id").distinct()
        carts_table.add(
            find_carts_without_orders(activity_table.rows_of(affected_sessions)),
            clear=affected_sessions,
        )

    job.on_each_batch(
        aggregate_cart_activity(job.shop.cart_rows, job.shop.orders), process_batch
    )
    abandoned_carts = carts_table.read().filter(
        F.expr(f"last_added_at + {_GRACE}")
        < timestamp_literal(today + timedelta(days=1))
    )
    amount_columns = {
        "units": F.expr(raise_on_overflow("units")).cast("long"),
        "cart_value": as_money(raise_on_overflow("cart_value")),
    }
    return with_string_ids(abandoned_carts).withColumns(amount_columns)
