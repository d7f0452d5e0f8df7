"""Client reports built on the order table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import MONEY_TYPE, money_sum, safe_divide
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.orders import build_order_revenues
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.ordered import (
    asof_join_sum,
    with_running_values,
    compute_value_ranks,
)
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5

# Maps each score to its measure, expressed so that higher is better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "money_score": "net_revenue",
}


def filter_client_orders(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Return orders with a non-null ID, client and timestamp, optionally up to and including ``end_date``."""
    valid_orders = orders.dropna(subset=["order_id", "client_id", "order_at_ts"])
    return (
        valid_orders
        if end_date is None
        else valid_orders.filter(F.to_date("order_at_ts") <= end_date)
    )


def buyers(orders: DataFrame, today: date) -> DataFrame:
    """Compute recency, order count and net revenue for each client."""
    return (
        filter_client_orders(orders, today)
        .groupBy("client_id")
        .agg(
            F.datediff(F.lit(today), F.to_date(F.max("order_at_ts"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money_sum("net_item_revenue").alias("net_revenue"),
        )
    )


def compute_rfm_scores(clients: DataFrame) -> DataFrame:
    """Score the output of ``buyers`` by the fraction of clients that rank strictly lower on each measure.

    The exact distribution of each measure yields its four quintile thresholds. Only these twelve values are attached
    to the client rows, through a scalar subquery.
    """
    measures = ", ".join(
        f"'{score}', cast({measure} AS {MONEY_TYPE})"
        for score, measure in _RFM_MEASURES.items()
    )
    values = clients.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {measures}) AS (score, value)"
    )

    def build_thresholds_sql(score: str) -> str:
        conditions = [
            f"score = '{score}' AND {SCORE_LEVELS} * below >= {level} * total"
            for level in range(1, SCORE_LEVELS)
        ]
        return f"array({', '.join(f'min(value) FILTER (WHERE {condition})' for condition in conditions)}) AS {score}"

    thresholds = compute_value_ranks(values, ["score"], "value").selectExpr(
        f"struct({', '.join(map(build_thresholds_sql, _RFM_MEASURES))})"
    )
    scores = [
        f"1 + size(filter(steps.{score}, step -> step <= {measure})) AS {score}"
        for score, measure in _RFM_MEASURES.items()
    ]
    return clients.withColumn("steps", thresholds.scalar()).selectExpr(
        *clients.columns, *scores
    )


def build_cohorts(orders: DataFrame, today: date) -> DataFrame:
    """Build monthly cohort retention. Orders are pre-aggregated, so each window partition has one row per month."""
    cohort_activity = (
        filter_client_orders(orders, today)
        .groupBy("client_id", truncate_to_month("order_at_ts").alias("month"))
        .agg(F.sum("net_item_revenue").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_clients"),
            money_sum("spent").alias("net_revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        fill_calendar(
            cohort_activity,
            "month",
            ["cohort_month"],
            F.lit(today.replace(day=1)),
            "month",
        )
        .withColumn("cohort_size", F.first("active_clients").over(cohort_window))
        .select(
            "cohort_month",
            (F.row_number().over(cohort_window) - 1).alias("months_since"),
            "cohort_size",
            "active_clients",
            safe_divide("active_clients", "cohort_size").alias("retention"),
            "net_revenue",
            safe_divide(F.sum("net_revenue").over(cohort_window), "cohort_size").alias(
                "value_per_client"
            ),
        )
    )


def build_order_sequence(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Number each client's orders chronologically, and count the sessions leading up to each order.

    A shared account may hold a large fraction of all orders, even at a single timestamp, so orders are processed in
    evenly sized ranges to avoid skew.
    """
    columns = ("order_id", "client_id", "order_at_ts AS at", "net_item_revenue")
    client_orders = materialize(filter_client_orders(orders).selectExpr(*columns))
    numbered_orders = with_running_values(
        client_orders,
        ["client_id"],
        ["at", "order_id"],
        sums={"order_number": "1L", "running_net_revenue": "net_item_revenue"},
        previous={"before": "struct(order_id, at)"},
    )
    session_starts = (
        sessions.dropna(subset=["client_id", "session_id"])
        .groupBy("client_id", "session_id")
        .agg(F.min("session_at_ts").alias("at"))
        .selectExpr("client_id", "at", "1L AS sessions_before")
    )
    session_counts = asof_join_sum(
        session_starts,
        client_orders.drop("net_item_revenue"),
        "client_id",
        "at",
        "order_id",
    )
    return numbered_orders.join(session_counts, "order_id", "left").selectExpr(
        "order_id",
        "client_id",
        "order_number",
        "before.order_id AS previous_order_id",
        "datediff(date(at), date(before.at)) AS days_since_previous",
        "running_net_revenue",
        "zeroifnull(sessions_before) AS sessions_before",
    )


def client_rfm_scores(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Marketing uses the scores for audience segmentation. A score is the client's quintile, based on the number of buyers
    that rank strictly lower, so tied values always get the same score.
    """
    return compute_rfm_scores(
        materialize(buyers(build_order_revenues(load_shop(spark, source_dir)), today))
    )


def client_cohort_retention(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Report retention and cumulative revenue per client for each monthly cohort of first-time buyers.

    Returns one row per cohort and month through the month of ``today``, including months without orders. A refunded
    order counts as activity but not as revenue.
    """
    return build_cohorts(build_order_revenues(load_shop(spark, source_dir)), today)


def client_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each client's orders, numbered chronologically, with the activity preceding each order.

    Every order with a client and a timestamp gets the previous order ID, the number of days and sessions since that
    order, and the client's cumulative net revenue.
    """
    shop = load_shop(spark, source_dir)
    return build_order_sequence(build_order_revenues(shop), shop.sessions)
