"""Approximate percentiles of order value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.orders import build_order_revenues
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.0005


def estimate_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month and overall.

    The sketch stores doubles, which lose cents beyond 15 digits, so estimates are mapped back to the original values.
    """
    valid_orders = materialize(
        orders.filter("order_id IS NOT NULL AND order_at_ts IS NOT NULL").select(
            truncate_to_month("order_at_ts").alias("order_month"),
            F.col("gross_item_revenue").alias("value"),
        )
    )
    values = valid_orders.selectExpr(
        "explode(array(order_month, NULL)) AS order_month",
        "value",
        "double(value) AS rough",
    )
    estimates = F.percentile_approx(
        "rough", list(QUANTILES.values()), round(1 / RANK_ERROR)
    ).alias("found")
    approx_quantiles = materialize(values.groupBy("order_month").agg(estimates))
    original_value_exprs = [
        F.expr(f"min(if(rough = found[{index}], value, NULL)) AS {name}")
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup_join(values, approx_quantiles, "order_month", nulls_match=True)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.max("value").alias("max_value"),
            *original_value_exprs,
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, per month and overall (null month).

    Order value is gross revenue. Each estimate is the value of an actual order within 0.05% of the target rank. The
    count and the maximum are exact.
    """
    return estimate_value_quantiles(build_order_revenues(load_shop(spark, source_dir)))
