"""The order table partitioned by month, so that a single month can be backfilled after a loader outage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal, truncate_to_month
from tillhouse.marts.carts import build_cart_lines
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.orders import build_order_table, build_order_facts_for_subset
from tillhouse.operators.joins import semi_join
from tillhouse.staging.load_errors import report_load_errors
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import materialize, resolve_target_dir
from tillhouse.storage.tables import MonthlyTable


class MonthlyOrders:
    """The order table in ``<target>/monthly/fact_order``: one partition per order month, plus one for null timestamps."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.table = MonthlyTable(
            spark,
            f"{resolve_target_dir(spark, target)}/monthly/fact_order",
            "order_month",
        )

    def store(self, shop: Shop) -> None:
        """Overwrite all monthly partitions."""
        self.table.replace(_by_month(build_order_table(shop)))

    def backfill(self, shop: Shop, month: date) -> None:
        """Overwrite one month's partition, even if the result is empty, and leave all other partitions untouched.

        Only orders with a version in that month are recomputed. All their versions are included, because one outside
        the month may take precedence.
        """
        first_day = month.replace(day=1)
        start_ts = timestamp_literal(first_day)
        in_month = (F.col("order_at_ts") >= start_ts) & (
            F.col("order_at_ts") < start_ts + F.expr("INTERVAL 1 MONTH")
        )
        candidate_ids = materialize(
            shop.orders.filter(in_month).select("order_id").distinct()
        )
        order_versions = materialize(
            semi_join(shop.orders, candidate_ids, nulls_match=True)
        )
        order_facts = build_order_facts_for_subset(
            order_versions,
            shop.sessions,
            build_cart_lines(shop.cart_rows),
            shop.returns,
        ).filter(in_month)
        self.table.replace_months(_by_month(order_facts), [first_day])


def _by_month(orders: DataFrame) -> DataFrame:
    # Unlike a repartition, a rebalance splits a month that is too large for one task.
    return orders.withColumn("order_month", truncate_to_month("order_at_ts")).hint(
        "rebalance", F.col("order_month")
    )


def fact_order_month_backfill(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    month: date = date(2024, 11, 1),
    first_load_before: date = date(2024, 12, 2),
) -> DataFrame:
    """Backfill one month of the stored order table after a loader outage, then return totals for every month.

    The month is recomputed from the full input. Other partitions are left untouched, even if late-arriving rows would
    change them. If the table does not exist yet, it is first loaded from the rows synced before ``first_load_before``.
    Load errors are reported before anything is written.
    """
    shop = load_shop(spark, source_dir)
    orders = MonthlyOrders(spark, target)
    report_load_errors(shop, MARTS["fact_order"].sources)
    if not orders.table.exists():
        orders.store(shop.delivered(before=first_load_before))
    orders.backfill(shop, month)
    return (
        orders.table.read()
        .groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("gross_item_revenue").alias("gross_revenue"),
            F.sum("net_item_revenue").alias("net_revenue"),
        )
        .withColumn("backfilled", F.col("order_month").eqNullSafe(month.replace(day=1)))
    )
