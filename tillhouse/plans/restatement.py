"""Period-close snapshots of the finance table, and restatements caused by late-arriving data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import TODAY
from tillhouse.marts.finance import build_finance_table
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import resolve_target_dir
from tillhouse.storage.tables import Table


def get_or_create_close_snapshot(
    spark: SparkSession, shop: Shop, target: str, close: date
) -> DataFrame:
    """Return the finance table built from rows loaded on or before ``close``. The snapshot is immutable once stored."""
    snapshot = Table(spark, f"{target}/snapshots/dim_finance/{close}")
    if not snapshot.exists():
        snapshot.replace(
            build_finance_table(shop.delivered(before=close + timedelta(days=1)), close)
        )
    return snapshot.read()


def find_restated_days(snapshot_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the days present in both versions of the finance table whose revenue, booked costs or headcount differ."""
    compared_columns = ("net_revenue", "total_costs_booked", "active_employee_count")
    return (
        snapshot_df.alias("closed")
        .join(current_df.alias("now"), "finance_date")
        .filter(
            " OR ".join(
                f"closed.{column} <> now.{column}" for column in compared_columns
            )
        )
        .selectExpr(
            "finance_date",
            "closed.net_revenue AS closed_net_revenue",
            "now.net_revenue AS current_net_revenue",
            "closed.total_costs_booked AS closed_costs",
            "now.total_costs_booked AS current_costs",
            "now.booked_profit - closed.booked_profit AS profit_change",
            "now.active_employee_count - closed.active_employee_count AS headcount_change",
        )
    )


def finance_restatement(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    close: date = date(2024, 11, 30),
    today: date = TODAY,
) -> DataFrame:
    """Return the closed days whose revenue, costs or headcount changed because rows arrived after the close.

    The first run snapshots the finance table as of ``close``. Every run compares that snapshot with the current
    figures, so that the finance team can decide what to restate.
    """
    shop = load_shop(spark, source_dir)
    snapshot_df = get_or_create_close_snapshot(
        spark, shop, resolve_target_dir(spark, target), close
    )
    return find_restated_days(snapshot_df, build_finance_table(shop, today))
