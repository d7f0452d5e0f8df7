"""Source freshness checks and ingestion lag metrics."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import CHECKED_AT
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
    whole_seconds_between,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import value_at, compute_value_ranks
from tillhouse.sources.declared import SYNCED_AT_COLUMN, WEB_TABLES
from tillhouse.staging import rules
from tillhouse.staging.shop import Shop, load_shop


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the age of a load."""

    warn_after: timedelta
    error_after: timedelta

    def status(self, age_seconds: Column) -> Column:
        """Return the freshness status. An age equal to a threshold does not breach it; a null age is an error."""
        return (
            F.when(age_seconds <= self.warn_after.total_seconds(), "pass")
            .when(age_seconds <= self.error_after.total_seconds(), "warn")
            .otherwise("error")
        )


WEB_THRESHOLDS = FreshnessThresholds(timedelta(days=1), timedelta(days=3))

# Maximum age of the latest load for each source.
FRESHNESS_THRESHOLDS = {
    **dict.fromkeys(WEB_TABLES, WEB_THRESHOLDS),
    **dict.fromkeys(
        ("gd_expenses", "gd_returns"),
        FreshnessThresholds(timedelta(days=7), timedelta(days=14)),
    ),
    **dict.fromkeys(
        ("gd_hr_joins", "gd_hr_quits"),
        FreshnessThresholds(timedelta(days=30), timedelta(days=60)),
    ),
}

_EVENT_TIMES = {
    "web_sessions": rules.SESSION_TIME,
    "web_item_views": "item_view_at",
    "web_orders": "order_at",
}


def check_freshness(
    shop: Shop, now: datetime, limits: Mapping[str, FreshnessThresholds]
) -> DataFrame:
    """Return the latest load time, age and status of each table in ``limits``, including empty tables."""
    age_seconds = seconds_between("max_loaded_at", timestamp_literal(now))
    return union_all(
        shop.raw(table)
        .selectExpr(
            f"'{table}' AS table_name", f"max({SYNCED_AT_COLUMN}) AS max_loaded_at"
        )
        .withColumns(
            {
                "age_hours": safe_divide(age_seconds, F.lit(SECONDS_PER_HOUR)),
                "status": thresholds.status(age_seconds),
            }
        )
        for table, thresholds in limits.items()
    )


def compute_daily_lags(shop: Shop) -> DataFrame:
    """Compute exact daily ingestion lag percentiles. Pre-aggregates by whole seconds of lag to avoid sorting raw rows."""
    events = union_all(
        shop.raw(table).selectExpr(
            f"'{table}' AS table_name",
            f"{event_time_expr} AS event_at",
            SYNCED_AT_COLUMN,
        )
        for table, event_time_expr in _EVENT_TIMES.items()
    )
    group_keys = ["table_name", "event_date"]
    lags = events.filter("event_at IS NOT NULL").select(
        "table_name",
        F.to_date("event_at").alias("event_date"),
        whole_seconds_between("event_at", SYNCED_AT_COLUMN).alias("lag"),
    )

    def count_late_rows(threshold: timedelta) -> Column:
        return F.expr(f"sum(if(lag > {threshold.total_seconds()}, ties, 0))")

    return (
        compute_value_ranks(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("ties").alias("row_count"),
            value_at("lag", F.expr("(total + 1) div 2")).alias("median_lag"),
            value_at("lag", F.expr("(95 * total + 99) div 100")).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            count_late_rows(WEB_THRESHOLDS.warn_after).alias("over_one_day"),
            count_late_rows(WEB_THRESHOLDS.error_after).alias("over_three_days"),
        )
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    now: datetime = CHECKED_AT,
    limits: Mapping[str, FreshnessThresholds] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Report the time since each source was last loaded, with a status of 'pass', 'warn' or 'error'.

    Run this before a refresh, as stale sources produce silently incomplete tables. An empty table is an error.
    ``overall_status`` gives the worst status in the report.
    """
    return check_freshness(load_shop(spark, source_dir), now, limits)


def source_sync_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ingestion lag in seconds and the number of rows over each threshold, per web source and event date.

    The freshness check only considers the latest row; this report reveals late-arriving rows. The median and the 95th
    percentile are exact. Lag can be negative because of device clock skew.
    """
    return compute_daily_lags(load_shop(spark, source_dir))
