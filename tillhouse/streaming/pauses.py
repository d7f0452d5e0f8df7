"""Streaming detection of delivery gaps that exceed a web feed's freshness threshold."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import CHECKED_AT
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from tillhouse.operators.joins import union_all
from tillhouse.quality.freshness import WEB_THRESHOLDS
from tillhouse.sources.declared import SYNCED_AT_COLUMN, WEB_TABLES
from tillhouse.staging.shop import Shop
from tillhouse.streaming.running import TriggerConfig, StreamJob


def aggregate_delivery_spans(shop: Shop) -> DataFrame:
    """Return the first and last sync timestamps per feed and time bucket.

    The bucket size equals the warning threshold, so a longer gap cannot fall within one bucket. The state therefore
    needs only one row per feed and day.
    """
    sync_times = union_all(
        shop.raw(table).selectExpr(f"'{table}' AS table_name", SYNCED_AT_COLUMN)
        for table in WEB_TABLES
    )
    bucket = time_bucket(
        SYNCED_AT_COLUMN, int(WEB_THRESHOLDS.warn_after.total_seconds())
    ).alias("slot")
    return sync_times.groupBy("table_name", bucket).agg(
        F.min(SYNCED_AT_COLUMN).alias("first_at"),
        F.max(SYNCED_AT_COLUMN).alias("last_at"),
    )


def detect_delivery_gaps(spans: DataFrame, now: datetime) -> DataFrame:
    """Return the gaps between spans from ``aggregate_delivery_spans`` that exceed a freshness threshold.

    Each feed's last gap is still open and is measured up to ``now``.
    """
    gap_end = F.lead("first_at").over(Window.partitionBy("table_name").orderBy("slot"))
    gap_seconds = seconds_between(
        "gap_start", F.coalesce("gap_end", timestamp_literal(now))
    )
    return (
        spans.select(
            "table_name", F.col("last_at").alias("gap_start"), gap_end.alias("gap_end")
        )
        .withColumns(
            {
                "gap_hours": safe_divide(gap_seconds, F.lit(SECONDS_PER_HOUR)),
                "status": WEB_THRESHOLDS.status(gap_seconds),
            }
        )
        .filter("status <> 'pass'")
    )


def stream_sync_gaps(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    now: datetime = CHECKED_AT,
) -> DataFrame:
    """Maintain a table of web feed delivery gaps longer than one day ('warn') or three days ('error').

    A gap still open at ``now`` has a null ``gap_end``. A late row timestamped within a gap splits or removes it.
    """
    job = StreamJob(spark, source_dir, target, "sync_gaps", pace)
    spans_table = job.table("spans", ["table_name", "slot"])
    gaps_table = job.table("table")

    def refresh_gaps() -> None:
        gaps_table.replace(
            detect_delivery_gaps(spans_table.read(), now), notes={"now": str(now)}
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spans_table.add(batch_df)
        refresh_gaps()

    job.on_each_batch(aggregate_delivery_spans(job.shop), process_batch)
    # A stalled loader triggers no micro-batch, but open gaps must still be extended to ``now``.
    if gaps_table.version().notes != {"now": str(now)}:
        refresh_gaps()
    return gaps_table.read()
