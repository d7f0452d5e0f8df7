"""Approximate distinct client counts over any date range, from one stored theta sketch per day.

A sketch retains the smallest client ID hashes. It is exact up to 16,384 clients and has a standard error of 0.8%
above that. It takes about 128 KB and is unaffected by row order or duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.joins import repartition_for_parallelism
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import resolve_target_dir
from tillhouse.storage.tables import Table

SKETCH_BITS = 14
ROLLING_WINDOWS = {"clients_1_day": 1, "clients_7_days": 7, "clients_28_days": 28}


def get_sketch_table(spark: SparkSession, target: str) -> Table:
    """Return the table that stores the daily sketches for later queries with ``estimate_clients_between``."""
    return Table(spark, f"{target}/summaries/daily_clients")


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Aggregate signed-in sessions to one row per day, with a row count and a ``clients`` sketch."""
    # Hash the IDs first because sketches skip empty strings, and an empty ID still counts as a client.
    return (
        sessions.filter("client_id IS NOT NULL")
        .groupBy(F.to_date("session_at_ts").alias("session_date"))
        .agg(
            F.count("*").alias("session_rows"),
            F.theta_sketch_agg(F.xxhash64("client_id"), SKETCH_BITS).alias("clients"),
        )
        .filter("session_date IS NOT NULL")
    )


def estimate_clients_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct ``clients`` in an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("session_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.theta_sketch_estimate(_union_sketches()).alias("clients")
    )


def estimate_rolling_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients over each of the ``ROLLING_WINDOWS`` for every day of a gap-free calendar.

    The calendar is partitioned into blocks the size of the longest window, which are processed in parallel. Each block
    also receives the previous block's sketches for lookback.
    """
    block_days = max(ROLLING_WINDOWS.values())
    calendar = fill_calendar(sketches.drop("clients"), "session_date")
    daily_sketches = calendar.join(
        sketches.drop("session_rows"), "session_date", "left"
    )
    replicated = daily_sketches.selectExpr(
        "*", "unix_date(session_date) AS day", "explode(array(0, 1)) AS ahead"
    )
    blocks = repartition_for_parallelism(
        replicated.withColumn("block", F.expr(f"floor(day / {block_days}) + ahead")),
        "block",
    )
    block_window = Window.partitionBy("block").orderBy("day")
    estimates = {
        name: F.theta_sketch_estimate(
            _union_sketches().over(block_window.rangeBetween(1 - days, 0))
        )
        for name, days in ROLLING_WINDOWS.items()
    }
    return (
        blocks.withColumns(estimates)
        .filter("ahead = 0")
        .select("session_date", "session_rows", *ROLLING_WINDOWS)
    )


def _union_sketches() -> Column:
    return F.theta_union_agg("clients", SKETCH_BITS)


def approx_active_clients(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Estimate rolling 1, 7 and 28-day distinct clients for each day, and store the underlying daily sketches.

    Distinct counts are not additive across days, but sketches are mergeable, so any other date range can be estimated
    later without the raw rows.
    """
    sketch_table = get_sketch_table(spark, resolve_target_dir(spark, target))
    sketch_table.replace(build_daily_sketches(load_shop(spark, source_dir).sessions))
    return estimate_rolling_clients(
        sketch_table.read().filter(F.col("session_date") <= today)
    )
