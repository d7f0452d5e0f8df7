"""Streaming daily aggregation of expense lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.finance import aggregate_expenses_by_day
from tillhouse.staging.load_errors import INVALID_VALUE_CONDITIONS, report_load_errors
from tillhouse.staging.shop import Shop
from tillhouse.streaming.running import TriggerConfig, StreamJob


def stream_expenses_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the four daily expense columns of the finance table as expense lines arrive.

    Every expense date gets a row, including future dates. Lines with an unparseable amount do not fail the stream.
    They are quarantined in the ``unreadable`` directory and trigger a ``LoadErrorWarning`` when the run ends.
    """
    job = StreamJob(spark, source_dir, target, "expenses_daily", pace)
    raw_expenses = job.shop.raw("gd_expenses")
    job.set_aside(
        "unreadable",
        raw_expenses.filter(INVALID_VALUE_CONDITIONS["gd_expenses"]["expense_amount"]),
    )
    daily_expenses = job.upsert(
        aggregate_expenses_by_day(job.shop.expenses.filter("expense_date IS NOT NULL")),
        ["finance_date"],
    )
    report_load_errors(
        Shop(lambda _: job.appended("unreadable", raw_expenses.schema)), ["gd_expenses"]
    )
    return daily_expenses
