"""Finance reports. Window functions run over one row per day or month, so their input does not grow with data volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import money_sum, safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.finance import EXPENSE_COLUMNS, build_finance_table
from tillhouse.marts.orders import build_order_revenues
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.shop import load_shop

BASELINE_WEEKS = 8


def aggregate_finance_by_month(finance: DataFrame) -> DataFrame:
    """Aggregate the daily finance table by month."""
    sum_columns = (
        "net_revenue",
        "total_costs_booked",
        "booked_profit",
        "estimated_profit",
    )
    monthly_totals = finance.groupBy(
        truncate_to_month("finance_date").alias("finance_month")
    ).agg(
        F.count("*").alias("day_count"),
        *[F.sum(name).alias(name) for name in sum_columns],
        F.expr("sum(estimated_payroll_expense) - sum(raw_hr_expense) AS payroll_gap"),
    )
    ytd_window = Window.partitionBy(F.year("finance_month")).orderBy("finance_month")
    # The calendar has no gaps, so the previous row is the same month of the prior year.
    yoy_window = Window.partitionBy(F.month("finance_month")).orderBy("finance_month")
    return monthly_totals.withColumns(
        {
            "booked_margin": safe_divide("booked_profit", "net_revenue"),
            "profit_year_to_date": F.sum("booked_profit").over(ytd_window),
            "revenue_ratio": safe_divide(
                "net_revenue", F.lag("net_revenue").over(yoy_window)
            ),
        }
    )


def compute_revenue_trend(orders: DataFrame, today: date) -> DataFrame:
    """Compute daily net revenue on a gap-filled calendar, with moving averages and anomaly flags."""
    by_day = orders.groupBy(F.to_date("order_at_ts").alias("order_date"))
    sales = by_day.agg(money_sum("net_item_revenue").alias("net_revenue"))
    daily_revenue = fill_calendar(
        sales.filter(F.col("order_date") <= today), "order_date"
    )
    date_window = Window.orderBy("order_date")

    def compute_moving_avg(days: int) -> Column:
        window = date_window.rowsBetween(1 - days, 0)
        return safe_divide(
            F.sum("net_revenue").over(window), F.count("*").over(window)
        ).alias(f"avg_{days}_days")

    baseline_values = F.array_sort(
        F.array(
            *[
                F.lag("net_revenue", 7 * week).over(date_window)
                for week in range(1, BASELINE_WEEKS + 1)
            ]
        )
    )
    middle = BASELINE_WEEKS // 2
    # Twice the median is always a whole number of cents, which keeps the threshold comparisons exact.
    twice_median = f"CASE WHEN weeks[{BASELINE_WEEKS - 1}] IS NOT NULL THEN weeks[{middle - 1}] + weeks[{middle}] END"
    return (
        daily_revenue.select(
            "*",
            compute_moving_avg(7),
            compute_moving_avg(28),
            baseline_values.alias("weeks"),
        )
        .withColumn("twice_usual", F.expr(twice_median))
        .selectExpr(
            "* EXCEPT (weeks, twice_usual)",
            "double(twice_usual) / 2 AS usual_revenue",
            """CASE WHEN twice_usual > 0 AND net_revenue > twice_usual THEN 'spike'
                    WHEN twice_usual > 0 AND 4 * net_revenue < twice_usual THEN 'slump' ELSE 'normal' END AS flag""",
        )
    )


def compute_expense_breakdown(expenses: DataFrame, today: date) -> DataFrame:
    """Aggregate cleaned expense lines by month and normalized type."""
    lines = expenses.withColumns(
        {
            "expense_month": truncate_to_month("expense_date"),
            "expense_type": normalize_text("expense_type"),
        }
    )
    is_reported = F.col("expense_type").isin(*EXPENSE_COLUMNS) & (
        F.col("expense_date") <= today
    )
    type_totals = lines.groupBy("expense_month", "expense_type").agg(
        F.count("*").alias("line_count"),
        money_sum("expense_amount").alias("amount"),
        money_sum(F.when(is_reported, 0).otherwise(F.col("expense_amount"))).alias(
            "left_out_amount"
        ),
    )
    monthly_totals = lines.groupBy("expense_month").agg(
        F.sum("expense_amount").alias("month_amount")
    )
    joined = lookup_join(type_totals, monthly_totals, "expense_month", nulls_match=True)
    return joined.withColumn("month_share", safe_divide("amount", "month_amount")).drop(
        "month_amount"
    )


def pnl_monthly(spark: SparkSession, source_dir: str, today: date = TODAY) -> DataFrame:
    """Report monthly profit and loss, with margin, year-to-date profit and the year-over-year revenue ratio.

    ``payroll_gap`` is estimated payroll minus booked HR expenses, which accounts for the difference between booked and
    estimated profit.
    """
    return aggregate_finance_by_month(
        build_finance_table(load_shop(spark, source_dir), today)
    )


def revenue_trend_daily(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Report daily net revenue with 7-day and 28-day moving averages and an anomaly flag.

    The baseline is the median of the same weekday over the previous eight weeks. A day above twice the baseline is a
    'spike', and a day below half of it is a 'slump'.
    """
    return compute_revenue_trend(
        build_order_revenues(load_shop(spark, source_dir)), today
    )


def expenses_by_type_monthly(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Report expenses by month and type, with each type's share of the monthly total.

    ``left_out_amount`` is the amount excluded from the finance table: expenses that are outside its four types, undated
    or dated after ``today``.
    """
    return compute_expense_breakdown(load_shop(spark, source_dir).expenses, today)
