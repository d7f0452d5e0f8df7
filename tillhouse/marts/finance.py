"""The finance table: daily profit and loss on a gap-free calendar.

Orders, expenses and staff changes are each aggregated by day and unioned into one ledger. All downstream steps operate
on one row per day, regardless of source size.
"""

import warnings
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import money_sum
from tillhouse.functions.text import normalize_text
from tillhouse.marts.employees import compute_staff_changes, with_payroll
from tillhouse.marts.orders import (
    CHECKOUT_COLUMNS,
    get_deduplicated_orders,
    build_order_table,
)
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.joins import union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import Shop, load_shop

MAX_CALENDAR_DAYS = 10_000

# Maps each expense type in the profit and loss to its output column. Other types are excluded.
EXPENSE_COLUMNS = {
    "tech tool": "tech_tool_expense",
    "warehouse": "warehouse_expense",
    "other": "other_expense",
    "hr": "raw_hr_expense",
}

_PAYROLL_COLUMNS = ("active_employee_count", "estimated_payroll_expense")
_PROFIT_AND_LOSS_COLUMNS = (
    "total_costs_booked",
    "total_costs_estimated",
    "booked_profit",
    "estimated_profit",
)
_OPERATING_COSTS_EXPR = (
    "shipping_cost + tech_tool_expense + warehouse_expense + other_expense"
)

COLUMNS = (
    "finance_date",
    "gross_revenue",
    "refunded_revenue",
    "net_revenue",
    "shipping_cost",
    *EXPENSE_COLUMNS.values(),
    *_PAYROLL_COLUMNS,
    f"{_OPERATING_COSTS_EXPR} + raw_hr_expense AS total_costs_booked",
    f"{_OPERATING_COSTS_EXPR} + estimated_payroll_expense AS total_costs_estimated",
    "net_revenue - total_costs_booked AS booked_profit",
    "net_revenue - total_costs_estimated AS estimated_profit",
)


class CalendarFullWarning(UserWarning):
    """The calendar reached ``MAX_CALENDAR_DAYS`` before today, most likely because of a mistyped early date."""


def aggregate_sales_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate the order table's revenue and shipping cost by order date."""
    daily_sales = orders.groupBy(F.to_date("order_at_ts").alias("finance_date")).agg(
        money_sum("gross_item_revenue").alias("gross_revenue"),
        money_sum("net_item_revenue").alias("net_revenue"),
        money_sum("shipping_cost").alias("shipping_cost"),
    )
    return daily_sales.selectExpr(
        "finance_date",
        "gross_revenue",
        "gross_revenue - net_revenue AS refunded_revenue",
        "net_revenue",
        "shipping_cost",
    )


def aggregate_expenses_by_day(expenses: DataFrame) -> DataFrame:
    """Pivot expenses into the four expense columns by day. A day with only unmapped types still gets a row."""
    normalized_expenses = expenses.select(
        F.col("expense_date").alias("finance_date"),
        normalize_text("expense_type").alias("kind"),
        "expense_amount",
    )
    return normalized_expenses.groupBy("finance_date").agg(
        *[
            money_sum(f"if(kind = '{expense_type}', expense_amount, 0)").alias(name)
            for expense_type, name in EXPENSE_COLUMNS.items()
        ]
    )


def build_ledger(
    shop: Shop, orders: DataFrame, today: date, clean_hr: bool = False
) -> DataFrame:
    """Build one row per day with an order, expense, hire or past quit. A source's columns are null on days it lacks."""
    daily_totals = [
        aggregate_sales_by_day(orders),
        aggregate_expenses_by_day(shop.expenses),
        compute_staff_changes(shop, today, clean_hr=clean_hr),
    ]
    return sum_by_key(
        union_all(daily_totals).filter("finance_date IS NOT NULL"), "finance_date"
    )


def build_staff_ledger(shop: Shop, today: date) -> DataFrame:
    """Return the same dates and staff changes as ``build_ledger``, but only counts for ``orders`` and ``bills``."""
    orders = get_deduplicated_orders(shop.orders.drop(*CHECKOUT_COLUMNS), shop.sessions)
    entries = [
        orders.selectExpr("date(order_at_ts) AS finance_date", "1L AS orders"),
        shop.expenses.selectExpr("expense_date AS finance_date", "1L AS bills"),
        compute_staff_changes(shop, today),
    ]
    return sum_by_key(
        union_all(entries).filter("finance_date IS NOT NULL"), "finance_date"
    )


def last_calendar_day(min_date: Column, max_date: Column, today: date) -> Column:
    """Return the calendar end date: the earliest of the last ledger date, today and the ``MAX_CALENDAR_DAYS`` limit."""
    return F.when(
        min_date.isNotNull(),
        F.least(max_date, F.lit(today), F.date_add(min_date, MAX_CALENDAR_DAYS - 1)),
    )


def fill_ledger_calendar(ledger: DataFrame, today: date) -> DataFrame:
    """Fill date gaps in the ledger and add daily headcount and payroll."""
    global_window = Window.partitionBy()
    end_date = last_calendar_day(
        F.min("finance_date").over(global_window),
        F.max("finance_date").over(global_window),
        today,
    )
    return with_payroll(fill_calendar(ledger, "finance_date", through=end_date))


def compute_profit_and_loss(ledger: DataFrame, today: date) -> DataFrame:
    """Compute the finance table from a ledger. Estimated figures use payroll instead of booked HR expenses."""
    return (
        fill_ledger_calendar(ledger, today).selectExpr(*COLUMNS).orderBy("finance_date")
    )


def warn_if_calendar_full(finance: DataFrame, today: date) -> None:
    """Warn if the materialized finance table ends before today because it reached ``MAX_CALENDAR_DAYS``."""
    min_date, max_date = (
        finance.coalesce(1).agg(F.min("finance_date"), F.max("finance_date")).first()
    )
    if (
        min_date
        and (max_date - min_date).days + 1 == MAX_CALENDAR_DAYS
        and max_date < today
    ):
        message = f"the finance calendar from {min_date} is full on {max_date}, so later days are left out"
        warnings.warn(
            f"{message}; finance_source_dates shows what starts it",
            CalendarFullWarning,
            stacklevel=2,
        )


def build_finance_table(
    shop: Shop, today: date, orders: DataFrame | None = None, clean_hr: bool = False
) -> DataFrame:
    """Build the finance table. Pass the materialized order table as ``orders`` to avoid recomputing it."""
    return compute_profit_and_loss(
        build_ledger(
            shop, build_order_table(shop) if orders is None else orders, today, clean_hr
        ),
        today,
    )


def finance_orders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross, refunded and net revenue and shipping cost per order date."""
    return aggregate_sales_by_day(build_order_table(load_shop(spark, source_dir)))


def finance_expenses_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the four expense columns per expense date."""
    return aggregate_expenses_by_day(load_shop(spark, source_dir).expenses)


def finance_source_dates(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each ledger date with per-source activity flags, to show which source extends the calendar's range."""
    return build_staff_ledger(load_shop(spark, source_dir), today).selectExpr(
        "finance_date",
        "orders IS NOT NULL AS has_orders",
        "bills IS NOT NULL AS has_expenses",
        "zeroifnull(hires) > 0 AS has_hires",
        "zeroifnull(quits) > 0 AS has_quits",
    )


def date_bounds(spark: SparkSession, source_dir: str, today: date = TODAY) -> DataFrame:
    """Return the first and last dates of the finance calendar."""
    min_date = F.min("finance_date")
    max_date = F.max("finance_date")
    source_dates = finance_source_dates(spark, source_dir, today)
    return source_dates.agg(
        min_date.alias("min_date"),
        last_calendar_day(min_date, max_date, today).alias("max_date"),
    )


def date_spine(spark: SparkSession, source_dir: str, today: date = TODAY) -> DataFrame:
    """Return every date in the finance calendar."""
    return fill_ledger_calendar(
        build_staff_ledger(load_shop(spark, source_dir), today), today
    ).select("finance_date")


def finance_payroll_daily(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Return headcount and estimated payroll for every date in the finance calendar."""
    return fill_ledger_calendar(
        build_staff_ledger(load_shop(spark, source_dir), today), today
    ).select("finance_date", *_PAYROLL_COLUMNS)


def finance_payroll_sweep(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Return headcount and estimated payroll from the HR sheets alone, for each day with active staff through today."""
    daily_changes = fill_calendar(
        compute_staff_changes(load_shop(spark, source_dir), today),
        "finance_date",
        through=F.lit(today),
    )
    return (
        with_payroll(daily_changes)
        .filter("pairs > 0")
        .select("finance_date", *_PAYROLL_COLUMNS)
    )


def finance_profit(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily costs and profit, both booked and estimated."""
    return build_finance_table(load_shop(spark, source_dir), today).select(
        "finance_date", *_PROFIT_AND_LOSS_COLUMNS
    )
