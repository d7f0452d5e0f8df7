"""Staff reports, mostly built on a cleaned history of employment periods.

Window functions here run over one row per key and calendar day, never over raw sheet rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.text import UNKNOWN, normalize_or_null
from tillhouse.functions.times import truncate_to_month
from tillhouse.marts.employees import (
    DAYS_PER_YEAR,
    compute_staff_changes,
    with_running_balances,
    with_payroll,
)
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ordered import interpolated_at, compute_value_ranks
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging import base
from tillhouse.staging.shop import Shop, load_shop

SALARY_BAND_QUANTILES = {"band_low": 0.25, "band_median": 0.5, "band_high": 0.75}


def build_employment_periods(shop: Shop) -> DataFrame:
    """Build one employment period per employee and hire date.

    A period ends on the first quit date before the next hire, or otherwise on the day before that hire.
    """
    hires = shop.base(base.HIRES).select(
        "employee_id",
        F.col("hire_date").alias("day"),
        "hire_date",
        "annual_salary",
        normalize_or_null("city").alias("city"),
        normalize_or_null("title").alias("title"),
    )
    quits = shop.base(base.QUITS).selectExpr("*", "quit_date AS day")
    agg_exprs = [
        *[
            F.min(name).alias(name)
            for name in ("hire_date", "quit_date", "city", "title")
        ],
        F.max("annual_salary").alias("annual_salary"),
    ]
    employee_window = Window.partitionBy("employee_id")
    return (
        union_all([hires, quits])
        .dropna(subset=["employee_id", "day"])
        .groupBy("employee_id", "day")
        .agg(*agg_exprs)
        .withColumn(
            "spell_number",
            F.count("hire_date").over(employee_window.orderBy("day")).cast("int"),
        )
        .filter("spell_number > 0")
        .groupBy("employee_id", "spell_number")
        .agg(*agg_exprs)
        .withColumn(
            "next_hire",
            F.lead("hire_date").over(employee_window.orderBy("spell_number")),
        )
        .selectExpr(
            "employee_id",
            "hire_date",
            "coalesce(quit_date, next_hire - 1) AS end_date",
            "quit_date IS NOT NULL AS has_quit",
            "spell_number",
            "annual_salary",
            "city",
            "title",
        )
        .fillna(UNKNOWN)
    )


def compare_payroll(
    periods: DataFrame, published_changes: DataFrame, today: date
) -> DataFrame:
    """Compare daily headcount and payroll from employment periods with the published ``compute_staff_changes`` data."""
    starts = periods.selectExpr(
        "hire_date AS finance_date", "1L AS spells_in", "annual_salary AS pay_in"
    )
    ends = periods.selectExpr(
        "end_date AS finance_date", "1L AS spells_out", "annual_salary AS pay_out"
    )
    changes = sum_by_key(
        union_all([starts, ends, published_changes]).dropna(subset=["finance_date"]),
        "finance_date",
    )
    daily_balances = with_running_balances(
        with_payroll(fill_calendar(changes, "finance_date", through=F.lit(today))),
        [],
        "spells",
        "pay",
    )
    return (
        daily_balances.withColumn(
            "spells_so_far", F.sum("spells_in").over(Window.orderBy("finance_date"))
        )
        .filter("spells_so_far > 0")
        .selectExpr(
            "finance_date",
            "spells AS clean_headcount",
            f"double(pay) / {DAYS_PER_YEAR} AS clean_payroll",
            "active_employee_count AS published_headcount",
            "estimated_payroll_expense AS published_payroll",
        )
    )


def compute_monthly_headcount(periods: DataFrame, today: date) -> DataFrame:
    """Count hires and leavers per title and month, and compute headcount as a running total."""
    started_periods = periods.filter(F.col("hire_date") <= today)
    changes = started_periods.selectExpr(
        "title", "stack(2, hire_date, 1, 0, end_date, 0, 1) AS (day, hires, leavers)"
    ).dropna()
    monthly_changes = sum_by_key(
        changes.withColumn("report_month", truncate_to_month("day")).drop("day"),
        "title",
        "report_month",
    )
    calendar = fill_calendar(
        monthly_changes, "report_month", ["title"], F.lit(today.replace(day=1)), "month"
    )
    closing_headcount = F.sum(F.expr("hires - leavers")).over(
        Window.partitionBy("title").orderBy("report_month")
    )
    return calendar.withColumn("closing_headcount", closing_headcount).select(
        "title",
        "report_month",
        F.expr("closing_headcount - hires + leavers AS opening_headcount"),
        "hires",
        "leavers",
        "closing_headcount",
        safe_divide("leavers", "closing_headcount + leavers").alias("attrition_rate"),
    )


def compute_salary_bands(periods: DataFrame, today: date) -> DataFrame:
    """Compute exact salary percentiles and ranks per title, without sorting a title's employees in a single task."""
    is_current = (F.col("hire_date") <= today) & (
        F.isnull("end_date") | (F.col("end_date") >= today)
    )
    current_staff = (
        periods.filter(is_current)
        .filter("annual_salary > 0")
        .select("employee_id", "title", "annual_salary")
    )
    ranks = compute_value_ranks(current_staff, ["title"], "annual_salary")
    bands = ranks.groupBy("title").agg(
        *[
            interpolated_at("annual_salary", F.expr(f"1 + {p}D * (total - 1)")).alias(
                name
            )
            for name, p in SALARY_BAND_QUANTILES.items()
        ]
    )
    return lookup_join(
        lookup_join(current_staff, ranks, ["title", "annual_salary"]), bands, "title"
    ).select(
        "employee_id",
        "title",
        "annual_salary",
        F.col("total").alias("peers"),
        *SALARY_BAND_QUANTILES,
        F.expr("total - below - ties + 1 AS salary_rank"),
        safe_divide("annual_salary", "band_median").alias("median_ratio"),
    )


def estimate_survival_curves(periods: DataFrame, today: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate per title. Periods that have not ended in a quit are right-censored."""
    tenures = (
        periods.filter(F.col("hire_date") <= today)
        .groupBy(
            "title",
            F.datediff(F.least("end_date", F.lit(today)), "hire_date").alias(
                "tenure_days"
            ),
        )
        .agg(
            F.count("*").alias("spells"),
            F.count_if(F.col("has_quit") & (F.col("end_date") <= today)).alias(
                "departures"
            ),
        )
    )
    title_window = Window.partitionBy("title")
    return (
        tenures.withColumn(
            "at_risk", F.sum("spells").over(title_window.orderBy(F.desc("tenure_days")))
        )
        .filter("departures > 0")
        .select("title", "tenure_days", "at_risk", "departures")
        .withColumn(
            "survival",
            F.product(F.expr("1 - departures / at_risk")).over(
                title_window.orderBy("tenure_days")
            ),
        )
    )


def employee_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned employment history, with one row per employee and hire date.

    Rehires start a new period and duplicate rows are merged. A period ends on its quit date or otherwise on the day
    before the next hire, so an employee's periods never overlap.
    """
    return build_employment_periods(load_shop(spark, source_dir))


def payroll_daily_by_city(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Break down the finance table's headcount and estimated payroll by day and unnormalized city name.

    The finance table's rules apply, so duplicate sheet rows inflate payroll but not headcount. A city has a row for
    every day on which it has staff.
    """
    changes = compute_staff_changes(load_shop(spark, source_dir), today, ["city"])
    daily_payroll = with_payroll(
        fill_calendar(changes, "finance_date", ["city"], F.lit(today)), ["city"]
    )
    return daily_payroll.filter("pairs > 0").select(
        "finance_date", "city", "active_employee_count", "estimated_payroll_expense"
    )


def payroll_daily_clean_hr(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Report daily headcount and payroll from the cleaned employment periods alongside the published estimate.

    The published estimate misses hires whose date is embedded in other text and double counts pay for duplicate rows.
    This report shows the resulting error.
    """
    shop = load_shop(spark, source_dir)
    return compare_payroll(
        build_employment_periods(shop), compute_staff_changes(shop, today), today
    )


def headcount_monthly(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Report hires, leavers, and opening and closing headcount per job title and month, without gaps.

    The attrition rate is leavers divided by everyone who held the title at any time during the month.
    """
    return compute_monthly_headcount(employee_spells(spark, source_dir), today)


def salary_bands(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare each current employee's salary with the quartiles for their job title, for pay reviews.

    Quartiles are exact and interpolated. Rank 1 is the highest salary, and ties share a rank.
    """
    return compute_salary_bands(employee_spells(spark, source_dir), today)


def employee_survival(
    spark: SparkSession, source_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate the fraction of hires still employed at each tenure, per job title.

    A simple mean would underestimate tenure because it cannot account for employees who have not left yet. Returns one
    row per title and tenure at which someone quit.
    """
    return estimate_survival_curves(employee_spells(spark, source_dir), today)
