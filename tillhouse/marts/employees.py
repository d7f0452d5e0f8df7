"""The employee table and the headcount and payroll derived from it.

The table joins every raw hire row to every raw quit row for the same employee. A pair is active from its hire date
through its quit date, or indefinitely if the quit date is unparseable. Duplicate rows inflate payroll, not headcount.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.joins import (
    lookup_join,
    replicate_rows,
    salted_join,
    union_all,
)
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging import rules
from tillhouse.staging.shop import Shop

DAYS_PER_YEAR = 365

COLUMNS = ("employee_id", "hire_date", "quit_date", "city", "annual_salary", "title")


def build_employee_table(shop: Shop) -> DataFrame:
    """Left join hire rows to quit rows on employee ID. Either sheet may repeat an ID any number of times.

    Duplicate rows are collapsed to one row with a count before the join, and replicated only after they have been
    distributed across tasks.
    """
    hires = (
        shop.raw("gd_hr_joins")
        .groupBy("employee_id", "hire_date", "city", "annual_salary", "title")
        .count()
    )
    quits = (
        shop.raw("gd_hr_quits")
        .groupBy("employee_id", "quit_date")
        .agg(F.count("*").alias("quits"))
    )
    return replicate_rows(
        salted_join(hires, quits, "employee_id", "left"), "count * coalesce(quits, 1)"
    ).select(*COLUMNS)


def compute_staff_changes(
    shop: Shop, today: date, group_cols: Sequence[str] = (), clean_hr: bool = False
) -> DataFrame:
    """Compute inflows and outflows of ``pairs``, ``heads`` and ``salary`` for each day with a hire or a past quit.

    Inflows take effect that day and outflows the day after. Hire/quit pairs are never materialized or exploded by day:
    an employee's active pair count is cumulative hires times remaining quits, so one pass over each employee's
    distinct dates is enough.
    """
    employee_keys = ["employee_id", *group_cols]
    raw_hires = shop.raw("gd_hr_joins")
    hire_date = rules.HIRE_DATE if clean_hr else parsing.read_date("hire_date")
    hires = raw_hires.selectExpr(
        *employee_keys,
        f"{hire_date} AS finance_date",
        "1L AS hires",
        "annual_salary AS salary",
    )
    # Unparseable and future quit dates become null and sort last.
    quit_date = (
        f"CASE WHEN {rules.QUIT_DATE} <= DATE '{today}' THEN {rules.QUIT_DATE} END"
    )
    quit_events = shop.raw("gd_hr_quits").selectExpr(
        "employee_id", f"{quit_date} AS finance_date", "1L AS quits"
    )
    quits = lookup_join(
        raw_hires.select(*employee_keys).distinct(),
        sum_by_key(quit_events, "employee_id", "finance_date"),
        "employee_id",
        "inner",
    )
    daily_events = sum_by_key(
        union_all([hires.filter("finance_date IS NOT NULL"), quits]),
        *employee_keys,
        "finance_date",
    )
    daily_events = daily_events.fillna(0, ["hires", "quits", "salary"])

    employee_window = Window.partitionBy(*employee_keys).orderBy(
        F.asc_nulls_last("finance_date")
    )
    total_quits = F.sum("quits").over(
        employee_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    running_totals = daily_events.withColumns(
        {
            "hires_so_far": F.sum("hires").over(employee_window),
            "salary_so_far": F.sum("salary").over(employee_window),
            # A hire with no quit row counts as one open-ended pair.
            "quits_ahead": F.greatest(total_quits, F.lit(1))
            - F.sum("quits").over(employee_window)
            + F.col("quits"),
        }
    )
    staff_changes = running_totals.filter("finance_date IS NOT NULL").selectExpr(
        "finance_date",
        *group_cols,
        "hires",
        "quits",
        "hires * quits_ahead AS pairs_in",
        "hires_so_far * quits AS pairs_out",
        "if(employee_id IS NOT NULL AND hires > 0 AND hires = hires_so_far AND quits_ahead > 0, 1, 0) AS heads_in",
        "if(hires_so_far > 0 AND quits > 0 AND quits = quits_ahead, 1, 0) AS heads_out",
        "salary * quits_ahead AS salary_in",
        "salary_so_far * quits AS salary_out",
    )
    return sum_by_key(staff_changes, "finance_date", *group_cols)


def with_running_balances(
    daily_changes: DataFrame, group_cols: Sequence[str], *measures: str
) -> DataFrame:
    """Add a running balance per measure: ``<name>_in`` through each day minus ``<name>_out`` before that day."""
    window = Window.partitionBy(*group_cols).orderBy("finance_date")
    return daily_changes.withColumns(
        {
            name: F.sum(F.expr(f"{name}_in - {name}_out")).over(window)
            + F.col(f"{name}_out")
            for name in measures
        }
    )


def with_payroll(daily_changes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add daily headcount and estimated payroll to the output of ``compute_staff_changes``."""
    return with_running_balances(
        daily_changes, group_cols, "pairs", "heads", "salary"
    ).withColumns(
        {
            "active_employee_count": F.col("heads"),
            "estimated_payroll_expense": safe_divide("salary", F.lit(DAYS_PER_YEAR)),
        }
    )
