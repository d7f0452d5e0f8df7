"""Data quality checks for load errors: invalid raw values that must block publishing of downstream tables.

Most unparseable strings are expected and become null. The four columns checked here feed monetary columns, so their
invalid values are reported as errors.
"""

import logging
import warnings
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.staging import rules
from tillhouse.staging.shop import Shop

log = logging.getLogger(__name__)

# Spark orders NaN above every number, but Parquet statistics exclude NaN. abs() prevents predicate pushdown.
INVALID_VALUE_CONDITIONS = {
    "web_item_views": {
        "add_to_cart_quantity": "abs(add_to_cart_quantity) >= 1E38",
        "price_per_unit": "abs(price_per_unit) >= 1E16",
    },
    "web_orders": {"tax_rate": f"tax_rate IS NOT NULL AND {rules.TAX_RATE} IS NULL"},
    "gd_expenses": {
        "expense_amount": f"{rules.IS_COMPLETE_EXPENSE} AND {rules.EXPENSE_AMOUNT} IS NULL"
    },
}


class LoadErrorWarning(UserWarning):
    """Emitted when a job finds invalid raw values. Set the warning filter to "error" to fail the job instead."""


@dataclass(frozen=True)
class LoadError:
    """The invalid row count for one raw column, with the minimum invalid value as an example."""

    table: str
    column: str
    rows: int
    example: str

    def __str__(self) -> str:
        return f"{self.table}.{self.column} is unusable on {self.rows} rows, for example {self.example!r}"


def find_invalid_values(raw_df: DataFrame, table: str) -> DataFrame:
    """Return one row per invalid value in a raw table, with ``table``, ``column`` and ``value`` cast to string."""
    conditions = INVALID_VALUE_CONDITIONS[table]
    stack_args = ", ".join(
        f"'{column}', CASE WHEN {condition} THEN cast({column} AS string) END"
        for column, condition in conditions.items()
    )
    invalid_df = raw_df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    values_df = invalid_df.selectExpr(
        f"'{table}' AS table",
        f"stack({len(conditions)}, {stack_args}) AS (column, value)",
    )
    return values_df.filter("value IS NOT NULL")


def report_load_errors(shop: Shop, tables: Iterable[str]) -> list[LoadError]:
    """Return one ``LoadError`` per raw column with invalid values, logging each and emitting a warning for it."""
    invalid_dfs = [
        find_invalid_values(shop.raw(table), table)
        for table in tables
        if table in INVALID_VALUE_CONDITIONS
    ]
    if not invalid_dfs:
        return []
    summary_df = (
        union_all(invalid_dfs)
        .groupBy("table", "column")
        .agg(F.count("*"), F.min("value"))
    )
    errors = [LoadError(*row) for row in sorted(summary_df.collect())]
    for error in errors:
        log.error("load error: %s", error)
        warnings.warn(str(error), LoadErrorWarning, stacklevel=2)
    return errors
