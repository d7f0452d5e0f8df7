"""Data quality jobs that validate the six published tables without modifying them.

The jobs read the tables from the warehouse at ``target``, which defaults to the catalog's ``analytics`` schema. Any
table that has not yet been published from this input is published first.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import TODAY
from tillhouse.marts.documentation import DOCUMENTED_COLUMNS
from tillhouse.operators.joins import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.consistency import check_consistency, check_load_status
from tillhouse.quality.keys import failing_keys, key_profile, check_keys


def detect_schema_drift(
    model: str, df: DataFrame, documented_columns: Iterable[str]
) -> DataFrame:
    """Return one row per actual or documented column, with its status and null count. The table is scanned once."""
    actual_columns = [name.lower() for name in df.columns]
    expected_columns = [name.lower() for name in documented_columns]
    null_counts = df.selectExpr(
        *[f"count_if(`{name}` IS NULL) AS `{name}`" for name in actual_columns]
    )
    stack_rows = [
        f"'{name}', '{'ok' if name in expected_columns else 'undocumented'}', `{name}`"
        for name in actual_columns
    ]
    stack_rows += [
        f"'{name}', 'missing', NULL"
        for name in expected_columns
        if name not in actual_columns
    ]
    return null_counts.selectExpr(
        f"'{model}' AS model",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, status, null_rows)",
    )


def dq_report(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Run the twelve key tests: a uniqueness test and a not-null test for each of the six tables.

    ``failures`` counts the duplicate keys or the rows with a null key. All tests run even if some fail.
    Use ``overall_status`` to reduce the report to a single pass or fail.
    """
    return check_keys(
        key_profile(Warehouse(spark, target).published(source_dir, today).rows)
    )


def dq_failing_keys(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Write the keys that fail a key test to ``audit/failing_keys``, so they can be fixed at the source.

    Writes one row per duplicate key and one per table with null keys, each with its row count. Every run overwrites
    the previous output.
    """
    warehouse = Warehouse(spark, target)
    return warehouse.audit("failing_keys").replace(
        failing_keys(warehouse.published(source_dir, today).rows)
    )


def dq_consistency(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Check consistency across the published tables: load status, referential integrity and daily sales reconciliation.

    Returns twelve rows. Depending on the check, ``failures`` is 1 if the latest refresh did not replace the table, the
    number of distinct sessions or clients missing from the referenced table, or the number of days on which the finance
    and order tables differ. Orders whose session was never loaded are not failures; ``source_orphan_audit`` reports them.
    """
    published = Warehouse(spark, target).published(source_dir, today)
    return union_all(
        [
            check_load_status(spark, published.rows, published.held_back),
            check_consistency(published.rows),
        ]
    )


def schema_drift(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Compare the documented and actual columns of the six tables, and count the nulls in each column.

    A column's status is 'ok', 'missing' if it is only in the documentation, or 'undocumented' if it is only in the table.
    """
    tables = Warehouse(spark, target).published(source_dir, today).rows
    return union_all(
        detect_schema_drift(name, df, DOCUMENTED_COLUMNS[name])
        for name, df in tables.items()
    )
