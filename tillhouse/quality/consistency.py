"""Consistency checks across the published tables.

Each table is replaced independently, so a load error can leave one stale while the others are refreshed.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.finance import aggregate_sales_by_day
from tillhouse.operators.joins import union_all

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("fact_order", "session_id", "fact_session"),
    ("fact_order", "client_id", "dim_client"),
    ("fact_session", "client_id", "dim_client"),
)

# The columns of the finance table that are daily sums over the order table.
DAILY_SUM_COLUMNS = ("gross_revenue", "net_revenue", "shipping_cost")


def check_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per foreign key and per daily sum, with counts of keys or days ``checked`` and of ``failures``."""
    results = [_check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS]
    results.append(_check_daily_sums(tables["dim_finance"], tables["fact_order"]))
    return _with_status(union_all(results))


def check_load_status(
    spark: SparkSession, names: Iterable[str], blocked_tables: Collection[str]
) -> DataFrame:
    """One such row per table, which fails if its latest refresh left it at an earlier load."""
    values_sql = ", ".join(
        f"('{name}', '*', 'latest refresh', 1L, {int(name in blocked_tables)}L)"
        for name in names
    )
    return _with_status(
        spark.sql(
            f"VALUES {values_sql} AS loads(model, column_name, against, checked, failures)"
        )
    )


def _with_status(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("status", F.expr("if(failures = 0, 'pass', 'fail')"))


def _check_foreign_key(
    tables: Mapping[str, DataFrame], child_table: str, column: str, parent_table: str
) -> DataFrame:
    """Count orphaned keys. Only rows with a client ID are checked, since that implies their session was loaded."""
    child_keys = (
        tables[child_table].filter("client_id IS NOT NULL").select(column).distinct()
    )
    parent_keys = tables[parent_table].select(column, F.lit(True).alias("is_known"))
    return child_keys.join(parent_keys, column, "left").selectExpr(
        f"'{child_table}' AS model",
        f"'{column}' AS column_name",
        f"'{parent_table}' AS against",
        "count(*) AS checked",
        "count_if(is_known IS NULL) AS failures",
    )


def _check_daily_sums(finance: DataFrame, orders: DataFrame) -> DataFrame:
    joined_df = finance.alias("books").join(
        aggregate_sales_by_day(orders).alias("orders"), "finance_date", "left"
    )
    mismatch_exprs = [
        f"count_if(books.{column} <> zeroifnull(orders.{column})) AS {column}"
        for column in DAILY_SUM_COLUMNS
    ]
    counts_df = joined_df.selectExpr(
        "'dim_finance' AS model",
        "'fact_order' AS against",
        "count(*) AS checked",
        *mismatch_exprs,
    )
    return counts_df.unpivot(
        ["model", "against", "checked"],
        list(DAILY_SUM_COLUMNS),
        "column_name",
        "failures",
    )
