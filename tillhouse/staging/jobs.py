"""Staging jobs that expose the base layer: raw tables cast and cleaned, with no joins or aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.sources.parquet import source_path
from tillhouse.staging import base
from tillhouse.staging.load_errors import report_load_errors
from tillhouse.staging.shop import load_shop
from tillhouse.storage.catalog import parquet_relation, register_views


def register_base_views(spark: SparkSession, source_dir: str) -> None:
    """Register the eight views in the ``base`` schema. They query the raw files and are not materialized."""
    relations = {
        view: parquet_relation(spark, source_path(source_dir, view.source))
        for view in base.BASE_VIEWS
    }
    register_views(
        spark,
        "base",
        {view.name: view.statement(relation) for view, relation in relations.items()},
    )


def build_base_layer_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eight views in the ``base`` schema and reconcile their row counts against the sources.

    Returns one row per view with its source, view and dropped row counts. Only two views can drop rows: the order view
    removes duplicates, and the expense view filters out blank rows and unparseable amounts.
    """
    shop = load_shop(spark, source_dir)
    source_dfs = {view: shop.raw(view.source) for view in base.BASE_VIEWS}
    register_base_views(spark, source_dir)

    def count_rows(view: base.BaseView, df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            f"'{view.name}' AS view_name",
            f"'{view.source}' AS source_table",
            f"count(*) AS {alias}",
        )

    count_dfs = [
        count_rows(view, raw_df, "source_rows") for view, raw_df in source_dfs.items()
    ]
    count_dfs += [
        count_rows(view, spark.table(f"base.{view.name}"), "view_rows")
        for view in source_dfs
    ]
    return (
        union_all(count_dfs)
        .groupBy("view_name", "source_table")
        .agg(
            F.max("source_rows").alias("source_rows"),
            F.max("view_rows").alias("view_rows"),
        )
        .withColumn("dropped_rows", F.expr("source_rows - view_rows"))
    )


def _read_base_view(
    spark: SparkSession, source_dir: str, view: base.BaseView
) -> DataFrame:
    shop = load_shop(spark, source_dir)
    report_load_errors(shop, [view.source])
    return shop.base(view)


def stg_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all sessions with the ID cast to string. Duplicates are kept and the start time is left unparsed."""
    return _read_base_view(spark, source_dir, base.SESSIONS)


def stg_item_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all item views with string session IDs, quantities rounded to whole units and prices rounded to cents.

    Halves are rounded away from zero. NaN, infinite or out-of-range values become null and emit a
    ``LoadErrorWarning``, because revenue is computed from these columns.
    """
    return _read_base_view(spark, source_dir, base.ITEM_VIEWS)


def stg_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all page views with the session ID cast to string."""
    return _read_base_view(spark, source_dir, base.PAGE_VIEWS)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with exact duplicates from repeated loads removed.

    Deduplication runs after casting, so the costs '7.5' and '7.50' compare equal. Conflicting versions of an order
    are all kept. An unparseable shipping cost silently becomes null; an unparseable tax rate also emits a
    ``LoadErrorWarning``.
    """
    return _read_base_view(spark, source_dir, base.ORDERS)


def stg_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all returns. The order ID and refund flag stay as entered, because downstream tables match them exactly."""
    return _read_base_view(spark, source_dir, base.RETURNS)


def stg_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return expenses that have both a type and an amount, with the amount parsed as a decimal.

    Everything except digits, decimal points and minus signs is stripped, so '$1,234.50' becomes 1234.50. If the result
    is not numeric or has more than eight integer digits, the row is dropped and a ``LoadErrorWarning`` is emitted.
    """
    return _read_base_view(spark, source_dir, base.EXPENSES)


def stg_hr_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hire line, with its date pulled out of free text such as 'start 2021-03-15'; null if there is none."""
    return _read_base_view(spark, source_dir, base.HIRES)


def stg_hr_quits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all employee departures. The quit date is null unless the whole trimmed value is a valid YYYY-MM-DD."""
    return _read_base_view(spark, source_dir, base.QUITS)
