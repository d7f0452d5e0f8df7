"""The intermediate layer: business logic as persistent views, which are not materialized and so never go stale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.functions.amounts import money_sum
from tillhouse.marts.conventions import Conventions
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.views import build_view_queries
from tillhouse.operators.joins import union_all
from tillhouse.sources.declared import SOURCE_COLUMNS
from tillhouse.sources.parquet import source_path
from tillhouse.staging.jobs import register_base_views
from tillhouse.staging.shop import load_shop
from tillhouse.storage.catalog import parquet_relation, register_views

# The column summed for each view's control total, which analysts can use to reconcile a copy of the view.
CONTROL_COLUMNS = {
    "int_order": "net_item_revenue",
    "int_session": "total_item_views",
    "int_client": "total_orders",
    "int_sku": "net_revenue",
    "int_employee": "annual_salary",
    "int_finance": "booked_profit",
}


def expose_layers(
    spark: SparkSession, source_dir: str, today: date | None, conventions: Conventions
) -> None:
    """Register the base views and the intermediate views built on them. Fails if a source is missing a column."""
    load_shop(spark, source_dir).require(SOURCE_COLUMNS)
    register_base_views(spark, source_dir)
    hr_relations = {
        table: parquet_relation(spark, source_path(source_dir, table))
        for table in MARTS["dim_employee"].sources
    }
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    register_views(
        spark,
        "intermediate",
        build_view_queries(hr_relations, today, conventions, num_partitions),
    )


def intermediate_layer_views(
    spark: SparkSession,
    source_dir: str,
    today: date | None = TODAY,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Register the logic of the six tables as persistent views in the ``intermediate`` schema and summarize them.

    Any Spark session on the same catalog can query the views. They reflect newly loaded rows without a rebuild,
    regardless of load errors. If ``today`` is None, as on the command line, the finance view uses the current date at
    query time. Returns one row per view with its column count, row count and control total.
    """
    expose_layers(spark, source_dir, today, conventions)
    views = {name: spark.table(f"intermediate.{name}") for name in CONTROL_COLUMNS}
    return union_all(
        df.select(
            F.lit(name).alias("view_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            money_sum(CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name, df in views.items()
    )
