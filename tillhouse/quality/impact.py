"""Impact analysis for reviewing how a change of conventions would affect the published tables before applying it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillhouse.dates import TODAY
from tillhouse.marts.conventions import CORRECTED, Conventions
from tillhouse.marts.definitions import MARTS, build_mart
from tillhouse.operators.joins import union_all
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import materialize


def compare_columns(
    before_df: DataFrame, after_df: DataFrame, join_key: str
) -> DataFrame:
    """Compare two versions of a table on a unique key. Return the changed row count and both totals for each column.

    A row present in only one version counts as changed in every column. The join and comparisons are null-safe.
    """
    old_df, new_df = (
        df.select(F.struct("*").alias(name))
        for name, df in (("old", before_df), ("new", after_df))
    )
    joined_df = old_df.join(
        new_df, F.col("old")[join_key].eqNullSafe(F.col("new")[join_key]), "full"
    )

    def summarize_column(field: StructField) -> Column:
        old_value = F.col("old")[field.name]
        new_value = F.col("new")[field.name]
        is_changed = (
            F.isnull("old") | F.isnull("new") | ~old_value.eqNullSafe(new_value)
        )
        totals = (
            (F.sum(old_value), F.sum(new_value))
            if isinstance(field.dataType, NumericType)
            else (F.lit(None), F.lit(None))
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("compared_rows"),
            F.count_if(is_changed).alias("changed_rows"),
            totals[0].cast("double").alias("total_before"),
            totals[1].cast("double").alias("total_after"),
        )

    return joined_df.agg(
        F.array(*map(summarize_column, before_df.schema)).alias("columns")
    ).select(F.inline("columns"))


def convention_impact(
    spark: SparkSession,
    source_dir: str,
    today: date = TODAY,
    current: Conventions = Conventions(),
    proposed: Conventions = CORRECTED,
) -> DataFrame:
    """Report which columns of the published tables would change under the proposed conventions, and by how much.

    The default proposal fixes all known quirks: both refund flag values are accepted everywhere, a session without a
    timestamp is never a client's latest, and hire dates are extracted from surrounding text. Returns one row per table
    and column with any changed rows, with before and after totals for numeric columns. Nothing is published.
    """
    shop = load_shop(spark, source_dir)
    before, after = (
        _build_convention_dependent_tables(shop, today, conventions)
        for conventions in (current, proposed)
    )
    changes = union_all(
        compare_columns(before[name], after[name], MARTS[name].key).select(
            F.lit(name).alias("model"), "*"
        )
        for name in before
    )
    return changes.filter("changed_rows > 0")


def _build_convention_dependent_tables(
    shop: Shop, today: date, conventions: Conventions
) -> dict[str, DataFrame]:
    """Build the tables that depend on at least one convention."""
    orders = materialize(build_mart("fact_order", shop, today, conventions))
    dimensions = ("dim_client", "dim_sku", "dim_finance")
    return {"fact_order": orders} | {
        name: build_mart(name, shop, today, conventions, orders) for name in dimensions
    }
