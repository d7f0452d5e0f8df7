"""Aggregation of DataFrames whose non-key columns are all additive measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys]
    )
