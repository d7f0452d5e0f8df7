"""Select the top rows per key using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    For limits up to 1000, Spark applies the limit in every task before the shuffle (a partial WindowGroupLimit), so
    a hot key shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def greatest_row(columns: Sequence[str], nulls_win: bool) -> Column:
    """Build an aggregate that returns the lexicographic maximum of ``columns`` as a struct.

    Spark sorts null below every value. With ``nulls_win``, an is-null flag before each column makes nulls sort highest.
    """
    field_groups = [
        (F.isnull(name).alias(f"no_{name}"), name) if nulls_win else (name,)
        for name in columns
    ]
    return F.max(F.struct(*[field for group in field_groups for field in group]))
