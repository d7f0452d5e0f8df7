"""Gap filling for date series.

The input is already aggregated to one row per key and day, so window sizes are bounded by the date range and do not
grow with data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str] = (),
    through: Column | None = None,
    unit: str = "day",
) -> DataFrame:
    """Add rows for each key's missing days (or months), filling all other columns with 0.

    A key's date range runs from its first row to ``through``, or to its last row by default. Later rows are dropped.
    Each row is exploded into the dates up to the next row, so the input is evaluated once and no join is needed.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    end_date = (
        F.max(date_col).over(Window.partitionBy(*keys)) if through is None else through
    )
    gap_end = (
        F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)) - step
    ).cast("date")
    date_ranges = df.withColumn("_until", F.least(gap_end, end_date)).filter(
        f"{date_col} <= _until"
    )
    exploded = date_ranges.withColumn(
        "_day", F.explode(F.sequence(date_col, "_until", step))
    )
    measure_cols = [
        name for name in df.columns if name != date_col and name not in keys
    ]
    return exploded.selectExpr(
        *keys,
        f"_day AS {date_col}",
        *[
            f"coalesce(if(_day = {date_col}, {name}, 0), 0) AS {name}"
            for name in measure_cols
        ],
    )
