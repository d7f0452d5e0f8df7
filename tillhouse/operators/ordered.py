"""Skew-tolerant running sums, lagged values and ranks for groups of any size.

A standard window sends all rows for a key to one task. These operators split each key into consecutive slices that are
processed independently. Each slice receives one extra carry-over row that summarises the preceding slices.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import as_column
from tillhouse.functions.times import SECONDS_PER_HOUR, timestamp_literal, time_bucket
from tillhouse.operators.joins import union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.storage.scratch import materialize

NamedExpressions = Mapping[str, Column | str]


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None = None,
    sums: NamedExpressions | None = None,
    previous: NamedExpressions | None = None,
) -> DataFrame:
    """Add inclusive running ``sums`` and the last non-null ``previous`` values before each row, per key.

    Rows are sorted ascending by ``order_by``, which must be unique within a key. ``slice_expr`` assigns slice IDs and
    must be non-decreasing in that order, such as an hourly time bucket. If omitted, rows are range-partitioned into
    equal-sized slices by sampling. This suits any distribution but requires materializing the result, so that every
    consumer sees the same boundaries.
    """
    sums, previous = sums or {}, previous or {}
    if slice_expr is None:
        df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_slice", slice_expr)
    df = df.withColumns(
        {name: as_column(value) for name, value in {**sums, **previous}.items()}
    )

    slice_summaries = df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            F.max(F.when(F.isnotnull(name), F.struct(*order_by, name)))[name].alias(
                name
            )
            for name in previous
        ],
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = slice_summaries.select(
        *keys,
        "_slice",
        *[F.sum(name).over(prior_slices_window).alias(name) for name in sums],
        *[
            F.last(name, ignorenulls=True).over(prior_slices_window).alias(name)
            for name in previous
        ],
        (F.count("*").over(prior_slices_window) > 0).alias("_carried"),
    ).filter("_carried")

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_carried"), *order_by
    )
    running_window, preceding_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -1)
    )
    result_cols = {name: F.sum(name).over(running_window) for name in sums}
    result_cols |= {
        name: F.last(name, ignorenulls=True).over(preceding_window) for name in previous
    }
    return (
        union_all([df, carry_over])
        .withColumns(result_cols)
        .filter("_carried IS NULL")
        .drop("_slice", "_carried")
    )


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    value: str,
    step: int,
) -> DataFrame:
    """Add ``output_col`` with the ``value`` from the key's next (``step`` 1) or previous (-1) row in time order.

    Timestamps must be unique within a key. Most rows are resolved within their hourly slice. Only the first and last
    row of each hour go through a key-wide window, so the size of that window is bounded by the time range.
    """
    sliced = df.withColumn("_slice", time_bucket(time_col, SECONDS_PER_HOUR))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    adjacent_value = F.lead(as_column(value), step).over(slice_window)
    has_adjacent, has_opposite = (
        F.lead(time_col, offset).over(slice_window).isNotNull()
        for offset in (step, -step)
    )
    first_pass = sliced.withColumns(
        {
            output_col: adjacent_value,
            "_found": has_adjacent,
            "_inner": has_adjacent & has_opposite,
        }
    )
    regrouped = first_pass.withColumn(
        "_slice", F.when(F.col("_inner"), F.col("_slice"))
    )
    resolved_value = F.when(F.col("_found"), F.col(output_col)).otherwise(
        adjacent_value
    )
    return regrouped.withColumn(output_col, resolved_value).drop(
        "_slice", "_found", "_inner"
    )


def with_next_non_null(
    df: DataFrame, keys: Sequence[str], time_col: str, values: NamedExpressions
) -> DataFrame:
    """Add the first non-null ``values`` after each row in time order. Timestamps must be unique within a key."""
    with_reverse_time = df.withColumn(
        "_backwards", timestamp_literal(date.max) - F.col(time_col)
    )
    return with_running_values(
        with_reverse_time,
        keys,
        ["_backwards"],
        -time_bucket(time_col, SECONDS_PER_HOUR),
        previous=values,
    ).drop("_backwards")


def asof_join_sum(
    events: DataFrame, targets: DataFrame, key: str, time_col: str, target_col: str
) -> DataFrame:
    """Sum event measures per target using a forward as-of join.

    Each event matches the first target with the same key at or after its timestamp. Both inputs have ``key`` and
    ``time_col``; ``events`` also has the measures, and ``targets`` has ``target_col``. Timestamp ties go to the lowest
    ``target_col``. Events with a null key, a null timestamp or no matching target are dropped.
    """
    measure_cols = [name for name in events.columns if name not in (key, time_col)]
    timeline = materialize(
        union_all([events, targets])
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(
            F.min(target_col).alias(target_col),
            *[F.sum(name).alias(name) for name in measure_cols],
        )
    )
    with_next_target = with_next_non_null(
        timeline, [key], time_col, {"_next": target_col}
    )
    return sum_by_key(
        with_next_target.select(
            F.coalesce(target_col, "_next").alias(target_col), *measure_cols
        ).dropna(subset=[target_col]),
        target_col,
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact distribution of a non-null numeric column per key.

    Returns one row per key and distinct value. Of the key's ``total`` rows, ``ties`` have that value and ``below`` have
    a smaller one, so the value occupies ascending positions ``below + 1`` to ``below + ties``. Each slice spans 100
    units plus 1% of its values' magnitude, so a key has at most a few thousand slices regardless of row count.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    value_counts = value_counts.withColumn(
        "_slice",
        F.expr(f"floor(100 * signum({value_col}) * log1p(abs({value_col}) / 1E4))"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        value_counts.groupBy(*keys, "_slice")
        .agg(F.sum("ties").alias("ties"))
        .select(
            *keys,
            "_slice",
            (F.sum("ties").over(key_window) - F.col("ties")).alias("_offset"),
            F.sum("ties").over(unbounded_window).alias("total"),
        )
    )
    # The offset row has a null value, so it sorts first in its slice.
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_below = (
        F.max("_offset").over(slice_window)
        + F.sum("ties").over(slice_window)
        - F.col("ties")
    )
    ranked = union_all([value_counts, offsets]).withColumns(
        {"below": count_below, "total": F.max("total").over(slice_window)}
    )
    return ranked.filter("ties IS NOT NULL").select(
        *keys, value_col, "ties", "below", "total"
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over ``compute_value_ranks`` output that returns the value at a 1-based position."""
    return F.max(F.when(F.col("below") < position, F.col(value_col)))


def interpolated_at(value_col: str, position: Column) -> Column:
    """Linearly interpolate ``value_at`` for a fractional position, which must be constant within the group."""
    lower, upper = (
        value_at(value_col, round_fn(position)).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
