"""Heavy hitter detection: values that account for a large fraction of a table's rows and skew its joins and reports."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.staging.shop import load_shop

HEAVY_HITTER_THRESHOLD = 0.005
SKETCHES_PER_MERGE = 500


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return all non-null values with a relative frequency of at least ``threshold``, and none below 80% of it.

    One scan builds a frequent-items sketch per column. With 50 counters per potential heavy hitter, the error is under
    10% of the threshold, so the cutoff is set at 90% of it. Per-task sketches are merged in two stages, because a very
    large scan produces too many for a single task.
    """
    max_candidates = math.ceil(1 / (0.8 * threshold))
    num_counters = 50 * max_candidates
    partial_sketches = df.groupBy(
        F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    ).agg(
        F.count("*").alias("rows"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {num_counters}) AS {name}")
            for name in columns
        ],
    )
    # This yields a single group. Without a grouping key, Spark fails to combine sketches in a task with empty input.
    merged_sketches = partial_sketches.groupBy(F.col("rows") > 0).agg(
        F.sum("rows").alias("total_rows"),
        *[
            F.expr(f"approx_top_k_combine({name}, {num_counters}) AS {name}")
            for name in columns
        ],
    )
    top_k_exprs = [
        f"""transform(approx_top_k_estimate({name}, {max_candidates + 1}), top ->
                      struct('{name}' AS column_name, string(top.item) AS key_value, top.count AS estimated_rows))"""
        for name in columns
    ]
    candidates = merged_sketches.selectExpr(
        f"inline(concat({', '.join(top_k_exprs)}))", "total_rows"
    )
    return candidates.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {0.9 * threshold}D * total_rows"
    )


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sessions and items that account for at least 0.5% of item views, with estimated counts.

    A single scan, with no row shuffle, finds the probes and best sellers that skew averages. Counts are accurate to
    within 0.1% of total views.
    """
    return find_heavy_hitters(
        load_shop(spark, source_dir).item_views, ["session_id", "item_name"]
    )
