"""Join and union helpers for data with heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
SIEVE_SLOTS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A table just aggregated by the join key violates the first condition, and a
    second join on that key violates the other. Joining on a temporary column derived from the key satisfies both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    df, lookup_df = (side.withColumn("_key", F.hash(*keys)) for side in (df, lookup_df))
    if not nulls_match:
        return df.join(lookup_df, ["_key", *keys], how).drop("_key")
    lookup_aliases = {name: f"_their_{name}" for name in ("_key", *keys)}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in lookup_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(lookup_aliases), F.expr(join_condition), how
    ).drop("_key", *lookup_aliases.values())


def semi_join(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Keep rows whose key appears in ``keys_df``, a DataFrame of distinct key values."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi", nulls_match).select(
        *df.columns
    )


def split_by_key_hash(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and definite non-matches. Null is treated as a regular key.

    ``df`` is not shuffled. Only the keys' hash buckets are broadcast, and their number is bounded regardless of key
    cardinality. The key columns must have the same types on both sides.
    """
    bucket = F.hash(*keys_df.columns).bitwiseAND(SIEVE_SLOTS - 1)
    key_buckets = F.broadcast(keys_df.select(bucket.alias("_slot")).distinct())
    join_condition = bucket == F.col("_slot")
    return df.join(key_buckets, join_condition, "left_semi"), df.join(
        key_buckets, join_condition, "left_anti"
    )


def sparse_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run a null-safe ``semi_join`` where few rows match but ``keys_df`` may be too large to broadcast.

    Only the key columns are joined first, so full rows are shuffled only if they are possible matches.
    """
    candidates, _ = split_by_key_hash(
        df, semi_join(df.select(*keys_df.columns).distinct(), keys_df, nulls_match=True)
    )
    return semi_join(candidates, keys_df, nulls_match=True)


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join for many-to-many keys, where the output is larger than the input.

    AQE detects skew by input size and would miss this fan-out. Left rows are salted by a hash of their contents, and
    each right row is replicated only to the salts used by its key. Identical left rows get the same salt, so if there
    may be many, aggregate them to one row with a count before the join and expand them with ``replicate_rows``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Use a bitmask because modulo is nullable, and the null filter Spark would push down prevents shuffle reuse.
    salted_left = left.withColumn(
        "_salt", F.xxhash64(*left.columns).bitwiseAND(SALT_BUCKETS - 1)
    )
    replicated_right = lookup_join(
        right, salted_left.select(*keys, "_salt").distinct(), keys, "inner"
    )
    return (
        repartition_for_parallelism(salted_left, *keys, "_salt")
        .join(replicated_right, [*keys, "_salt"], how)
        .drop("_salt")
    )


def replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` times. A row's copies are split into batches generated by different tasks."""
    batches = df.selectExpr("*", f"{count_expr} AS _times").filter("_times > 0")
    batches = batches.withColumn(
        "_lots", F.expr(f"least(_times, greatest({SALT_BUCKETS}, ceil(sqrt(_times))))")
    )
    batches = repartition_for_parallelism(
        batches.withColumn("_lot", F.expr("explode(sequence(1, _lots))")),
        *df.columns,
        "_lot",
    )
    return batches.withColumn(
        "_copy", F.expr("explode(sequence(_lot, _times, _lots))")
    ).select(*df.columns)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, round-robin or by key, before a step that is costly for its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
