"""Primary key tests: the key of every published table should be unique and not null."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.marts.definitions import MARTS
from tillhouse.operators.joins import union_all


def key_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of key test counts per table, including empty tables. Each table is grouped only once."""
    return union_all(
        _count_rows_by_key(name, df).selectExpr(
            f"'{name}' AS table_name",
            f"'{MARTS[name].key}' AS key_column",
            "zeroifnull(sum(count)) AS row_count",
            "count(key) AS distinct_keys",
            "zeroifnull(sum(count) FILTER (WHERE key IS NULL)) AS null_keys",
            "count(key) FILTER (WHERE count > 1) AS repeated_keys",
        )
        for name, df in tables.items()
    )


def check_keys(profile: DataFrame) -> DataFrame:
    """Return the ``unique`` and ``not_null`` test results for each table in a key profile."""
    results_df = profile.selectExpr(
        "table_name AS model",
        "key_column AS column_name",
        "stack(2, 'unique', repeated_keys, 'not_null', null_keys) AS (test, failures)",
    )
    return results_df.selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status")


def failing_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every duplicate or null key value with its row count."""
    return union_all(
        _count_rows_by_key(name, df)
        .filter("key IS NULL OR count > 1")
        .selectExpr(
            f"'{name}' AS model",
            "nvl2(key, 'unique', 'not_null') AS test",
            "cast(key AS string) AS key_value",
            "count AS row_count",
        )
        for name, df in tables.items()
    )


def _count_rows_by_key(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{MARTS[name].key} AS key").groupBy("key").count()
