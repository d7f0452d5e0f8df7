"""Helpers for keying documents and joining per-document results back to the input rows.

Operators work on a narrow projection and bring back the caller's columns only at the end, packed into one struct to
avoid name collisions. A result column replaces any input column with the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join

DOCUMENT_KEY = ("doc_id", "version")
"""Composite key of document id and text hash, which distinguishes documents with null or duplicate ids."""


def select_with_key(
    df: DataFrame, *columns: Column | str, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Select the document key, followed by the given columns."""
    return df.select(key[0], F.xxhash64("text").alias(key[1]), *columns)


def pack_row(emptied: str | None = None) -> Column:
    """Pack all columns into one struct named ``row``.

    Spark does not reliably prune struct fields, so pass a large column that the output does not need as ``emptied``
    to replace it with an empty string.
    """
    row = F.struct("*")
    return (row.withField(emptied, F.lit("")) if emptied else row).alias("row")


def join_results(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack each input row as ``row`` and join it to ``results``, which must be unique on the document key."""
    return lookup_join(
        select_with_key(df, pack_row()), results, DOCUMENT_KEY, how, nulls_match=True
    )


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append the result columns, replacing input columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    # Compute results in a separate select, or they could resolve to an unpacked column instead of the operator's own.
    computed = packed.select(
        "row", *(result.alias(f"_{name}") for name, result in results.items())
    )
    return computed.select(
        *(columns | {name: F.col(f"_{name}").alias(name) for name in results}).values()
    )
