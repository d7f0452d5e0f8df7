"""Numeric surrogate keys that replace potentially very long item names when shuffling item pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.overlaps import Groups
from tillhouse.storage.scratch import materialize


def get_session_items(item_views: DataFrame) -> DataFrame:
    """Return the distinct non-null (session, item) pairs."""
    valid_views = item_views.filter("session_id IS NOT NULL AND item_name IS NOT NULL")
    return valid_views.select("session_id", "item_name").distinct()


def with_unique_ids(items: DataFrame, id_column: str) -> DataFrame:
    """Assign each row a unique ID. The result is materialized so that task retries cannot reassign IDs."""
    return materialize(items.withColumn(id_column, F.monotonically_increasing_id()))


def with_ordered_ids(
    items: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Like ``with_unique_ids``, but IDs increase in the given sort order. They are not consecutive."""
    return with_unique_ids(materialize(items).orderBy(*order_by), id_column)


def get_frequent_items(session_items: DataFrame, min_sessions: int) -> DataFrame:
    """Return items from ``get_session_items`` found in at least ``min_sessions`` sessions, with a ``member`` ID."""
    session_counts = session_items.groupBy("item_name").agg(
        F.count("*").alias("sessions")
    )
    return with_unique_ids(
        session_counts.filter(f"sessions >= {min_sessions}"), "member"
    )


def sessions_as_groups(
    session_items: DataFrame, items: DataFrame, min_overlap: int | str
) -> Groups:
    """Build one group per session, with its item IDs from ``items`` as members.

    ``min_overlap`` is the number of sessions another item must share with an item to be paired with it. It may be a
    SQL expression over the item's ``sessions`` count.
    """
    members = lookup_join(session_items, items, "item_name", "inner")
    return Groups(
        members.selectExpr(
            "session_id AS group",
            "member",
            f"{min_overlap} AS least",
            "sessions AS total",
        )
    )


def with_item_names(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Resolve member ID pairs to ``item_a`` and ``item_b`` in name order, with ``sessions_a`` and ``sessions_b``."""
    for side in "ab":
        item_lookup = items.selectExpr(
            f"member AS {side}", f"struct(item_name, sessions) AS {side}_item"
        )
        pairs = lookup_join(pairs, item_lookup, side)
    ordered_pairs = pairs.selectExpr(
        "least(a_item, b_item) AS a", "greatest(a_item, b_item) AS b", "together"
    )
    return ordered_pairs.selectExpr(
        "a.item_name AS item_a",
        "b.item_name AS item_b",
        "a.sessions AS sessions_a",
        "b.sessions AS sessions_b",
        "together",
    )
