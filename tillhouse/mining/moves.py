"""Item transitions: how often visitors navigate directly from one item to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECONDS_PER_HOUR, time_bucket
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_running_values


def filter_valid_views(item_views: DataFrame) -> DataFrame:
    """Keep views that can be placed in a session's clickstream: those with a non-null session, timestamp and item."""
    return item_views.filter(
        "session_id IS NOT NULL AND item_view_at IS NOT NULL AND item_name IS NOT NULL"
    )


def count_item_transitions(views: DataFrame, items: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from each ``source`` item to each different ``target`` item.

    ``views`` comes from ``filter_valid_views``. ``items`` maps each name to a numeric ``item`` ID, which also breaks
    timestamp ties. Duplicate views would be adjacent and add no transitions, so they are dropped before the sort.
    """
    view_events = lookup_join(views, items, "item_name", "inner").selectExpr(
        "session_id", "item_view_at", "item AS target"
    )
    order_by = ["item_view_at", "target"]
    slice_expr = time_bucket("item_view_at", SECONDS_PER_HOUR)
    transitions = with_running_values(
        view_events.distinct(),
        ["session_id"],
        order_by,
        slice_expr,
        previous={"source": "target"},
    )
    return (
        transitions.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )
