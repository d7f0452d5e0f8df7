"""Rank items by PageRank over the graph of item-to-item browsing transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.mining.item_numbers import with_ordered_ids
from tillhouse.mining.moves import count_item_transitions, filter_valid_views
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize


def compute_browse_rank(item_views: DataFrame) -> DataFrame:
    """Count each item's incoming and outgoing transitions and run PageRank, with node IDs assigned in name order."""
    views = filter_valid_views(item_views)
    items = with_ordered_ids(views.select("item_name").distinct(), "item", "item_name")
    transitions = materialize(count_item_transitions(views, items))
    degree_contributions = [
        items.selectExpr("item AS node", "0L AS moves_in", "0L AS moves_out"),
        transitions.selectExpr("target AS node", "moves AS moves_in"),
        transitions.selectExpr("source AS node", "moves AS moves_out"),
    ]
    nodes = materialize(sum_by_key(union_all(degree_contributions), "node"))
    edges = lookup_join(
        transitions, nodes.withColumnRenamed("node", "source"), "source"
    )
    scores = page_rank(
        nodes.selectExpr("node", "moves_in + 1 AS guess"),
        edges.withColumn("chance", F.expr("moves / moves_out")),
    )
    return (
        items.withColumnRenamed("item", "node")
        .join(nodes, "node")
        .join(scores, "node")
        .drop("node")
    )


def item_browse_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank items by the browsing traffic they receive from other items.

    A transition is two consecutive views of different items in one session. The score is the item's PageRank in the
    transition graph, accurate to within 0.1%; all scores sum to 1.
    """
    return compute_browse_rank(load_shop(spark, source_dir).item_views)
