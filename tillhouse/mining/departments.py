"""Infer item departments by community detection on browsing transitions, since the shop's data has no categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.mining.item_numbers import with_ordered_ids
from tillhouse.mining.moves import count_item_transitions, filter_valid_views
from tillhouse.operators.graphs import detect_communities
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import load_shop


def with_departments(item_popularity: DataFrame, views: DataFrame) -> DataFrame:
    """Assign each ``item_name`` an ``item`` ID in descending ``audience`` order, and add its ``department``.

    Departments are labeled with item IDs. An item with no transitions forms its own department.
    """
    items = with_ordered_ids(item_popularity, "item", F.desc("audience"), "item_name")
    bidirectional_edges = count_item_transitions(views, items).selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        "moves AS weight",
    )
    communities = detect_communities(
        sum_by_key(bidirectional_edges, "source", "target")
    ).withColumnRenamed("node", "item")
    return items.join(communities, "item", "left").select(
        *items.columns, F.coalesce("community", "item").alias("department")
    )


def item_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster items into departments by browsing transitions, so that sales can be reported by product category.

    Returns one row per item with its view count. Each ``department`` is named after its most viewed item.
    """
    views = filter_valid_views(load_shop(spark, source_dir).item_views)
    items = with_departments(
        views.groupBy("item_name").agg(F.count("*").alias("audience")), views
    )
    departments = items.groupBy("department").agg(
        F.min_by("item_name", "item").alias("name"),
        F.count("*").alias("department_size"),
    )
    return lookup_join(items, departments, "department").selectExpr(
        "item_name", "audience AS item_views", "name AS department", "department_size"
    )
