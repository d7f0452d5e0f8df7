"""Recommend unseen items that a client is likely to view.

An item's score is its popularity times the client's interest in its department, so the ranking within a department is
the same for every client. Items are therefore ranked by popularity per category (the ``shelf`` column), which is either
a department or the whole shop, and candidates come from the top of each category the client has browsed. This gives
the exact top-k unseen items without scoring every client-item pair.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.marts.orders import resolve_session_clients
from tillhouse.mining.departments import with_departments
from tillhouse.mining.moves import filter_valid_views
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ordered import with_running_values
from tillhouse.operators.picking import top_per_key
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import materialize, resolve_target_dir
from tillhouse.storage.tables import Table

BASE_INTEREST = 6
"""Pseudo-count of viewed items added for every client, distributed according to global popularity."""

SMALL_CATEGORY_SHARE = 0.02
"""Smoothing term added to a category's audience share, so one view in a tiny department does not inflate interest."""

_GLOBAL_CATEGORY_ID = -1
_EXPLODE_CATEGORIES_SQL = f"explode(array(department, {_GLOBAL_CATEGORY_ID}L)) AS shelf"
_RUN_LENGTH = 1024


def get_view_history(shop: Shop, cutoff: date) -> DataFrame:
    """Return views of named items before ``cutoff``, attributed to each session's lowest client id."""
    views = filter_valid_views(shop.item_views).filter(
        F.col("item_view_at") < timestamp_literal(cutoff)
    )
    client_views = lookup_join(
        views, resolve_session_clients(shop.sessions), "session_id", "inner"
    )
    return client_views.select("client_id", "session_id", "item_view_at", "item_name")


def recommend_unseen_items(seen: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Return each client's top ``count`` unseen items.

    ``seen`` holds the distinct item names each client has viewed, and ``items`` must include departments.
    """
    seen = materialize(
        lookup_join(seen, items, "item_name").select("client_id", "item", "department")
    )
    ranked_items = materialize(_rank_items_by_category(items))
    candidates = _generate_candidates(
        materialize(_compute_client_interests(seen, ranked_items, count)), ranked_items
    )
    unseen = (
        union_all([candidates, seen.selectExpr("client_id", "item", "true AS is_seen")])
        .groupBy("client_id", "item")
        .agg(F.max("score").alias("score"), F.max("is_seen").alias("is_seen"))
        .filter("is_seen IS NULL")
    )
    top_items = top_per_key(unseen, ["client_id"], [F.desc("score"), "item"], count)
    return lookup_join(top_items, items, "item").select(
        "client_id", "place", "item_name", "score"
    )


def _rank_items_by_category(items: DataFrame) -> DataFrame:
    """Return two rows per item: one with its department ``rank`` and one with its global ``rank``."""
    category_items = items.selectExpr("item", "audience", _EXPLODE_CATEGORIES_SQL)
    ranked = with_running_values(
        category_items, ["shelf"], ["item"], sums={"rank": "1L"}
    )
    return ranked.withColumn("all_audiences", items.agg(F.sum("audience")).scalar())


def _compute_client_interests(
    seen: DataFrame, ranked_items: DataFrame, count: int
) -> DataFrame:
    """Compute ``interest`` per client and browsed category, and ``reach``, a rank limit covering ``count`` unseen items."""
    category_stats = ranked_items.groupBy("shelf").agg(
        F.count("*").alias("size"),
        (F.sum("audience") / F.max("all_audiences")).alias("share"),
    )
    seen_counts = (
        seen.selectExpr("client_id", _EXPLODE_CATEGORIES_SQL)
        .groupBy("client_id", "shelf")
        .agg(F.count("*").alias("seen"))
    )
    return lookup_join(seen_counts, category_stats, "shelf").selectExpr(
        "client_id",
        "shelf",
        "size",
        f"seen + {count} AS reach",
        f"{BASE_INTEREST} + if(shelf = {_GLOBAL_CATEGORY_ID}, 0, seen / (share + {SMALL_CATEGORY_SHARE})) AS interest",
    )


def _generate_candidates(interests: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Return the items ranked within ``reach`` that could be in a client's top k.

    The score at rank ``reach`` is a lower bound for the top k, since enough unseen items rank at or above it. Rank
    ranges are chunked and rebalanced before being exploded to avoid skew, as a shared account may have seen most items.
    """

    def score_items(ranks: DataFrame) -> DataFrame:
        joined = lookup_join(ranks, ranked_items, ["shelf", "rank"], "inner")
        return joined.withColumn("score", F.expr("interest * audience / all_audiences"))

    boundary_items = score_items(interests.withColumn("rank", F.col("reach")))
    score_thresholds = boundary_items.groupBy("client_id").agg(
        F.max("score").alias("floor")
    )
    ranks = (
        lookup_join(interests, score_thresholds, "client_id")
        .selectExpr(
            "*", f"explode(sequence(1L, least(reach, size), {_RUN_LENGTH}L)) AS start"
        )
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(reach, size, start + {_RUN_LENGTH - 1}))) AS rank",
        )
    )
    return (
        score_items(ranks)
        .filter("score >= zeroifnull(floor)")
        .select("client_id", "item", "score")
    )


def item_recommendations(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2025, 4, 1),
    count: int = 10,
) -> DataFrame:
    """Publish ``<target>/recommendations``: the top ``count`` unseen items per client with views before ``cutoff``.

    Recommendations are popular items from the departments the client browses most. Only views before the cutoff are
    used, so later views can serve as a test set. Every run overwrites the table.
    """
    history = materialize(get_view_history(load_shop(spark, source_dir), cutoff))
    seen = materialize(history.select("client_id", "item_name").distinct())
    items = materialize(
        with_departments(
            seen.groupBy("item_name").agg(F.count("*").alias("audience")), history
        )
    )
    table = Table(spark, f"{resolve_target_dir(spark, target)}/recommendations")
    table.replace(recommend_unseen_items(seen, items, count))
    return table.read()
