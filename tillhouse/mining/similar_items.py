"""Item-to-item similarity based on co-views within sessions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining.item_numbers import (
    get_frequent_items,
    with_item_names,
    get_session_items,
    sessions_as_groups,
)
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

MIN_AUDIENCE = 20
MIN_SIMILARITY = 0.1


def find_similar_items(
    item_views: DataFrame,
    min_audience: int = MIN_AUDIENCE,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find item pairs whose session sets have a Jaccard similarity of at least ``threshold``.

    A pair must share at least that fraction of each item's sessions, so pairs with very different audience sizes are
    pruned before counting.

    Overlap counts are exact. At such a low threshold, MinHash needs dozens of single-hash bands, each as large as the
    input, whereas a typical session produces only a few pairs per row.
    """
    session_items = materialize(get_session_items(item_views))
    items = get_frequent_items(session_items, min_audience)
    pairs = sessions_as_groups(
        session_items, items, f"bigint(ceil({threshold} * sessions))"
    ).pairs()
    return (
        with_item_names(pairs, items)
        .selectExpr(
            "item_a",
            "item_b",
            "sessions_a AS audience_a",
            "sessions_b AS audience_b",
            "together / (sessions_a + sessions_b - together) AS similarity",
        )
        .filter(f"similarity >= {threshold}")
    )


def approx_similar_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item pairs viewed in largely the same sessions, for recommending alternatives.

    Uses Jaccard similarity: sessions that viewed both items divided by sessions that viewed either. Returns pairs with
    a similarity of at least 0.1, among items viewed in at least 20 sessions.
    """
    return find_similar_items(load_shop(spark, source_dir).item_views)
