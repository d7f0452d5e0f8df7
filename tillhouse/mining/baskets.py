"""Market basket analysis. A basket is the set of distinct items in the cart of a session that placed an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.mining.item_numbers import (
    get_frequent_items,
    with_item_names,
    get_session_items,
    sessions_as_groups,
)
from tillhouse.operators.joins import lookup_join, semi_join, union_all
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.scratch import materialize

MIN_BASKETS = 3
MIN_SUPPORT_DENOMINATOR = 5000
MAX_ITEMSET_SIZE = 4


def get_basket_items(shop: Shop) -> DataFrame:
    """Return one row per session and cart item, for sessions with orders."""
    return materialize(
        semi_join(get_session_items(shop.cart_rows), shop.ordering_sessions)
    )


def mine_association_rules(
    baskets: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute confidence and lift for pairs in at least ``min_baskets`` baskets, pruning rarer items before pairing."""
    items = get_frequent_items(baskets, min_baskets)
    pairs = sessions_as_groups(baskets, items, min_baskets).pairs()
    return with_item_names(pairs, items).selectExpr(
        "item_a",
        "item_b",
        "together",
        "together / sessions_a AS confidence_a_to_b",
        "together / sessions_b AS confidence_b_to_a",
        f"double(together) * {_count_baskets(baskets)} / (double(sessions_a) * sessions_b) AS lift",
    )


def mine_frequent_itemsets(baskets: DataFrame) -> DataFrame:
    """Return frequent itemsets of up to ``MAX_ITEMSET_SIZE`` items, each sorted by item name."""
    total_baskets = _count_baskets(baskets)
    min_baskets = max(MIN_BASKETS, -(-total_baskets // MIN_SUPPORT_DENOMINATOR))
    items = get_frequent_items(baskets, min_baskets)
    groups = sessions_as_groups(baskets, items, min_baskets)
    pairs = materialize(groups.pairs())
    itemsets = union_all(
        [
            items.selectExpr("array(member) AS members", "sessions AS together"),
            pairs.selectExpr("array(a, b) AS members", "together"),
            *groups.larger_sets(pairs, min_baskets, MAX_ITEMSET_SIZE),
        ]
    )
    return (
        lookup_join(
            itemsets.withColumn("member", F.explode("members")), items, "member"
        )
        .groupBy("members", "together")
        .agg(F.sort_array(F.collect_list("item_name")).alias("names"))
        .selectExpr(
            *[
                f"get(names, {index}) AS item_{index + 1}"
                for index in range(MAX_ITEMSET_SIZE)
            ],
            "size(names) AS set_size",
            "together AS basket_count",
            f"together / {total_baskets} AS support",
        )
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("session_id").distinct().count()


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three baskets, for cross-selling.

    Confidence is the fraction of one item's baskets that also contain the other. A lift above 1 means the items
    co-occur more often than expected by chance. Baskets of all sizes are included.
    """
    return mine_association_rules(get_basket_items(load_shop(spark, source_dir)))


def basket_frequent_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four items as candidates for product bundles.

    An itemset must occur in at least three baskets and at least one in 5000. ``support`` is its share of all baskets.
    """
    return mine_frequent_itemsets(get_basket_items(load_shop(spark, source_dir)))
