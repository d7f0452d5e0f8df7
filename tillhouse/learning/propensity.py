"""Propensity models for session conversion, order returns and repeat purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import label
from tillhouse.functions.times import timestamp_literal
from tillhouse.learning.classifier import NUM_HASHED_FEATURES, Classifier
from tillhouse.marts.orders import build_order_revenues, build_order_table
from tillhouse.marts.sessions import (
    ITEM_COUNT_COLUMNS,
    PAGE_COUNT_COLUMNS,
    build_session_table,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.clients import filter_client_orders
from tillhouse.staging.shop import Shop, load_shop, with_string_ids
from tillhouse.storage.scratch import materialize

SESSION_FEATURES = (
    "os",
    "has_add_to_cart",
    "has_removal",
    "pages_with_cart",
    *PAGE_COUNT_COLUMNS,
    *ITEM_COUNT_COLUMNS,
)
ORDER_FEATURES = ("payment", "items", "units", "value")
BUYER_FEATURES = (
    "order_age",
    "order_days",
    "tenure",
    "visit_age",
    "visit_days",
    "recent_visit_days",
)

RECENT_DAYS = 90
PAYMENT_HASH_BUCKETS = 256
WORD_HASH_BUCKETS = 4 * NUM_HASHED_FEATURES


def build_session_examples(shop: Shop) -> DataFrame:
    """Build session features and conversion labels. Counts are log-transformed to limit the influence of crawlers."""
    sessions = build_session_table(shop, "double").filter(
        "session_id IS NOT NULL AND session_at_ts IS NOT NULL"
    )
    converted_sessions = with_string_ids(shop.ordering_sessions).withColumn(
        "label", F.lit(1)
    )
    return sessions.join(converted_sessions, "session_id", "left").select(
        "session_id",
        "session_at_ts",
        F.expr("zeroifnull(label) AS label"),
        label("os").alias("os"),
        "has_add_to_cart",
        F.expr("sign(remove_from_cart_events) AS has_removal"),
        F.expr("has_add_to_cart * log1p(unique_pages_viewed) AS pages_with_cart"),
        *[
            F.expr(f"log1p(greatest({name}, 0)) AS {name}")
            for name in (*PAGE_COUNT_COLUMNS, *ITEM_COUNT_COLUMNS)
        ],
    )


def build_order_examples(shop: Shop) -> DataFrame:
    """Build return labels and the features known at order time. Payment methods are hashed into buckets."""
    orders = build_order_table(shop).filter(
        "order_id IS NOT NULL AND order_at_ts IS NOT NULL"
    )
    returned_orders = shop.returns.selectExpr("order_id", "1 AS label").distinct()
    return orders.join(returned_orders, "order_id", "left").select(
        "order_id",
        "session_id",
        F.to_date("order_at_ts").alias("day"),
        F.expr("zeroifnull(label) AS label"),
        F.pmod(F.xxhash64(label("payment_method")), PAYMENT_HASH_BUCKETS)
        .cast("string")
        .alias("payment"),
        F.expr("log1p(unique_items_ordered) AS items"),
        F.expr("log1p(total_units_ordered) AS units"),
        F.expr("log10(1 + greatest(gross_item_revenue, 0)) AS value"),
    )


def with_cart_words(df: DataFrame, cart_rows: DataFrame) -> DataFrame:
    """Add a ``words`` column of tokens from the item names in each session's cart.

    Tokens indicate the product type, even for new items. They are hashed into a fixed number of buckets first, which
    bounds the size of the collected set for very large sessions.
    """
    word = F.explode(
        F.regexp_extract_all(F.lower("item_name"), F.lit(r"(?U)\b\p{L}+\b"), 0)
    )
    session_words = (
        cart_rows.select("session_id", word.alias("word"))
        .groupBy("session_id")
        .agg(
            F.collect_set(F.pmod(F.xxhash64("word"), WORD_HASH_BUCKETS)).alias("words")
        )
    )
    words_as_strings = F.expr(
        "coalesce(cast(sort_array(words) AS array<string>), array())"
    )
    return lookup_join(df, with_string_ids(session_words), "session_id").withColumn(
        "words", words_as_strings
    )


def build_daily_client_activity(shop: Shop) -> DataFrame:
    """Return one row per client and ``day`` with a session or an order, including an ``ordered`` flag."""
    orders = filter_client_orders(build_order_revenues(shop)).selectExpr(
        "client_id", "date(order_at_ts) AS day", "true AS ordered"
    )
    visits = shop.sessions.filter("client_id IS NOT NULL").selectExpr(
        "client_id", "date(session_at_ts)", "false"
    )
    return (
        orders.union(visits)
        .groupBy("client_id", "day")
        .agg(F.max("ordered").alias("ordered"))
    )


def build_buyer_examples(
    daily_activity: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build features for existing buyers as of ``cutoff``, labeled by whether they reorder within ``horizon`` days."""
    activity_with_age = daily_activity.withColumn(
        "age", F.datediff(F.lit(cutoff), "day")
    ).filter(f"age > {-horizon}")
    clients = activity_with_age.groupBy("client_id").agg(
        F.expr("int(any(ordered AND age <= 0)) AS label"),
        F.expr("min(age) FILTER (WHERE ordered AND age > 0) AS order_age"),
        F.expr("count_if(ordered AND age > 0) AS order_days"),
        F.expr("max(age) AS tenure"),
        F.expr("min(age) FILTER (WHERE age > 0) AS visit_age"),
        F.expr("count_if(age > 0) AS visit_days"),
        F.expr(f"count_if(age BETWEEN 1 AND {RECENT_DAYS}) AS recent_visit_days"),
    )
    return clients.filter("order_days > 0").selectExpr(
        "client_id",
        "order_age AS recency_days",
        "label",
        *[f"log1p({name}) AS {name}" for name in BUYER_FEATURES],
    )


def session_conversion_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Train and save a conversion model on sessions before ``cutoff``, then score all later sessions.

    Features are the session's operating system and its page, item and cart event counts. The output includes the
    actual conversion ``label`` for evaluation.
    """
    examples = materialize(build_session_examples(load_shop(spark, source_dir)))
    is_training = F.col("session_at_ts") < timestamp_literal(cutoff)
    model = Classifier(spark, "session_conversion", target)
    model.fit(examples.filter(is_training), SESSION_FEATURES)
    return model.score(examples.filter(~is_training)).select(
        "session_id", "label", "score"
    )


def order_return_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2025, 3, 1),
    through: date = date(2025, 5, 31),
) -> DataFrame:
    """Train and save a return model on orders before ``cutoff``, then score later orders.

    Features are the payment method and the cart's size, value and item name tokens. ``label`` indicates whether the
    order has any return line. Orders after ``through`` are excluded because they are too recent to label reliably.
    """
    shop = load_shop(spark, source_dir)
    labeled_orders = build_order_examples(shop).withColumn(
        "is_scored", F.col("day") >= cutoff
    )
    orders = materialize(
        labeled_orders.filter(~F.col("is_scored") | (F.col("day") <= through))
    )
    # Orders in a session share one cart. Group them before joining the cart words, or a session with many orders
    # and a large cart would duplicate the whole word array on every order.
    grouped_orders = orders.groupBy(
        "session_id", *ORDER_FEATURES, "is_scored", "label"
    ).agg(F.count("*").alias("orders"))
    examples = materialize(with_cart_words(grouped_orders, shop.cart_rows))

    model = Classifier(spark, "order_return", target)
    model.fit(
        examples.filter("NOT is_scored"), ORDER_FEATURES, words="words", weight="orders"
    )
    scores = (
        model.score(examples.filter("is_scored"))
        .select("session_id", "payment", "score")
        .distinct()
    )
    scored_orders = lookup_join(
        orders.filter("is_scored"), scores, ["session_id", "payment"], nulls_match=True
    )
    return scored_orders.select("order_id", "label", "score")


def client_repurchase_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2025, 4, 1),
    horizon: int = 91,
) -> DataFrame:
    """Predict the probability that each client who bought before ``cutoff`` orders again within ``horizon`` days.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the cutoff.
    """
    daily_activity = materialize(
        build_daily_client_activity(load_shop(spark, source_dir))
    )
    model = Classifier(spark, "client_repurchase", target)
    model.fit(
        build_buyer_examples(daily_activity, cutoff - timedelta(days=horizon), horizon),
        BUYER_FEATURES,
    )
    return model.score(build_buyer_examples(daily_activity, cutoff, horizon)).select(
        "client_id", "recency_days", "label", "score"
    )
