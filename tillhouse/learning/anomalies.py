"""Anomaly scores that compare each order with its client's order history.

The score is the sum of four surprisal components in nats: 0 is typical, and each additional 0.7 halves the likelihood.
Client baselines are aggregates, so the cost per order stays constant even for high-volume shared accounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_or_null
from tillhouse.marts.orders import build_order_table
from tillhouse.mining.lookalikes import normalised_words
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

PRIOR_ORDERS = 5
"""Weight, in orders, of the shop-wide prior used to smooth each client's order value baseline."""

HOURS_PER_DAY_PART = 6
BEHAVIOR_FEATURES = ("timing", "payment", "address")


def score_value_anomalies(orders: DataFrame) -> DataFrame:
    """Score how far an order's value exceeds the client's baseline, as half the squared z-score of its log value.

    The baseline is leave-one-out. Orders without a client use the shop-wide baseline.
    """
    with_log_value = orders.withColumn(
        "size", F.expr("log1p(greatest(gross_item_revenue, 0))")
    )
    global_stats = with_log_value.filter("size > 0").selectExpr(
        "struct(zeroifnull(avg(size)) AS mean, greatest(var_pop(size), 0.01) AS variance)"
    )
    client_stats = with_log_value.groupBy("client_id").agg(
        F.expr("count(size) AS orders"),
        F.expr("sum(size) AS total"),
        F.expr("sum(size * size) AS squares"),
    )

    def smooth_mean(leave_one_out_sum: str, prior: str) -> Column:
        weight = F.expr("zeroifnull(orders - 1)") + PRIOR_ORDERS
        return (
            F.zeroifnull(F.expr(leave_one_out_sum)) + PRIOR_ORDERS * F.expr(prior)
        ) / weight

    mean = smooth_mean("total - size", "shop.mean")
    variance = (
        smooth_mean("squares - size * size", "shop.variance + shop.mean * shop.mean")
        - mean**2
    )
    excess = F.greatest(F.col("size") - mean, F.lit(0))
    return (
        lookup_join(with_log_value, client_stats, "client_id")
        .withColumn("shop", global_stats.scalar())
        .select(*orders.columns, (excess**2 / variance / 2).alias("value_surprise"))
    )


def score_behavior_anomalies(orders: DataFrame) -> DataFrame:
    """Score the surprisal of an order's time of day, payment and address in excess of the client's average.

    A new address is therefore not anomalous for a client who never reuses one.
    """
    features = orders.filter("client_id IS NOT NULL").select(
        "order_id",
        "client_id",
        F.expr(f"string(hour(order_at_ts) div {HOURS_PER_DAY_PART}) AS timing"),
        F.coalesce(
            normalize_or_null("payment_info"), normalize_or_null("payment_method")
        ).alias("payment"),
        F.array_join(normalised_words("shipping_address"), " ").alias("address"),
    )
    feature_values = features.unpivot(
        ["order_id", "client_id"], list(BEHAVIOR_FEATURES), "habit", "choice"
    ).filter("choice <> ''")
    feature_values = materialize(
        feature_values.withColumn("choice", F.xxhash64("choice"))
    )
    counts = feature_values.groupBy("client_id", "habit", "choice").count()
    baselines = counts.groupBy("client_id", "habit").agg(
        F.expr("sum(count * ln(count)) / sum(count) AS usual")
    )
    scores = lookup_join(counts, baselines, ["client_id", "habit"]).withColumn(
        "surprise", F.expr("round(usual - ln(count), 9)")
    )
    return (
        lookup_join(
            feature_values,
            scores.filter("surprise > 0"),
            ["client_id", "habit", "choice"],
            "inner",
        )
        .groupBy("order_id")
        .agg(
            *[
                F.expr(
                    f"max(surprise) FILTER (WHERE habit = '{feature}') AS {feature}_surprise"
                )
                for feature in BEHAVIOR_FEATURES
            ]
        )
    )


def compute_anomaly_scores(orders: DataFrame) -> DataFrame:
    """Sum each order's four score components and report the largest as ``main_reason``."""
    score_columns = {
        component: f"{component}_surprise"
        for component in ("value", *BEHAVIOR_FEATURES)
    }
    score_structs = ", ".join(
        f"struct({column} AS surprise, '{component}' AS part)"
        for component, column in score_columns.items()
    )
    joined = (
        score_value_anomalies(orders)
        .join(score_behavior_anomalies(orders), "order_id", "left")
        .fillna(0.0, list(score_columns.values()))
    )
    return joined.selectExpr(
        "order_id",
        "client_id",
        "order_at_ts",
        "gross_item_revenue",
        *score_columns.values(),
        f"{' + '.join(score_columns.values())} AS score",
        f"CASE WHEN score > 0 THEN greatest({score_structs}).part END AS main_reason",
    )


def order_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every order on how unusual its value, timing, payment and address are for its client.

    Sort by ``score`` to build a manual review queue; ``main_reason`` identifies the largest component.
    """
    return compute_anomaly_scores(
        materialize(
            build_order_table(load_shop(spark, source_dir)).filter(
                "order_id IS NOT NULL"
            )
        )
    )
