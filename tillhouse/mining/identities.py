"""Identity resolution: link accounts that share a session, phone number or payment token."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.orders import resolve_session_clients
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

MIN_PHONE_DIGITS = 7


def build_account_edges(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Connect clients that share a session, phone or payment token by linking each to only the smallest client ID."""
    session_clients = materialize(
        resolve_session_clients(sessions).withColumnRenamed("client_id", "a")
    )
    session_edges = lookup_join(
        sessions, session_clients, "session_id", "inner"
    ).selectExpr("a", "client_id AS b")

    digits_expr = "regexp_replace(phone, '[^0-9]', '')"
    phone_expr = f"CASE WHEN length({digits_expr}) >= {MIN_PHONE_DIGITS} AND phone RLIKE '[1-9]' THEN {digits_expr} END"
    client_tokens = (
        lookup_join(orders, session_clients, "session_id", "inner")
        .selectExpr(
            "a",
            f"stack(2, 'phone', {phone_expr}, 'payment', trim(payment_info)) AS (kind, token)",
        )
        .filter("token <> ''")
        .distinct()
    )
    shared_tokens = (
        client_tokens.groupBy("kind", "token")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return session_edges.union(
        lookup_join(client_tokens, shared_tokens, ["kind", "token"], "inner").select(
            "a", "b"
        )
    )


def resolve_identity_groups(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each distinct client with their identity group's ID and size."""
    components = connected_components(
        build_account_edges(sessions, orders)
    ).withColumnRenamed("node", "client_id")
    clients = sessions.select("client_id").filter("client_id IS NOT NULL").distinct()
    return clients.join(components, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(component, client_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def client_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared session, phone number or payment token.

    A group represents a person, household or fraud ring and is identified by its smallest client ID. Unlinked clients
    form singleton groups. Phone numbers are normalized to digits; placeholders such as all zeros are ignored.
    """
    shop = load_shop(spark, source_dir)
    return resolve_identity_groups(shop.sessions, shop.orders)
