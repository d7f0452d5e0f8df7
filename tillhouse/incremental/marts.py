"""Incremental merges for the order, session, client and item tables.

In each table, ``changed_in`` is the last batch that inserted or changed the row.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import LOAD_CUTOFFS
from tillhouse.incremental.merging import (
    SourceState,
    MergedTable,
    materialize_distinct_keys,
)
from tillhouse.marts import clients as client_rules
from tillhouse.marts.carts import build_cart_lines, aggregate_cart_lines
from tillhouse.marts.clients import (
    aggregate_client_orders,
    aggregate_client_visits,
    get_session_client_pairs,
    count_sessions_by_client,
)
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.orders import build_order_facts, resolve_session_clients
from tillhouse.marts.sessions import (
    item_count_aggregates,
    build_session_facts_from_aggregates,
    build_item_counts,
    build_page_counts,
    session_details,
)
from tillhouse.marts.skus import (
    INTERMEDIATE_SUM_COLUMNS,
    aggregate_sales_by_item,
    build_sales_lines,
    compute_version_weights,
    with_sku_metrics,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.staging.shop import Shop, with_string_ids
from tillhouse.storage.scratch import materialize

_HAS_SESSION = "session_id IS NOT NULL"
_HOT_KEY_FRACTION = 0.001


class OrderMerge(MergedTable):
    """Recompute orders that have new versions or returns, or whose sessions have new clients or cart rows."""

    name, key, sources = "fact_order", ("order_id",), MARTS["fact_order"].sources

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        return {
            **_build_sales_state(batch, "order_id", "session_id"),
            "clients": resolve_session_clients(batch.sessions),
        }

    def merge(
        self,
        number: int,
        orders: SourceState,
        places: SourceState,
        clients: SourceState,
        carts: SourceState,
        returns: SourceState,
    ) -> None:
        if not self.table.exists():
            return self.upsert_changed(
                build_order_facts(orders.new, clients.new, carts.new, returns.new),
                number,
            )
        affected_session_orders = places.old_of(
            materialize_distinct_keys("session_id", clients.new, carts.new)
        )
        order_ids = materialize_distinct_keys(
            "order_id", orders.new, returns.new, affected_session_orders
        )
        versions = materialize(orders.of(order_ids))
        session_ids = materialize_distinct_keys("session_id", versions)
        updates = build_order_facts(
            versions,
            clients.of(session_ids),
            carts.of(session_ids),
            returns.of(order_ids),
        )
        self.upsert_changed(updates, number, materialize(self.table.rows_of(order_ids)))

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("total_units_ordered", F.expr("bigint(total_units_ordered)"))
        )


class SessionMerge(MergedTable):
    """Recompute sessions that have new session rows, page views or item views.

    View counts are stored per session and name, so early views count once their session arrives and distinct names
    are not double-counted across batches.
    """

    name, key, sources = "fact_session", ("session_id",), MARTS["fact_session"].sources

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        pages = build_page_counts(batch.page_views)
        items = build_item_counts(batch.item_views)
        return {
            "details": _aggregate_range_partitioned(batch.sessions, session_details),
            "pages": _aggregate_range_partitioned(
                pages.filter(_HAS_SESSION), _aggregate_page_counts
            ),
            "items": _aggregate_range_partitioned(
                items.filter(_HAS_SESSION), _aggregate_item_counts
            ),
        }

    def merge(
        self, number: int, details: SourceState, pages: SourceState, items: SourceState
    ) -> None:
        if not self.table.exists():
            return self.upsert_changed(
                build_session_facts_from_aggregates(details.new, pages.new, items.new),
                number,
            )
        session_ids = materialize_distinct_keys(
            "session_id", details.new, pages.new, items.new
        )
        updates = build_session_facts_from_aggregates(
            details.old_of(session_ids).unionByName(details.new),
            pages.folded_with_old(session_ids, _aggregate_page_counts),
            items.folded_with_old(session_ids, _aggregate_item_counts),
        )
        self.upsert_changed(
            updates,
            number,
            materialize(self.table.rows_of(with_string_ids(session_ids))),
        )


class ClientMerge(MergedTable):
    """Update clients with deltas, since a shared account would otherwise be fully recomputed in every batch.

    Timestamps, the name and the latest session are min/max aggregates, so they merge with the stored row. Session
    counts grow by the new session-client pairs, and order counts by the net change across the affected sessions.
    """

    name, key, sources, carried = (
        "dim_client",
        ("client_id",),
        MARTS["dim_client"].sources,
        ("latest",),
    )

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        session_orders = batch.orders.filter(_HAS_SESSION)
        return {
            "visits": aggregate_client_visits(batch.sessions),
            "held": get_session_client_pairs(batch.sessions),
            "by_session": session_orders.select(
                "session_id", "order_id", "order_at_ts", "client_name"
            ),
            "by_order": session_orders.filter("order_id IS NOT NULL")
            .select("order_id", "session_id")
            .distinct(),
        }

    def merge(
        self,
        number: int,
        visits: SourceState,
        held: SourceState,
        by_session: SourceState,
        by_order: SourceState,
    ) -> None:
        if not self.table.exists():
            initial_aggs = [
                visits.new,
                count_sessions_by_client(held.new),
                aggregate_client_orders(held.new, by_session.new),
            ]
            return self.upsert_changed(
                _merge_client_rows(union_all(initial_aggs)), number
            )

        session_ids = materialize_distinct_keys("session_id", held.new, by_session.new)
        old_session_orders = materialize(by_session.old_of(session_ids))
        linked_sessions = by_order.old_of(
            materialize_distinct_keys("order_id", old_session_orders, by_session.new)
        )
        old_orders = materialize(union_all([old_session_orders, linked_sessions]))
        old_pairs = materialize(
            held.old_of(
                materialize_distinct_keys("session_id", session_ids, old_orders)
            ).distinct()
        )
        new_pairs = materialize(held.new.subtract(old_pairs))

        current_totals = aggregate_client_orders(
            old_pairs.union(new_pairs), union_all([old_orders, by_session.new])
        )
        retractions = aggregate_client_orders(old_pairs, old_orders).selectExpr(
            "client_id", "-total_orders AS total_orders"
        )
        deltas = materialize(
            union_all(
                [
                    visits.new,
                    count_sessions_by_client(new_pairs),
                    current_totals,
                    retractions,
                ]
            )
        )
        existing = materialize(
            self.table.rows_of(materialize_distinct_keys("client_id", deltas))
        )
        self.upsert_changed(
            _merge_client_rows(union_all([existing, deltas])), number, existing
        )


class SkuMerge(MergedTable):
    """Update items with deltas, since a popular item would otherwise be fully recomputed in every batch.

    The affected sessions' previous contribution is subtracted from the stored totals and their current contribution
    is added. To support this, the table also stores the intermediate sums for mean price and revenue.
    """

    name, key, sources, carried = (
        "dim_sku",
        ("item_name",),
        MARTS["dim_sku"].sources,
        INTERMEDIATE_SUM_COLUMNS,
    )

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        return _build_sales_state(batch, "session_id", "order_id")

    def merge(
        self,
        number: int,
        orders: SourceState,
        places: SourceState,
        carts: SourceState,
        returns: SourceState,
    ) -> None:
        if not self.table.exists():
            return self.upsert_changed(
                with_sku_metrics(
                    _compute_item_sales(orders.new, carts.new, returns.new)
                ),
                number,
            )
        newly_returned = places.old_of(
            materialize_distinct_keys("order_id", returns.new)
        )
        session_ids = materialize_distinct_keys(
            "session_id", orders.new.filter(_HAS_SESSION), carts.new, newly_returned
        )
        old_orders = materialize(orders.old_of(session_ids))
        old_carts = carts.old_of(session_ids)
        old_returns = returns.old_of(
            materialize_distinct_keys("order_id", old_orders, orders.new)
        )
        current_sales = _compute_item_sales(
            old_orders.union(orders.new),
            old_carts.union(carts.new),
            old_returns.union(returns.new),
        )
        old_sales = _compute_item_sales(old_orders, old_carts, old_returns)
        retractions = old_sales.withColumns(
            {
                name: F.expr(f"0 - {name}")
                for name in old_sales.columns
                if name != "item_name"
            }
        )
        deltas = sum_by_key(union_all([current_sales, retractions]), "item_name")
        # Sales lines are only ever added or refunded, so an item is unchanged if both unit deltas are zero.
        deltas = materialize(
            deltas.filter("gross_units_sold <> 0 OR returned_units <> 0")
        )
        existing = materialize(self.table.rows_of(deltas.select("item_name")))
        totals = sum_by_key(
            union_all([existing.select(*deltas.columns), deltas]), "item_name"
        )
        self.upsert_changed(with_sku_metrics(totals), number)


def _aggregate_page_counts(tallies: DataFrame) -> DataFrame:
    return sum_by_key(tallies, "session_id", "page_name")


def _aggregate_item_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("session_id", "item_name").agg(*item_count_aggregates())


def _aggregate_range_partitioned(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition by session id and aggregate, so one shuffle serves both the aggregation and the storage layout.

    Hot keys are pre-aggregated to avoid skew from sending all their rows to one task.
    """
    (hot_keys,) = (
        df.filter(_HAS_SESSION).freqItems(["session_id"], _HOT_KEY_FRACTION).first()
    )
    hot_key_predicate = (
        f"session_id IN ({', '.join(map(str, hot_keys))})" if hot_keys else "false"
    )
    is_hot_key = F.expr(f"session_id IS NULL OR {hot_key_predicate}")
    return aggregate(
        df.filter(~is_hot_key)
        .unionByName(aggregate(df.filter(is_hot_key)))
        .repartitionByRange("session_id")
    )


def _merge_client_rows(tallies: DataFrame) -> DataFrame:
    """Aggregate existing rows and deltas into one row per client."""
    visit_aggs = ("max(latest) AS latest", "sum(total_sessions) AS total_sessions")
    time_aggs = (
        "min(first_session_at) AS first_session_at",
        "max(last_session_at) AS last_session_at",
    )
    aggregated = tallies.groupBy("client_id").agg(
        *map(F.expr, (*visit_aggs, *time_aggs, *client_rules.ORDER_ROLLUP_AGGS))
    )
    return aggregated.selectExpr(*client_rules.COLUMNS, "latest")


def _build_sales_state(
    batch: Shop, orders_key: str, index_key: str
) -> dict[str, DataFrame]:
    """Build sales state with orders keyed by ``orders_key`` and ``places`` as a secondary index on ``index_key``."""
    orders = batch.orders.withColumn("order_id", F.col("order_id").cast("string"))
    return {
        "orders": orders.select(orders_key, *orders.drop(orders_key).columns),
        "places": orders.filter(_HAS_SESSION).select(index_key, orders_key).distinct(),
        "carts": aggregate_cart_lines(build_cart_lines(batch.cart_rows)),
        "returns": batch.returns.filter("order_id IS NOT NULL"),
    }


def _compute_item_sales(
    orders: DataFrame, cart_lines: DataFrame, returns: DataFrame
) -> DataFrame:
    return aggregate_sales_by_item(
        build_sales_lines(cart_lines, compute_version_weights(orders, returns))
    )


def fact_order_merge(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge each load into the order table instead of rebuilding it.

    Late-arriving cart rows, sessions, versions and refunds update existing orders. ``cuts`` split the first run's
    input into batches; later runs merge only newly delivered data. After every batch, the table matches
    ``fact_order`` over all rows processed so far.
    """
    return OrderMerge(spark, target).catch_up(source_dir, cuts)


def fact_session_merge(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge sessions, page views and item views into the session table.

    Views that arrive before their session are counted once it arrives, and names are deduplicated across batches.
    After every batch, the table matches ``fact_session`` over all rows processed so far.
    """
    return SessionMerge(spark, target).catch_up(source_dir, cuts)


def dim_client_merge(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge sessions and orders into the client table.

    An order is attributed once its session arrives, and a late-arriving older session does not overwrite the latest
    device. After every batch, the table matches ``dim_client`` over all rows processed so far.
    """
    return ClientMerge(spark, target).catch_up(source_dir, cuts)


def dim_sku_merge(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally merge orders, item views and returns into the item sales table.

    A late-arriving refund moves units from sold to returned and reverses their revenue; redelivered orders are not
    double-counted. After every batch, the table matches ``dim_sku`` over all rows processed so far.
    """
    return SkuMerge(spark, target).catch_up(source_dir, cuts)
