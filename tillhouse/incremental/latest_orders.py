"""Upsert raw orders, keeping the most recently synced version of each order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import LOAD_CUTOFFS
from tillhouse.incremental.merging import SourceState, MergedTable
from tillhouse.operators.joins import union_all
from tillhouse.operators.picking import greatest_row
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN
from tillhouse.staging.shop import Shop
from tillhouse.storage.tables import Table

_VALUE_COLUMNS = [
    name
    for name in SOURCE_COLUMNS["web_orders"]
    if name not in ("order_id", SYNCED_AT_COLUMN)
]


class LatestOrders(MergedTable):
    """Upserts orders by sync timestamp rather than batch order, so an older version never overwrites a newer one."""

    name, key, sources = "latest_orders", ("order_id",), ("web_orders",)

    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        raw_orders = batch.raw("web_orders")
        versions = raw_orders.filter("order_id IS NOT NULL").selectExpr(
            "order_id",
            *_VALUE_COLUMNS,
            f"{SYNCED_AT_COLUMN} AS first_synced_at",
            f"{SYNCED_AT_COLUMN} AS last_synced_at",
            "1L AS deliveries",
        )
        return {
            "versions": _get_latest_orders(versions),
            "without_id": raw_orders.filter("order_id IS NULL"),
        }

    def merge(
        self, number: int, versions: SourceState, without_id: SourceState
    ) -> None:
        upserts = versions.new
        if self.table.exists():
            upserts = _get_latest_orders(
                union_all([upserts, self.table.rows_of(upserts.select("order_id"))])
            )
        self.table.add(upserts, batch=number)

    def set_aside(self) -> DataFrame:
        """Return the raw rows quarantined for having a null ``order_id``."""
        return Table(self.spark, f"{self.folder.path}/without_id").read().drop("_batch")


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    aggregated = versions.groupBy("order_id").agg(
        greatest_row(["last_synced_at", *_VALUE_COLUMNS], nulls_win=False).alias(
            "latest"
        ),
        F.min("first_synced_at").alias("first_synced_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    latest_columns = [f"latest.{name}" for name in _VALUE_COLUMNS]
    return aggregated.select(
        "order_id",
        *latest_columns,
        "first_synced_at",
        "latest.last_synced_at",
        "deliveries",
    )


def latest_orders(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Maintain the latest raw version of each order, with its first and last sync timestamps and delivery count.

    Unlike ``fact_order``, this reflects the latest record from the web shop. Rows with a null ``order_id`` are quarantined.
    """
    return LatestOrders(spark, target).catch_up(source_dir, cuts)
