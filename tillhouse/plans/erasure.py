"""Erasing personal data from old raw rows, unless their client is still active."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.marts.clients import get_session_client_pairs
from tillhouse.operators.joins import lookup_join, semi_join, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN
from tillhouse.sources.parquet import source_path
from tillhouse.staging.shop import Shop, load_shop
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize, resolve_target_dir

ERASE_BEFORE = date(2024, 7, 1)

PERSONAL_COLUMNS = {
    "web_sessions": ("ip",),
    "web_orders": ("client_name", "phone", "shipping_address", "payment_info"),
}

ERASURE_RECORD_FILE = "_erasure.json"


class RetentionPolicy:
    """Identifies clients still active at a cut-off. Uses only IDs and timestamps, so erasure does not affect it."""

    def __init__(self, shop: Shop, cut_off: date):
        self.cut_off = timestamp_literal(cut_off)
        session_clients = get_session_client_pairs(shop.sessions)
        recent_sessions = shop.sessions.filter(F.col("session_at_ts") >= self.cut_off)
        recent_orders = shop.orders.filter(F.col("order_at_ts") >= self.cut_off)
        recent_buyers = semi_join(
            session_clients, recent_orders.select("session_id").distinct()
        )
        active_clients = materialize(
            union_all(
                df.select("client_id") for df in (recent_sessions, recent_buyers)
            ).distinct()
        )
        # An order belongs to every client of its session, so one active client exempts all of the session's orders.
        exempt_sessions = materialize(
            semi_join(session_clients, active_clients).select("session_id").distinct()
        )
        self._protected = {
            "web_sessions": active_clients,
            "web_orders": exempt_sessions,
        }

    def marked(self, table: str, raw_df: DataFrame) -> DataFrame:
        """Add an ``erased`` flag that marks the raw rows whose personal data must be erased."""
        exempt_keys = self._protected[table]
        df = lookup_join(
            raw_df,
            exempt_keys.withColumn("is_protected", F.lit(True)),
            exempt_keys.columns,
        )
        return df.select(
            *raw_df.columns,
            ((F.col(SYNCED_AT_COLUMN) < self.cut_off) & F.isnull("is_protected")).alias(
                "erased"
            ),
        )


def personal_data_erasure(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cut_off: date = ERASE_BEFORE,
) -> DataFrame:
    """Write the raw sessions and orders to ``<target>/erased`` without the personal data that may no longer be kept.

    A row that was loaded before ``cut_off`` loses its IP address, name, phone, address and payment token, unless one of
    its clients has had a session or an order since. The copies have the sources' columns and can take their place; the
    sources are not touched. Returns all rows of both copies, with whether each was ``erased``.

    A target holds one copy only, which appears whole or not at all. Running again with the same input and cut-off
    returns it. Otherwise the job refuses to start, since the earlier copy may hold what must now go: remove it first.
    """
    target_dir = Folder(spark, resolve_target_dir(spark, target))
    shop = load_shop(spark, source_dir)
    output_dir = target_dir / "erased"
    fingerprints = {
        table: Folder(spark, source_path(source_dir, table)).fingerprint()
        for table in PERSONAL_COLUMNS
    }
    request = {"cut_off": str(cut_off), "sources": fingerprints}
    if output_dir.exists() and not (
        (output_dir / ERASURE_RECORD_FILE).exists()
        and output_dir.read_record(ERASURE_RECORD_FILE)["request"] == request
    ):
        raise FileExistsError(
            f"{output_dir.path} is from another input or cut-off and may hold personal data; remove it"
        )

    retention = RetentionPolicy(shop, cut_off)
    if not output_dir.exists():
        with (target_dir / f"_erasing-{uuid4().hex}").becoming(output_dir) as temp_dir:
            counts = run_concurrently(
                spark,
                [
                    partial(_write, shop, retention, table, temp_dir)
                    for table in PERSONAL_COLUMNS
                ],
            )
            temp_dir.add_record(
                ERASURE_RECORD_FILE,
                {
                    "request": request,
                    "erased_rows": dict(zip(PERSONAL_COLUMNS, counts)),
                },
            )

    erased_shop = load_shop(spark, output_dir.path)
    tables = (
        retention.marked(table, erased_shop.raw(table)).withColumn(
            "table_name", F.lit(table)
        )
        for table in fingerprints
    )
    pii_columns = [
        column for columns in PERSONAL_COLUMNS.values() for column in columns
    ]
    return union_all(tables).select(
        "table_name",
        "session_id",
        "client_id",
        "order_id",
        *pii_columns,
        SYNCED_AT_COLUMN,
        "erased",
    )


def _write(shop: Shop, retention: RetentionPolicy, table: str, folder: Folder) -> int:
    """Write one table with expired personal data set to null and return the number of affected rows."""
    observation = Observation()
    flagged_df = retention.marked(table, shop.raw(table)).observe(
        observation, F.count_if("erased").alias("erased")
    )
    redacted_columns = {
        column: F.when(~F.col("erased"), F.col(column))
        for column in PERSONAL_COLUMNS[table]
    }
    flagged_df.withColumns(redacted_columns).select(
        *SOURCE_COLUMNS[table]
    ).write.parquet(source_path(folder.path, table))
    return observation.get["erased"]
