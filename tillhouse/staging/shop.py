"""Typed access to the shop's source tables, used as the input to every job."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.sources.parquet import read_source
from tillhouse.staging import base, rules


class Shop:
    """Lazily loaded raw tables and their typed DataFrames.

    The typed DataFrames have the same values as the base layer but keep IDs numeric, which is cheaper to shuffle and
    compare. Jobs cast IDs to strings only in their output.

    ``raw`` loads a raw table by name, so any source can be used. For example, ``Shop(spark.table)`` reads from the
    catalog. Both batch and streaming DataFrames are supported.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self.raw = cache(raw)

    def require(self, tables: Iterable[str]) -> None:
        """Resolve the given raw tables in parallel to fail fast on a missing table or column."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.raw, tables))

    def delivered(
        self, since: date | None = None, before: date | None = None
    ) -> "Shop":
        """Return a ``Shop`` filtered to rows synced between ``since`` (inclusive) and ``before`` (exclusive)."""

        def read_filtered(table: str) -> DataFrame:
            df = self.raw(table)
            df = (
                df
                if since is None
                else df.filter(F.col(SYNCED_AT_COLUMN) >= timestamp_literal(since))
            )
            return (
                df
                if before is None
                else df.filter(F.col(SYNCED_AT_COLUMN) < timestamp_literal(before))
            )

        return Shop(read_filtered)

    @cached_property
    def sessions(self) -> DataFrame:
        """All session rows. Session IDs are not unique."""
        return self.raw("web_sessions").selectExpr(
            "session_id",
            "client_id",
            f"{rules.SESSION_TIME} AS session_at_ts",
            "ip",
            "os",
        )

    @cached_property
    def page_views(self) -> DataFrame:
        """All page views. These rows have no event timestamp."""
        return self.raw("web_page_views").drop(SYNCED_AT_COLUMN)

    @cached_property
    def item_views(self) -> DataFrame:
        """All item views. ``cart_value`` is null unless the view added a priced item to the cart.

        ``units_added`` has 38 digits of precision. Jobs downcast it only in their final step, so an oversized quantity
        that is filtered out earlier cannot cause an overflow.
        """
        return _cast_item_views(self.raw("web_item_views"))

    @cached_property
    def cart_rows(self) -> DataFrame:
        """Item views that added at least one unit to the cart, after rounding."""
        return _cast_item_views(self.raw("web_item_views").filter(rules.IS_CART_ROW))

    @cached_property
    def orders(self) -> DataFrame:
        """All order rows, including duplicates and conflicting versions."""
        raw_df = self.raw("web_orders")
        parsed_columns = {
            "shipping_cost": F.expr(rules.SHIPPING_COST),
            "tax_rate": F.expr(rules.TAX_RATE),
        }
        return (
            raw_df.withColumns(parsed_columns)
            .withColumnRenamed("order_at", "order_at_ts")
            .drop(SYNCED_AT_COLUMN)
        )

    @cached_property
    def ordering_sessions(self) -> DataFrame:
        """Distinct IDs of sessions with at least one order."""
        return (
            self.orders.select("session_id").filter("session_id IS NOT NULL").distinct()
        )

    @cached_property
    def returns(self) -> DataFrame:
        """Order returns. The order ID is a manually entered string and joins to an order only on an exact match."""
        return self.base(base.RETURNS)

    @cached_property
    def expenses(self) -> DataFrame:
        """Expenses that have a type and a parseable amount."""
        return self.base(base.EXPENSES)

    def base(self, view: base.BaseView) -> DataFrame:
        """Apply a base view to its raw source table."""
        return view.apply(self.raw(view.source))


def load_shop(spark: SparkSession, source_dir: str) -> Shop:
    """Create a ``Shop`` backed by the raw Parquet tables in ``source_dir``."""
    return Shop(partial(read_source, spark, source_dir))


def with_string_ids(df: DataFrame) -> DataFrame:
    """Cast session and order IDs to strings, the type used in all published output."""
    id_columns = [name for name in ("session_id", "order_id") if name in df.columns]
    return df.withColumns(
        {name: F.expr(f"cast({name} AS string)") for name in id_columns}
    )


def _cast_item_views(raw: DataFrame) -> DataFrame:
    typed_df = raw.selectExpr(
        "*", f"{rules.ADDED_UNITS} AS quantity", f"{rules.PRICE} AS price"
    )
    return typed_df.selectExpr(
        "session_id",
        "item_name",
        "item_view_at",
        "quantity AS units_added",
        "cast(remove_from_cart_quantity AS bigint) AS units_removed",
        "price",
        f"coalesce({rules.IS_CART_ROW}, false) AS is_cart_row",
        f"CASE WHEN {rules.IS_CART_ROW} THEN quantity * price END AS cart_value",
        SYNCED_AT_COLUMN,
    )
