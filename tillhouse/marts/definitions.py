"""Definitions of the six published tables: their keys, source tables and builders."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.marts.clients import build_client_table
from tillhouse.marts.conventions import Conventions
from tillhouse.marts.employees import build_employee_table
from tillhouse.marts.finance import build_finance_table
from tillhouse.marts.orders import build_order_table
from tillhouse.marts.sessions import build_session_table
from tillhouse.marts.skus import build_sku_table
from tillhouse.staging.shop import Shop


@dataclass(frozen=True)
class Mart:
    """A published table's expected unique key and raw source tables."""

    key: str
    view: str
    """The name of the equivalent non-materialized view in the intermediate layer."""
    sources: tuple[str, ...]


_STAFF_SOURCES = ("gd_hr_joins", "gd_hr_quits")
_SALES_SOURCES = ("web_orders", "web_sessions", "web_item_views", "gd_returns")

# In dependency order: the finance table depends on the order table.
MARTS = {
    "dim_employee": Mart("employee_id", "int_employee", _STAFF_SOURCES),
    "fact_session": Mart(
        "session_id",
        "int_session",
        ("web_sessions", "web_page_views", "web_item_views"),
    ),
    "fact_order": Mart("order_id", "int_order", _SALES_SOURCES),
    "dim_client": Mart("client_id", "int_client", ("web_sessions", "web_orders")),
    "dim_sku": Mart(
        "item_name", "int_sku", ("web_orders", "web_item_views", "gd_returns")
    ),
    "dim_finance": Mart(
        "finance_date", "int_finance", (*_SALES_SOURCES, "gd_expenses", *_STAFF_SOURCES)
    ),
}


def build_mart(
    name: str,
    shop: Shop,
    today: date,
    conventions: Conventions = Conventions(),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build the named table from its sources. The finance table reuses the materialized ``orders`` if provided."""
    match name:
        case "dim_employee":
            return build_employee_table(shop)
        case "fact_session":
            return build_session_table(shop)
        case "fact_order":
            return build_order_table(shop, conventions.order_refund_words)
        case "dim_client":
            return build_client_table(shop, conventions.untimed_sessions_win)
        case "dim_sku":
            return build_sku_table(shop, conventions.sku_refund_words)
        case "dim_finance":
            orders = (
                build_order_table(shop, conventions.order_refund_words)
                if orders is None
                else orders
            )
            return build_finance_table(shop, today, orders, conventions.clean_hr)
    raise KeyError(f"{name} is not a published table")
