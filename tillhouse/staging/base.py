"""The base layer: one cleaned view per raw table, with IDs as strings.

Each view is defined once, and can be applied to a DataFrame or registered in the catalog as ``base.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.staging import rules


@dataclass(frozen=True)
class BaseView:
    """A cleaned view of one raw table, defined by SQL column expressions, a row filter and optional deduplication."""

    name: str
    source: str
    columns: tuple[str, ...]
    where: str = "true"
    distinct: bool = False

    def apply(self, raw: DataFrame) -> DataFrame:
        """Apply the view definition to a raw DataFrame."""
        cleaned_df = raw.filter(self.where).selectExpr(*self.columns)
        return cleaned_df.distinct() if self.distinct else cleaned_df

    def statement(self, relation: str) -> str:
        """Return the view's SQL query over ``relation``, for registration in the catalog."""
        quantifier = "DISTINCT" if self.distinct else "ALL"
        return f"SELECT {quantifier} {', '.join(self.columns)} FROM {relation} WHERE {self.where}"


_SESSION_ID = "cast(session_id AS string) AS session_id"

SESSIONS = BaseView(
    "base_sessions",
    "web_sessions",
    ("client_id", "ip", "os", "session_at", _SESSION_ID),
)

ITEM_VIEWS = BaseView(
    "base_item_view",
    "web_item_views",
    (
        _SESSION_ID,
        "item_name",
        "item_view_at AS item_view_at_ts",
        f"{rules.ADDED_UNITS} AS add_to_cart_quantity",
        f"{rules.REMOVED_UNITS} AS remove_from_cart_quantity",
        f"{rules.PRICE} AS price_per_unit",
    ),
)

PAGE_VIEWS = BaseView("base_page_views", "web_page_views", (_SESSION_ID, "page_name"))

ORDERS = BaseView(
    "base_orders",
    "web_orders",
    (
        "cast(order_id AS string) AS order_id",
        _SESSION_ID,
        "client_name",
        "order_at AS order_at_ts",
        "payment_method",
        "payment_info",
        "shipping_address",
        f"{rules.SHIPPING_COST} AS shipping_cost",
        "state",
        "phone",
        f"{rules.TAX_RATE} AS tax_rate",
    ),
    distinct=True,
)

RETURNS = BaseView(
    "base_returns",
    "gd_returns",
    ("order_id", "returned_at AS returned_date", "is_refunded"),
)

EXPENSES = BaseView(
    "base_expenses",
    "gd_expenses",
    ("expense_date", "expense_type", f"{rules.EXPENSE_AMOUNT} AS expense_amount"),
    where=f"{rules.IS_COMPLETE_EXPENSE} AND {rules.EXPENSE_AMOUNT} IS NOT NULL",
)

HIRES = BaseView(
    "base_hr_joins",
    "gd_hr_joins",
    (
        "employee_id",
        f"{rules.HIRE_DATE} AS hire_date",
        "city",
        "annual_salary",
        "title",
    ),
)

QUITS = BaseView(
    "base_hr_quits", "gd_hr_quits", ("employee_id", f"{rules.QUIT_DATE} AS quit_date")
)

BASE_VIEWS = (SESSIONS, ITEM_VIEWS, PAGE_VIEWS, ORDERS, RETURNS, EXPENSES, HIRES, QUITS)
