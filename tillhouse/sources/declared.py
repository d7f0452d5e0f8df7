"""Schemas of the eight raw tables: four from the web shop and four from manually maintained spreadsheets.

Key uniqueness and referential integrity are not guaranteed, and every column except the sync timestamp is nullable.
"""

SYNCED_AT_COLUMN = "_fivetran_synced"
"""The timestamp column that records when the loader synced a row."""

_COLUMNS = {
    "web_sessions": {
        "session_id": "bigint",
        "client_id": "string",
        "session_at": "string",
        "ip": "string",
        "os": "string",
    },
    "web_item_views": {
        "session_id": "bigint",
        "item_name": "string",
        "item_view_at": "timestamp_ntz",
        "add_to_cart_quantity": "double",
        "remove_from_cart_quantity": "int",
        "price_per_unit": "double",
    },
    "web_page_views": {"session_id": "bigint", "page_name": "string"},
    "web_orders": {
        "order_id": "bigint",
        "session_id": "bigint",
        "order_at": "timestamp_ntz",
        "client_name": "string",
        "payment_method": "string",
        "payment_info": "string",
        "shipping_address": "string",
        "shipping_cost": "string",
        "state": "string",
        "phone": "string",
        "tax_rate": "string",
    },
    "gd_returns": {
        "order_id": "string",
        "returned_at": "date",
        "is_refunded": "string",
    },
    "gd_expenses": {
        "expense_date": "date",
        "expense_type": "string",
        "expense_amount": "string",
    },
    "gd_hr_joins": {
        "employee_id": "bigint",
        "hire_date": "string",
        "city": "string",
        "title": "string",
        "annual_salary": "decimal(18,2)",
    },
    "gd_hr_quits": {"employee_id": "bigint", "quit_date": "string"},
}

SOURCE_COLUMNS = {
    table: {**columns, SYNCED_AT_COLUMN: "timestamp_ntz"}
    for table, columns in _COLUMNS.items()
}

WEB_TABLES = ("web_sessions", "web_item_views", "web_page_views", "web_orders")


def declared_schema(table: str) -> str:
    """Return a raw table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SOURCE_COLUMNS[table].items()
    )
