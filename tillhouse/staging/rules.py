"""SQL expressions for parsing, casting and filtering raw columns."""

from tillhouse.functions import parsing

SESSION_TIME = parsing.read_time("session_at")

ADDED_UNITS = parsing.whole_units("add_to_cart_quantity")
REMOVED_UNITS = "cast(remove_from_cart_quantity AS decimal(38,0))"
PRICE = parsing.whole_cents("price_per_unit")
# Matches valid quantities that round to more than 0. Uses the raw column to allow Parquet predicate pushdown.
IS_CART_ROW = "add_to_cart_quantity >= 0.5D AND add_to_cart_quantity < 1E38"

SHIPPING_COST = parsing.read_cents("shipping_cost")
TAX_RATE = parsing.read_fraction("tax_rate")

EXPENSE_AMOUNT = parsing.read_cents(parsing.strip_currency("expense_amount"), digits=10)
IS_COMPLETE_EXPENSE = "trim(expense_type) <> '' AND trim(expense_amount) <> ''"

HIRE_DATE = parsing.find_date("hire_date")
QUIT_DATE = parsing.read_date("quit_date")
