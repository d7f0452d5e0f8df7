"""Money and ratio expressions. Money uses exact decimals; only ratios and means are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def as_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(as_column(amount).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def money_sum(amount: Column | str) -> Column:
    """Return the sum of the amounts as ``MONEY_TYPE``, or 0 if there are none."""
    return as_money(F.sum(as_column(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. High-precision decimal division would cut the scale to 6."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_or_null(amount: str, rows: str = "*") -> str:
    """Build SQL that sums an amount where null marks overflow, returning null if any term or the total exceeds 38 digits.

    Aggregation runs before joins, so it includes sessions that never reach the output. Overflow in those must not fail
    the job. ``rows`` names a column that is null on rows to which the amount does not apply.
    """
    return f"if(count({amount}) = count({rows}), try_sum({amount}), NULL)"


def raise_on_overflow(amount: str) -> str:
    """Build SQL that fails the job if an output amount is null, which marks overflow (see ``sum_or_null``)."""
    return f"coalesce({amount}, raise_error('{amount} exceeds 38 digits'))"
