"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``unix_micros``, ``timestampdiff`` and Python datetime literals all convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.amounts import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_MICROS_PER_SECOND = 1_000_000


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = _count_whole_units(as_column(end) - as_column(start), "1 MICROSECOND")
    return F.call_function(
        "div", micros - F.pmod(micros, _MICROS_PER_SECOND), F.lit(_MICROS_PER_SECOND)
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp, counting from ``date.min``."""
    return _count_whole_units(
        as_column(timestamp) - timestamp_literal(date.min), f"{bucket_seconds} SECONDS"
    )


def _count_whole_units(interval: Column, unit: str) -> Column:
    """Count the whole units in an interval. Unlike decimal division, this uses only 64-bit integer arithmetic."""
    return F.call_function("div", interval, F.expr(f"INTERVAL {unit}"))
