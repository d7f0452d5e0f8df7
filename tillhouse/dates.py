"""Default reporting dates.

Jobs take dates as parameters instead of reading the system clock, so reruns are deterministic.
"""

from datetime import date, datetime

TODAY = date(2025, 6, 30)
"""The last day of the reporting period."""

CHECKED_AT = datetime(2025, 7, 2)
"""The reference timestamp for source freshness checks."""

LOAD_CUTOFFS = (datetime(2024, 12, 1), datetime(2025, 6, 1))
"""The sync timestamps that mark the boundaries between incremental batches."""
