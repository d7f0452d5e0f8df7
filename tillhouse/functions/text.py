"""Normalization and matching of manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def normalize_or_null(text: Column | str) -> Column:
    """Normalize text, returning null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", normalize_text(text))


def label(text: Column | str) -> Column:
    """Normalize text for reporting, replacing null or blank values with 'unknown'."""
    return F.coalesce(normalize_or_null(text), F.lit(UNKNOWN))


def matches_any(text: Column | str, values: Sequence[str]) -> Column:
    """Check whether the text equals any of the lowercase ``values``, ignoring case. Never returns null."""
    return F.coalesce(F.lower(text).isin(*values), F.lit(False))
