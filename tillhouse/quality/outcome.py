"""Derive the overall status of a data quality report."""

from pyspark.sql import DataFrame

STATUSES_BY_SEVERITY = ("pass", "warn", "fail", "error")


def overall_status(report: DataFrame) -> str:
    """Return the most severe ``status`` in a report of key tests or freshness checks."""
    statuses = [row.status for row in report.select("status").distinct().collect()]
    return max(statuses, key=STATUSES_BY_SEVERITY.index, default="pass")
