"""Ingestion of the monthly expense sheets.

A sheet is one or more UTF-8 CSV files with a header row, in a directory whose name ends with its month (``2024-11`` or
``sheet_month=2024-11``).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import parsing
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import MonthlyTable

SHEET_COLUMNS = {
    name: dtype
    for name, dtype in SOURCE_COLUMNS["gd_expenses"].items()
    if name != SYNCED_AT_COLUMN
}

# Quoted fields may contain line breaks, quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "multiLine": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExpenseSheets:
    """Loader for the typed table ``<target>/raw/expenses``. Malformed records go to ``<target>/quarantine/expenses``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.loaded = MonthlyTable(spark, f"{target}/raw/expenses", "sheet_month")
        self.quarantine = MonthlyTable(
            spark, f"{target}/quarantine/expenses", "sheet_month"
        )

    def load(self, landing_dir: str) -> None:
        """Load every sheet under ``landing_dir``, overwriting any existing data for its month."""
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**SHEET_COLUMNS, "text": "string"}.items()
        )
        file_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
        reader = self.spark.read.schema(schema).options(
            **CSV_OPTIONS, **file_options, columnNameOfCorruptRecord="text"
        )
        parsed = reader.csv(landing_dir).selectExpr(
            "*", "_metadata.file_path AS file_name"
        )
        # Materialize so that each record is fully parsed once. Column pruning would hide malformed fields.
        records = materialize(parsed.selectExpr("*", _sheet_month("file_name")))
        # Derive months from the file paths, so that a month whose sheet is now empty is also cleared.
        listing = (
            self.spark.read.format("binaryFile")
            .options(**file_options)
            .load(landing_dir)
        )
        months = [
            month
            for (month,) in listing.selectExpr(_sheet_month("path"))
            .distinct()
            .collect()
        ]
        writes = [
            partial(
                self.loaded.replace_months,
                records.filter("text IS NULL").drop("text", "file_name"),
                months,
            ),
            partial(
                self.quarantine.replace_months,
                records.filter("text IS NOT NULL").drop(*SHEET_COLUMNS),
                months,
            ),
        ]
        run_concurrently(self.spark, writes)

    def records(self) -> DataFrame:
        """Return every stored record with its status. Expense columns are null for quarantined records."""
        loaded = self.loaded.read().select(
            "sheet_month", F.lit("loaded").alias("status"), *SHEET_COLUMNS
        )
        return union_all(
            [
                loaded,
                self.quarantine.read().select(
                    "sheet_month", F.lit("quarantined").alias("status")
                ),
            ]
        )


def load_expense_sheets(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Ingest the monthly CSV sheets under ``source_dir`` into a typed table and quarantine malformed records.

    The sheets are edited by hand and may contain total rows and typos. Such records are quarantined with their raw text
    and file name without failing the load. Reloading a month overwrites it. Returns every stored record with its status.
    """
    sheets = ExpenseSheets(spark, target)
    sheets.load(source_dir)
    return sheets.records()


def _sheet_month(path_column: str) -> str:
    month_expr = f"regexp_extract({path_column}, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1)"
    return parsing.read_date(f"concat({month_expr}, '-01')") + " AS sheet_month"
