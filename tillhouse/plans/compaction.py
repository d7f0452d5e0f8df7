"""Compact the loader's small item view files into a few files per view month."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_month
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.sources.deliveries import list_new_files
from tillhouse.sources.parquet import read_files
from tillhouse.storage.scratch import resolve_target_dir
from tillhouse.storage.tables import MonthlyTable

ROWS_PER_FILE = 1_000_000


class ViewArchive:
    """Raw item views in ``<target>/archive/web_item_views``, with one partition per view month and one for nulls."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.table = MonthlyTable(
            spark,
            f"{resolve_target_dir(spark, target)}/archive/web_item_views",
            "view_month",
        )

    def compact(self, landing_dir: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Ingest unprocessed files from the landing directory and rewrite the affected month partitions.

        A single commit records both the new partitions and their input files, so an interrupted run leaves the archive
        unchanged and is safe to retry. The landing directory is not modified.
        """
        history = self.table.history()
        new_files = list_new_files(
            self.spark, landing_dir, (version.inputs for version in history)
        )
        if history and not new_files:
            return
        new_df = read_files(
            self.spark, "web_item_views", str(landing_dir).rstrip("/"), list(new_files)
        )
        df = new_df.withColumn("view_month", truncate_to_month("item_view_at"))
        if history:
            affected_months = [str(month or "") for month in _count_rows_by_month(df)]
            df = df.unionByName(
                self.table.read().filter(self.table.month_name().isin(affected_months))
            )

        file_counts = {
            month: -(-count // rows_per_file)
            for month, count in _count_rows_by_month(df).items()
        }
        partition_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        partition_id = self._by_month(partition_offsets) + F.pmod(
            F.hash(*new_df.columns), self._by_month(file_counts)
        )
        partitioned_df = df.repartitionById(
            max(1, sum(file_counts.values())), partition_id
        )
        self.table.replace_months(
            partitioned_df.sortWithinPartitions("view_month", "item_view_at"),
            file_counts,
            new_files,
        )

    def summary(self) -> DataFrame:
        """Return one summary row per month. Runs are numbered from 1, excluding those that found no new files."""
        history = self.table.history()
        first_version_by_part = {
            part: version.number
            for version in reversed(history)
            for part in version.parts
        }
        run_by_month = {
            month: first_version_by_part[part]
            for month, part in history[-1].notes.items()
        }
        month_groups = self.table.read(with_file=True).groupBy("view_month")
        return month_groups.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_distinct("item_name").alias("item_count"),
            F.max(SYNCED_AT_COLUMN).alias("last_synced_at"),
            F.coalesce(self._by_month(run_by_month), F.lit(1)).alias("written_in_run"),
            F.count_distinct("file").alias("file_count"),
        )

    def _by_month(self, values_by_month: Mapping[date | str | None, int]) -> Column:
        keys = F.lit([str(month or "") for month in values_by_month]).cast(
            "array<string>"
        )
        return F.map_from_arrays(
            keys, F.lit(list(values_by_month.values())).cast("array<int>")
        )[self.table.month_name()]


def _count_rows_by_month(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy("view_month").count().collect())


def compact_item_views(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the item view files under ``source_dir`` into a few files per month and return an archive summary.

    Each file is ingested exactly once, even if it arrives late, and no row is modified, dropped or duplicated. Only
    partitions with new rows are rewritten, in files of about ``rows_per_file`` rows.
    """
    archive = ViewArchive(spark, target)
    archive.compact(source_dir, rows_per_file)
    return archive.summary()
