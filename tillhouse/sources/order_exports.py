"""Ingestion of order exports, which are JSON Lines files in any directory layout."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.declared import SOURCE_COLUMNS, declared_schema
from tillhouse.sources.parquet import FILE_STREAM_OPTIONS
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.tables import Table
from tillhouse.streaming.running import TriggerConfig, run_streams


class OrderExports:
    """Loader for the typed table ``<target>/raw/orders``. Malformed lines go to ``<target>/quarantine/orders``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.loaded = Table(spark, f"{target}/raw/orders")
        self.quarantine = Table(spark, f"{target}/quarantine/orders")
        self._progress = Folder(spark, f"{target}/loads/orders")

    def load(self, landing_dir: str, trigger: TriggerConfig = TriggerConfig()) -> None:
        """Append new files under ``landing_dir``, recording this run's number in ``load_run``.

        The stream checkpoint tracks processed files and both tables track committed batches, so retrying an
        interrupted run does not write duplicates.
        """
        run_log = CommitLog(self._progress / "runs")
        run_id = len(run_log) + 1
        run_log.add(run_id, {"landing_dir": str(landing_dir)})

        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": trigger.batch_bytes,
            **FILE_STREAM_OPTIONS,
        }
        file_stream = self.spark.readStream.options(**options).text(str(landing_dir))
        lines = file_stream.selectExpr(
            "value AS text", "_metadata.file_path AS file_name"
        )
        writer = lines.writeStream.foreachBatch(partial(self._store, run_id))
        run_streams(self.spark, {(self._progress / "checkpoint").path: writer}, trigger)
        # No batch runs when there are no input files, but the tables should still be created.
        if not self.quarantine.exists():
            self._store(run_id, self.spark.createDataFrame([], lines.schema), None)

    def _store(self, run_id: int, lines: DataFrame, batch_id: int | None) -> None:
        schema = f"{declared_schema('web_orders')}, corrupt string"
        # Cache so that each line is fully parsed once. Column pruning would hide type mismatches.
        parsed_df = (
            lines.filter("trim(text) <> ''")
            .withColumn(
                "order",
                F.from_json("text", schema, {"columnNameOfCorruptRecord": "corrupt"}),
            )
            .selectExpr(
                "order.*", "file_name", "if(order IS NULL, text, order.corrupt) AS text"
            )
            .persist()
        )
        try:
            valid_df = parsed_df.filter("text IS NULL").select(
                *SOURCE_COLUMNS["web_orders"], F.lit(run_id).alias("load_run")
            )
            self.loaded.add(valid_df, batch_id)
            self.quarantine.add(
                parsed_df.filter("text IS NOT NULL").select("file_name", "text"),
                batch_id,
            )
        finally:
            parsed_df.unpersist()


def load_order_exports(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Incrementally ingest new JSON Lines files under ``source_dir`` and return the raw table.

    Lines that are truncated or have a type mismatch are quarantined with their raw text and file name.
    ``load_run`` identifies the run that wrote each row.
    """
    exports = OrderExports(spark, target)
    exports.load(source_dir)
    return exports.loaded.read()
