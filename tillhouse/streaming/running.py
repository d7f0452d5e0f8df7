"""Helpers for running streaming queries and managing their sinks and checkpoints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.session import unless_set
from tillhouse.sources.parquet import stream_source
from tillhouse.staging.shop import Shop
from tillhouse.storage.scratch import resolve_target_dir
from tillhouse.storage.tables import Table

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming job."""

    batch_bytes: int = 64 * 2**30
    """Approximate number of bytes to read from each source per micro-batch."""

    every: str | None = None
    """Processing-time trigger interval, such as '1 minute'. If unset, the job processes available data and stops."""


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    trigger_config: TriggerConfig,
) -> None:
    """Start the writers, keyed by checkpoint directory, and block until all queries terminate or one fails."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    queries = []
    try:
        # Each query copies the session config at startup, so the settings can be restored afterwards.
        with unless_set(spark, STATE_STORE_CONF):
            for checkpoint_dir, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger_options).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


class StreamJob:
    """Manages a job's streaming sources, and its outputs and checkpoints under ``<target>/streams/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target: str | None,
        name: str,
        trigger_config: TriggerConfig,
    ):
        self.spark = spark
        self.pace = trigger_config
        self.path = f"{resolve_target_dir(spark, target)}/streams/{name}"
        self.shop = Shop(
            lambda table: stream_source(
                spark, source_dir, table, trigger_config.batch_bytes
            )
        )
        self._writers: dict[str, DataStreamWriter] = {}

    def table(
        self, name: str, key_columns: Sequence[str] = (), found_by: str | None = None
    ) -> Table:
        """Return the named table in this job's directory."""
        return Table(
            self.spark, f"{self.path}/{name}", key_columns, found_by, is_streamed=True
        )

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Register an additional Parquet sink that appends each row of ``df`` exactly once when the job runs."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        self._writers[f"{self.path}/checkpoints/{name}"] = writer

    def append(self, df: DataFrame) -> DataFrame:
        """Run the job, appending each row exactly once to the ``output`` sink, and return the sink's contents."""
        self.set_aside("output", df)
        run_streams(self.spark, self._writers, self.pace)
        return self.appended("output", df.schema)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows appended to the named Parquet sink across all runs."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Run the job, upserting each micro-batch's updated aggregates into ``table``, and return the table's contents.

        This is idempotent: a micro-batch replayed after a restart writes the same rows under the same keys.
        """
        table = self.table("table", key_columns)
        self.on_each_batch(df, lambda batch_df, _: table.add(batch_df))
        return table.read()

    def on_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the job, passing each micro-batch and its batch ID to ``process_batch``, which must be idempotent."""
        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        run_streams(
            self.spark,
            {**self._writers, f"{self.path}/checkpoints/table": writer},
            self.pace,
        )
