"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Nulls compare equal.

    Spark's streaming deduplication shuffles every row to the state partition for its key, so a heavily duplicated row
    would overload one task. Deduplicating within each Arrow batch first reduces this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
