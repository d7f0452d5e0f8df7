"""Helpers for measuring the cost of a small incremental batch: a large, uniform history and single web sessions."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrameWriter, SparkSession

from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.storage.ranges import FILE_BYTES_KEY


def make_session_tables(
    key: int, timestamp: str, os: str = "usual"
) -> dict[str, list[dict]]:
    """Build source rows for one web session with an order and a return, using a client and item unique to ``key``."""
    base_row = {"session_id": key, SYNCED_AT_COLUMN: timestamp}
    item_view = {
        "item_name": f"item {key}",
        "item_view_at": timestamp,
        "add_to_cart_quantity": 1,
        "price_per_unit": 2,
    }
    return {
        "web_sessions": [
            {**base_row, "client_id": str(key), "session_at": timestamp, "os": os}
        ],
        "web_page_views": [{**base_row, "page_name": os}],
        "web_item_views": [{**base_row, **item_view}],
        "web_orders": [{**base_row, "order_id": key, "order_at": timestamp}],
        "gd_returns": [
            {
                "order_id": str(key),
                "is_refunded": "no" if os == "usual" else "true",
                SYNCED_AT_COLUMN: timestamp,
            }
        ],
    }


def make_long_history() -> dict[str, list[dict]]:
    tables = defaultdict(list)
    for key in range(6000):
        for table, rows in make_session_tables(key, "2024-06-01").items():
            tables[table] += rows
    return tables


def small_files_session(spark: SparkSession) -> SparkSession:
    """Return a new Spark session with a small target file size, so the generated history spans many files."""
    session = spark.newSession()
    session.conf.set(FILE_BYTES_KEY, 4000)
    return session


@contextmanager
def files_read(monkeypatch) -> Iterator[dict[Path, set[Path]]]:
    """Track the input files of Parquet writes in this context, for each directory with at least five key ranges."""
    original_write = DataFrameWriter.parquet
    files_by_dir = defaultdict(set)

    def write_spy(writer, *args, **kwargs):
        for file in (Path(urlparse(uri).path) for uri in writer._df.inputFiles()):
            if (file.parent / "_ranges.json").exists() and len(
                list(file.parent.glob("*.parquet"))
            ) >= 5:
                files_by_dir[file.parent].add(file)
        return original_write(writer, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield files_by_dir
