"""A deterministic sample of complete sessions, for developing against a smaller dataset."""

import logging
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.operators.totals import sum_by_key
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import WEB_TABLES
from tillhouse.sources.parquet import read_source, source_path
from tillhouse.staging.shop import with_string_ids
from tillhouse.storage.scratch import resolve_target_dir
from tillhouse.storage.tables import VersionedTable

log = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = dict(
    zip(WEB_TABLES, ("session_rows", "item_view_rows", "page_view_rows", "order_rows"))
)


def is_sampled(share: float, seed: int) -> Column:
    """Return a predicate that samples by session ID hash, so it is consistent across tables and runs without a join."""
    normalized_hash = F.xxhash64(F.lit(seed), "session_id") / 2.0**64 + 0.5
    return F.isnotnull("session_id") & (normalized_hash <= share)


class Extract(VersionedTable):
    """The sample in ``<target>/extract``. Each run writes a new directory, then commits it as the current version."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, f"{resolve_target_dir(spark, target)}/extract")

    def source_dir(self) -> str:
        """Return the latest committed directory. It has the source layout, so jobs can use it as input."""
        return f"{self.folder.path}/{self._stored_version().parts[0]}"

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        base_version = self.version()
        part = f"part-{uuid4().hex}"
        paths = {
            table: source_path(f"{self.folder.path}/{part}", table) for table in tables
        }
        run_concurrently(
            self.spark,
            [partial(df.write.parquet, paths[table]) for table, df in tables.items()],
        )
        self._commit(base_version, parts=[part])


def session_sample_extract(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Copy all rows for a sampled fraction of sessions to ``<target>/extract`` and return row counts per session.

    The output directory is logged and available from ``Extract.source_dir``. A failed run keeps the previous extract.
    """
    extract = Extract(spark, target)
    sample_filter = is_sampled(share, seed)
    extract.replace(
        {
            table: read_source(spark, source_dir, table).filter(sample_filter)
            for table in WEB_TABLES
        }
    )
    log.info("the extract is in %s", extract.source_dir())
    count_dfs = [
        read_source(spark, extract.source_dir(), table).selectExpr(
            "session_id", f"1L AS {count_column}"
        )
        for table, count_column in _ROW_COUNT_COLUMNS.items()
    ]
    return with_string_ids(sum_by_key(union_all(count_dfs), "session_id").fillna(0))
