"""Shared state management and upsert logic for incrementally maintained tables."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.batches import get_load_batches
from tillhouse.operators.joins import (
    lookup_join,
    semi_join,
    split_by_key_hash,
    union_all,
)
from tillhouse.session import run_concurrently
from tillhouse.staging.load_errors import report_load_errors
from tillhouse.staging.shop import Shop
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.scratch import materialize, scratch_scope, resolve_target_dir
from tillhouse.storage.tables import Table, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceState:
    """Merge state for one source: the current batch's ``new`` rows and the stored rows from previous batches.

    Previous rows are always looked up by the first column, and only files containing the requested keys are read.
    """

    new: DataFrame
    kept: Table
    before: Version
    merged: Sequence[int]

    def old_of(self, keys: DataFrame) -> DataFrame:
        """Return previously merged rows for the given keys."""
        if not self.before.parts:
            return self.new.limit(0)
        # An interrupted run may have persisted state for a batch that it never merged.
        unmerged_batches = set(self.before.batches) - set(self.merged)
        return (
            self.kept.rows_of(keys, self.before)
            .filter(~F.col("_batch").isin(unmerged_batches))
            .drop("_batch")
        )

    def of(self, keys: DataFrame) -> DataFrame:
        """Return both previous and new rows for the given keys."""
        return self.old_of(keys).unionByName(
            semi_join(self.new, keys, nulls_match=True)
        )

    def folded_with_old(
        self, keys: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate all new rows with the previous rows for the given keys.

        ``aggregate`` must be the function that produced those rows. New rows whose key has no previous rows are
        already aggregated and skip the shuffle.
        """
        old_rows = materialize(self.old_of(keys))
        matched, unmatched = split_by_key_hash(self.new, old_rows.select(*keys.columns))
        return unmatched.unionByName(aggregate(old_rows.unionByName(matched)))


class MergedTable(ABC):
    """A keyed table under ``<target>/incremental/<name>`` into which batches of source rows are merged.

    Each batch is read once and reduced to intermediate state, which is appended to tables alongside this one. Only
    the affected keys are recomputed from that state and written. The batch number is recorded in the same commit,
    so batches can arrive in any order, interrupted runs can resume, and replays are idempotent.
    """

    name: str
    key: tuple[str, ...]
    sources: tuple[str, ...]
    carried: tuple[str, ...] = ()
    """Internal columns that are stored for later merges but hidden from readers."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, f"{resolve_target_dir(spark, target)}/incremental/{self.name}"
        )
        self.table = Table(
            spark, f"{self.folder.path}/table", self.key, found_by=self.key[0]
        )

    @abstractmethod
    def digest(self, batch: Shop) -> dict[str, DataFrame]:
        """Return the state to persist for a batch, by name. Each DataFrame's first column is its lookup key."""

    @abstractmethod
    def merge(self, number: int, **states: SourceState) -> None:
        """Upsert the changes from batch ``number``, given one state for each name returned by ``digest``."""

    def read(self) -> DataFrame:
        """Return the current table without its internal columns."""
        return self.table.read().drop(*self.carried)

    def apply(self, batch: Shop, number: int) -> None:
        """Merge one batch into the table, skipping it if its number is already committed.

        Load errors are reported first. Invalid values are treated as null, unless a warnings filter escalates the
        warning to an error, which aborts the merge.
        """
        applied_batches = self.table.version().batches
        if number in applied_batches:
            return
        report_load_errors(batch, self.sources)
        state_dfs = self.digest(batch)
        states = run_concurrently(
            self.spark,
            [
                partial(self._remember, *entry, number, applied_batches)
                for entry in state_dfs.items()
            ],
        )
        with scratch_scope():
            self.merge(number, **dict(zip(state_dfs, states)))
        log.info("merged batch %d into %s", number, self.name)

    def batches(
        self, source_dir: str, cuts: Sequence[datetime] = ()
    ) -> dict[int, Shop]:
        """Return this table's source batches by number, including those already applied."""
        return get_load_batches(
            self.spark,
            source_dir,
            self.sources,
            CommitLog(self.folder / "batches"),
            cuts,
        )

    def catch_up(self, source_dir: str, cuts: Sequence[datetime] = ()) -> DataFrame:
        """Apply all pending batches and return the table."""
        applied_batches = self.table.version().batches
        for number, batch in self.batches(source_dir, cuts).items():
            if number not in applied_batches:
                self.apply(batch, number)
        return self.read()

    def upsert_changed(
        self, updates: DataFrame, number: int, existing: DataFrame | None = None
    ) -> None:
        """Upsert rows that are new or differ from ``existing``. ``changed_in`` ignores changes to internal columns."""
        if existing is None:
            return self._add(updates.withColumn("changed_in", F.lit(number)), number)

        def build_unchanged_sql(columns: Iterable[str]) -> str:
            return " AND ".join(
                [
                    "stored IS NOT NULL",
                    *(f"{name} <=> stored.{name}" for name in columns),
                ]
            )

        joined = lookup_join(
            updates,
            existing.select(*self.key, F.struct("*").alias("stored")),
            self.key,
            nulls_match=True,
        )
        visible_unchanged = build_unchanged_sql(
            name for name in updates.columns if name not in self.carried
        )
        changed_in = (
            f"if({visible_unchanged}, stored.changed_in, {number}) AS changed_in"
        )
        self._add(
            joined.filter(f"NOT ({build_unchanged_sql(updates.columns)})").selectExpr(
                *updates.columns, changed_in
            ),
            number,
        )

    def _add(self, df: DataFrame, number: int) -> None:
        """Add rows to the table, range-partitioned and sorted by key so that they are written only once."""
        self.table.add(
            df.repartitionByRange(self.key[0]).sortWithinPartitions(self.key[0]), number
        )

    def _remember(
        self, name: str, df: DataFrame, number: int, applied_batches: Sequence[int]
    ) -> SourceState:
        state_table = Table(
            self.spark, f"{self.folder.path}/{name}", found_by=df.columns[0]
        )
        previous_version = state_table.version()
        staged = state_table.draft(df.withColumn("_batch", F.lit(number)))
        state_table.add_draft(staged, number)
        return SourceState(
            staged.rows.drop("_batch"), state_table, previous_version, applied_batches
        )


def materialize_distinct_keys(column: str, *dfs: DataFrame) -> DataFrame:
    """Materialize a column's distinct values across DataFrames so that Spark has accurate size statistics."""
    return materialize(union_all(df.select(column) for df in dfs).distinct())
