"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes the existing data before writing, so a failed run would leave nothing to read. Here
each write goes to a new directory, called a *part*. Only after it succeeds does a commit log entry record the table's
active parts. Committed parts are never overwritten or deleted, so a run can safely fail at any point.
Incremental writes require a single writer at a time; concurrent full overwrites are last-writer-wins.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import (
    lookup_join,
    semi_join,
    split_by_key_hash,
    sparse_semi_join,
    union_all,
)
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.ranges import (
    try_index_existing_ranges,
    get_target_file_bytes,
    find_paths_for_keys,
    write_range_partitioned,
)

MAX_PARTS = 12


@dataclass(frozen=True)
class Version:
    """A commit log entry. Version 0 represents the table before its first write."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    batches: list[int] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    inputs: dict[str, int] = field(default_factory=dict)
    """The source files ingested by this commit, mapped to their sizes."""


@dataclass(frozen=True)
class UncommittedPart:
    """A written but uncommitted part. Its ``rows`` can be validated or transformed before readers see them."""

    part: str
    schema: dict
    rows: DataFrame


class VersionedTable:
    """A directory of parts with a commit log that tracks which ones are active."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._journal = CommitLog(self.folder / "_journal")

    def version(self) -> Version:
        """Return the latest committed version."""
        number = len(self._journal)
        return Version(**self._journal.read(number)) if number else Version()

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [
            Version(**self._journal.read(number))
            for number in range(1, len(self._journal) + 1)
        ]

    def exists(self) -> bool:
        return len(self._journal) > 0

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded and uncommitted parts, safe to delete when no reader or writer is active."""
        parts = {name for name in self.folder.names() if name.startswith("part-")}
        return [
            f"{self.folder.path}/{part}"
            for part in sorted(parts - set(self.version().parts))
        ]

    def _stored_version(self, version: Version | None = None) -> Version:
        version = version or self.version()
        if not version.parts:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        return version

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        part = f"part-{uuid4().hex}"
        rows.write.parquet(f"{self.folder.path}/{part}", partitionBy=partition_by)
        return part

    def _read(self, part: str, schema: dict) -> DataFrame:
        return self._read_paths([f"{self.folder.path}/{part}"], schema)

    def _read_paths(self, paths: Sequence[str], schema: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _commit(self, base_version: Version, **changes) -> None:
        new_version = replace(base_version, number=base_version.number + 1, **changes)
        self._journal.add(new_version.number, asdict(new_version))


class Table(VersionedTable):
    """A table that supports full overwrites and appends. With a ``key``, added rows are upserted.

    With ``found_by``, large parts are range-partitioned by that column, so ``rows_of`` can skip irrelevant files.
    With ``is_streamed``, only the latest batch ID is retained, since a stream never replays earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        found_by: str | None = None,
        is_streamed: bool = False,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.found_by = found_by
        self.is_streamed = is_streamed

    def read(self, version: Version | None = None) -> DataFrame:
        """Return a snapshot of the table at ``version`` (the latest by default), unaffected by later writes."""
        version = self._stored_version(version)
        return self._live(
            self._combine([self._read(part, version.schema) for part in version.parts])
        )

    def rows_of(self, keys_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Return rows whose ``found_by`` value is among the distinct keys in ``keys_df``, using null-safe equality."""
        version = self._stored_version(version)
        paths = find_paths_for_keys(
            keys_df.select(self.found_by),
            [self.folder / part for part in version.parts],
        )
        return self._live(
            self._combine(
                [self._read_paths(files, version.schema) for files in paths], keys_df
            )
        )

    def replace(
        self, rows: DataFrame, notes: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data. ``notes`` are saved as version metadata."""
        staged_part = self.draft(rows)
        self.replace_with(staged_part, notes)
        return staged_part.rows

    def note(self, **notes: object) -> None:
        """Merge ``notes`` into the current version's notes in a metadata-only commit."""

        def build_record(number: int) -> dict:
            base_version = Version(**self._journal.read(number - 1))
            return asdict(
                replace(base_version, number=number, notes=base_version.notes | notes)
            )

        self._journal.append(build_record)

    def add(
        self, rows: DataFrame, batch: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Append ``rows``, or upsert them if the table has a key. The new part contains only these changes.

        Existing rows for the keys in ``clear`` are deleted even if they have no replacement. The ``batch`` ID is
        committed together with its rows, so replaying a batch is a no-op.
        """
        if batch is None or batch not in self.version().batches:
            self.add_draft(self.draft(rows, clear), batch)

    def draft(self, rows: DataFrame, clear: DataFrame | None = None) -> UncommittedPart:
        """Stage ``rows`` as an uncommitted part. Commit it with ``replace_with`` or ``add_draft``."""
        if self.key:
            rows = rows.withColumn("_removed", F.lit(False))
        if clear is not None:
            rows = union_all(
                [rows, clear.select(*self.key, F.lit(True).alias("_removed"))]
            )
        part = self._write(rows)
        schema = rows.schema.jsonValue()
        return UncommittedPart(part, schema, self._live(self._read(part, schema)))

    def replace_with(
        self, staged_part: UncommittedPart, notes: Mapping[str, object] | None = None
    ) -> None:
        """Commit a staged part as a full overwrite of the table."""
        version = Version(
            parts=[staged_part.part], schema=staged_part.schema, notes=dict(notes or {})
        )
        self._journal.append(lambda number: asdict(replace(version, number=number)))

    def add_draft(self, staged_part: UncommittedPart, batch: int | None = None) -> None:
        """Commit a staged part as an append or upsert, unless ``batch`` has already been committed."""
        base_version = self.version()
        if batch in base_version.batches:
            return
        parts = self._compacted(
            [*base_version.parts, staged_part.part], staged_part.schema
        )
        batches = (
            base_version.batches if batch is None else [*base_version.batches, batch]
        )
        self._commit(
            base_version,
            parts=parts,
            schema=staged_part.schema,
            batches=batches[-1:] if self.is_streamed else batches,
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write a new part, range-partitioning it by ``found_by`` if needed.

        Rows are first written as is, because range partitioning scans its input twice and the files may already have
        non-overlapping ranges.
        """
        if not self.found_by:
            return super()._write(rows, partition_by)
        part = f"part-{uuid4().hex}"
        temp_dir = self.folder / f"unordered-{uuid4().hex}"
        temp_dir.create_temporary()
        try:
            rows.write.parquet((temp_dir / "rows").path)
            num_files = -(-temp_dir.size() // get_target_file_bytes(self.spark))
            written_df = self._read_paths(
                [(temp_dir / "rows").path], rows.schema.jsonValue()
            )
            if num_files > 1 and not try_index_existing_ranges(
                written_df, self.found_by, num_files, temp_dir / "rows"
            ):
                write_range_partitioned(
                    written_df, self.found_by, num_files, self.folder / part
                )
            else:
                (temp_dir / "rows").rename(self.folder / part)
        finally:
            temp_dir.remove_temporary()
        return part

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _removed").drop("_removed") if self.key else rows

    def _combine(
        self, part_dfs: list[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge parts, dropping rows whose key also appears in a later part. Filter to ``keys_df`` if given."""
        if not self.key or len(part_dfs) == 1:
            return (
                union_all(part_dfs)
                if keys_df is None
                else sparse_semi_join(union_all(part_dfs), keys_df)
            )
        indexed_dfs = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        ]
        combined_df = union_all(indexed_dfs)
        updates_df = union_all(indexed_dfs[1:])
        updates_df = (
            updates_df
            if keys_df is None
            else semi_join(updates_df, keys_df, nulls_match=True)
        )
        latest_part_df = updates_df.groupBy(*self.key).agg(
            F.max("_part").alias("_newest")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            return lookup_join(df, latest_part_df, self.key, nulls_match=True).filter(
                "_part >= coalesce(_newest, 0)"
            )

        if keys_df is not None:
            return drop_superseded(sparse_semi_join(combined_df, keys_df)).select(
                *part_dfs[0].columns
            )
        # Most keys are written only once, so their rows can bypass the shuffle.
        key_parts_df = lookup_join(
            combined_df.select(*self.key, "_part"),
            latest_part_df,
            self.key,
            "inner",
            nulls_match=True,
        )
        to_merge_df, unchanged_df = split_by_key_hash(
            combined_df, key_parts_df.filter("_part < _newest").select(*self.key)
        )
        return union_all(
            df.select(*part_dfs[0].columns)
            for df in (unchanged_df, drop_superseded(to_merge_df))
        )

    def _compacted(self, parts: list[str], schema: dict) -> list[str]:
        """Compact the most recent parts into one if there are more than ``MAX_PARTS``, and return the resulting parts.

        An older part is included when the parts after it total at least half its size.
        """
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [(self.folder / part).size() for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return [
            *parts[:start],
            self._write(
                self._combine([self._read(part, schema) for part in parts[start:]])
            ),
        ]


class MonthlyTable(VersionedTable):
    """A table partitioned by its ``month`` column that supports partition overwrites. Null has its own partition.

    The commit log maps each overwritten month to its part; all other months are in the first part. Reads therefore
    need only partition pruning and no join.
    """

    def __init__(self, spark: SparkSession, path: str, month_column: str):
        super().__init__(spark, path)
        self.month = month_column

    def month_name(self) -> Column:
        """Return the month as the string key used in the commit log, or an empty string for null."""
        return F.coalesce(F.col(self.month).cast("string"), F.lit(""))

    def read(self, with_file: bool = False) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. ``with_file`` adds each row's path as ``file``."""
        version = self._stored_version()
        base_part, *overwrite_parts = version.parts
        part_dfs = [
            self._read(base_part, version.schema).filter(
                ~self.month_name().isin(list(version.notes))
            )
        ]
        for part in overwrite_parts:
            part_months = [
                month
                for month, month_part in version.notes.items()
                if month_part == part
            ]
            part_dfs.append(
                self._read(part, version.schema).filter(
                    self.month_name().isin(part_months)
                )
            )
        extra_columns = {"file": F.col("_metadata.file_path")} if with_file else {}
        return union_all(df.withColumns(extra_columns) for df in part_dfs)

    def replace(self, rows: DataFrame, inputs: Mapping[str, int] | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        base_version = self.version()
        part = self._write(rows, self.month)
        self._commit(
            base_version,
            parts=[part],
            schema=rows.schema.jsonValue(),
            notes={},
            inputs=dict(inputs or {}),
        )

    def replace_months(
        self,
        rows: DataFrame,
        months: Iterable[date | None],
        inputs: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the given month partitions. All ``rows`` must fall in ``months``; a month without rows is emptied.

        ``inputs`` are recorded in the same commit.
        """
        base_version = self.version()
        if not base_version.parts:
            self.replace(rows, inputs)
            return
        part = self._write(rows, self.month)
        part_by_month = base_version.notes | {
            str(month or ""): part for month in months
        }
        parts = [base_version.parts[0], *dict.fromkeys(part_by_month.values())]
        self._commit(
            base_version,
            parts=parts,
            schema=rows.schema.jsonValue(),
            notes=part_by_month,
            inputs=dict(inputs or {}),
        )
