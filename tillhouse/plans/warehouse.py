"""The warehouse and its full refresh.

The target directory contains ``analytics/<table>`` for the six tables, ``audit/`` for test results, and ``runs/`` with
one record for the start of each run and one for its outcome.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.conventions import Conventions
from tillhouse.marts.definitions import MARTS, build_mart
from tillhouse.marts.documentation import DOCUMENTED_COLUMNS, DOCUMENTED_TABLES
from tillhouse.marts.finance import warn_if_calendar_full
from tillhouse.session import background, run_concurrently
from tillhouse.sources.parquet import source_path
from tillhouse.staging.load_errors import LoadError, report_load_errors
from tillhouse.staging.shop import load_shop
from tillhouse.storage.catalog import create_schema, register_table, get_schema_location
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.scratch import is_scratch
from tillhouse.storage.tables import UncommittedPart, Table, Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh run."""

    run: int
    load_errors: list[LoadError]
    held_back: list[str]
    """Tables that kept their previous contents because a load error blocked publishing."""
    rows: dict[str, DataFrame]
    """The current contents of each table, or its unpublished rows if publishing was blocked."""

    @property
    def failed(self) -> bool:
        return bool(self.held_back)


@dataclass(frozen=True)
class PublishedTables:
    """The six tables as currently visible to readers."""

    rows: dict[str, DataFrame]
    """The stored contents of each table, or its unpublished rows if a load error blocked its initial publish."""
    held_back: list[str]
    """Tables that were not replaced by their latest refresh."""


class Warehouse:
    """The published tables under one target directory, built with one set of conventions.

    The target defaults to the persistent location of the catalog's ``analytics`` schema. A target in scratch space is
    treated as a trial run and does not modify the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        conventions: Conventions = Conventions(),
    ):
        self.spark = spark
        self.target = (
            str(target).rstrip("/")
            if target
            else get_schema_location(spark, "analytics")
        )
        self._is_named, self._is_trial = bool(target), is_scratch(spark, self.target)
        self.conventions = conventions
        self.runs = CommitLog(Folder(spark, self.target) / "runs")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.target}/analytics/{name}")

    def audit(self, name: str) -> Table:
        return Table(self.spark, f"{self.target}/audit/{name}")

    def write(self, name: str, rows: DataFrame) -> UncommittedPart:
        """Write a table's next version without committing it. Readers continue to see the current version."""
        return self.table(name).draft(rows)

    def register(self, name: str) -> str | None:
        """Register a stored table and its descriptions in the catalog. Return its qualified name, or None if skipped."""
        if self._is_trial or not self.table(name).exists():
            return None
        create_schema(self.spark, "analytics", self.target)
        register_table(
            f"analytics.{name}",
            self.table(name),
            DOCUMENTED_TABLES[name],
            DOCUMENTED_COLUMNS[name],
        )
        return f"analytics.{name}"

    def published(self, source_dir: str, today: date) -> PublishedTables:
        """Return the stored tables, first publishing any not yet built from this input. The rest are not modified.

        Tables in an explicit target are assumed to come from this input. In the default target, a table is reused only
        if it was built from these same sources, even if the loader has appended to them since.
        """
        versions = {name: self.table(name).version() for name in MARTS}
        reusable_versions = {
            name: version
            for name, version in versions.items()
            if version.parts
            and (self._is_named or self._came_from(version, source_dir))
        }
        dfs = {
            name: self.table(name).read(version)
            for name, version in reusable_versions.items()
        }
        blocked_tables = [
            name
            for name, version in reusable_versions.items()
            if "held_back_in" in version.notes
        ]
        if missing_tables := [name for name in MARTS if name not in reusable_versions]:
            result = self.refresh(source_dir, today, missing_tables)
            dfs, blocked_tables = dfs | result.rows, blocked_tables + result.held_back
        return PublishedTables({name: dfs[name] for name in MARTS}, blocked_tables)

    def refresh(
        self,
        source_dir: str,
        today: date,
        names: Sequence[str] = tuple(MARTS),
        resume: bool = False,
        despite_load_errors: bool = False,
        one_at_a_time: bool = False,
    ) -> RefreshResult:
        """Rebuild tables from the sources and register them as ``analytics.<table>``.

        A missing source column fails the run before anything is written. Sources are checked for load errors while the
        tables are being written, and a table is published only if its sources have none or ``despite_load_errors`` is
        set. With ``resume``, tables that an earlier run published from the same input are skipped. Independent tables
        are built concurrently unless ``one_at_a_time`` is set.
        """
        shop = load_shop(self.spark, source_dir)
        sources = list(
            dict.fromkeys(source for name in names for source in MARTS[name].sources)
        )
        shop.require(sources)
        run_id = self.runs.append(
            lambda _: {
                "source_dir": str(source_dir),
                "today": str(today),
                "tables": list(names),
            }
        )
        dfs: dict[str, DataFrame] = {}

        def is_blocked(name: str) -> bool:
            return not despite_load_errors and any(
                error.table in MARTS[name].sources for error in errors_future.result()
            )

        def build_table(name: str) -> None:
            table = self.table(name)
            fingerprint = self._fingerprint(name, source_dir, today)
            if resume and table.version().notes.get("built_from") == fingerprint:
                dfs[name] = table.read()
            else:
                uncommitted_part = self.write(
                    name,
                    build_mart(
                        name, shop, today, self.conventions, dfs.get("fact_order")
                    ),
                )
                dfs[name] = uncommitted_part.rows
                if name == "dim_finance":
                    warn_if_calendar_full(uncommitted_part.rows, today)
                if not is_blocked(name):
                    metadata = {
                        "run": run_id,
                        "built_from": fingerprint,
                        "witnesses": self._witnesses(name, source_dir),
                    }
                    table.replace_with(uncommitted_part, metadata)
                    log.info("run %d published %s", run_id, name)
                elif table.exists():
                    table.note(held_back_in=run_id)
            self.register(name)

        def build_sequentially(chain: Sequence[str]) -> None:
            for name in chain:
                build_table(name)

        with background(self.spark) as submit:
            errors_future = submit(partial(report_load_errors, shop, sources))
            run_concurrently(
                self.spark,
                [
                    partial(build_sequentially, chain)
                    for chain in _group_by_dependency(names, one_at_a_time)
                ],
            )
        blocked_tables = [name for name in names if is_blocked(name)]
        return self._finish(
            RefreshResult(
                run_id,
                errors_future.result(),
                blocked_tables,
                {name: dfs[name] for name in names},
            )
        )

    def _finish(self, result: RefreshResult) -> RefreshResult:
        errors = [asdict(error) for error in result.load_errors]
        outcome = {
            "failed": result.failed,
            "held_back": result.held_back,
            "load_errors": errors,
        }
        self.runs.folder.add_record(f"{result.run:08d}-outcome.json", outcome)
        if result.failed:
            log.error(
                "run %d failed: load errors held back %s",
                result.run,
                ", ".join(result.held_back),
            )
        return result

    def _sources(self, name: str, source_dir: str) -> list[Folder]:
        return [
            Folder(self.spark, source_path(source_dir, source))
            for source in MARTS[name].sources
        ]

    def _fingerprint(self, name: str, source_dir: str, today: date) -> str:
        """Return a fingerprint of all of a table's inputs: the run date, conventions and source files."""
        source_fingerprints = (
            source.fingerprint() for source in self._sources(name, source_dir)
        )
        return "; ".join([str(today), repr(self.conventions), *source_fingerprints])

    def _witnesses(self, name: str, source_dir: str) -> dict[str, str]:
        """Fingerprint one file per source. While it is unchanged, any source changes are assumed to be appends."""
        files = (source.some_data_file() for source in self._sources(name, source_dir))
        return {file.uri(): file.fingerprint() for file in files}

    def _came_from(self, version: Version, source_dir: str) -> bool:
        root_uri = Folder(self.spark, source_dir).uri()
        fingerprints = version.notes.get("witnesses", {})
        files = [
            Folder(self.spark, uri)
            for uri in fingerprints
            if uri.startswith(f"{root_uri}/")
        ]
        return bool(files) and [
            file.exists() and file.fingerprint() for file in files
        ] == list(fingerprints.values())


def _group_by_dependency(names: Sequence[str], one_at_a_time: bool) -> list[list[str]]:
    """Group tables into chains that are each built sequentially. ``dim_finance`` depends on ``fact_order``."""
    build_order = [name for name in MARTS if name in names]
    sequential_tables = [
        name
        for name in build_order
        if one_at_a_time or name in ("fact_order", "dim_finance")
    ]
    return [
        sequential_tables,
        *[[name] for name in build_order if name not in sequential_tables],
    ]
