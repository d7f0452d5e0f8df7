"""Test helpers for writing small source datasets and comparing results with reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.plain_sql import plain_sql
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_raw_tables(folder: Path | str, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each given raw table, as the loader would, and create other missing tables empty.

    Omitted columns are null. Dates, timestamps and decimals may be passed as strings.
    """
    for table, columns in SOURCE_COLUMNS.items():
        path = Path(folder) / f"{table}.parquet"
        if table not in tables and path.exists():
            continue
        rows = [
            {SYNCED_AT_COLUMN: "2024-06-01", **row} for row in tables.get(table, ())
        ]
        assert all(row.keys() <= columns.keys() for row in rows)
        arrays = {
            name: _to_arrow_array([row.get(name) for row in rows], data_type)
            for name, data_type in columns.items()
        }
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(arrays), path / f"{uuid4().hex}.parquet")
    return str(folder)


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    parse = _STRING_PARSERS.get(data_type, str)
    return pa.array(
        [parse(value) if isinstance(value, str) else value for value in values],
        _ARROW_TYPES[data_type],
    )


def connect_duckdb(source_dir: str, where: str = "true") -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each raw table, filtered by `where`."""
    connection = duckdb.connect()
    for table in SOURCE_COLUMNS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}') WHERE {where}"
        )
    return connection


def run_reference_sql(name: str, source_dir: str, where: str = "true") -> list[tuple]:
    return connect_duckdb(source_dir, where).sql(plain_sql(name)).fetchall()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, rows.select(*(columns or rows.columns)).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, all other values exactly."""

    def sort_key_ignoring_floats(row: tuple) -> list:
        return [
            (
                (False, None)
                if value is None
                else (True, 0 if isinstance(value, float) else value)
            )
            for value in row
        ]

    actual, expected = (
        sorted(sort_rows(map(tuple, rows)), key=sort_key_ignoring_floats)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_matches_sql(
    rows: DataFrame, name: str, source_dir: str, where: str = "true"
) -> None:
    expected = connect_duckdb(source_dir, where).sql(plain_sql(name))
    assert (
        rows.columns == expected.columns
    ), f"found columns {rows.columns}, expected {expected.columns}"
    assert_same_rows(rows.collect(), expected.fetchall())


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_pagerank(nodes: Iterable, edge_weights: Mapping[tuple, int]) -> dict:
    """Compute PageRank by solving its linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edge_weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    ranks = np.linalg.solve(
        np.eye(len(node_index))
        - 0.85 * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        np.ones(len(node_index)),
    )
    return dict(zip(node_index, ranks / ranks.sum()))


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under `folder`, in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}
