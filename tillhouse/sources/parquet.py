"""Readers for raw tables stored as ``<table>.parquet``, either a single file or a directory of files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.declared import SOURCE_COLUMNS, declared_schema
from tillhouse.storage.folders import Folder, escape_glob

FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}
"""Accept all late-arriving files. By default, a file stream skips files over a week older than the newest one seen."""


class MissingColumnError(ValueError):
    """A raw table is missing a declared column."""


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a raw table in the source directory."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with exactly its declared columns and types.

    The file schema is checked first, because reading with the declared schema would silently fill missing columns
    with nulls. If the schemas match, the files are not listed a second time.
    """
    return _read_declared_columns(spark, table, [source_path(source_dir, table)])


def read_files(
    spark: SparkSession, table: str, path: str, path_suffixes: Sequence[str]
) -> DataFrame:
    """Like ``read_source``, but read only the files identified by appending each suffix to ``path``."""
    if not path_suffixes:
        return spark.read.schema(declared_schema(table)).parquet()
    return _read_declared_columns(
        spark,
        table,
        [escape_glob(path + suffix) for suffix in path_suffixes],
        path if all(path_suffixes) else None,
    )


def _read_declared_columns(
    spark: SparkSession, table: str, paths: Sequence[str], base_path: str | None = None
) -> DataFrame:
    declared_columns = SOURCE_COLUMNS[table]
    options = {"basePath": base_path} if base_path else {}
    df = spark.read.options(**options).parquet(*paths)
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in declared_columns if column not in actual_columns
    ]:
        raise MissingColumnError(
            f"{table} lacks the declared columns {', '.join(missing)}"
        )
    if df.dtypes == list(declared_columns.items()):
        return df
    if not declared_columns.items() <= set(df.dtypes):
        df = (
            spark.read.options(**options).schema(declared_schema(table)).parquet(*paths)
        )
    return df.select(*declared_columns)


def stream_source(
    spark: SparkSession, source_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Read a raw table as a file stream, with about ``batch_bytes`` per micro-batch."""
    columns = read_source(spark, source_dir, table).columns
    path = source_path(source_dir, table)
    # A file stream accepts a directory or a glob pattern, but not the path of a single file.
    if Folder(spark, path).is_file():
        path = escape_glob(path.removesuffix("parquet")) + "{parquet}"
    reader = spark.readStream.schema(declared_schema(table)).options(
        maxBytesPerTrigger=batch_bytes, **FILE_STREAM_OPTIONS
    )
    return reader.parquet(path).select(*columns)
