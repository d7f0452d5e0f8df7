"""Register schemas, tables and views in the Spark catalog for analysts. Entries persist for the catalog's lifetime."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage.folders import Folder
from tillhouse.storage.tables import Table

_catalog_lock = Lock()


def get_schema_location(spark: SparkSession, name: str) -> str:
    """Return the persistent root directory of a schema, defaulting to the Spark warehouse if it does not exist."""
    if spark.catalog.databaseExists(name):
        return (
            spark.catalog.getDatabase(name)
            .locationUri.rstrip("/")
            .removesuffix(f"/{name}")
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillhouse"


def create_schema(
    spark: SparkSession, name: str, target_dir: str | None = None
) -> None:
    """Create a schema if it does not exist. A schema that contains only views needs no ``target_dir``."""
    location_clause = (
        f"LOCATION {quoted((Folder(spark, target_dir) / name).uri())}"
        if target_dir
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {location_clause}")


def register_table(
    name: str, table: Table, description: str, comments: Mapping[str, str]
) -> None:
    """Point an external table at the single part of a fully overwritten table. Queries switch over atomically.

    The catalog entry is dropped and recreated only if the schema has changed, which leaves the data files untouched.
    Otherwise existing table and column comments are preserved, including manual edits, and only missing ones are added.
    """
    spark = table.spark
    with _catalog_lock:
        version = table.version()
        (part,) = version.parts
        location = quoted((table.folder / part).uri())
        columns = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(version.schema)
        ]
        if spark.catalog.tableExists(name):
            existing_table = spark.catalog.getTable(name)
            existing_columns = spark.sql(f"DESCRIBE {name}").collect()
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table, so it cannot be pointed at new files"
                )
            if [(row.col_name, row.data_type) for row in existing_columns] == columns:
                spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                if not existing_table.description:
                    spark.sql(f"COMMENT ON TABLE {name} IS {quoted(description)}")
                for column in (
                    row.col_name
                    for row in existing_columns
                    if not row.comment and row.col_name in comments
                ):
                    spark.sql(
                        f"ALTER TABLE {name} ALTER COLUMN {column} COMMENT {quoted(comments[column])}"
                    )
                return
            spark.sql(f"DROP TABLE {name}")
        schema_ddl = ", ".join(
            f"{column} {dtype} COMMENT {quoted(comments.get(column, ''))}"
            for column, dtype in columns
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet COMMENT {quoted(description)} LOCATION {location}"
        )


def register_views(
    spark: SparkSession, schema: str, statements: Mapping[str, str]
) -> None:
    """Create or replace views in a schema, in the given order."""
    create_schema(spark, schema)
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {statement}")


def parquet_relation(spark: SparkSession, path: str) -> str:
    """Return a SQL relation for the Parquet files at ``path``. Views over it list the files again on every read."""
    return f"parquet.`{Folder(spark, path).uri().replace('`', '``')}`"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
