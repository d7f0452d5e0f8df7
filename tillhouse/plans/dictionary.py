"""The data dictionary of the published tables."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import TODAY
from tillhouse.marts.definitions import MARTS
from tillhouse.marts.documentation import DOCUMENTED_COLUMNS, DOCUMENTED_TABLES
from tillhouse.plans.warehouse import Warehouse

_SCHEMA = """table_name string, column_name string, position int, data_type string, is_key boolean,
             source_tables string, description string"""


def warehouse_dictionary(
    spark: SparkSession, source_dir: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Register descriptions for all published tables and columns in the catalog and return the data dictionary.

    Returns one row per column with its position, data type and whether it is the tested key, plus one row per table
    with a null column name that lists its source tables. Tables not yet built from this input are published first. If
    load errors have always blocked a table from being published, its declared metadata is used instead.
    """
    warehouse = Warehouse(spark, target)
    tables = warehouse.published(source_dir, today).rows
    entries = [
        entry
        for name, df in tables.items()
        for entry in _iter_dictionary_entries(warehouse, name, df)
    ]
    return spark.createDataFrame(entries, _SCHEMA)


def _iter_dictionary_entries(
    warehouse: Warehouse, name: str, df: DataFrame
) -> Iterator[tuple]:
    if qualified_name := warehouse.register(name):
        description = warehouse.spark.catalog.getTable(qualified_name).description
        columns = warehouse.spark.sql(f"DESCRIBE {qualified_name}").collect()
    else:
        description = DOCUMENTED_TABLES[name]
        columns = [
            (column, data_type, DOCUMENTED_COLUMNS[name][column])
            for column, data_type in df.dtypes
        ]
    yield name, None, None, None, None, ",".join(
        sorted(MARTS[name].sources)
    ), description
    for position, (column, data_type, comment) in enumerate(columns, start=1):
        yield name, column, position, data_type, column == MARTS[
            name
        ].key, None, comment
