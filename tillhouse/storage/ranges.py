"""Range-partitioned files with an index that lets key lookups skip irrelevant files.

Range partitioning suits this data better than hash bucketing: IDs increase over time, so a load's keys fall in the last
few files and only late-arriving rows touch older ones.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.folders import Folder

FILE_BYTES_KEY = "spark.tillhouse.table.fileBytes"
"""Session config key for the target file size in bytes. Smaller datasets are not worth range partitioning."""

_RANGE_INDEX_FILE = "_ranges.json"


def get_target_file_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(FILE_BYTES_KEY, str(64 << 20)))


def write_range_partitioned(
    df: DataFrame, column: str, num_files: int, folder: Folder
) -> None:
    """Write ``df`` range-partitioned and sorted by a numeric or string column, and index each file's minimum value."""
    sorted_df = df.repartitionByRange(num_files, column).sortWithinPartitions(column)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(folder.path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    lower_bounds = (
        written_df.groupBy("_metadata.file_name").agg(F.min(column)).collect()
    )
    folder.add_record(
        _RANGE_INDEX_FILE,
        dict(sorted(lower_bounds, key=lambda row: (row[1] is not None, row[1]))),
    )


def try_index_existing_ranges(
    written_df: DataFrame, column: str, min_files: int, folder: Folder
) -> bool:
    """Index the existing files if there are at least ``min_files`` and no ranges overlap. Return True if indexed."""
    agg_exprs = (
        F.bool_or(F.isnull(column)).alias("has_null"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    file_stats = written_df.groupBy("_metadata.file_name").agg(*agg_exprs).collect()
    file_stats.sort(key=lambda row: (not row.has_null, row.low is not None, row.low))
    overlaps = (
        curr.has_null or prev.high is not None and prev.high >= curr.low
        for prev, curr in pairwise(file_stats)
    )
    if len(file_stats) < min_files or any(overlaps):
        return False
    folder.add_record(_RANGE_INDEX_FILE, {row.file_name: row.low for row in file_stats})
    return True


def find_paths_for_keys(
    keys_df: DataFrame, folders: Sequence[Folder]
) -> list[list[str]]:
    """Return, for each folder, the files that may contain any of the keys, or the folder path if it has no index."""
    indexes = {
        i: folder.read_record(_RANGE_INDEX_FILE)
        for i, folder in enumerate(folders)
        if (folder / _RANGE_INDEX_FILE).exists()
    }
    indexes = {i: index for i, index in indexes.items() if index}
    paths = [[] if i in indexes else [folder.path] for i, folder in enumerate(folders)]
    if indexes:
        ((column, dtype),) = keys_df.dtypes
        lookup_exprs = [
            F.struct(
                F.lit(i).alias("place"),
                _file_index_expr(column, dtype, list(index.values())).alias("file"),
            )
            for i, index in indexes.items()
        ]
        file_names = {i: list(index) for i, index in indexes.items()}
        for folder_idx, file_idx in (
            keys_df.select(F.inline(F.array(*lookup_exprs))).distinct().collect()
        ):
            paths[folder_idx].append(
                f"{folders[folder_idx].path}/{file_names[folder_idx][file_idx]}"
            )
    return paths


def _file_index_expr(column: str, dtype: str, lower_bounds: list) -> Column:
    """Build a binary search for the last file whose lower bound is at most the key. Null keys map to the first file."""
    bounds_array = F.from_json(F.lit(json.dumps(lower_bounds)), f"array<{dtype}>")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])

    def advance(file_idx: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, file_idx + step) <= F.col(column), file_idx + step
        ).otherwise(file_idx)

    return F.aggregate(steps, F.lit(0), advance)
