"""Discovery of new source files. Timestamps cannot identify them, since a late-arriving file may have any timestamp."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from tillhouse.storage.folders import Folder, escape_glob

Files = dict[str, int]
"""Data file sizes, keyed by the path suffix after the source path. A single-file source has the key ''."""


class RewrittenFileError(RuntimeError):
    """An already processed file has changed, so its new rows cannot be distinguished from its old ones."""


def list_new_files(
    spark: SparkSession, path: str, processed_batches: Iterable[Mapping[str, int]]
) -> Files:
    """List the data files under ``path`` that are not in any processed batch, without reading their contents."""
    folder = Folder(spark, path)
    listing = spark.read.load(
        escape_glob(folder.path), "binaryFile", recursiveFileLookup=True
    )
    root = folder.uri()
    new_files = {
        file.removeprefix(root): size
        for file, size in sorted(listing.select("path", "length").collect())
    }
    for files in processed_batches:
        for name, size in files.items():
            if new_files.pop(name, size) != size:
                raise RewrittenFileError(
                    f"{path}{name} has changed since it was taken; start again with a new target"
                )
    return new_files
