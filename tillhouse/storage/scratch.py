"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything here outlives a lost executor and is removed when the application ends.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import unless_set
from tillhouse.storage.folders import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scope: ContextVar[list[Folder]] = ContextVar("scratch scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local mode (one machine) falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    folder = Folder(
        spark, f"{get_checkpoint_root(spark).rstrip('/')}/tillhouse-{uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def resolve_target_dir(spark: SparkSession, target_dir: str | None) -> str:
    """Return a job's output directory. Without ``target_dir``, the job is a trial run that writes to scratch space."""
    return str(target_dir).rstrip("/") if target_dir else create_scratch_dir(spark)


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is in a scratch directory, which is deleted on application exit."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return bool(root) and path.startswith(f"{root.rstrip('/')}/tillhouse-")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so that it is computed only once.

    This truncates the lineage. Unlike a checkpoint, Parquet also allows downstream column pruning and gives the planner
    accurate size statistics for choosing a join strategy. Upstream shuffle files are cleaned up after the write.
    """
    spark = df.sparkSession
    folder = Folder(spark, create_scratch_dir(spark))
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        # Disabling dictionary encoding doubles write speed and keeps file size a reliable estimate of data size.
        df.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder.path}/rows"
        )
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _materialized[materialized_df] = folder
    _scope.get([]).append(folder)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized.pop(df, None):
            folder.remove_temporary()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release all DataFrames materialized in the block, except those passed to the yielded function."""
    scratch_dirs: list[Folder] = []

    def retain(df: DataFrame) -> DataFrame:
        scratch_dirs.remove(_materialized[df])
        return df

    token = _scope.set(scratch_dirs)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder in scratch_dirs:
            folder.remove_temporary()
