"""Split source data into numbered load batches."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import Files, list_new_files
from tillhouse.sources.parquet import read_files, source_path
from tillhouse.staging.shop import Shop
from tillhouse.storage.folders import CommitLog


def get_load_batches(
    spark: SparkSession,
    source_dir: str,
    sources: Sequence[str],
    commit_log: CommitLog,
    cutoffs: Sequence[datetime],
) -> dict[int, Shop]:
    """Return all load batches so far, keyed by batch number starting at 1.

    The first run splits the rows of existing files by sync timestamp at ``cutoffs``. Each later run creates one batch
    from newly added files, regardless of their timestamps. Files and cutoffs are written to the commit log before they
    are used, so a batch number identifies the same rows in every run.
    """
    commits = [
        commit_log.read(commit_id) for commit_id in range(1, len(commit_log) + 1)
    ]

    def discover_files(source: str) -> Files:
        return list_new_files(
            spark,
            source_path(source_dir, source),
            (commit["files"][source] for commit in commits),
        )

    new_files = dict(
        zip(
            sources,
            run_concurrently(
                spark, [partial(discover_files, source) for source in sources]
            ),
        )
    )
    if not commits or any(new_files.values()):
        commits.append(
            {
                "files": new_files,
                "cuts": (
                    []
                    if commits
                    else [cutoff.isoformat() for cutoff in sorted(cutoffs)]
                ),
            }
        )
        commit_log.add(len(commits), commits[-1])

    batches = []
    for commit in commits:
        shop, bounds = _shop_from_files(spark, source_dir, commit["files"]), map(
            datetime.fromisoformat, commit["cuts"]
        )
        batches += [
            shop.delivered(start, end) for start, end in pairwise([None, *bounds, None])
        ]
    return dict(enumerate(batches, start=1))


def _shop_from_files(
    spark: SparkSession, source_dir: str, files: Mapping[str, Files]
) -> Shop:
    return Shop(
        lambda table: read_files(
            spark, table, source_path(source_dir, table), list(files[table])
        )
    )
