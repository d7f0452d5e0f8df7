import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import get_file_mtimes, sort_rows, tuples
from tillhouse.storage.folders import Folder, CommitLog
from tillhouse.storage.ranges import FILE_BYTES_KEY
from tillhouse.storage.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_root,
)
from tillhouse.storage.tables import MAX_PARTS, MonthlyTable, Table


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values = ", ".join(
            f"({'NULL' if key is None else key}, '{value}')" for key, value in pairs
        )
        return spark.sql(
            f"SELECT int(key), value FROM VALUES {values} AS given(key, value)"
        )

    return make_df


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            )
        )
    assert tuples(Table(spark, tmp_path).read()) == [(0,), (1,), (2,)]


def test_reader_snapshot_is_isolated_from_overwrite(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (1, 5)


def test_upsert_replaces_all_rows_per_key_without_rewriting_existing_files(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path, key=["key"])
    table.add(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    mtimes_before = get_file_mtimes(tmp_path)
    table.add(rows((1, "new"), (None, "also new")), clear=rows((1, ""), (2, "")))
    assert tuples(table.read()) == [(None, "also new"), (1, "new"), (3, "d")]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_batch_append_is_idempotent(spark, tmp_path, rows):
    for batch_id in (0, 2, 0, 1, 2):
        Table(spark, tmp_path).add(rows((batch_id, "x")), batch_id)
    assert tuples(Table(spark, tmp_path).read(), "key") == [(0,), (1,), (2,)]


def test_compaction_limits_part_count_and_preserves_rows(spark, tmp_path, rows):
    table = Table(spark, tmp_path, key=["key"])
    expected = {key: str(key) for key in range(20_000)}
    table.add(spark.range(20_000).selectExpr("int(id) AS key", "string(id) AS value"))
    base_part = table.version().parts[0]
    for step in range(MAX_PARTS + 1):
        table.add(rows((step % 5, f"step {step}")), clear=rows((100 + step, "")))
        expected[step % 5] = f"step {step}"
        del expected[100 + step]
    assert (
        len(table.version().parts) <= MAX_PARTS
        and table.version().parts[0] == base_part
    )
    assert tuples(table.read()) == sort_rows(expected.items())


@pytest.mark.parametrize("key", ["id", "concat('é', id)"])
def test_key_lookup_prunes_files_by_key_range(spark, tmp_path, key):
    session = spark.newSession()
    session.conf.set(FILE_BYTES_KEY, 8000)

    def make_df(value, *ids):
        return (
            session.range(-1, 20_000)
            .filter(F.col("id").isin(*ids) if ids else "true")
            .selectExpr(f"if(id < 0, NULL, {key}) AS key", "id", f"'{value}' AS value")
        )

    table = Table(session, tmp_path, key=["key"], found_by="key")
    table.add(make_df("old"))
    table.add(make_df("new", 0, 5), clear=make_df("", 7))
    result_df = table.rows_of(make_df("", -1, 0, 7, 12_345, 19_999).select("key"))
    assert tuples(result_df, "id", "value") == [
        (-1, "old"),
        (0, "new"),
        (12_345, "old"),
        (19_999, "old"),
    ]
    base_files = [
        file for file in table.read().inputFiles() if table.version().parts[0] in file
    ]
    assert (
        len(base_files) > 15 and len(set(base_files) & set(result_df.inputFiles())) <= 4
    )
    assert table.rows_of(make_df("").select("key")).count() == 20_000
    assert table.rows_of(result_df.select("key").limit(0)).isEmpty()
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "_journal",
        *table.version().parts,
    }


@pytest.mark.parametrize("is_lookup", [False, True])
def test_unmatched_rows_are_not_shuffled_regardless_of_key_count(
    spark, tmp_path, capsys, is_lookup
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Table(session, tmp_path, ["key"], found_by="key")
    for start in (0, 1990):
        table.add(
            session.range(start, start + 2000).selectExpr(
                "id AS key", f"rpad('{start}', 1000) AS value"
            )
        )
    result_df = (
        table.rows_of(session.range(3980, 8000).toDF("key"))
        if is_lookup
        else table.read()
    )
    expected = [
        (key, 0 if key < 1990 else 1990)
        for key in range(3980 if is_lookup else 0, 3990)
    ]
    assert sorted((key, int(value)) for key, value in result_df.collect()) == expected
    result_df.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=\S+ (\w+)",
        capsys.readouterr().out,
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


@pytest.mark.parametrize(
    "ranged_by, is_rewritten", [(["key"], False), (["key", "id"], True)]
)
@pytest.mark.parametrize("common", ["NULL", "'6'"])
def test_range_partitioned_input_is_rewritten_only_if_key_spans_files(
    spark, tmp_path, ranged_by, is_rewritten, common
):
    session = spark.newSession()
    session.conf.set(FILE_BYTES_KEY, 20_000)
    table = Table(session, tmp_path, found_by="key")
    input_df = session.range(9000).selectExpr(
        f"if(id % 3 = 0, {common}, string(id)) AS key", "id"
    )
    table.add(input_df.repartitionByRange(12, *ranged_by))
    assert (len(table.read().inputFiles()) < 9) == is_rewritten
    result_df = table.rows_of(
        session.sql(f"SELECT * FROM VALUES ({common}), ('8999') AS wanted(key)")
    )
    assert tuples(result_df, "id") == [
        (row_id,) for row_id in (*range(0, 9000, 3), 8999)
    ]
    assert len(result_df.inputFiles()) == 2


def test_staged_write_is_invisible_until_committed(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    (original_part,) = table.version().parts
    staged = table.draft(spark.range(5))
    assert (staged.rows.count(), table.read().count()) == (5, 1)
    assert table.unused_parts() == [f"{tmp_path}/{staged.part}"]
    table.replace_with(staged)
    assert table.read().count() == 5
    assert table.unused_parts() == [f"{tmp_path}/{original_part}"]


def test_month_partitions_are_overwritten_and_read_without_join(
    spark, tmp_path, capsys
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "value string, month date")

    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    table = MonthlyTable(spark, tmp_path, "month")
    table.replace(make_df(("a", may), ("b", june), ("c", july), ("d", None)))
    table.replace_months(make_df(("e", may), ("f", None)), [may, None])
    assert tuples(table.read()) == [("b", june), ("c", july), ("e", may), ("f", None)]
    table.replace_months(make_df(("g", may)), [may, june])
    assert tuples(table.read()) == [("c", july), ("f", None), ("g", may)]
    table.replace_months(make_df(), [None])
    assert tuples(table.read()) == [("c", july), ("g", may)]
    assert len(table.unused_parts()) == 1
    table.read().explain()
    assert "Join" not in capsys.readouterr().out


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    for version in range(1, 12):
        commit_log = CommitLog(Folder(spark, tmp_path))
        assert len(commit_log) == version - 1
        commit_log.add(version, {"text": "ü"})
    with pytest.raises(FileExistsError):
        commit_log.add(11, {})
    assert commit_log.read(11) == {"text": "ü"}


def test_materialize_writes_under_checkpoint_root(spark):
    root = Folder(spark, get_checkpoint_root(spark)).uri().removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_release_deletes_only_scratch_files(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    table_df = Table(spark, tmp_path).replace(spark.range(3))
    release(scratch_df, table_df)
    assert (
        not any(Folder(spark, file).exists() for file in scratch_df.inputFiles())
        and table_df.count() == 3
    )


def test_scratch_scope_cleans_up_all_but_retained_dataframes(spark):
    with scratch_scope() as retain:
        intermediate_df = materialize(spark.range(3))
        result_df = retain(materialize(intermediate_df))
    assert (
        not any(Folder(spark, file).exists() for file in intermediate_df.inputFiles())
        and result_df.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"
