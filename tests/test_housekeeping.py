"""Erasing personal data, and compacting small files. The names and addresses are made up."""

import json
from datetime import date

import pytest

from tests.support import assert_same_rows, write_raw_tables, get_file_mtimes, tuples
from tillhouse.plans.compaction import ViewArchive, compact_item_views
from tillhouse.plans.erasure import ERASURE_RECORD_FILE, personal_data_erasure
from tillhouse.sources.declared import SOURCE_COLUMNS, SYNCED_AT_COLUMN
from tillhouse.sources.parquet import read_source
from tillhouse.storage.folders import Folder, CommitLog

OLD, CUT_OFF = "2024-06-30 23:59:59", "2024-07-01"


@pytest.fixture
def sources(tmp_path):
    visits = [
        (1, "gone", OLD),
        (2, "visits", OLD),
        (3, "visits", CUT_OFF),
        (4, "buys", OLD),
        (5, None, CUT_OFF),
    ]
    visits += [(6, "gone", "unknown"), (6, "buys", OLD), (None, "buys", OLD)]
    sessions = [
        {
            "session_id": session_id,
            "client_id": client_id,
            "session_at": ts,
            "ip": "192.0.2.1",
            SYNCED_AT_COLUMN: OLD,
        }
        for session_id, client_id, ts in visits
    ]
    sessions.append(
        {
            "session_id": 7,
            "client_id": "gone",
            "ip": "192.0.2.1",
            SYNCED_AT_COLUMN: CUT_OFF,
        }
    )
    orders = [
        {
            "session_id": session_id,
            "order_at": ts,
            "client_name": "Ann Lee",
            "state": "North",
            SYNCED_AT_COLUMN: OLD,
        }
        for session_id, ts in [
            (1, OLD),
            (1, OLD),
            (4, CUT_OFF),
            (5, CUT_OFF),
            (6, OLD),
            (None, OLD),
        ]
    ]
    return write_raw_tables(tmp_path / "in", web_sessions=sessions, web_orders=orders)


def test_old_rows_are_erased_unless_any_linked_client_is_active(
    spark, sources, tmp_path
):
    source_mtimes = get_file_mtimes(tmp_path / "in")
    result_df = personal_data_erasure(spark, sources, tmp_path / "out")
    assert tuples(
        result_df.filter("erased"), "table_name", "session_id", "client_id"
    ) == [
        *(("web_orders", session_id, None) for session_id in (None, 1, 1, 5)),
        *(("web_sessions", *row) for row in [(1, "gone"), (5, None), (6, "gone")]),
    ]
    assert (
        result_df.count() == 15
        and result_df.filter("erased <> (ip IS NULL AND client_name IS NULL)").isEmpty()
    )

    erased_dir = tmp_path / "out/erased"
    assert spark.read.parquet(f"{erased_dir}/web_orders.parquet").dtypes == list(
        SOURCE_COLUMNS["web_orders"].items()
    )
    assert (
        tuples(read_source(spark, erased_dir, "web_orders"), "state")
        == [("North",)] * 6
    )
    record = json.loads((erased_dir / ERASURE_RECORD_FILE).read_text())
    assert (record["request"]["cut_off"], record["erased_rows"]) == (
        CUT_OFF,
        {"web_sessions": 3, "web_orders": 4},
    )
    assert (
        tuples(personal_data_erasure(spark, erased_dir)) == tuples(result_df)
        and get_file_mtimes(tmp_path / "in") == source_mtimes
    )


def test_erasure_is_atomic_and_idempotent_and_rejects_conflicting_request(
    spark, sources, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(Folder, "add_record", simulate_failure)
        personal_data_erasure(spark, sources, tmp_path / "out")
    assert not get_file_mtimes(tmp_path / "out")

    personal_data_erasure(spark, sources, tmp_path / "out")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    personal_data_erasure(spark, sources, tmp_path / "out")
    with pytest.raises(FileExistsError, match="personal data"):
        personal_data_erasure(spark, sources, tmp_path / "out", date(2025, 1, 1))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_compaction_processes_each_file_once_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def write_views(synced_at, *view_times):
        views = [
            {"session_id": i, "item_view_at": ts, SYNCED_AT_COLUMN: synced_at}
            for ts in view_times
            for i in range(40)
        ]
        return f"{write_raw_tables(tmp_path / 'in', web_item_views=views * 2)}/web_item_views.parquet"

    def compact():
        summary_df = compact_item_views(
            spark, landing_path, tmp_path / "out", rows_per_file=100
        )
        return tuples(
            summary_df, "view_month", "row_count", "written_in_run", "file_count"
        )

    def simulate_failure(*_):
        raise OSError("power cut")

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    write_views("2024-06-01", "2024-05-31 23:59:59", None)
    landing_path = write_views("2024-06-02", "2024-06-01")
    assert compact() == [(None, 80, 1, 1), (may, 80, 1, 1), (june, 80, 1, 1)]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    write_views("2023-01-01", "2024-05-02", None)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(CommitLog, "add", simulate_failure)
        compact()
    archive = ViewArchive(spark, tmp_path / "out").table
    assert archive.read().count() == 240
    assert compact() == [(None, 160, 2, 2), (may, 160, 2, 2), (june, 80, 1, 1)]

    mtimes_after = get_file_mtimes(tmp_path / "out")
    assert mtimes_before.items() <= mtimes_after.items() and not any(
        str(june) in str(file) for file in mtimes_after.keys() - mtimes_before.keys()
    )
    compact()
    assert get_file_mtimes(tmp_path / "out") == mtimes_after
    assert_same_rows(
        archive.read().drop("view_month").collect(),
        spark.read.parquet(landing_path).collect(),
    )
