import warnings
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.histories import (
    files_read,
    make_long_history,
    small_files_session,
    make_session_tables,
)
from tests.messy import generate_messy_tables, split_into_random_batches
from tests.support import assert_matches_sql, write_raw_tables, get_file_mtimes, tuples
from tillhouse.incremental.device_history import DeviceHistory
from tillhouse.incremental.latest_orders import LatestOrders
from tillhouse.incremental.marts import ClientMerge, OrderMerge, SessionMerge, SkuMerge
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.sources.deliveries import RewrittenFileError
from tillhouse.staging.load_errors import LoadErrorWarning
from tillhouse.staging.shop import load_shop

MERGE_CLASSES = [
    OrderMerge,
    SessionMerge,
    ClientMerge,
    SkuMerge,
    LatestOrders,
    DeviceHistory,
]


@pytest.mark.parametrize("kind", MERGE_CLASSES)
def test_matches_full_rebuild_after_each_batch_despite_failures_and_replays(
    spark, tmp_path, kind
):
    class FailingMerge(kind):
        def merge(self, batch_id, **digests):
            raise OSError("power cut")

    target_dir = tmp_path / "out"
    for batch_id, tables in zip(
        (3, 1, 2), split_into_random_batches(generate_messy_tables(5), 3)
    ):
        batch = load_shop(
            spark, write_raw_tables(tmp_path / f"batch{batch_id}", **tables)
        )
        if batch_id == 1:
            with pytest.raises(OSError, match="power cut"):
                FailingMerge(spark, target_dir).apply(batch, batch_id)
        kind(spark, target_dir).apply(batch, batch_id)
        mtimes_before = get_file_mtimes(target_dir)
        kind(spark, target_dir).apply(batch, batch_id)
        assert get_file_mtimes(target_dir) == mtimes_before
        assert_matches_sql(
            kind(spark, target_dir).read().drop("changed_in"),
            kind.name,
            write_raw_tables(tmp_path / "all", **tables),
        )


@pytest.mark.parametrize("kind", MERGE_CLASSES)
def test_merges_late_file_regardless_of_timestamps_and_reads_one_file_per_key(
    spark, tmp_path, monkeypatch, kind
):
    source_dir = write_raw_tables(tmp_path / "in", **make_long_history())
    table = kind(small_files_session(spark), tmp_path / "out")
    table.catch_up(source_dir)
    write_raw_tables(source_dir, **make_session_tables(10**6, "2024-06-01"))
    write_raw_tables(source_dir, **make_session_tables(77, "2023-01-01", os="other"))
    with files_read(monkeypatch) as scanned_files:
        table.apply(table.batches(source_dir)[2], 2)
    assert max(map(len, scanned_files.values())) == 2
    assert_matches_sql(
        table.catch_up(source_dir).drop("changed_in"), kind.name, source_dir
    )


def test_session_duplicated_across_batches_counts_later_order_once(spark, tmp_path):
    clients = ClientMerge(spark, tmp_path / "out")
    session_batch = {"web_sessions": [{"session_id": 1, "client_id": "a"}]}
    for batch in (
        session_batch,
        session_batch,
        {"web_orders": [{"order_id": 1, "session_id": 1}]},
    ):
        result_df = clients.catch_up(write_raw_tables(tmp_path / "in", **batch))
    assert tuples(result_df, "total_sessions", "total_orders", "changed_in") == [
        (1, 1, 3)
    ]


def test_distinct_name_counts_are_exact_across_batches_despite_prefilter_collisions(
    spark, tmp_path, monkeypatch
):
    def make_batch(session_ids):
        return {
            "web_sessions": [{"session_id": key} for key in session_ids],
            "web_page_views": [
                {"session_id": key, "page_name": name}
                for key in session_ids
                for name in ("a", "a", None)
            ],
            "web_item_views": [
                {"session_id": key, "item_name": name}
                for key in session_ids
                for name in ("a", "a", "b")
            ],
        }

    monkeypatch.setattr("tillhouse.operators.joins.SIEVE_SLOTS", 16)
    sessions = SessionMerge(spark, tmp_path / "out")
    for session_ids in (range(3000), range(2995, 6000)):
        source_dir = write_raw_tables(
            tmp_path / "in", **make_batch([*session_ids, None, *[7] * 500])
        )
        result_df = sessions.catch_up(source_dir)
    assert_matches_sql(result_df.drop("changed_in"), sessions.name, source_dir)


def test_merge_raises_when_processed_file_is_modified(spark, tmp_path):
    source_dir = write_raw_tables(tmp_path / "in", web_orders=[{"order_id": 1}])
    orders = LatestOrders(spark, tmp_path / "out")
    orders.catch_up(source_dir)
    (file,) = get_file_mtimes(tmp_path / "in/web_orders.parquet")
    file.write_bytes(file.read_bytes() * 2)
    with pytest.raises(RewrittenFileError):
        orders.catch_up(source_dir)


def test_load_error_is_reported_before_batch_is_merged(spark, tmp_path):
    source_dir = write_raw_tables(tmp_path / "in", web_orders=[{"tax_rate": "7%"}])
    orders = OrderMerge(spark, tmp_path / "out")
    with warnings.catch_warnings(
        action="error", category=LoadErrorWarning
    ), pytest.raises(LoadErrorWarning):
        orders.catch_up(source_dir)
    assert not orders.table.exists()


def test_incremental_run_writes_only_rows_changed_by_late_arriving_data(
    spark, tmp_path
):
    orders = [
        {"order_id": i, "session_id": i, SYNCED_AT_COLUMN: "2025-06-30"}
        for i in range(50)
    ]
    source_dir = write_raw_tables(tmp_path / "in", web_orders=orders)
    table = OrderMerge(spark, tmp_path / "out")
    table.catch_up(source_dir)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    table.catch_up(source_dir)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    refund = {"order_id": "7", "is_refunded": "yes", SYNCED_AT_COLUMN: "2025-06-01"}
    write_raw_tables(
        source_dir,
        gd_returns=[refund],
        web_orders=[{**orders[8], SYNCED_AT_COLUMN: "2025-07-01"}],
    )
    result_df = table.catch_up(source_dir)
    assert (
        tuples(result_df.filter("changed_in = 2"), "order_id", "is_refunded_flag")
        == [("7", 1)]
        and result_df.count() == 50
    )
    new_files = (
        get_file_mtimes(tmp_path / "out/incremental/fact_order/table").keys()
        - mtimes_before.keys()
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1


def test_late_session_splits_shifts_or_removes_scd2_version(spark, tmp_path):
    history = DeviceHistory(spark, tmp_path / "out")

    def apply_batch(batch_id, **os_by_day):
        rows = [
            {
                "session_id": batch_id,
                "client_id": "c",
                "session_at": f"2024-01-0{day[-1]}",
                "os": os,
            }
            for day, os in os_by_day.items()
        ]
        history.apply(
            load_shop(
                spark, write_raw_tables(tmp_path / str(batch_id), web_sessions=rows)
            ),
            batch_id,
        )
        return [
            (start.day, end and end.day, os)
            for start, end, os in tuples(history.read(), "valid_from", "valid_to", "os")
        ]

    assert apply_batch(1, day1="a", day5="a", day9="b") == [(1, 9, "a"), (9, None, "b")]
    assert apply_batch(2, day3="x", day7="b") == [
        (1, 3, "a"),
        (3, 5, "x"),
        (5, 7, "a"),
        (7, None, "b"),
    ]
    assert apply_batch(3, day3="a") == [(1, 7, "a"), (7, None, "b")]


def test_orders_with_null_id_are_quarantined(spark, tmp_path):
    source_dir = write_raw_tables(
        tmp_path / "in", web_orders=[{"order_id": 1}, {"state": "North"}]
    )
    orders = LatestOrders(spark, tmp_path / "out")
    assert tuples(orders.catch_up(source_dir), "order_id") == [(1,)]
    assert tuples(orders.set_aside(), "state", SYNCED_AT_COLUMN) == [
        ("North", datetime(2024, 6, 1))
    ]
