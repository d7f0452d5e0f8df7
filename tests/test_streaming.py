from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.histories import (
    files_read,
    make_long_history,
    small_files_session,
    make_session_tables,
)
from tests.messy import generate_messy_tables, split_into_random_batches
from tests.support import assert_matches_sql, write_raw_tables, tuples
from tillhouse.jobs import all_jobs
from tillhouse.sources.declared import SYNCED_AT_COLUMN
from tillhouse.staging.load_errors import LoadErrorWarning
from tillhouse.storage.tables import Table
from tillhouse.streaming.browsing import stream_item_demand_hourly
from tillhouse.streaming.carts import stream_abandoned_carts
from tillhouse.streaming.expenses import stream_expenses_daily
from tillhouse.streaming.orders import stream_order_returns
from tillhouse.streaming.pauses import stream_sync_gaps
from tillhouse.streaming.running import STATE_STORE_CONF, TriggerConfig

STREAMING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith("tillhouse.streaming")
}

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends source rows and runs a job from its checkpoint."""
    return lambda job, **tables: job(
        spark, write_raw_tables(tmp_path / "in", **tables), tmp_path / "out"
    )


@pytest.mark.filterwarnings("ignore::tillhouse.staging.load_errors.LoadErrorWarning")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_independent_of_arrival_order_and_restarts(spark, tmp_path, name):
    tables = generate_messy_tables(6, load_errors=True)
    source_dir = write_raw_tables(tmp_path / "in")
    if name == "stream_order_client_lookup":
        write_raw_tables(source_dir, web_sessions=tables.pop("web_sessions"))
    first_batch, *remaining_batches = split_into_random_batches(tables, 3)
    STREAMING_JOBS[name](
        spark, write_raw_tables(source_dir, **first_batch), tmp_path / "out"
    )
    for batch in remaining_batches:
        write_raw_tables(source_dir, **batch)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, source_dir, tmp_path / "out", ONE_FILE_PER_BATCH),
        name,
        source_dir,
    )


@pytest.mark.parametrize(
    "name", ["stream_abandoned_carts", "stream_order_client_lookup"]
)
def test_small_batch_reads_one_file_per_key(spark, tmp_path, monkeypatch, name):
    session = small_files_session(spark)
    source_dir = write_raw_tables(tmp_path / "in", **make_long_history())
    STREAMING_JOBS[name](session, source_dir, tmp_path / "out")
    write_raw_tables(source_dir, **make_session_tables(77, "2024-06-02"))
    with files_read(monkeypatch) as scanned_files:
        result_df = STREAMING_JOBS[name](session, source_dir, tmp_path / "out")
    assert max(map(len, scanned_files.values())) == 1
    assert_matches_sql(result_df, name, source_dir)


@pytest.mark.parametrize(
    "name", ["stream_item_demand_hourly", "stream_order_client_lookup"]
)
def test_batch_replay_is_idempotent_after_failure_before_checkpoint_commit(
    feed, monkeypatch, tmp_path, name
):
    original_add = Table.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("power cut")

    feed(STREAMING_JOBS[name], **make_session_tables(1, "2024-06-01"))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Table, "add", add_then_fail)
        feed(STREAMING_JOBS[name], **make_session_tables(1, "2024-06-01"))
    assert_matches_sql(feed(STREAMING_JOBS[name]), name, tmp_path / "in")


def test_invalid_rows_are_quarantined(spark, tmp_path, feed):
    feed(
        stream_item_demand_hourly,
        web_item_views=[{"item_name": "untimed"}, {"item_view_at": "2024-06-01"}],
    )
    assert tuples(
        spark.read.parquet(f"{tmp_path}/out/streams/item_demand_hourly/untimed"),
        "item_name",
    ) == [("untimed",)]
    expenses = [
        {"expense_type": "hr", "expense_amount": amount} for amount in ("n/a", "5", "")
    ]
    with pytest.warns(LoadErrorWarning, match="n/a"):
        feed(stream_expenses_daily, gd_expenses=expenses)
    assert tuples(
        spark.read.parquet(f"{tmp_path}/out/streams/expenses_daily/unreadable"),
        "expense_amount",
    ) == [("n/a",)]


def test_return_stays_unmatched_until_order_arrives(feed):
    refund = {"order_id": "1", "is_refunded": "Yes"}
    assert tuples(feed(stream_order_returns, gd_returns=[refund]), "status") == [
        ("unmatched_return",)
    ]
    assert tuples(
        feed(stream_order_returns, web_orders=[{"order_id": 1}]), "status"
    ) == [("refunded",)]


def test_late_order_retracts_abandoned_cart(feed):
    cart = {
        "session_id": 1,
        "item_view_at": "2024-06-01 10:30",
        "add_to_cart_quantity": 2,
    }
    orders_outside_window = [
        {"session_id": 1, "order_at": ts}
        for ts in ("2024-06-01 10:29:59", "2024-06-01 11:30:01")
    ]
    assert tuples(
        feed(
            stream_abandoned_carts,
            web_item_views=[cart],
            web_orders=orders_outside_window,
        ),
        "units",
    ) == [(2,)]
    assert feed(
        stream_abandoned_carts,
        web_orders=[{"session_id": 1, "order_at": "2024-06-01 11:30"}],
    ).isEmpty()


def test_late_row_splits_sync_gap_and_open_gap_grows_without_new_data(
    spark, tmp_path, feed
):
    assert tuples(
        feed(
            stream_sync_gaps,
            web_orders=[
                {SYNCED_AT_COLUMN: "2025-06-27"},
                {SYNCED_AT_COLUMN: "2025-07-01"},
            ],
        ),
        "gap_hours",
    ) == [(96,)]
    assert tuples(
        feed(stream_sync_gaps, web_orders=[{SYNCED_AT_COLUMN: "2025-06-28"}]),
        "gap_hours",
        "status",
    ) == [(72, "warn")]
    next_day_df = stream_sync_gaps(
        spark, tmp_path / "in", tmp_path / "out", now=datetime(2025, 7, 3)
    )
    assert tuples(next_day_df, "gap_end", "gap_hours") == [
        (None, 48),
        (datetime(2025, 7, 1), 72),
    ]


def test_interval_trigger_processes_new_files_and_restores_spark_conf(spark, tmp_path):
    source_dir = write_raw_tables(tmp_path / "in", web_orders=[{"order_id": 1}])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_order_returns,
            spark,
            source_dir,
            tmp_path / "out",
            TriggerConfig(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_raw_tables(source_dir, web_orders=[{"order_id": 2}])
            query.processAllAvailable()
        finally:
            query.stop()
    assert tuples(future.result(), "order_id") == [("1",), ("2",)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
