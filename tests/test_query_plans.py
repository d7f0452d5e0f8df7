"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import write_raw_tables, tuples
from tillhouse.dates import TODAY
from tillhouse.incremental.marts import ClientMerge
from tillhouse.incremental.merging import materialize_distinct_keys
from tillhouse.marts.definitions import MARTS, build_mart
from tillhouse.marts.finance import (
    date_bounds,
    date_spine,
    finance_payroll_daily,
    finance_source_dates,
)
from tillhouse.marts.orders import (
    CHECKOUT_COLUMNS,
    build_order_revenues,
    build_order_table,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.staging.shop import load_shop


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_applies_between_aggregations_on_join_key(
    at_scale, capsys, nulls_match
):
    df = at_scale.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").count(), "key", nulls_match=nulls_match
    )
    result_df = joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize("name", MARTS)
def test_marts_use_only_equi_joins_and_no_python_udfs(at_scale, sample, capsys, name):
    plan = get_query_plan(build_mart(name, load_shop(at_scale, sample), TODAY), capsys)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["fact_order", "dim_sku", "dim_finance"])
def test_item_views_are_scanned_once_with_cart_filter_pushdown(
    at_scale, sample, capsys, name
):
    plan = get_query_plan(build_mart(name, load_shop(at_scale, sample), TODAY), capsys)
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "web_item_views" in line
    ]
    assert (
        "GreaterThanOrEqual(add_to_cart_quantity,0.5)" in scan
        and "item_view_at" not in scan
    )


def test_order_versions_are_partially_deduplicated_before_shuffle(
    at_scale, sample, capsys
):
    plan = get_query_plan(
        build_mart("fact_order", load_shop(at_scale, sample), TODAY), capsys
    )
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)


def test_order_revenues_prune_checkout_columns_and_match_order_table(
    at_scale, messy, capsys
):
    shop = load_shop(at_scale, messy)
    assert not any(
        name in get_query_plan(build_order_revenues(shop), capsys)
        for name in CHECKOUT_COLUMNS
    )
    assert tuples(build_order_revenues(shop)) == tuples(
        build_order_table(shop).drop(*CHECKOUT_COLUMNS)
    )


def test_small_batch_key_lookup_avoids_shuffling_history(
    spark, sample, tmp_path, capsys
):
    class PlanCapturingMerge(ClientMerge):
        def merge(self, batch_id, state, **kwargs):
            for size, keys in (("small", state.new), ("large", state.kept.read())):
                plans[size] = get_query_plan(
                    state.old_of(materialize_distinct_keys("session_id", keys)), capsys
                )

    session, plans = spark.newSession(), {}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    ClientMerge(session, tmp_path / "out").apply(load_shop(session, sample), 1)
    batch = write_raw_tables(
        tmp_path / "in", web_sessions=[{"session_id": 1, "client_id": "500"}]
    )
    PlanCapturingMerge(session, tmp_path / "out").apply(load_shop(session, batch), 2)
    assert "BroadcastHashJoin" in plans["small"] and "SortMergeJoin" in plans["large"]


def test_dim_client_scans_orders_at_most_twice(at_scale, sample, capsys):
    session = at_scale.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(
        build_mart("dim_client", load_shop(session, sample), TODAY), capsys
    )
    assert 1 <= len(re.findall("FileScan.*web_orders", plan)) <= 2


@pytest.mark.parametrize(
    "job", [date_bounds, date_spine, finance_payroll_daily, finance_source_dates]
)
def test_calendar_jobs_skip_item_views_returns_and_checkout_columns(
    at_scale, sample, capsys, job
):
    plan = get_query_plan(job(at_scale, sample), capsys)
    assert not any(
        name in plan for name in (*CHECKOUT_COLUMNS, "web_item_views", "gd_returns")
    )


def test_duplicate_hire_and_quit_join_fanout_is_balanced_across_partitions(
    at_scale, tmp_path
):
    sources = write_raw_tables(
        tmp_path,
        gd_hr_joins=[{"employee_id": 1}] * 700,
        gd_hr_quits=[{"employee_id": 1}] * 300,
    )
    partition_counts_df = (
        build_mart("dim_employee", load_shop(at_scale, sources), TODAY)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 210_000 and max(counts) < 2 * 210_000 / 32


def test_batch_filter_is_pushed_down_to_scan(at_scale, sample, capsys):
    plan = get_query_plan(
        load_shop(at_scale, sample).delivered(since=TODAY).orders, capsys
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(_fivetran_synced", plan)
