from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.support import connect_duckdb, tuples
from tillhouse.dates import TODAY
from tillhouse.plain_sql import plain_sql
from tillhouse.sketches.active_clients import (
    approx_active_clients,
    estimate_clients_between,
    build_daily_sketches,
    estimate_rolling_clients,
    get_sketch_table,
)
from tillhouse.sketches.heavy_hitters import (
    SKETCHES_PER_MERGE,
    approx_heavy_hitters,
    find_heavy_hitters,
)
from tillhouse.sketches.order_values import (
    QUANTILES,
    approx_order_value_quantiles,
    estimate_value_quantiles,
)


def test_low_cardinality_client_counts_are_exact_and_stored_sketches_are_queryable(
    spark, any_shop, tmp_path
):
    clients_by_day = defaultdict(list)
    query = f"SELECT session_at_ts::DATE AS day, client_id FROM ({plain_sql('timed_sessions')}) WHERE day <= '{TODAY}'"
    for day, client in (
        connect_duckdb(any_shop).sql(f"{query} AND client_id IS NOT NULL").fetchall()
    ):
        clients_by_day[day].append(client)

    def count_clients(end_date, window_days):
        return len(
            {
                client
                for offset in range(window_days)
                for client in clients_by_day.get(end_date - timedelta(offset), [])
            }
        )

    days = (
        [
            min(clients_by_day) + timedelta(offset)
            for offset in range((max(clients_by_day) - min(clients_by_day)).days + 1)
        ]
        if clients_by_day
        else []
    )
    expected = [
        (
            day,
            len(clients_by_day.get(day, [])),
            count_clients(day, 1),
            count_clients(day, 7),
            count_clients(day, 28),
        )
        for day in days
    ]
    assert tuples(approx_active_clients(spark, any_shop, tmp_path)) == expected
    last_year_df = estimate_clients_between(
        get_sketch_table(spark, tmp_path).read(), date(2024, 1, 1), date(2024, 12, 31)
    )
    assert last_year_df.first().clients == count_clients(date(2024, 12, 31), 366)


def test_high_cardinality_estimates_are_accurate_and_ignore_row_order_and_duplicates(
    spark,
):
    sessions = spark.range(300_000).selectExpr(
        "string(id % 250000) AS client_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id div 100000) AS session_at_ts",
    )
    estimates = tuples(
        estimate_rolling_clients(build_daily_sketches(sessions)).drop("session_rows")
    )
    assert [row[1] for row in estimates] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row[2] for row in estimates] == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.03
    )
    shuffled_df = sessions.union(sessions.limit(999)).repartition(1)
    assert (
        tuples(
            estimate_rolling_clients(build_daily_sketches(shuffled_df)).drop(
                "session_rows"
            )
        )
        == estimates
    )


def assert_quantiles_within_tolerance(rows, values_by_month):
    assert {row.order_month for row in rows} == values_by_month.keys()
    for row in rows:
        sorted_values = sorted(values_by_month[row.order_month])
        assert (row.order_count, row.max_value) == (
            len(sorted_values),
            sorted_values[-1],
        ) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            assert row[name] in sorted_values
            assert (
                bisect_left(sorted_values, row[name])
                <= (quantile + 0.005) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, row[name])
                >= (quantile - 0.005) * len(sorted_values) - 1
            )


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_shop
):
    values_by_month = defaultdict(list)
    query = f"""SELECT date_trunc('month', order_at_ts)::DATE AS month, gross_item_revenue
                FROM ({plain_sql("fact_order")})"""
    for month, value in (
        connect_duckdb(any_shop)
        .sql(f"{query} WHERE order_id IS NOT NULL AND month IS NOT NULL")
        .fetchall()
    ):
        values_by_month[month].append(value)
        values_by_month[None].append(value)
    assert_quantiles_within_tolerance(
        approx_order_value_quantiles(spark, any_shop).collect(), values_by_month
    )


def test_quantiles_stay_within_tolerance_after_sketch_compression(spark):
    orders = spark.range(200_000).selectExpr(
        "id AS order_id",
        "TIMESTAMP_NTZ '2024-01-05' AS order_at_ts",
        "cast(abs(hash(id)) / 100 AS decimal(38,2)) AS gross_item_revenue",
    )
    values = [row[0] for row in orders.select("gross_item_revenue").collect()]
    assert_quantiles_within_tolerance(
        estimate_value_quantiles(orders).collect(),
        {None: values, date(2024, 1, 1): values},
    )


def test_heavy_hitters_are_detected_with_counts_within_tolerance(spark, any_shop):
    views = (
        connect_duckdb(any_shop)
        .sql("SELECT session_id::VARCHAR, item_name FROM web_item_views")
        .fetchall()
    )
    counts = Counter(
        key
        for view in views
        for key in zip(("session_id", "item_name"), view)
        if key[1] is not None
    )
    actual = approx_heavy_hitters(spark, any_shop).collect()
    assert {key for key, count in counts.items() if count >= 0.005 * len(views)} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.total_rows == len(views) and counts[row[:2]] >= 0.004 * len(views)
        assert abs(row.estimated_rows - counts[row[:2]]) <= 0.001 * len(views)


def test_heavy_hitter_at_exact_threshold_is_detected_in_long_tail_data(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 200 = 1 AND id < 790000 THEN -2 WHEN id % 10 <> 2 THEN id END"
    df = spark.range(1_000_000, numPartitions=SKETCHES_PER_MERGE + 100).selectExpr(
        f"{value_expr} AS value"
    )
    ((_, key, estimate, total),) = find_heavy_hitters(df, ["value"]).collect()
    assert (key, total) == ("-1", 1_000_000) and estimate == pytest.approx(
        5000, abs=1000
    )
