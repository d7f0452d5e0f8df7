"""Evaluate models on a time-based holdout. Data after the cutoff must not leak into training."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    write_raw_tables,
    sample_dir,
    tuples,
)
from tillhouse.learning.anomalies import order_anomaly_scores
from tillhouse.learning.classifier import Classifier
from tillhouse.learning.propensity import (
    client_repurchase_model,
    order_return_model,
    session_conversion_model,
)
from tillhouse.learning.recommendations import (
    BASE_INTEREST,
    SMALL_CATEGORY_SHARE,
    recommend_unseen_items,
    item_recommendations,
)
from tillhouse.learning.segments import client_segments
from tillhouse.plain_sql import plain_sql
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import SOURCE_COLUMNS

SESSION_LABELS_SQL = f"""
    SELECT session_id, EXISTS (FROM web_orders WHERE session_id::VARCHAR = visit.session_id)::INTEGER AS label,
           add_to_cart_events, session_at_ts >= '2025-04-01' AS is_scored
    FROM ({plain_sql("fact_session")}) visit WHERE session_id IS NOT NULL AND session_at_ts IS NOT NULL"""
ORDER_LABELS_SQL = f"""
    SELECT order_id, EXISTS (FROM gd_returns WHERE order_id = placed.order_id)::INTEGER AS label,
           order_at_ts >= '2025-03-01' AS is_scored
    FROM ({plain_sql("fact_order")}) placed WHERE order_id IS NOT NULL AND order_at_ts < '2025-06-01'"""
BUYER_LABELS_SQL = f"""
    SELECT client_id, bool_or(order_at_ts::DATE BETWEEN '2025-04-01' AND '2025-06-30')::INTEGER AS label,
           true AS is_scored,
           DATE '2025-04-01' - max(order_at_ts::DATE) FILTER (order_at_ts < '2025-04-01') AS recency_days
    FROM ({plain_sql("known_orders")}) GROUP BY client_id HAVING recency_days IS NOT NULL"""


@pytest.fixture(scope="module")
def large():
    return sample_dir("sf0.1")


def copy_sources_excluding(source_dir, target_dir, **predicates):
    """Copy the source tables, excluding rows that match each table's SQL predicate."""
    conn = connect_duckdb(source_dir)
    for table in SOURCE_COLUMNS:
        conn.sql(
            f"FROM {table} WHERE ({predicates.get(table, 'false')}) IS NOT TRUE"
        ).write_parquet(f"{target_dir}/{table}.parquet")
    return str(target_dir)


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


def join_scores_with_labels(scores_df, source_dir, labels_sql):
    """Assert that exactly the expected rows are scored, then return the labeled scores and the training base rate."""
    scores_pdf = pd.DataFrame(scores_df.collect(), columns=scores_df.columns)
    labels_pdf = connect_duckdb(source_dir).sql(labels_sql).df()
    columns = [name for name in scores_df.columns if name != "score"]
    assert_same_rows(
        scores_pdf[columns].values.tolist(),
        labels_pdf[labels_pdf.is_scored][columns].values.tolist(),
    )
    assert scores_pdf.score.between(0, 1).all()
    return (
        scores_pdf[[columns[0], "score"]].merge(labels_pdf),
        labels_pdf[~labels_pdf.is_scored].label.mean(),
    )


def test_conversion_model_beats_cart_event_baseline(spark, sample):
    pdf, base_rate = join_scores_with_labels(
        session_conversion_model(spark, sample), sample, SESSION_LABELS_SQL
    )
    assert area_under_curve(pdf.label, pdf.score) >= area_under_curve(
        pdf.label, pdf.add_to_cart_events
    )
    assert log_loss(pdf.label, pdf.score) <= 0.8 * log_loss(pdf.label, base_rate)


def test_return_model_beats_base_rate(spark, large):
    pdf, base_rate = join_scores_with_labels(
        order_return_model(spark, large), large, ORDER_LABELS_SQL
    )
    assert area_under_curve(pdf.label, pdf.score) >= 0.6
    assert log_loss(pdf.label, pdf.score) < log_loss(pdf.label, base_rate)


def test_return_model_does_not_overfit_small_dataset(spark, sample):
    pdf, base_rate = join_scores_with_labels(
        order_return_model(spark, sample), sample, ORDER_LABELS_SQL
    )
    assert log_loss(pdf.label, pdf.score) <= 1.05 * log_loss(pdf.label, base_rate)


def test_large_cart_tokens_are_not_duplicated_per_order(spark, tmp_path):
    """Duplicating the cart's tokens for each order in this session would produce 200 million tokens."""
    item_names = [
        "".join(letters) for letters in product("abcdefghijklmnopq", repeat=3)
    ]
    order_dates = ("2025-01-01", "2025-04-01")
    source_dir = write_raw_tables(
        tmp_path,
        web_item_views=[
            {"session_id": 1, "item_name": name, "add_to_cart_quantity": 1}
            for name in item_names
        ],
        web_orders=[
            {"order_id": i, "session_id": 1, "order_at": order_dates[i % 2]}
            for i in range(40_000)
        ],
        gd_returns=[{"order_id": str(i)} for i in range(10_000)],
    )
    assert [
        score for (score,) in tuples(order_return_model(spark, source_dir), "score")
    ] == pytest.approx([0.25] * 20_000, abs=0.01)


def test_repurchase_model_is_comparable_to_recency_baseline(spark, sample):
    pdf, _ = join_scores_with_labels(
        client_repurchase_model(spark, sample), sample, BUYER_LABELS_SQL
    )
    assert (
        area_under_curve(pdf.label, pdf.score)
        >= area_under_curve(pdf.label, -pdf.recency_days) - 0.03
    )
    assert log_loss(pdf.label, pdf.score) <= 0.95 * log_loss(
        pdf.label, pdf.label.mean()
    )


@pytest.mark.parametrize(
    "job, labels",
    [
        (session_conversion_model, SESSION_LABELS_SQL),
        (order_return_model, ORDER_LABELS_SQL),
        (client_repurchase_model, BUYER_LABELS_SQL),
    ],
    ids=["sessions", "orders", "buyers"],
)
def test_models_score_expected_rows_for_malformed_and_empty_input(
    spark, broken, empty, job, labels
):
    results = run_concurrently(
        spark, [lambda: job(spark, broken), lambda: job(spark, empty)]
    )
    join_scores_with_labels(results[0], broken, labels)
    assert results[1].isEmpty()


def test_model_trained_on_single_class_scores_after_reload(spark, tmp_path):
    df = spark.range(20).selectExpr("0 AS label", "id / 20 AS size", "'red' AS colour")
    Classifier(spark, "trial", tmp_path).fit(df, ["size", "colour"])
    assert all(
        0 < row.score < 0.3
        for row in Classifier(spark, "trial", tmp_path).score(df).collect()
    )


def count_recommendation_hits(recommendations_df, source_dir):
    """Validate the recommendations and return the hit counts for the model and a popularity baseline."""
    query = """SELECT DISTINCT client, item_name, item_view_at < '2025-04-01'
               FROM web_item_views JOIN (SELECT session_id, min(client_id) AS client FROM web_sessions GROUP BY ALL)
               USING (session_id)"""
    views = [
        view
        for view in connect_duckdb(source_dir).sql(query).fetchall()
        if None not in view
    ]
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for client, item, is_history in views:
        (history if is_history else holdout)[client].add(item)
    viewer_counts = Counter(item for items in history.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    for client, *recommendation in tuples(recommendations_df):
        recommendations[client].append(recommendation)

    hits = baseline_hits = 0
    assert recommendations.keys() <= history.keys()
    for client, seen_items in history.items():
        baseline_items = [
            item
            for item in popular_items[: len(seen_items) + 10]
            if item not in seen_items
        ][:10]
        ranks, items, scores = (
            zip(*recommendations[client]) if recommendations[client] else ((), (), ())
        )
        assert list(ranks) == list(range(1, len(baseline_items) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(
            {item for item in items if item in viewer_counts and item not in seen_items}
        ) == len(baseline_items)
        hits += len(holdout[client].intersection(items))
        baseline_hits += len(holdout[client].intersection(baseline_items))
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, large):
    hits, baseline_hits = count_recommendation_hits(
        item_recommendations(spark, large), large
    )
    assert hits >= 1.1 * baseline_hits


def test_top_unseen_items_match_brute_force_scoring(spark):
    rng = random.Random(8)
    viewer_counts = sorted((rng.randrange(1, 40) for _ in range(1500)), reverse=True)
    departments = [rng.choice([0, 0, 1, 2, 3, 10 + item]) for item in range(1500)]
    history = {
        str(size): set(rng.sample(range(1500), size))
        for size in (1, 2, 9, 200, 1400, 1497, 1500)
    }
    history["the most popular"] = set(range(1100))
    department_totals = Counter()
    for department, viewer_count in zip(departments, viewer_counts):
        department_totals[department] += viewer_count

    expected, total = [], sum(viewer_counts)
    for client, seen_items in history.items():
        seen_counts = Counter(departments[item] for item in seen_items)
        interests = [
            BASE_INTEREST
            + seen_counts[dept]
            / (department_totals[dept] / total + SMALL_CATEGORY_SHARE)
            for dept in departments
        ]
        scores = sorted(
            (-interests[item] * viewer_counts[item] / total, item)
            for item in set(range(1500)) - seen_items
        )
        expected += [
            (client, rank, str(item), -score)
            for rank, (score, item) in enumerate(scores[:10], start=1)
        ]

    items = [
        (str(item), viewer_counts[item], item, departments[item])
        for item in range(1500)
    ]
    interactions = [
        (client, str(item))
        for client, seen_items in history.items()
        for item in seen_items
    ]
    result_df = recommend_unseen_items(
        spark.createDataFrame(interactions, "client_id string, item_name string"),
        spark.createDataFrame(
            items, "item_name string, audience long, item long, department long"
        ),
        10,
    )
    assert_same_rows(result_df.collect(), expected)


def test_recommendations_fill_top_k_when_possible_and_are_overwritten_on_rerun(
    spark, broken, empty, tmp_path
):
    count_recommendation_hits(item_recommendations(spark, broken, tmp_path), broken)
    assert item_recommendations(spark, empty, tmp_path).isEmpty()


def test_segment_clusters_are_compact_and_converged(spark, sample):
    pdf = client_segments(spark, sample).toPandas()
    features = np.log1p(
        pdf[["recency_days", "order_count", "net_revenue"]]
        .astype(float)
        .clip(lower=0)
        .values
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert distances[range(len(pdf)), pdf.segment].sum() <= 0.36 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_every_buyer_gets_a_segment(spark, any_shop):
    assert_matches_sql(
        client_segments(spark, any_shop)
        .filter("segment BETWEEN 0 AND 4")
        .drop("segment"),
        "buyers",
        any_shop,
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    # The payment tokens and addresses are synthetic.
    injected_anomalies = {3: "value", 47: "timing", 88: "payment", 121: "address"}
    sessions, orders, views = [], [], []
    for i in range(200):
        client = i // 20
        anomaly = injected_anomalies.get(i)
        sessions.append({"session_id": i, "client_id": str(client)})
        views.append(
            {
                "session_id": i,
                "add_to_cart_quantity": 1,
                "price_per_unit": 5000 if anomaly == "value" else 90 + i % 20,
            }
        )
        orders.append(
            {
                "order_id": i,
                "session_id": i,
                "order_at": datetime(
                    2025, 1, 1 + i % 20, 3 if anomaly == "timing" else 19
                ),
                "payment_info": (
                    "token-stolen" if anomaly == "payment" else f"token-{client}"
                ),
                "shipping_address": (
                    f"{i} Gift Lane"
                    if anomaly == "address" or client == 9
                    else f"{client} Home Street"
                ),
            }
        )
    scores_df = order_anomaly_scores(
        spark,
        write_raw_tables(
            tmp_path, web_sessions=sessions, web_orders=orders, web_item_views=views
        ),
    )
    assert {
        int(order_id): reason
        for order_id, reason in tuples(
            scores_df.filter("score > 1"), "order_id", "main_reason"
        )
    } == injected_anomalies


def test_every_order_gets_a_finite_anomaly_score(spark, any_shop):
    order_ids = (
        connect_duckdb(any_shop)
        .sql(
            "SELECT DISTINCT order_id::VARCHAR FROM web_orders WHERE order_id IS NOT NULL"
        )
        .fetchall()
    )
    assert tuples(
        order_anomaly_scores(spark, any_shop).filter("score BETWEEN 0 AND 1E9"),
        "order_id",
    ) == sorted(order_ids)
