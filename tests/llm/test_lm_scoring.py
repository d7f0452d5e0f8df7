import random
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_clean_text,
    sample_rows,
    table,
)
from tests.support import assert_same_rows, tuples
from tillhouse.llm.gru import END, Network
from tillhouse.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tillhouse.llm.queries import (
    language_model_scores,
    perplexities,
    read_table,
    train_language_model,
)
from tillhouse.plain_sql import plain_sql

HOLDOUT_SCHEMA = "doc_id long, text string, held_out boolean"


def unigram_scores(rows):
    connection = duckdb.connect()
    connection.register("documents", table(rows, HOLDOUT_SCHEMA))
    return connection.sql(plain_sql("unigram_scores")).fetchall()


@pytest.fixture
def tiny():
    network = Network(np.array([0, 1, 1, 2, 2, 2, 3], np.int16), hidden=4)
    weights = network.initial_weights(np.arange(1, 8)).astype(float)
    return network, weights + np.random.default_rng(0).normal(0, 0.4, len(weights))


def test_sample_base_scores_match_sql_and_model_beats_baseline_on_holdout(
    spark, sample
):
    rows = [
        (doc_id, text, crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    actual = language_model_scores(spark, sample).collect()
    assert_same_rows((row[:-1] for row in actual), unigram_scores(rows))
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_counts_are_exact_for_words_outside_broadcast_vocabulary(
    spark, broadcast_words
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["long" * 99] * 90,
        *(text for (text,) in sample_rows("documents", "text")[:30]),
    ]
    rows = [(doc_id, text, doc_id % 3 == 0) for doc_id, text in enumerate(texts)]
    docs = make_df(spark, rows, HOLDOUT_SCHEMA)
    model = fit_language_model(
        docs.filter("NOT held_out"),
        LanguageModelConfig(rounds=1, broadcast_words=broadcast_words),
    )
    scores_df = score_documents(docs, model)
    scores_df = scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.token_count),
        "base_score",
    )
    assert_same_rows(scores_df.collect(), unigram_scores(rows))


def test_invalid_utf8_words_are_counted_normally(spark):
    # Synthetic text with deliberately invalid UTF-8.
    rows = [(0, b"caf\xc3 caf\xc3 \xff"), (1, b"caf\xc3 caf\xc4")]
    docs = make_df(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    model = fit_language_model(docs.filter("doc_id = 0"), LanguageModelConfig(rounds=1))
    assert tuples(score_documents(docs, model), "doc_id", "n_tokens", "n_known") == [
        (0, 4, 4),
        (1, 3, 2),
    ]


def test_saved_model_matches_fitted_scores_and_is_not_overwritten(spark, tmp_path):
    rows = enumerate(
        [*EDGE_CASE_TEXTS, *(generate_clean_text(seed % 7, 3) for seed in range(20))]
    )
    pq.write_table(
        table(rows, "doc_id long, text string"), tmp_path / "documents.parquet"
    )
    corpus_dir = str(tmp_path)
    model_dir = str(tmp_path / "model")
    train_language_model(spark, corpus_dir, model_dir)
    with pytest.raises(FileExistsError):
        train_language_model(spark, corpus_dir, model_dir)
    docs = read_table(spark, corpus_dir, "documents")
    expected = tuples(
        score_documents(docs, fit_language_model(docs)), "doc_id", "score"
    )
    assert (
        tuples(perplexities(spark, corpus_dir, model_dir), "doc_id", "score")
        == expected
    )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    ordered = [f"w{i % 12}" for i in range(120)]
    shuffled = random.Random(0).sample(ordered, len(ordered))
    model = fit_language_model(
        make_df(
            spark, [(i, " ".join(ordered[: 60 + i % 60])) for i in range(300)]
        ).coalesce(2)
    )
    rows = [
        (0, " ".join(ordered)),
        (1, " ".join(shuffled)),
        (1, " ".join(shuffled)),
        (None, None),
    ]
    null_row, ordered_row, shuffled_row, duplicate_row = tuples(
        score_documents(make_df(spark, rows), model), "doc_id", "base_score", "score"
    )
    assert ordered_row[1] == pytest.approx(
        shuffled_row[1]
    ) and shuffled_row == pytest.approx(duplicate_row)
    assert (
        ordered_row[2] > 0.2 * ordered_row[1]
        and shuffled_row[2] < shuffled_row[1]
        and null_row[2] < 0
    )


def test_gradient_matches_finite_differences(tiny):
    network, weights = tiny
    ids = np.array([3, 1, 6, 4, END, 2, 5, END])
    lengths = np.array([5, 3])
    gradient, _ = network.gradient(
        weights, np.roll(ids, 1)[:, None], ids[:, None], np.zeros((4, 1))
    )
    # Skip the last feature of each of the seven embeddings because it is constant.
    for i in set(range(len(weights))) - set(range(4, 35, 5)):
        step = 1e-6 * np.eye(len(weights))[i]
        lower, upper = (
            network.log_likelihoods(weights + sign * step, ids, lengths).sum()
            for sign in (-1, 1)
        )
        assert gradient[i] == pytest.approx((lower - upper) / 2e-6, abs=1e-6)


def test_scores_are_independent_of_windowing_and_batching(tiny):
    network, weights = tiny
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 7, length), END)
        for length in (9000, 0, 5, *[700] * 40)
    ]
    batch_scores = network.log_likelihoods(
        weights, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    individual_scores = [
        network.log_likelihoods(weights, ids, np.array([len(ids)]))[0]
        for ids in sequences[:5]
    ]
    assert batch_scores[:5] == pytest.approx(individual_scores, rel=1e-12)


def test_next_token_probabilities_sum_to_one(tiny):
    network, weights = tiny
    prefix_log_prob = network.log_likelihoods(weights, np.array([3, 5]), np.array([2]))
    joint_log_probs = network.log_likelihoods(
        weights, np.ravel([[3, 5, token] for token in range(7)]), np.full(7, 3)
    )
    assert np.exp(joint_log_probs - prefix_log_prob).sum() == pytest.approx(1)
