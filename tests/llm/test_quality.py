import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_clean_text,
    sample_rows,
    table,
    words,
)
from tests.support import assert_same_rows, tuples
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.quality import assess_quality, drop_low_quality
from tillhouse.llm.queries import quality_verdicts
from tillhouse.plain_sql import plain_sql


def test_base_signals_match_reference_sql(spark):
    phrase = " ".join(words("twice", 5))
    boundary_texts = [
        f"{phrase} {' '.join(words(1, count))} {phrase}" for count in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(" ".join(words(2, count)) for count in (9, 10)),
        "a a a a a a <b> #1 & 5%",
    ]
    rows = [
        *sample_rows("documents", "doc_id", "text")[:300],
        *enumerate(texts, start=10_000),
    ]
    connection = duckdb.connect()
    connection.register("documents", table(rows, "doc_id long, text string"))
    expected = connection.sql(plain_sql("base_quality_signals"))
    assessed_df = assess_quality(make_df(spark, rows)).rows
    assert_same_rows(
        assessed_df.select(expected.columns).collect(), expected.fetchall()
    )
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, sample):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, sample).collect()}
    # About a third of the toxic samples contain no English insult, which caps the recall of a word list.
    toxic_labels = dict(sample_rows("labels", "doc_id", "toxic"))
    flagged_labels = [
        label for doc_id, label in toxic_labels.items() if verdicts[doc_id].abusive
    ]
    assert all(flagged_labels) and len(flagged_labels) >= 0.6 * sum(
        toxic_labels.values()
    )
    labelled_rows = [
        (verdicts[doc_id], quality_label)
        for doc_id, quality_label in sample_rows("labels", "doc_id", "quality")
    ]
    for label in (0, 1):
        matches = [
            row.kept == quality_label
            for row, quality_label in labelled_rows
            if quality_label == label and not row.base_failed
        ]
        assert len(matches) > 10 and sum(matches) >= 0.97 * len(matches)


def test_keeps_document_with_one_negative_vote_and_drops_those_with_several(spark):
    unpunctuated_text = generate_clean_text("list", 8, 12).replace(".", "")
    junk_texts = [" | ".join(words(seed, 80)) for seed in range(10)]
    docs_df = make_df(
        spark,
        enumerate(
            [
                unpunctuated_text,
                *junk_texts,
                *(generate_clean_text(seed, 3) for seed in range(60)),
            ]
        ),
    )
    assessed_df = assess_quality(docs_df).rows
    assert tuples(assessed_df.filter("doc_id = 0"), "objections", "kept") == [
        (["unfinished_lines"], True)
    ]
    assert tuples(drop_low_quality(docs_df), "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(11, 71)),
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_df(
        spark,
        (
            (seed, generate_clean_text(seed, 1 + seed % 4, 12 + seed % 50))
            for seed in range(400)
        ),
    )
    assert drop_low_quality(docs_df).count() == 400


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = random.Random(0)
    accuracy_on_good = [0.95, 0.9, 0.8, 0.7, 0.9]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.7, 0.4]

    def generate_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        accuracies = accuracy_on_good if true_label == 1 else accuracy_on_bad
        return [
            (
                0
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    votes_df = make_df(
        spark, ((generate_votes(),) for _ in range(30_000)), "votes array<int>"
    )
    model = fit_label_model(votes_df, F.col("votes"), 5, prior_share=0)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )
