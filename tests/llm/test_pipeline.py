import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, prepare_corpus, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_clean_text,
    table,
    words,
)
from tests.support import tuples
from tillhouse.cli import main
from tillhouse.jobs import discover_jobs
from tillhouse.llm import queries
from tillhouse.llm.queries import read_table
from tillhouse.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_clean_text("footer", 3, 8)
QUESTION = " ".join(words("question", 20))

TEXTS = {
    0: f"{generate_clean_text(0, 3)}\n{FOOTER}",
    1: f"{generate_clean_text(1, 3)}\n{FOOTER}",
    2: " | ".join(words("junk", 90)),
    3: generate_clean_text(3, 4),
    4: generate_clean_text(3, 4),
    5: generate_clean_text(3, 4).replace("\n", " ").lower(),
    6: f"{generate_clean_text(6, 3)} {QUESTION.replace(QUESTION.split()[9], 'changed')}.",
    7: None,
    **{doc_id: generate_clean_text(doc_id, 2) for doc_id in range(8, 30)},
}


def documents(texts):
    return [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        table(documents(TEXTS.items()), DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        table([(0, QUESTION)], "item_id long, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    remaining_ids = set(TEXTS)
    for (_, stage), removed_ids in zip(STAGES, [{2, 7}, {4}, {5}, {6}]):
        result_df = materialize(stage(spark, docs_df, corpus))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        remaining_ids = remaining_ids - removed_ids
        assert tuples(docs_df, "doc_id") == sorted(zip(remaining_ids))


def test_pipeline_outputs_token_ids_for_cleaned_texts(spark, corpus):
    rows = {row.doc_id: row for row in run(spark, corpus).collect()}
    expected = {doc_id: TEXTS[doc_id] for doc_id in (0, 3, *range(8, 30))} | {
        1: generate_clean_text(1, 3)
    }
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in rows.values()
    )
    assert all(row.n_chars == len(row.text) for row in rows.values())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    failing_stages = [(name, interrupt) for name, _ in STAGES]
    target = tmp_path / "out"
    monkeypatch.setattr("corpus_pipeline.STAGES", STAGES[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        prepare_corpus(spark, corpus, str(target))
    assert sorted(path.name for path in target.iterdir()) == [
        "1_quality_rules",
        "2_line_dedup",
    ]

    monkeypatch.setattr("corpus_pipeline.STAGES", failing_stages[:2] + STAGES[2:])
    report = prepare_corpus(spark, corpus, str(target)).collect()
    texts = pq.read_table(target / "5_bpe_encoding/documents.parquet")[
        "text"
    ].to_pylist()
    assert [row.documents for row in report] == [28, 27, 26, 25, len(texts)] and len(
        texts
    ) == 25
    assert report[-1].text_bytes == len("".join(texts).encode())
    with pytest.raises(FileExistsError, match="another input"):
        prepare_corpus(
            spark, str(shutil.copytree(corpus, tmp_path / "other")), str(target)
        )


@pytest.mark.parametrize("name, kept", list(zip(dict(STAGES), [4, 12, 9, 12, 12])))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, kept):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_clean_text(1, 2)),
        (20, generate_clean_text(2, 2)),
        (20, generate_clean_text(2, 2)),
        (21, generate_clean_text(3, 2000)),
    ]
    for rows, expected_count in ((edge_case_rows, kept), ([], 0)):
        colliding_columns = dict.fromkeys(
            ["row", "kept", "n_removed_lines", "version"], F.lit("theirs")
        )
        docs_df = make_df(spark, documents(rows), DOCUMENTS_SCHEMA).withColumns(
            colliding_columns
        )
        result_df = dict(STAGES)[name](spark, docs_df, corpus)
        assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert [row[5:9] for row in result_df.collect()] == [
            ("theirs",) * 4
        ] * expected_count


def test_operator_runs_from_cli(spark, corpus, tmp_path):
    assert (
        main(
            ["benchmark_leaks", corpus, "--output", str(tmp_path / "out")],
            discover_jobs(queries),
        )
        == 0
    )
    assert tuples(
        spark.read.parquet(str(tmp_path / "out")).filter("contaminated"), "doc_id"
    ) == [(6,)]
