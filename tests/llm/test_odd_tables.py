"""Tests common to all operators: empty input, column name collisions, and which operators avoid Python workers."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tillhouse.llm
from tests.llm.support import make_df, generate_clean_text
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_runs import remove_repeated_lines
from tillhouse.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.url_templates import classify_urls

OPERATORS = {
    "extraction": extract_main_text,
    "licenses": scan_licenses,
    "lines": remove_repeated_lines,
    "urls": lambda df: classify_urls(df, F.col("doc_id") == 1),
    "simhash": drop_near_duplicates,
    "spans": remove_repeated_spans,
    "quality": lambda df: assess_quality(df).rows,
    "scores": lambda df: score_documents(
        df, fit_language_model(df, LanguageModelConfig(rounds=1))
    ),
    "leaks": lambda df: flag_contamination(
        df, df.withColumn("item_id", F.col("doc_id"))
    ),
}

# The operators' intermediate and output column names, plus names that need quoting.
INTERNAL_COLUMNS = "row version _key count fingerprint seed start cut signals votes shape directory tokens number a.b".split()
RESULT_COLUMNS = (
    "n_chars license kept spans score verdict HOST n_removed_lines contaminated".split()
)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_returns_same_schema_for_empty_input(spark, name):
    def run_operator(rows):
        input_df = make_df(
            spark,
            rows,
            "doc_id long, text string, url string, html string, path string",
        )
        extra_columns = {
            column: F.lit("theirs") for column in INTERNAL_COLUMNS + RESULT_COLUMNS
        } | {"tags": F.create_map(F.lit(1), F.lit(2))}
        return OPERATORS[name](input_df.withColumns(extra_columns))

    result_df = run_operator(
        [
            (
                1,
                generate_clean_text(1, 3),
                "http://a.org/1",
                f"<p>{generate_clean_text(1)}",
                "a/b",
            ),
            (None,) * 5,
        ]
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    passthrough_values = [
        [row[column] for column in (*INTERNAL_COLUMNS, "tags")]
        for row in result_df.collect()
    ]
    assert passthrough_values == [[*["theirs"] * len(INTERNAL_COLUMNS), {1: 2}]] * 2
    empty_df = run_operator([])
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize(
    "module", ["licenses", "line_runs", "quality", "label_model", "decontamination"]
)
def test_native_operators_do_not_use_python_workers(module):
    source = (Path(tillhouse.llm.__file__).parent / f"{module}.py").read_text(
        encoding="utf-8"
    )
    assert not re.search(
        r"udf|InArrow|InPandas|\.rdd|numpy|pandas|pyarrow|createDataFrame", source
    )
