import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_clean_text, sample_rows
from tests.support import sort_rows, tuples
from tillhouse.llm.line_runs import remove_repeated_lines, winnow
from tillhouse.llm.queries import line_dedup


def brute_force_line_dedup(rows, min_run=3, unit_chars=100):
    seen_runs = set()
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        removed_indices = set()
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, min(start + min_run, len(non_blank_lines)) + 1):
                indices, run = zip(*non_blank_lines[start:end])
                if (
                    run in seen_runs
                    and sum(1 + len(line) // unit_chars for line in run) >= min_run
                ):
                    removed_indices.update(indices)
                seen_runs.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, None if text is None else deduped_text, len(removed_indices)


def test_sample_matches_brute_force(spark, sample):
    rows = sample_rows("documents", "doc_id", "text")
    assert tuples(line_dedup(spark, sample)) == sort_rows(brute_force_line_dedup(rows))


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_finds_all_duplicate_runs_in_low_cardinality_lines(spark, min_run):
    rng = random.Random(min_run)
    line_choices = [
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "e",
        "",
        "long line",
        "a much longer line",
    ]
    texts = [
        "\n".join(rng.choices(line_choices, k=rng.randrange(14))) for _ in range(80)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, "same\n" * 20_000]))
    result_df = remove_repeated_lines(make_df(spark, rows), min_run, unit_chars=8)
    assert tuples(result_df) == sort_rows(
        brute_force_line_dedup(rows, min_run, unit_chars=8)
    )


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    shared_text = "one\ntwo\nthree"
    duplicate_row_text = "four\nfive\nsix"
    rows = [
        (None, shared_text),
        (1, f"{shared_text}\nmore"),
        (2, duplicate_row_text),
        (2, duplicate_row_text),
        (3, f"{generate_clean_text(0)}\nx"),
        (3, f"{generate_clean_text(0)}\ny"),
    ]
    actual = tuples(remove_repeated_lines(make_df(spark, rows)))
    assert actual[:4] == [
        (None, shared_text, 0),
        (1, "more", 3),
        (2, duplicate_row_text, 0),
        (2, duplicate_row_text, 0),
    ]
    assert sorted(n_removed for _, _, n_removed in actual[4:]) == [0, 1]


def test_winnowing_selects_about_half_the_lines_and_covers_every_window(spark):
    docs = make_df(spark, [(0, "\n".join(map(str, range(4000))))])
    positions = [position for (position,) in tuples(winnow(docs, 3, 100), "position")]
    assert len(positions) == pytest.approx(2000, rel=0.1)
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 4000])
        )
        <= 3
    )
