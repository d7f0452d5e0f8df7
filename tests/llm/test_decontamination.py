import random
import re
from itertools import combinations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_df, sample_rows, words
from tests.support import tuples
from tillhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)
from tillhouse.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    overlap_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_tokens = (item or "").split()
        window = min(13, len(item_tokens))
        for start in range(len(tokens) - window + 1 if window >= 8 else 0):
            for offset in range(len(item_tokens) - window + 1):
                mismatches = sum(
                    a != b
                    for a, b in zip(
                        tokens[start : start + window], item_tokens[offset:]
                    )
                )
                if mismatches <= {13: 2, 12: 1, 11: 1}.get(window, 0):
                    overlap_positions.update(range(start, start + window))
                    matched_ids.add(item_id)
    return bool(matched_ids), len(overlap_positions), min(matched_ids, default=None)


@pytest.mark.parametrize(
    "broadcast_seeds, crowded_seed", [(1_000_000, 500), (150, 500), (1_000_000, 0)]
)
def test_overlaps_match_brute_force_with_chunked_broadcast_and_hot_seeds(
    spark, monkeypatch, broadcast_seeds, crowded_seed
):
    monkeypatch.setattr("tillhouse.llm.decontamination.CROWDED_SEED", crowded_seed)
    rng = random.Random(0)
    items = [
        (length, " ".join(words(length, length)))
        for length in (0, 7, 8, 12, 13, 14, 30, 40)
    ] + [(99, None)]
    texts = list(EDGE_CASE_TEXTS)
    for i in range(250):
        passage = rng.choice(items[1:-1])[1].split()[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([12, 15, 99])
        ]
        passage = ["other" if rng.random() < i / 1000 else word for word in passage]
        texts.append(
            ", ".join([*words(-i, i % 3), *passage, *words(-i, i % 4)]).title()
        )
    docs = make_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, items * 2, BENCHMARK_SCHEMA)
    result_df = flag_contamination(docs, benchmark_df, OverlapConfig(), broadcast_seeds)
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        tuples(result_df.drop("text")) == expected
        and 50 < sum(row[1] for row in expected) < 200
    )


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    clean_df = drop_contaminated(
        make_df(spark, enumerate(texts)),
        make_df(spark, [(None, " ".join(item))], BENCHMARK_SCHEMA),
    )
    assert [substitutions[doc_id] for (doc_id,) in tuples(clean_df, "doc_id")] == list(
        combinations(range(13), 3)
    )


@pytest.mark.parametrize("crowded_seed", [500, 0])
def test_items_of_11_or_12_tokens_match_with_one_substitution_but_not_two(
    spark, monkeypatch, crowded_seed
):
    monkeypatch.setattr("tillhouse.llm.decontamination.CROWDED_SEED", crowded_seed)
    # The benchmark items and their modified copies are synthetic.
    items = {length: words(length, length) for length in (10, 11, 12)}
    cases = [
        (length, positions)
        for length in items
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(items[n]))
        for n, positions in cases
    ]
    benchmark_df = make_df(
        spark,
        [(length, " ".join(item)) for length, item in items.items()],
        BENCHMARK_SCHEMA,
    )
    contaminated_df = flag_contamination(
        make_df(spark, enumerate(texts)), benchmark_df
    ).filter("contaminated")
    expected = [
        (doc_id, n, n)
        for doc_id, (n, positions) in enumerate(cases)
        if len(positions) <= (n >= 11)
    ]
    assert (
        tuples(contaminated_df, "doc_id", "n_overlap_tokens", "first_item_id")
        == expected
    )


def test_checks_full_text_of_each_row_independently(spark):
    leaked_text = " ".join(words(1, 20))
    rows = [
        (1, "clean"),
        (1, leaked_text),
        (None, "clean"),
        (None, leaked_text),
        (2, "clean"),
        (2, "clean"),
    ]
    rows.append((3, " ".join([*words(2, 100_000), leaked_text])))
    clean_df = drop_contaminated(
        make_df(spark, rows), make_df(spark, [(0, leaked_text)], BENCHMARK_SCHEMA)
    )
    assert tuples(clean_df) == [
        (None, "clean"),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
    ]
    assert (
        drop_contaminated(
            make_df(spark, rows[:6]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 6
    )


def test_prefix_shared_by_all_items_and_documents_is_not_flagged(spark):
    def make_rows(label):
        return [
            (
                key,
                " ".join(words("opening", 8) + [f"{label}{key}x{i}" for i in range(6)]),
            )
            for key in range(600)
        ]

    items = make_rows("item")
    result_df = flag_contamination(
        make_df(spark, [*make_rows("doc"), (-1, items[7][1])]),
        make_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert tuples(
        result_df.filter("contaminated"), "doc_id", "n_overlap_tokens", "first_item_id"
    ) == [(-1, 14, 7)]


def test_flags_only_verbatim_leaks_in_sample(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(text) for (text,) in sample_rows("benchmark", "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id,)
        for doc_id, text in sorted(texts.items())
        if any(item in text for item in items)
    ]
    assert (
        expected
        and tuples(benchmark_leaks(spark, sample).filter("contaminated"), "doc_id")
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111", "1110010111"))


def test_rejects_masks_that_could_miss_an_inexact_short_item_match():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(min_inexact_tokens=10)
