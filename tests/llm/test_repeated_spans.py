import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_clean_text,
    sample_rows,
    table,
    words,
)
from tests.support import sort_rows, tuples
from tillhouse.llm.queries import repeated_spans
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.spilling import Workspace


def brute_force_repeated_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[offset : offset + window])
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if hash_counts[hash(text[offset : offset + window])] > 1:
                mask[offset : offset + window] = b"x" * window
        retained_bytes = b"".join(
            text[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", mask)
        ], retained_bytes


def brute_force_repeated_passages(rows, window):
    texts = [(text or "").encode() for _, text in rows]

    def hash_passages(text):
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        tokens = tuple(match[0] for match in matches)
        for index in range(len(matches) - window + 1):
            yield hash(tokens[index : index + window]), matches[index].start(), matches[
                index + window - 1
            ].end()

    hash_counts = Counter(
        passage_hash for text in texts for passage_hash, _, _ in hash_passages(text)
    )
    for text in texts:
        mask = bytearray(len(text))
        for passage_hash, start, end in hash_passages(text):
            if hash_counts[passage_hash] > 1:
                mask[start:end] = b"x" * (end - start)
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_spans(make_df(spark, rows), window, **options)
    assert tuples(result_df, "doc_id", "spans", "kept") == sort_rows(
        brute_force_repeated_spans(rows, window)
    )


def assert_passages_match_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_spans(
        make_df(spark, rows), passage_words=window, **options
    )
    expected = zip(
        brute_force_repeated_spans(rows, 400),
        brute_force_repeated_passages(rows, window),
    )
    assert tuples(result_df, "doc_id", "spans", "kept", "passages") == sort_rows(
        (*span_row, passages) for span_row, passages in expected
    )


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(sample_rows("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, brute_force_repeated_spans(rows, 400)
        )
    ]
    passage_byte_counts = (
        sum(end - start for start, end in passages)
        for passages in brute_force_repeated_passages(rows, 50)
    )
    expected = [
        (*row, size, size > 0) for row, size in zip(expected, passage_byte_counts)
    ]
    assert tuples(repeated_spans(spark, sample)) == expected


def test_spans_at_length_threshold_and_document_boundaries(spark):
    too_short, exact_length, split_span = (
        "é" + "".join(words(seed, 70))[:length]
        for seed, length in enumerate([397, 398, 398])
    )
    long_text = " ".join(words("long", 30_000))
    texts = [
        f"1{too_short}1",
        f"2{too_short}2",
        exact_length,
        f"3{exact_length}3",
        split_span[:200],
        split_span[200:],
        split_span,
        "z" * 400,
        "y" * 401,
    ]
    texts += [long_text, long_text[65_300:65_900], "\0" * 900]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, generate_clean_text(1, 3)),
        (None, generate_clean_text(2, 3)),
        *[(99, generate_clean_text(3, 3))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window", [1, 12])
def test_external_sort_handles_repetitive_texts(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices(["a", "b", "ab" * 9], [9, 9, 1], k=doc_id)))
        for doc_id in range(70)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (70, "unique")],
        window,
        shard_bytes=5000,
        space=Workspace(1024, 256),
    )


def test_span_repeated_in_distinct_contexts_is_split_across_shards(spark):
    footer = "".join(words("footer", 12))
    rows = [
        (doc_id, footer[doc_id % 9 :].join(words(doc_id, 2))) for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, 60, shard_bytes=400)


def test_repeated_passage_below_removal_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage = " ".join(words("shared", 51))
    shorter_passage = " ".join(words("shorter", 49))
    texts = [
        f"{generate_clean_text(n, 2)} {n} {part} {n}"
        for n, part in enumerate(
            [passage, passage, shorter_passage, shorter_passage, ""]
        )
    ]
    pq.write_table(
        table(enumerate(texts), "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), size, size > 0)
        for doc_id, (text, size) in enumerate(zip(texts, [356, 356, 0, 0, 0]))
    ]
    assert tuples(repeated_spans(spark, str(tmp_path))) == expected


def test_passage_edge_cases(spark):
    too_short, exact_length, split_passage = (
        ["é\u00a0ß", "\0", *words(seed, count)]
        for seed, count in enumerate([47, 48, 48])
    )
    long_text = words("long", 66_000)
    word_lists = [
        ["1", *too_short, "1"],
        ["2", *too_short, "2"],
        exact_length,
        split_passage[:25],
        split_passage[25:],
        split_passage,
        ["z"] * 50,
        ["y"] * 51,
    ]
    texts = [
        " ".join(word_list)
        for word_list in (*word_lists, long_text, long_text[65_500:65_600])
    ]
    texts.append(" \t\r\n\x0b\x0c".join(["", "3", *exact_length, ""]))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, generate_clean_text(1, 3)),
        (None, generate_clean_text(2, 3)),
        *[(99, generate_clean_text(3, 3))] * 2,
    ]
    assert_passages_match_brute_force(spark, rows, 50)


def test_frequent_passages_are_sharded_and_externally_sorted(spark):
    rng = random.Random(0)
    footer = words("footer", 30)
    word_lists = [[f"a{n}", *footer[n % 13 :], f"z{n}"] for n in range(200)]
    word_lists += [
        rng.choices(["a", "b", "a b " * 9], [9, 9, 1], k=n) for n in range(70)
    ]
    rows = list(enumerate(" ".join(word_list) for word_list in word_lists))
    assert_passages_match_brute_force(
        spark, rows, 20, shard_bytes=2000, space=Workspace(1024, 256)
    )
