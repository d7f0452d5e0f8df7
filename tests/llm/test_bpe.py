import cProfile
import os
import pstats
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_clean_text, sample_rows
from tests.support import tuples
from tillhouse.llm.bpe import BytePairModel, decode, encode, load_model
from tillhouse.llm.queries import TOKENIZER_FILE, bpe_round_trip, load_tokenizer


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def ids_of(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_sample_matches_reference_tokenizer(spark, sample, library):
    doc_ids, texts = zip(*sorted(sample_rows("documents", "doc_id", "text")))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(doc_ids, texts, ids_of(library, texts))
    ]
    assert tuples(bpe_round_trip(spark, sample)) == expected


def test_edge_case_and_long_texts_match_reference_and_round_trip(spark, model, library):
    long_word = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a <|endoftext|><|endoftext|> b <|endoftext",
        "=" * 100_001,
        " " * 999,
        long_word,
    ]
    encoded_df = make_df(spark, enumerate(texts)).select(
        "doc_id", encode(F.col("text"), model).alias("ids")
    )
    actual = tuples(encoded_df.withColumn("text", decode(F.col("ids"), model)))
    assert [row[1] for row in actual] == ids_of(library, texts)
    assert [row[2] for row in actual] == [text or "" for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" \n\t\x1c\x85\xa0'stlvea01.é"), min_size=1, max_size=5
    )
)
def test_arbitrary_texts_match_reference_tokenizer(model, library, texts):
    assert model.encode_batch(pa.array(texts, pa.binary())).to_pylist() == ids_of(
        library, texts
    )


def test_pretokenization_matches_reference_across_unicode(model, library):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 256])
        for i in range(0, len(code_points), 256)
    ]
    actual = model.encode_batch(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text[0]
        for text, ids, expected in zip(texts, actual, ids_of(library, texts))
        if ids != expected
    ] == []


def test_round_trip_plan_has_single_python_eval_node(spark, sample, capsys):
    bpe_round_trip(spark, sample).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("encoded(")
        == plan.count("decoded(")
        == 1
    )


def test_edge_case_digests_match_token_ids_and_decoded_text(
    spark, tmp_path, model, library
):
    docs = make_df(spark, enumerate(EDGE_CASE_TEXTS))
    decoded_df = docs.select(
        "doc_id",
        decode(encode(F.col("text"), model), model, keep_ids=True).alias("both"),
    )
    expected = [
        (doc_id, ids, EDGE_CASE_TEXTS[doc_id] or "")
        for doc_id, ids in enumerate(ids_of(library, EDGE_CASE_TEXTS))
    ]
    assert tuples(decoded_df.select("doc_id", "both.*")) == expected
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert tuples(bpe_round_trip(spark, tmp_path)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in expected
    ]


def test_python_call_count_does_not_scale_with_batch_size(model):
    def count_calls(copies):
        texts = pa.array(
            [generate_clean_text(1), "Où est l'été? It's 42°."] * copies, pa.binary()
        )
        with cProfile.Profile() as profile:
            model.decode_batch(model.encode_batch(texts))
        return pstats.Stats(profile).total_calls

    count_calls(1)
    assert count_calls(1000) < count_calls(1) + 100


def test_word_merges_are_cached_across_batches(model, library, monkeypatch):
    original_merge = BytePairModel._merge
    symbol_counts = []

    def merge_spy(self, symbols, is_last):
        symbol_counts.append(len(symbols))
        return original_merge(self, symbols, is_last)

    monkeypatch.setattr(BytePairModel, "_merge", merge_spy)
    texts = ["one two two", "one two three"]
    actual = [
        ids[0].as_py()
        for ids in model.encode_batches(pa.array([text], pa.binary()) for text in texts)
    ]
    assert actual == ids_of(library, texts) and symbol_counts == [
        len("one two"),
        len(" three"),
    ]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch, kind):
    monkeypatch.setattr("tillhouse.llm.bpe._BYTES_REMEMBERED", 2000)
    texts = [
        *(generate_clean_text(seed % 7, 2) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        "<|endof",
        "text|> it'",
        "s <|endoftext|>'s",
    ] * 2
    batches = (pa.array(texts, kind)[i : i + 4] for i in range(0, len(texts), 4))
    assert [
        ids for batch in model.encode_batches(batches) for ids in batch.to_pylist()
    ] == ids_of(library, texts)


def test_invalid_utf8_is_encoded_as_replacement_characters(model, library):
    # Synthetic text with deliberately invalid UTF-8.
    texts = [b"caf\xc3", b"\xa9 ok", b"\xed\xa0\x80 \xf4\x90\x80\x80\xff", b"fine"]
    expected = ids_of(library, [text.decode(errors="replace") for text in texts])
    assert model.encode_batch(pa.array(texts)).to_pylist() == expected


def test_decoding_invalid_id_sequences_matches_reference(spark, model, library):
    rng = random.Random(0)
    id_sequences = [
        [],
        [60_000, 13],
        *([rng.randrange(300) for _ in range(20)] for _ in range(50)),
    ]
    ids_df = make_df(
        spark,
        enumerate([None, [None, -1, 13], *id_sequences]),
        "number int, ids array<int>",
    )
    actual = [
        text
        for _, text in tuples(
            ids_df.select("number", decode(F.col("ids"), model).alias("text"))
        )
    ]
    assert actual == [
        "",
        ".",
        *library.decode_batch(id_sequences, skip_special_tokens=False),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_model(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
