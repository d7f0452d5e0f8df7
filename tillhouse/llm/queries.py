"""Queries that apply each operator, with its production settings, to a full table in a corpus folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id, url, html)
and ``benchmark.parquet`` (item_id, text).
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairModel, decode, encode, load_model
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.expressions import let, null_to_empty
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_runs import remove_repeated_lines
from tillhouse.llm.lm_scoring import (
    fit_language_model,
    load_language_model,
    save_language_model,
    score_documents,
)
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls
from tillhouse.sources.parquet import source_path
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of a table in the corpus folder."""
    return spark.read.parquet(source_path(folder, table))


def load_tokenizer(path: str | None = None) -> BytePairModel:
    """Load the tokenizer from ``path``, defaulting to the standard tokenizer in ``$TOKENIZER_DIR``."""
    return load_model(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and boilerplate."""
    return extract_main_text(
        read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the static rules, falling back to its path template.

    The pages are unlabelled, so labels are derived from their content: a page is junk if symbols and exclamation marks
    make up over 3% of its visible text. Pages without text stay unlabelled.
    """
    visible_text = F.regexp_replace("html", _MARKUP_PATTERN, "")
    is_junk = let(
        visible_text,
        lambda text: F.try_divide(
            F.regexp_count(text, F.lit("[!#*$%&|]")), F.length(text)
        )
        > 0.03,
    )
    labelled = materialize(
        read_table(spark, source_dir, "pages").select(
            "page_id", "url", is_junk.alias("is_junk")
        )
    )
    return classify_urls(labelled, F.col("is_junk"), URL_RULES).drop("url", "is_junk")


def file_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect each licence in ``files.parquet`` (path, text): the file's own, or its nearest ancestor directory's."""
    return scan_licenses(read_table(spark, source_dir, "files"))


def repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remaining text.

    The last two columns report repeated passages of at least 50 words, including those too short to be removed.
    """
    total_bytes = F.octet_length(null_to_empty("text")).cast("long")
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda total, passage: total + passage["end"] - passage["start"],
    )
    return remove_repeated_spans(
        _read_document_texts(spark, source_dir), passage_words=50
    ).select(
        "doc_id",
        total_bytes.alias("n_bytes"),
        (total_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on 6/7 of the documents and return every document's model and unigram log10 probabilities."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)
    )
    docs = _read_document_texts(spark, source_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.token_count).cast("long").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def train_language_model(
    spark: SparkSession, source_dir: str, target: str
) -> DataFrame:
    """Train a language model on all documents, save it to the new folder ``target``, and return its word counts."""
    if Folder(spark, target).exists():
        raise FileExistsError(target)
    save_language_model(
        fit_language_model(_read_document_texts(spark, source_dir)), target
    )
    return load_language_model(spark, target).counts


def perplexities(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    """Compute each document's log10 probability and per-token perplexity under a saved language model."""
    scored = score_documents(
        _read_document_texts(spark, source_dir), load_language_model(spark, model)
    )
    return scored.selectExpr(
        "doc_id", "n_tokens", "score", "pow(10, -score / n_tokens) AS perplexity"
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents, keeping the first occurrence."""
    return remove_repeated_lines(_read_document_texts(spark, source_dir))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_document_texts(spark, source_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    model = load_tokenizer(tokenizer)
    round_trip = decode(encode(F.col("text"), model), model, keep_ids=True)
    digests = _token_digests(round_trip, len(model.token_bytes)).alias("digests")
    return (
        _read_document_texts(spark, source_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality signals, its probability of being good, and whether it is kept."""
    return assess_quality(
        _read_document_texts(spark, source_dir), carried=["doc_id"]
    ).rows


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with a few words changed."""
    return flag_contamination(
        _read_document_texts(spark, source_dir),
        read_table(spark, source_dir, "benchmark"),
    ).drop("text")


def _token_digests(round_trip: Column, vocab_size: int) -> Column:
    """Compute the count and digest of a struct's ``ids``, and the digest of its ``text``.

    This runs in the worker that produced the ids, because converting them to Spark rows costs as much as tokenizing.
    """

    def hash_strings(strings: pa.Array) -> pa.Array:
        return pa.array(
            [sha256(data).hexdigest() for data in strings.cast(pa.binary()).to_pylist()]
        )

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_string = pa.array(range(vocab_size)).cast(pa.string())
        for ids, texts in (batch.flatten() for batch in batches):
            id_strings = pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]),
                id_to_string.take(ids.flatten()),
            )
            fields = (
                ids.value_lengths().cast(pa.int64()),
                hash_strings(pc.binary_join(id_strings, ",")),
                hash_strings(texts),
            )
            yield pa.StructArray.from_arrays(
                fields, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return compute_digests(round_trip)


def _read_document_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")
