"""Exact substring deduplication using sharded suffix arrays (Lee et al., 2022).

A single suffix array over the whole corpus would run in one task. Instead, *windows* (substrings of the minimum match
length) are partitioned by content, so identical windows always land in the same shard. A window's *seed* is its
minimizer: the minimum hash over its fixed-length substrings. Consecutive windows usually share a seed and are grouped
into one *chunk*. The search has three steps:

1. Generate chunk metadata without the text. Discard chunks whose seed occurs only once, as they contain no repeats.
2. Deduplicate and count identical chunks, so a million copies of a page cost the same as one.
3. If any chunk is unresolved after counting, send one copy of each chunk with that seed to a shard. ``induced_sorting``
   sorts the shard's suffixes, and a window is repeated if its common prefix with an adjacent suffix covers the window.

A hot seed, whose distinct chunks exceed the shard size (e.g. a footer appearing in many contexts), is split by
re-chunking with longer seeds. The longest seed is the full window, which has only one distinct chunk.

The same algorithm finds repeated passages by using words as tokens instead of bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from os import SEEK_END
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    value_lengths,
    lengths_to_offsets,
    chunk_slices,
    run_starts,
    runs,
)
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    unpack_row,
    join_results,
)
from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.spilling import Workspace, open_spill_file
from tillhouse.llm.text_units import ByteTokenizer, Units, WordTokenizer
from tillhouse.operators.joins import lookup_join, semi_join, union_all
from tillhouse.storage.scratch import materialize, release

SHARD_BYTES = 4 << 20

_WINDOWS_PER_BATCH = 1 << 16
_WINDOWS_PER_CHUNK = 256
_TEXT_BYTES_PER_BATCH = 4 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR, _FIRST_SYMBOL = 1, 2
_SPAN_SCHEMA = "start int, end int"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    space: Workspace = Workspace(),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes from ``text``, returning every input row.

    Text is processed as UTF-8 bytes. A byte is removed if it belongs to a substring of that length that also occurs
    elsewhere in the input, including same-document and overlapping matches. All occurrences are removed. Adds the
    columns ``spans`` (maximal removed ranges, as ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes,
    which may begin or end inside a multi-byte character).

    A repeated passage of many short words may fall below ``min_bytes``. If ``passage_words`` is set, a second search
    adds ``passages``: the maximal byte ranges covered by repeated sequences of that many words, ignoring whitespace
    differences. These are offsets into the input text and do not affect what is removed.

    Null text is treated as empty. Every row counts as an occurrence, so duplicate rows match each other like any other
    copies. IDs may be null or duplicated. Chunks are considered equal if both of their 64-bit hashes match.
    """
    texts = select_with_key(
        docs, F.lit(0).alias("base"), F.col("text").cast("binary").alias("bytes")
    )
    span_dfs = [
        _find_repeated_spans(
            texts, ByteTokenizer, min_bytes, shard_bytes, space
        ).withColumn("is_cut", F.lit(True))
    ]
    if passage_words:
        span_dfs.append(
            _find_repeated_spans(
                texts, WordTokenizer, passage_words, shard_bytes, space
            ).withColumn("is_cut", F.lit(False))
        )

    def collect_spans(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.struct("start", "end"))))

    span_aggs = collect_spans(F.col("is_cut")).alias("spans"), collect_spans(
        ~F.col("is_cut")
    ).alias("passages")
    joined = join_results(
        docs, union_all(span_dfs).groupBy(*DOCUMENT_KEY).agg(*span_aggs)
    )
    joined = joined.withColumn(
        "cut", _remove_spans(F.col("row.text"), F.col("spans"), F.col("passages"))
    )
    output_columns = (
        ("spans", "kept", "passages") if passage_words else ("spans", "kept")
    )
    return unpack_row(joined, **{name: F.col("cut")[name] for name in output_columns})


def _find_repeated_spans(
    texts: DataFrame, unit: type[Units], window: int, shard_bytes: int, space: Workspace
) -> DataFrame:
    """Return possibly overlapping byte spans that cover all repeated sequences of ``window`` tokens."""
    span_dfs = []
    for seed_length in sorted({window - window // 2, window - window // 20, window}):
        spans, texts = _search_with_seed_length(
            texts, unit, window, seed_length, shard_bytes, space
        )
        span_dfs.append(spans)
        if texts is None:
            break
    return union_all(span_dfs)


def _search_with_seed_length(
    texts: DataFrame,
    unit: type[Units],
    window: int,
    seed_length: int,
    shard_bytes: int,
    space: Workspace,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the repeated spans found at this seed length, and the hot-seed chunks that need splitting (or None).

    Each row of ``texts`` holds the ``bytes`` starting at offset ``base`` of a document.
    """
    chunks = _find_candidate_chunks(texts, unit, window, seed_length)
    first_location = F.min(F.struct(*DOCUMENT_KEY, "base", "start", "end")).alias(
        "place"
    )
    distinct_chunks = materialize(
        chunks.groupBy("seed", "digest").agg(
            F.count("*").alias("copies"), first_location
        )
    )
    duplicate_chunks = semi_join(
        chunks, distinct_chunks.filter("copies > 1").select("seed", "digest")
    )

    chunk_size = F.expr("place.end - place.start")
    is_hot = (F.sum(chunk_size) > shard_bytes) & F.lit(seed_length < window)
    unresolved_seeds = (
        distinct_chunks.groupBy("seed")
        .agg(F.min("copies").alias("fewest"), is_hot.alias("is_hot"))
        .filter("fewest = 1")
    )
    chunk_locations = materialize(
        lookup_join(distinct_chunks, unresolved_seeds, "seed", "inner").select(
            "seed", "is_hot", "place"
        )
    )
    bytes_by_hot_flag = dict(
        chunk_locations.groupBy("is_hot").agg(F.sum(chunk_size)).collect()
    )
    fetched_chunks = materialize(
        _fetch_chunk_bytes(texts, chunk_locations.select("seed", "is_hot", "place.*"))
    )

    shards = _assign_shards(
        fetched_chunks.filter("NOT is_hot"),
        bytes_by_hot_flag.get(False, 0),
        shard_bytes,
    )
    find_spans = partial(_find_spans_in_shards, unit=unit, window=window, space=space)
    shard_spans = shards.mapInArrow(find_spans, _schema_with_key(texts, _SPAN_SCHEMA))
    spans = union_all(
        materialize(df.select(*DOCUMENT_KEY, "start", "end"))
        for df in (duplicate_chunks, shard_spans)
    )
    hot_chunks = (
        materialize(
            fetched_chunks.filter("is_hot").select(*DOCUMENT_KEY, "base", "bytes")
        )
        if bytes_by_hot_flag.get(True)
        else None
    )
    release(chunks, distinct_chunks, chunk_locations, fetched_chunks, texts)
    return spans, hot_chunks


def _schema_with_key(texts: DataFrame, columns_ddl: str) -> str:
    return ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in texts.select(*DOCUMENT_KEY).dtypes),
            columns_ddl,
        ]
    )


def _find_candidate_chunks(
    texts: DataFrame, unit: type[Units], window: int, seed_length: int
) -> DataFrame:
    """Return the location, ``seed`` and ``digest`` of every chunk whose seed occurs more than once."""
    schema = _schema_with_key(
        texts, f"base int, {_SPAN_SCHEMA}, seed long, digest long, occurrences int"
    )
    generate_chunks = partial(
        _generate_chunks, unit=unit, window=window, seed_length=seed_length
    )
    all_chunks = materialize(texts.mapInArrow(generate_chunks, schema))
    repeated_seeds = (
        all_chunks.groupBy("seed")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
        .select("seed")
    )
    candidates = materialize(semi_join(all_chunks.drop("occurrences"), repeated_seeds))
    release(all_chunks)
    return candidates


def _assign_shards(chunks: DataFrame, total_bytes: int, shard_bytes: int) -> DataFrame:
    """Partition and sort chunks by ``shard``, using smaller shards if there are too few to occupy all tasks."""
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = (
        max(
            total_bytes // shard_bytes,
            min(num_partitions - 1, 8 * total_bytes // shard_bytes),
        )
        + 1
    )
    sharded = chunks.select(
        *DOCUMENT_KEY,
        "base",
        "bytes",
        F.pmod(F.xxhash64("seed"), F.lit(num_shards)).cast("int").alias("shard"),
    )
    return sharded.repartitionById(
        min(num_shards, 4 * num_partitions), "shard"
    ).sortWithinPartitions("shard")


def _generate_chunks(
    batches: Iterable[pa.RecordBatch], unit: type[Units], window: int, seed_length: int
) -> Iterator[pa.RecordBatch]:
    chunker = _TextChunker(unit(), window, seed_length)
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["bytes"], _TEXT_BYTES_PER_BATCH)
    ):
        row_chunks = [
            (row, chunks)
            for row, text in enumerate(batch["bytes"].to_pylist())
            for chunks in chunker.cut(text or b"")
        ]
        if not row_chunks:
            continue
        rows = batch.select([*DOCUMENT_KEY, "base"]).take(
            np.concatenate(
                [np.full(chunks.shape[1], row) for row, chunks in row_chunks]
            )
        )
        start, end, seed, digest, occurrences = np.concatenate(
            [chunks for _, chunks in row_chunks], axis=1
        )
        start, end = (
            rows["base"].to_numpy() + offset.astype(np.int32) for offset in (start, end)
        )
        yield pa.record_batch(
            [*rows.columns, start, end, seed, digest, occurrences.astype(np.int32)],
            [*DOCUMENT_KEY, "base", "start", "end", "seed", "digest", "occurrences"],
        )


class _TextChunker:
    """Splits text into overlapping chunks so that each window belongs to exactly one chunk."""

    def __init__(self, units: Units, window: int, seed_length: int):
        self._units = units
        self._window = window
        self._seed_length = seed_length
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
        self._powers, self._inverses = (
            np.full(_WINDOWS_PER_BATCH + window, base, np.uint64).cumprod()
            for base in bases
        )
        self._places = np.arange(_WINDOWS_PER_BATCH + window, dtype=np.uint64)

    def cut(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield matrices with one column per chunk: start, end, seed, digest and seed occurrence count."""
        for start, end in self._units.sections(text, self._window, _WINDOWS_PER_BATCH):
            chunks = self._cut_section(text[start:end])
            chunks[:2] += start
            yield chunks

    def _cut_section(self, text: bytes) -> np.ndarray:
        token_hashes = self._units.hashes(text)
        prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
        np.cumsum(
            token_hashes * self._powers[1 : len(token_hashes) + 1], out=prefix_sums[1:]
        )
        rolling_hashes = (
            prefix_sums[self._seed_length :] - prefix_sums[: -self._seed_length]
        )
        rolling_hashes *= self._inverses[: len(rolling_hashes)]

        minimizers = rolling_hashes >> 32 << 32 | self._places[: len(rolling_hashes)]
        span = 1
        width = self._window - self._seed_length + 1
        while step := min(span, width - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = np.flatnonzero(run_starts(minimizers))
        seeds = rolling_hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)

        # In periodic text the same seed recurs every few bytes. Merge these chunks, up to a bounded length.
        first_indices = np.flatnonzero(
            run_starts(seeds) | run_starts(starts // min(width, _WINDOWS_PER_CHUNK))
        )
        occurrences = np.diff(first_indices, append=len(starts))
        starts, ends = starts[first_indices], np.append(
            starts[first_indices[1:]] + self._window - 1, len(token_hashes)
        )
        starts, ends = self._units.in_bytes(text, starts, ends)
        digests = [
            xxh3_64_intdigest(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(
            [
                starts,
                ends,
                seeds[first_indices],
                np.array(digests, np.uint64).view(np.int64),
                occurrences,
            ]
        )


def _fetch_chunk_bytes(texts: DataFrame, chunk_locations: DataFrame) -> DataFrame:
    """Return the requested chunks with their ``bytes``, setting ``base`` to each chunk's offset in its document."""
    chunks_by_text = chunk_locations.groupBy(*DOCUMENT_KEY, "base").agg(
        F.expr("collect_list(struct(seed, is_hot, start, end)) AS pieces")
    )
    return (
        lookup_join(
            texts, chunks_by_text, [*DOCUMENT_KEY, "base"], "inner", nulls_match=True
        )
        .select(*DOCUMENT_KEY, "base", "bytes", F.inline("pieces"))
        .selectExpr(
            *DOCUMENT_KEY,
            "seed",
            "is_hot",
            "start",
            "substring(bytes, start - base + 1, end - start) AS bytes",
        )
        .withColumnRenamed("start", "base")
    )


def _find_spans_in_shards(
    batches: Iterable[pa.RecordBatch], unit: type[Units], window: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[run] for batch in batches for run in runs(batch["shard"].to_numpy())
    )
    for _, shard in groupby(sub_batches, key=lambda batch: batch["shard"][0].as_py()):
        with open_spill_file() as spill_file:
            units = unit()
            text = space.zeros(_store(shard, units, spill_file) + 1, units.symbol_type)
            for chunks, offsets in _read_spilled_batches(spill_file):
                text[offsets[0] : offsets[-1]] = (
                    units.symbols(_concat_chunks(chunks, units)) + _FIRST_SYMBOL
                )
                text[offsets[1:] - 1] = _SEPARATOR
            repeat_mask = _repeated_suffix_mask(
                text, _FIRST_SYMBOL + units.alphabet, window, space
            )
            for chunks, offsets in _read_spilled_batches(spill_file):
                yield _mask_to_spans(
                    chunks,
                    units,
                    repeat_mask[offsets[0] : offsets[-1]],
                    offsets - offsets[0],
                    window,
                )


def _concat_chunks(chunks: pa.RecordBatch, units: Units) -> bytes:
    return units.gap.join([*chunks["bytes"].to_pylist(), b""])


def _store(
    batches: Iterable[pa.RecordBatch], units: Units, spill_file: BinaryIO
) -> int:
    """Spill a shard's chunks with a ``length`` column (token count plus one separator) and return the total length."""
    total_length = 0
    for batch in batches:
        lengths = [units.length(chunk) + 1 for chunk in batch["bytes"].to_pylist()]
        batch_with_lengths = batch.append_column(
            "length", pa.array(lengths, pa.int32())
        )
        with pa.ipc.new_stream(spill_file, batch_with_lengths.schema) as stream:
            stream.write(batch_with_lengths)
        total_length += sum(lengths)
    return total_length


def _read_spilled_batches(
    spill_file: BinaryIO,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each spilled batch with the offsets of its chunks in the shard's concatenated text."""
    file_size = spill_file.seek(0, SEEK_END)
    offset = spill_file.seek(0)
    while spill_file.tell() < file_size:
        for batch in pa.ipc.open_stream(spill_file):
            offsets = offset + lengths_to_offsets(batch["length"].to_numpy())
            offset = offsets[-1]
            yield batch, offsets


def _repeated_suffix_mask(
    text: np.ndarray, alphabet_size: int, window: int, space: Workspace
) -> np.ndarray:
    """Return a mask of suffixes whose longest common prefix (LCP) with an adjacent sorted suffix covers a window."""
    repeat_mask = space.zeros(len(text), bool)
    prev_position = 0
    for positions, lcp in sort_suffixes(text, alphabet_size, window, space):
        matches = np.flatnonzero(lcp == window)
        repeat_mask[positions[matches]] = repeat_mask[
            np.append(prev_position, positions)[matches]
        ] = True
        prev_position = positions[-1]
    return repeat_mask


def _mask_to_spans(
    chunks: pa.RecordBatch,
    units: Units,
    repeat_mask: np.ndarray,
    offsets: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Convert runs of repeated windows to document spans. A window must end before its chunk's separator."""
    in_bounds = np.arange(len(repeat_mask)) + window < np.repeat(
        offsets[1:], np.diff(offsets)
    )
    boundaries = np.flatnonzero(np.diff(repeat_mask & in_bounds, prepend=False))
    row_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
    shift = (
        chunks["base"].to_numpy()[row_indices]
        - lengths_to_offsets(value_lengths(chunks["bytes"]) + len(units.gap))[
            row_indices
        ]
    )
    byte_offsets = units.in_bytes(
        _concat_chunks(chunks, units), boundaries[::2], boundaries[1::2] + window - 1
    )
    doc_offsets = ((offset + shift).astype(np.int32) for offset in byte_offsets)
    return pa.record_batch(
        [*chunks.select(DOCUMENT_KEY).take(row_indices).columns, *doc_offsets],
        [*DOCUMENT_KEY, "start", "end"],
    )


def _remove_spans(text: Column, spans: Column, passages: Column) -> Column:
    """Return a struct of merged spans, the bytes outside them, and merged passages. Both arrays must be sorted."""

    def merge_spans(sorted_spans: list[dict] | None) -> list[dict]:
        merged = []
        for span in sorted_spans or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        return merged

    def remove_from_document(
        data: bytes, doc_spans: list[dict] | None, doc_passages: list[dict] | None
    ) -> dict:
        merged = merge_spans(doc_spans)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), len(data)],
        )
        remaining_bytes = b"".join(data[start:end] for start, end in gaps)
        return {
            "spans": merged,
            "kept": remaining_bytes,
            "passages": merge_spans(doc_passages),
        }

    @F.arrow_udf(
        f"spans array<struct<{_SPAN_SCHEMA}>>, kept binary, passages array<struct<{_SPAN_SCHEMA}>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        result_type = pa.struct(
            [("spans", spans_type), ("kept", pa.binary()), ("passages", spans_type)]
        )
        for texts, span_lists, passage_lists in batches:
            for row_slice in chunk_slices(texts, _TEXT_BYTES_PER_BATCH):
                rows = zip(
                    texts[row_slice].to_pylist(),
                    span_lists[row_slice].to_pylist(),
                    passage_lists[row_slice].to_pylist(),
                )
                yield pa.array(
                    [
                        remove_from_document(data or b"", *range_lists)
                        for data, *range_lists in rows
                    ],
                    result_type,
                )

    return remove_spans_udf(text.cast("binary"), spans, passages)
