"""Byte-level BPE encoding and decoding, with merge rounds vectorized in NumPy.

Each task pre-tokenizes its texts into words, deduplicates them and encodes only those not already cached. Their symbols
are stored in one flat array. Each round merges the lowest-ranked pair in every word, looks up the ranks of the new
pairs in the sorted pair keys, and removes finished words from the array. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_array_chunks, value_lengths, lengths_to_offsets
from tillhouse.llm.byte_words import build_char_class_table, word_starts

_NO_MERGE = np.iinfo(np.int32).max
_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20
_BYTES_REMEMBERED = 4 << 20
_SLOT_BITS = 20


@dataclass(frozen=True, eq=False, repr=False)
class BytePairModel:
    """Lookup tables for a byte-level BPE tokenizer. Pair keys store the left token id in the upper 32 bits."""

    id_of_byte: np.ndarray
    pair_keys: np.ndarray
    """Sorted keys of all mergeable pairs, followed by a sentinel larger than any key."""
    pair_ranks: np.ndarray
    id_of_merge: np.ndarray
    """The token id produced by each merge, indexed by rank."""
    ever_merged: np.ndarray
    """Entry ``[a, b]`` is true if any merge joins a token ending in byte ``a`` to one starting with byte ``b``."""
    token_bytes: pa.BinaryArray
    """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
    added: Mapping[str, int]
    kinds: np.ndarray
    """Character classes from ``build_char_class_table``, used for pre-tokenization."""

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of UTF-8 byte strings into lists of token ids."""
        return next(self.encode_batches([texts]))

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each batch like ``encode_batch``, sharing a cache to avoid re-encoding words across batches."""
        cache = _WordCache(self._encode_words)
        for texts in batches:
            words, first_word_indices = self._split(texts)
            ids_per_word = cache.ids_of(words)
            yield pa.ListArray.from_arrays(
                ids_per_word.offsets.take(first_word_indices), ids_per_word.values
            )

    def decode_batch(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        unk_id = len(self.token_bytes) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = _flatten_strings(
            self.token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        return _decode_utf8(
            _to_binary_array(data, offsets[lengths_to_offsets(value_lengths(id_lists))])
        )

    def _split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts into a flat word array and each text's offset into it, ending with the word count."""
        data, text_offsets = _flatten_strings(_decode_utf8(texts.fill_null(b"")))
        added_spans = self._added_spans(data.tobytes(), text_offsets)
        is_start = word_starts(
            data,
            np.append(text_offsets, np.array(added_spans, text_offsets.dtype)),
            self.kinds,
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        return _to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _added_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present_tokens = [
            token for token in map(str.encode, self.added) if token in data
        ]
        if not present_tokens:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        return [
            match.span()
            for bounds in pairwise(offsets.tolist())
            for match in pattern.finditer(data, *bounds)
        ]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = _flatten_strings(words)
        # Split between bytes that no merge can join, so that very long words need only a few rounds.
        is_last = ~self.ever_merged[data, np.roll(data, -1)]
        is_last[offsets[1:] - 1] = True

        ids = self._merge(self.id_of_byte[data], is_last)
        for token, token_id in self.added.items():
            if (word_idx := words.index(token.encode()).as_py()) >= 0:
                ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
                ids[offsets[word_idx]] = token_id
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets].astype(np.int32), ids[ids >= 0]
        )

    def _merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Apply BPE merges. The result holds each token's id at the position of its first byte and -1 elsewhere."""
        ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            ranks[is_last] = _NO_MERGE
            unranked_idx = np.flatnonzero(ranks < 0)
            ranks[unranked_idx] = self._rank(
                symbols[unranked_idx], symbols[unranked_idx + 1]
            )

            bounds = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            ids[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self.id_of_merge[ranks[merge_idx]]
            is_last[merge_idx] = is_last[merge_idx + 1]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols, is_last, positions, ranks = (
                array[active_idx] for array in (symbols, is_last, positions, ranks)
            )
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        key_idx = self._key_in_slot.take(_slot(keys))
        collisions = np.flatnonzero(key_idx < 0)
        key_idx[collisions] = np.searchsorted(self.pair_keys, keys[collisions])
        return np.where(
            self.pair_keys.take(key_idx) == keys,
            self.pair_ranks.take(key_idx),
            _NO_MERGE,
        )

    @cached_property
    def _key_in_slot(self) -> np.ndarray:
        """Hash table of indices into ``pair_keys``. A value of -1 marks a collision, resolved by binary search."""
        slots, first_idx, counts = np.unique(
            _slot(self.pair_keys), return_index=True, return_counts=True
        )
        table = np.full(1 << _SLOT_BITS, len(self.pair_keys) - 1, np.int32)
        table[slots] = np.where(counts == 1, first_idx, -1)
        return table


class _WordCache:
    """Per-task cache of token ids by word. When over its size limit, it evicts words not reused in the latest batch."""

    def __init__(self, encode_words: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, word_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        ids_per_word = self._ids.take(word_indices)
        if self._words.nbytes + self._ids.nbytes > _BYTES_REMEMBERED:
            is_reused = np.bincount(dict_encoded.indices.to_numpy()) > 1
            self._words, self._ids = self._words.filter(is_reused), self._ids.filter(
                is_reused
            )
        return ids_per_word


def load_model(path: str | Path) -> BytePairModel:
    """Load a model from a tokenizer file in the ``tokenizers`` library's JSON format."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(spec)
    vocab = spec["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    added_tokens = {
        token["content"]: token["id"] for token in spec.get("added_tokens") or ()
    }
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}

    keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges]
        + [np.iinfo(np.int64).max]
    )
    can_merge = np.zeros((256, 256), bool)
    for left, right in merges:
        can_merge[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    token_bytes = [b""] * (max((vocab | added_tokens).values()) + 2)
    for token, token_id in (vocab | added_tokens).items():
        token_bytes[token_id] = (
            token.encode()
            if token in added_tokens
            else bytes(map(char_to_byte.get, token))
        )

    return BytePairModel(
        id_of_byte=np.array([vocab[char] for char in byte_to_char], np.int32),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        id_of_merge=np.array([vocab[left + right] for left, right in merges], np.int32),
        ever_merged=can_merge,
        token_bytes=pa.array(token_bytes, pa.binary()),
        added=added_tokens,
        kinds=build_char_class_table(),
    )


def encode(text: Column, model: BytePairModel) -> Column:
    """Encode a text column into arrays of token ids. Null or empty text returns an empty array.

    Special tokens are not inserted, but any that appear literally in the text map to their ids. Invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently, so document ids, duplicates and other columns have no effect.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from model.encode_batches(iter_array_chunks(batches, _BYTES_PER_BATCH))

    # Mark the UDF as nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return encode_udf.asNondeterministic()(text.cast("binary"))


def decode(ids: Column, model: BytePairModel, keep_ids: bool = False) -> Column:
    """Decode arrays of token ids into text, including special tokens. A null array returns an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. With ``keep_ids`` the result is a
    struct of ``ids`` and ``text``. When applied directly to the output of ``encode``, both run in one Python worker.
    """

    @F.arrow_udf("ids array<int>, text string" if keep_ids else "string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in iter_array_chunks(batches, _IDS_PER_BATCH):
            texts = model.decode_batch(id_lists)
            yield (
                pa.StructArray.from_arrays([id_lists, texts], ["ids", "text"])
                if keep_ids
                else texts
            )

    return decode_udf(ids)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left, so merges do not overlap (as in 'aaaa')."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _slot(keys: np.ndarray) -> np.ndarray:
    """Map pair keys to hash table slots using multiplicative hashing."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - _SLOT_BITS)
    ).view(np.int64)


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based Arrow offsets of a string array, which must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and its offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_utf8(strings: pa.Array) -> pa.StringArray:
    """Decode byte strings as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return pc.cast(strings, pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [data.decode(errors="replace") for data in strings.to_pylist()], pa.string()
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(unused_chars)
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: Mapping) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec.get("added_tokens") or ():
        options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
