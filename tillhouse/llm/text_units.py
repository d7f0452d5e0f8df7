"""Tokenizers for measuring repeated spans in bytes or whitespace-delimited words."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))


class ByteTokenizer:
    """Treats each byte as a token."""

    gap = b"\0"
    symbol_type = np.uint16
    alphabet = 256

    def length(self, text: bytes) -> int:
        return len(text)

    def sections(
        self, text: bytes, window: int, step: int
    ) -> Iterator[tuple[int, int]]:
        return _overlapping_ranges(len(text), window, step)

    def hashes(self, text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    def symbols(self, text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8).astype(self.symbol_type)

    def in_bytes(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordTokenizer:
    """Splits text into words on ASCII whitespace, without normalisation."""

    gap = b" \0 "
    """Separator that inserts exactly one token between concatenated texts."""
    symbol_type = np.int32

    def __init__(self):
        self._numbers: dict[bytes, int] = defaultdict(count().__next__)

    @property
    def alphabet(self) -> int:
        """The vocabulary size: the number of token IDs assigned so far."""
        return len(self._numbers)

    def length(self, text: bytes) -> int:
        return len(_find_word_boundaries(text)) // 2

    def sections(
        self, text: bytes, window: int, step: int
    ) -> Iterator[tuple[int, int]]:
        """Return byte ranges of up to ``step`` windows each, so that each window belongs to exactly one range."""
        boundaries = _find_word_boundaries(text)
        return (
            (boundaries[2 * start], boundaries[2 * end - 1])
            for start, end in _overlapping_ranges(len(boundaries) // 2, window, step)
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)

    def symbols(self, text: bytes) -> np.ndarray:
        """Encode words as dense token IDs, unique per word within this tokenizer instance."""
        return np.fromiter(
            map(self._numbers.__getitem__, text.split()), self.symbol_type
        )

    def in_bytes(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte ranges, excluding surrounding whitespace."""
        boundaries = _find_word_boundaries(text)
        return boundaries[2 * starts], boundaries[2 * ends - 1]


Units = ByteTokenizer | WordTokenizer


def _overlapping_ranges(
    length: int, window: int, step: int
) -> Iterator[tuple[int, int]]:
    return (
        (start, min(start + step + window - 1, length))
        for start in range(0, length - window + 1, step)
    )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the start and exclusive end offset of each word, interleaved in one array."""
    word_mask = np.frombuffer(b"\0%b\0" % text.translate(_IS_WORD_BYTE), bool)
    return np.flatnonzero(word_mask[1:] != word_mask[:-1])
