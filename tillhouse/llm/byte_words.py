r"""Vectorized pre-tokenization of UTF-8 bytes for byte-level tokenizers.

These tokenizers split on the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Match boundaries depend only on nearby characters, so array operations can find them for a whole batch without creating
a Python string per word.
"""

import sys
import unicodedata

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

_SYMBOL, _LETTER, _DIGIT, _BLANK = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a symbol, letter, digit or whitespace.

    Letters and digits newer than the ``tokenizers`` library's Unicode version are classified as symbols to match it.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char in map(chr, np.flatnonzero(char_classes != _SYMBOL).tolist()):
        if unicodedata.category(char) == "Cn" and len(pre_tokenize(f"!{char}")) == 1:
            char_classes[ord(char)] = _SYMBOL
    return char_classes


def word_starts(
    data: np.ndarray, boundaries: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the byte offsets where words start. ``data`` must be valid UTF-8.

    Words never cross ``boundaries``, which must include 0 and ``len(data)``.
    """
    size = len(data)
    data = np.append(data, np.zeros(3, np.uint8))
    byte_classes = _classify_bytes(data, char_classes)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word: a space prefixes that word; any other is its own word.
    is_whitespace = byte_classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~(is_whitespace | is_boundary)[1:]
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_start[:-1] |= is_prefix_space
    is_start[1:] &= ~is_prefix_space
    standalone_idx = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation := data[standalone_idx] & 0xC0 == 0x80).any():
        standalone_idx -= is_continuation
    is_start[standalone_idx] = True

    apostrophe_idx = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        match_idx = apostrophe_idx
        for offset, byte in enumerate(suffix, start=1):
            match_idx = match_idx[
                (data[match_idx + offset] == byte) & ~is_boundary[match_idx + offset]
            ]
        is_start[match_idx + 1], is_start[match_idx + 1 + len(suffix)] = False, True
    return is_start[: size + 1]


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must end in three ASCII bytes."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    lead_idx = non_ascii_idx[data[non_ascii_idx] >= 0xC0]
    num_trailing = (
        1 + (data[lead_idx] >= 0xE0).astype(np.int32) + (data[lead_idx] >= 0xF0)
    )
    code_points = data[lead_idx] & (0x3F >> num_trailing)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset <= num_trailing,
            code_points << 6 | data[lead_idx + offset] & 0x3F,
            code_points,
        )
    byte_classes[non_ascii_idx] = np.repeat(char_classes[code_points], num_trailing + 1)
    return byte_classes
