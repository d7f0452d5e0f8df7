"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` bytes or elements, so memory use does not depend on row length."""
    return runs(lengths_to_offsets(value_lengths(values))[:-1] // chunk_size)


def iter_array_chunks(
    arrays: Iterable[pa.Array], chunk_size: int
) -> Iterator[pa.Array]:
    """Split each array with ``chunk_slices`` and yield the chunks in order."""
    return (
        values[row_slice]
        for values in arrays
        for row_slice in chunk_slices(values, chunk_size)
    )
