"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

Implements SA-IS (Nong, Zhang and Chan, 2009), driven by priority queues as in Bingmann, Fischer and Osipov (2013).
A suffix is *S-type* if it is smaller than the next one, otherwise *L-type*, and *LMS* (leftmost S-type) if it is S-type
and follows an L-type suffix. Once the LMS suffixes are sorted, one pass induces the order of the L-type suffixes and a
second that of the S-type ones: when a suffix is dequeued, its predecessor in the text is enqueued, with an LCP of one
plus the minimum LCP since its symbol was last enqueued. The LMS suffixes themselves are sorted by ranking the LMS
substrings and recursing on the reduced text.

The queue holds (position, first symbol, LCP) tuples, with one matrix row per field. It spills to disk, text-length
arrays are memory-mapped when large, and everything else is processed in blocks, so memory use does not grow with the
text. Symbols are doubled and S-type ones made odd, so that no bucket mixes the two types.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from tillhouse.llm.spilling import SpillingQueue, Workspace

MAX_DEPTH = np.iinfo(np.int16).max - 1

Block = tuple[np.ndarray, np.ndarray]
"""A contiguous slice of the suffix array, and each suffix's LCP with the previous one."""


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, depth: int, space: Workspace = Workspace()
) -> Iterator[Block]:
    """Sort suffixes by their first ``depth`` symbols and return blocks of positions and LCPs, capped at ``depth``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
    order, lcp = _build_suffix_array(text, alphabet_size, depth, space)
    return _finalize_lcp(
        text, ((order[chunk], lcp[chunk]) for chunk in space.blocks(len(text))), depth
    )


def _build_suffix_array(
    text: np.ndarray, alphabet_size: int, depth: int, space: Workspace
) -> Block:
    """Build the full suffix array with LCP lower bounds. An LCP stops early where equal symbols differ in S/L type."""
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int16)
    typed_text = _encode_suffix_types(text, alphabet_size, space)
    lms_positions = _find_lms_positions(typed_text, space)
    sorter = _InducedSorter(typed_text, 2 * alphabet_size, depth, space)
    chunks = space.blocks(len(lms_positions))

    unsorted_lms = (
        (lms_positions[chunk], np.ones(chunk.stop - chunk.start, np.int16))
        for chunk in chunks
    )
    ranks, rank_count = _rank_lms_substrings(
        typed_text, lms_positions, *sorter.run(unsorted_lms), space
    )
    if rank_count < len(lms_positions):
        # Each LMS substring spans at least two symbols, so half the depth is enough for the reduced text.
        order, lcp = _build_suffix_array(ranks, rank_count, (depth + 1) // 2, space)
    else:
        order, lcp = space.zeros(len(ranks), ranks.dtype), space.zeros(
            len(ranks), np.int16
        )
        for chunk in chunks:
            order[ranks[chunk]] = np.arange(chunk.start, chunk.stop)

    def map_to_original_text(chunk: slice) -> Block:
        positions = lms_positions[order[chunk]]
        return positions, np.minimum(
            lms_positions[order[chunk] + lcp[chunk]] - positions, depth
        )

    return sorter.run(
        _finalize_lcp(typed_text, map(map_to_original_text, chunks), depth)
    )


def _index_dtype(text: np.ndarray) -> type:
    return np.int32 if len(text) < 1 << 30 else np.int64


def _encode_suffix_types(
    text: np.ndarray, alphabet_size: int, space: Workspace
) -> np.ndarray:
    typed_text = space.zeros(
        len(text), np.uint16 if alphabet_size < 1 << 15 else _index_dtype(text)
    )
    next_symbol, next_is_s_type = 0, True
    for chunk in reversed(space.blocks(len(text))):
        symbols = text[chunk].astype(np.int64)
        diffs = np.append(
            np.diff(symbols, append=next_symbol), 1 if next_is_s_type else -1
        )
        run_ends = np.flatnonzero(diffs)
        is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
        typed_text[chunk] = 2 * symbols + is_s_type[:-1]
        next_symbol = symbols[0]
        next_is_s_type = is_s_type[0]
    return typed_text


def _find_lms_positions(typed_text: np.ndarray, space: Workspace) -> np.ndarray:
    lms_positions = space.zeros(len(typed_text) // 2, _index_dtype(typed_text))
    count = 0
    for chunk in space.blocks(len(typed_text) - 1):
        positions = (
            np.flatnonzero(typed_text[1:][chunk] & 1 > typed_text[chunk] & 1)
            + chunk.start
            + 1
        )
        lms_positions[count : count + len(positions)] = positions
        count += len(positions)
    return lms_positions[:count]


def _rank_lms_substrings(
    typed_text: np.ndarray,
    lms_positions: np.ndarray,
    order: np.ndarray,
    lcp: np.ndarray,
    space: Workspace,
) -> tuple[np.ndarray, int]:
    """Return the rank of each LMS substring (one LMS position through the next) and the number of distinct ranks."""
    lms_id_by_position = space.zeros(len(typed_text), lms_positions.dtype)
    for chunk in space.blocks(len(lms_positions)):
        lms_id_by_position[lms_positions[chunk]] = (
            np.arange(chunk.start, chunk.stop) + 1
        )

    ranks = space.zeros(len(lms_positions), lms_positions.dtype)
    rank_count = 0
    carried_lcp = 0
    for chunk in space.blocks(len(order)):
        lms_ids = lms_id_by_position.take(order[chunk])
        indices = np.flatnonzero(lms_ids)
        lms_ids = lms_ids[indices] - 1
        lms_lcp = np.minimum.reduceat(
            np.append(lcp[chunk], MAX_DEPTH), np.append(0, indices + 1)
        )
        lms_lcp[0] = min(lms_lcp[0], carried_lcp)
        is_new = (
            lms_lcp[:-1]
            <= lms_positions.take(lms_ids + 1, mode="clip") - lms_positions[lms_ids]
        )
        ranks[lms_ids] = rank_count - 1 + np.cumsum(is_new)
        rank_count = rank_count + int(is_new.sum())
        carried_lcp = lms_lcp[-1]
    return ranks, rank_count


def _finalize_lcp(
    text: np.ndarray, blocks: Iterable[Block], depth: int
) -> Iterator[Block]:
    """Extend LCP lower bounds to their exact values by comparing the last few symbols directly."""
    last_position = len(text) - 1
    for positions, lcp in blocks:
        lcp = lcp.astype(np.int16)
        prev_positions = np.append(last_position, positions[:-1])
        pending = np.flatnonzero((lcp < depth) & (positions != prev_positions))
        while len(pending):
            offsets = lcp[pending]
            is_match = text.take(positions[pending] + offsets) == text.take(
                prev_positions[pending] + offsets
            )
            lcp[pending[is_match]] += 1
            pending = pending[is_match & (offsets + 1 < depth)]
        last_position = positions[-1]
        yield positions, lcp


class _InducedSorter:
    """Sorts all suffixes of a text from its LMS suffixes in two induction passes."""

    def __init__(
        self, typed_text: np.ndarray, alphabet_size: int, depth: int, space: Workspace
    ):
        # Inverting the alphabet turns S-type suffixes into L-type, so both passes share one implementation.
        inverted_text = space.zeros(len(typed_text), typed_text.dtype)
        counts = space.zeros(alphabet_size, np.int64)
        for chunk in space.blocks(len(typed_text)):
            inverted_text[chunk] = alphabet_size - 1 - typed_text[chunk]
            np.add.at(counts, typed_text[chunk], 1)
        self._upwards = _InductionPass(typed_text, counts, depth, space)
        self._downwards = _InductionPass(inverted_text, counts[::-1], depth, space)
        self._typed, self._space = typed_text, space

    def run(self, lms_blocks: Iterable[Block]) -> Block:
        length = len(self._typed)
        order = self._space.zeros(length, _index_dtype(self._typed))
        lcp = self._space.zeros(length + 1, np.int16)
        count = 0
        for positions, symbols, block_lcp in self._upwards.run(lms_blocks):
            l_type_indices = np.flatnonzero(symbols & 1 == 0)
            chunk, count = slice(count, count + len(l_type_indices)), count + len(
                l_type_indices
            )
            order[chunk], lcp[chunk] = (
                positions[l_type_indices],
                block_lcp[l_type_indices],
            )

        # In reverse order, each suffix takes the LCP of the suffix after it. A pass consumes all its seeds before
        # yielding anything, so the same arrays can be reused for its output.
        seeds = (
            (order[:count][::-1][chunk], lcp[1 : count + 1][::-1][chunk])
            for chunk in self._space.blocks(count)
        )
        offset = 0
        for positions, _, block_lcp in self._downwards.run(seeds):
            chunk, offset = slice(offset, offset + len(positions)), offset + len(
                positions
            )
            order[::-1][chunk], lcp[::-1][chunk] = positions, block_lcp
        # The sentinel suffix is never induced and always sorts first.
        order[0], lcp[:2] = length - 1, 0
        return order, lcp[:length]


class _InductionPass:
    """Merges sorted S-type seeds (odd symbols) with all the L-type suffixes (even symbols) induced from them.

    Queue priorities are *bands*, or contiguous symbol ranges. A frequent symbol gets its own band and is streamed
    through the queue. Rare symbols share a band that is sorted in memory, which keeps large alphabets vectorised.
    """

    def __init__(
        self, text: np.ndarray, counts: np.ndarray, depth: int, space: Workspace
    ):
        self._text = text
        self._depth = depth
        self._space = space
        self._band_of = space.zeros(len(counts), np.int32)
        self._streamed = []
        for chunk in space.blocks(len(counts)):
            frequent = counts[chunk] > space.block // 16
            is_start = (
                run_starts(lengths_to_offsets(counts[chunk])[:-1] // space.block)
                | frequent
                | np.roll(frequent, 1)
            )
            self._band_of[chunk] = len(self._streamed) - 1 + np.cumsum(is_start)
            self._streamed += frequent[is_start].tolist()

    def run(self, seeds: Iterable[Block]) -> Iterator[np.ndarray]:
        self._least_since = self._space.zeros(len(self._band_of), np.int16)
        self._recent_symbols = np.zeros(0, np.int64)
        with closing(SpillingQueue(self._space)) as queue:
            for positions, lcp in seeds:
                symbols = self._text.take(positions)
                order = _stable_argsort(symbols)
                self._push(queue, positions[order], symbols[order], lcp[order])
            for band, is_streamed in enumerate(self._streamed):
                blocks = queue.drain(band)
                if not is_streamed and (blocks := list(blocks)):
                    blocks = [self._whole_band(np.concatenate(blocks, axis=1), band)]
                for block_index, entries in enumerate(blocks):
                    entries[2, 0] *= block_index > 0
                    yield entries
                    self._push_predecessors(
                        queue, entries, from_band=band if is_streamed else band + 1
                    )

    def _push(
        self,
        queue: SpillingQueue,
        positions: np.ndarray,
        symbols: np.ndarray,
        lcp: np.ndarray,
    ) -> None:
        queue.push(
            self._band_of.take(symbols),
            np.array([positions, symbols, lcp], _index_dtype(self._text)),
        )

    def _push_predecessors(
        self, queue: SpillingQueue, entries: np.ndarray, from_band: int
    ) -> None:
        positions = entries[0] - 1
        lcp = entries[2].astype(np.int16)
        symbols = self._text.take(positions)
        indices = np.flatnonzero(
            (symbols & 1 == 0)
            & (positions >= 0)
            & (self._band_of.take(symbols) >= from_band)
        )
        indices = indices[_stable_argsort(symbols[indices])]
        symbols = symbols[indices]

        # The LCP of two consecutive suffixes in a bucket is one plus the minimum LCP over the range between their
        # successors. For a symbol's first entry from this block, that range starts in an earlier block.
        bucket_starts = np.flatnonzero(run_starts(symbols))
        range_starts = np.roll(indices + 1, 1)
        tail_starts = np.roll(range_starts[bucket_starts], -1)
        pushed_symbols = symbols[bucket_starts]
        range_starts[bucket_starts] = 0
        min_lcp = _range_minima(lcp, range_starts, indices)
        min_lcp[bucket_starts] = np.minimum(
            min_lcp[bucket_starts], self._least_since[pushed_symbols]
        )
        self._push(
            queue, positions[indices], symbols, np.minimum(min_lcp + 1, self._depth)
        )

        tail_minima = np.minimum.accumulate(
            np.append(lcp, np.int16(self._depth))[::-1]
        )[::-1]
        recent = self._recent_symbols
        self._least_since[recent] = np.minimum(
            self._least_since[recent], tail_minima[0]
        )
        self._least_since[pushed_symbols] = tail_minima[tail_starts]
        recent = np.concatenate([recent, pushed_symbols])
        self._recent_symbols = np.unique(recent[self._least_since[recent] > 0])

    def _whole_band(self, chain_heads: np.ndarray, band: int) -> np.ndarray:
        """Return a band's queued entries and all the entries they induce within it, in sorted order."""
        lengths = self._chain_lengths(chain_heads[0], band)
        offsets = concat_ranges(np.zeros_like(lengths), lengths)
        positions = np.repeat(chain_heads[0], lengths) - offsets
        symbols = self._text.take(positions).astype(np.int64)
        # Suffixes induced from an earlier band sort first in their bucket and keep their queue order.
        keys = 2 * symbols + (offsets > 0)
        order = _stable_argsort(keys)
        keys = keys[order]

        is_induced = keys & 1 == 1
        lcp = np.where(is_induced, 1, np.repeat(chain_heads[2], lengths)[order]).astype(
            np.int16
        )
        lcp[run_starts(keys >> 1)] = 0
        _break_ties(order, lcp, is_induced & ~run_starts(keys), self._depth)
        return np.array([positions[order], keys >> 1, lcp], chain_heads.dtype)

    def _chain_lengths(self, positions: np.ndarray, band: int) -> np.ndarray:
        """Return one plus the number of consecutive L-type symbols in the band that directly precede each position."""
        lengths = np.ones(len(positions), np.int64)
        active = np.arange(len(positions))
        stride = 1
        while len(active):
            prev_positions = (
                positions[active] - lengths[active] - np.arange(stride)[:, None]
            )
            symbols = self._text.take(prev_positions, mode="clip")
            in_chain = (
                (prev_positions >= 0)
                & (symbols & 1 == 0)
                & (self._band_of.take(symbols) == band)
            )
            in_chain = np.logical_and.accumulate(in_chain) if stride > 1 else in_chain
            lengths[active] += in_chain.sum(axis=0)
            active, stride = active[in_chain[-1]], 2 * stride
        return lengths


def _break_ties(
    order: np.ndarray, lcp: np.ndarray, is_tied: np.ndarray, depth: int
) -> None:
    """Break ties between adjacent suffixes by prefix doubling, updating ``order`` and ``lcp`` in place.

    The successor of the element with value n in ``order`` is the one with value n - 1. Chains end in untied elements.
    """
    lcp[is_tied] = depth
    ranks = np.empty_like(order)
    ranks[order] = slots = np.arange(len(order))
    distance = 1
    while is_tied.any():
        ranks[order[slots]] = np.maximum.accumulate(np.where(is_tied, 0, slots))
        in_tie_group = is_tied | np.roll(is_tied, -1)
        slots = slots[in_tie_group]
        is_tied = is_tied[in_tie_group]

        members = order[slots]
        members = order[slots] = members[
            np.argsort(ranks[members] * len(order) + ranks[members - distance])
        ]
        successor_ranks = ranks[members - distance]
        splits = np.flatnonzero(is_tied & run_starts(successor_ranks))
        successor_lcp = _range_minima(
            lcp, successor_ranks[splits - 1] + 1, successor_ranks[splits]
        ).astype(np.int64)
        lcp[slots[splits]] = np.minimum(distance + successor_lcp, depth)
        is_tied[splits] = False
        distance *= 2


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over inclusive ranges using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. NumPy's is fast only up to 16 bits, so wider keys are packed with their index."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )
