"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: here the Hamming code of length 63, plus one unconstrained bit. Every
fingerprint is indexed under its nearest anchor, which is within the covering radius of 1. Any match within the distance
threshold is at most radius plus threshold from that anchor. Each fingerprint therefore probes every anchor in that
range and is compared with the fingerprints indexed there. An anchor indexes at most 64 distinct fingerprints,
regardless of corpus size or skew.

At a threshold of 2 a fingerprint probes about 680 anchors. These share most of their bits, so anchors are bucketed by
their leading bits (the ``district`` column). Only one probe row per fingerprint and bucket is shuffled, and the task
expands it to the individual anchors. The ``visiting`` column is true for probe rows and false for build rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import concat_ranges, runs
from tillhouse.operators.joins import repartition_for_parallelism

COVERING_RADIUS = 1
MAX_DISTANCE = 4

_FINGERPRINTS_PER_BUCKET = 1 << 18
_MIN_BUCKET_BITS = 7
_PROBES_PER_BATCH = 1 << 21

# One mask per syndrome bit, selecting the positions whose index has that bit set.
_PARITY_CHECKS = [
    np.uint64(sum(1 << pos for pos in range(64) if pos >> bit & 1)) for bit in range(6)
]


def compute_syndromes(fingerprints: np.ndarray) -> np.ndarray:
    """Return the XOR of the set-bit positions of each fingerprint. Anchors have a syndrome of 0."""
    return sum(
        (np.bitwise_count(fingerprints & mask) & 1) << bit
        for bit, mask in enumerate(_PARITY_CHECKS)
    )


def nearest_anchors(fingerprints: np.ndarray) -> np.ndarray:
    """Map each fingerprint to its anchor by flipping the bit at the position given by its syndrome."""
    return fingerprints ^ (np.uint64(1) << compute_syndromes(fingerprints))


class ProbePlan:
    """Lookup table for finding the anchors within ``radius`` bits of a fingerprint, grouped by bucket."""

    def __init__(self, radius: int, district_bits: int):
        masks, single_bits = np.zeros(1, np.uint64), np.uint64(1) << np.arange(
            64, dtype=np.uint64
        )
        for _ in range(radius):
            masks = np.concatenate(
                [masks[:1], *(masks[masks < bit] | bit for bit in single_bits)]
            )
        self._shift = np.uint64(64 - district_bits)
        # XORing a fingerprint with a mask yields an anchor if and only if both have the same syndrome.
        keys = self._key(compute_syndromes(masks), self.district(masks))
        order = np.argsort(keys)
        self._flips = masks[order]
        self._keys = keys[order]
        self._distinct_keys = np.unique(keys)
        self.words_at_once = max(1, _PROBES_PER_BATCH * 64 // len(masks))

    def district(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> self._shift).astype(np.int64)

    def districts_visited(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each fingerprint with every bucket it must probe."""
        syndromes = compute_syndromes(fingerprints)
        start, end = (
            np.searchsorted(self._distinct_keys, self._key(syndromes + step, 0))
            for step in (0, 1)
        )
        probes = np.repeat(fingerprints, end - start)
        return (
            probes,
            self.district(probes)
            ^ self._distinct_keys[concat_ranges(start, end - start)] & 0xFFFFFFFF,
        )

    def anchors_visited(
        self, fingerprints: np.ndarray, bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each fingerprint with every anchor it must probe in ``bucket``."""
        keys = self._key(
            compute_syndromes(fingerprints), self.district(fingerprints) ^ bucket
        )
        start, end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        probes = np.repeat(fingerprints, end - start)
        return probes, probes ^ self._flips[concat_ranges(start, end - start)]

    @staticmethod
    def _key(syndromes: np.ndarray, bucket_masks: np.ndarray | int) -> np.ndarray:
        return syndromes.astype(np.int64) << 32 | bucket_masks


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) whose connected components are the clusters of matching ``fingerprint`` values.

    Two values match if their Hamming distance is at most ``max_distance``. The input must be deduplicated and cheap to
    scan twice. Each task reduces its matches to star edges, so a dense cluster of similar fingerprints is never
    written out as all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    bucket_bits = max(
        _MIN_BUCKET_BITS,
        math.ceil(math.log2(1 + fingerprints.count() / _FINGERPRINTS_PER_BUCKET)),
    )
    settings = {"max_distance": max_distance, "district_bits": bucket_bits}
    replicated = fingerprints.select("fingerprint").mapInArrow(
        partial(_replicate_to_buckets, **settings),
        "district long, visiting boolean, fingerprint long",
    )
    bucketed = repartition_for_parallelism(replicated, "district").sortWithinPartitions(
        "district", "visiting"
    )
    return bucketed.mapInArrow(
        partial(_compare_within_buckets, **settings), "a long, b long"
    )


def _replicate_to_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int, district_bits: int
) -> Iterator[pa.RecordBatch]:
    plan = ProbePlan(COVERING_RADIUS + max_distance, district_bits)
    for batch in batches:
        for chunk in _iter_chunks(_words(batch), plan.words_at_once):
            build_rows = chunk, plan.district(nearest_anchors(chunk))
            for is_probe, (fingerprints, buckets) in (
                (False, build_rows),
                (True, plan.districts_visited(chunk)),
            ):
                columns = [
                    buckets,
                    np.full(len(fingerprints), is_probe),
                    fingerprints.view(np.int64),
                ]
                yield pa.record_batch(columns, ["district", "visiting", "fingerprint"])


def _compare_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int, district_bits: int
) -> Iterator[pa.RecordBatch]:
    plan = ProbePlan(COVERING_RADIUS + max_distance, district_bits)
    pairs, pair_count = [], 0
    for bucket, bucket_runs in groupby(
        _iter_bucket_runs(batches), key=lambda run: run[0]
    ):
        for matches in _find_near_pairs(plan, bucket, bucket_runs, max_distance):
            pairs.append(matches)
            pair_count += matches.shape[1]
            if pair_count > _PROBES_PER_BATCH:
                yield _to_star_edges(np.hstack(pairs))
                pairs, pair_count = [], 0
    if pair_count:
        yield _to_star_edges(np.hstack(pairs))


def _iter_bucket_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Yield ``(bucket, is_probe, fingerprints)`` for each run of sorted rows with the same bucket and join side."""
    for batch in batches:
        buckets = batch["district"].to_numpy()
        is_probe = batch["visiting"].to_numpy(zero_copy_only=False)
        for run in runs(2 * buckets + is_probe):
            yield buckets[run.start], is_probe[run.start], _words(batch)[run]


def _find_near_pairs(
    plan: ProbePlan, bucket: int, bucket_runs: Iterable, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the matching pairs in one bucket. Build rows arrive first and are buffered; probe rows are streamed."""
    build_side = build_anchors = np.zeros(0, np.uint64)
    for _, is_probe, fingerprints in bucket_runs:
        if not is_probe:
            build_side = np.concatenate([build_side, fingerprints])
            build_side = build_side[
                np.argsort(nearest_anchors(build_side), kind="stable")
            ]
            build_anchors = nearest_anchors(build_side)
        elif len(build_side):
            for chunk in _iter_chunks(fingerprints, plan.words_at_once):
                probes, probe_anchors = plan.anchors_visited(chunk, bucket)
                starts = np.searchsorted(build_anchors, probe_anchors)
                hits = np.flatnonzero(
                    build_anchors.take(starts, mode="clip") == probe_anchors
                )
                counts = (
                    np.searchsorted(build_anchors, probe_anchors[hits], "right")
                    - starts[hits]
                )
                pairs = np.stack(
                    [
                        build_side[concat_ranges(starts[hits], counts)],
                        np.repeat(probes[hits], counts),
                    ]
                )
                yield pairs[
                    :,
                    (pairs[0] < pairs[1])
                    & (np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance),
                ]


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Return edges linking each vertex to the smallest vertex in its connected component."""
    vertices, edges = np.unique(pairs.view(np.int64), return_inverse=True)
    parent = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return pa.record_batch([vertices[parent], vertices], ["a", "b"])


def _words(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
