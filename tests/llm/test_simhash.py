import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_clean_text,
    sample_rows,
    words,
)
from tests.support import reference_connected_components, tuples
from tillhouse.llm.anchor_points import (
    ProbePlan,
    find_hamming_edges,
    nearest_anchors,
    compute_syndromes,
)
from tillhouse.llm.queries import simhash_groups
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def plain_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_sample_matches_all_pairs_comparison(spark, sample):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    component_ids = reference_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert (
        tuples(simhash_groups(spark, sample), "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_share_a_group(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(words(0, 70_000))]
    actual = tuples(near_duplicate_groups(make_df(spark, enumerate(texts))))
    assert [row[1] % 2**64 for row in actual] == list(map(plain_fingerprint, texts))
    assert [row[2:] for row in actual[:4]] == [(0, 3), (0, 3), (0, 3), (3, 1)]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_hamming_edges_produce_same_components_as_brute_force(spark, max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(12):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    fingerprints |= {0xABCD << 40 | rng.getrandbits(14) for _ in range(300)}
    signed = {value: value - (value >> 63 << 64) for value in fingerprints}
    actual_edges = find_hamming_edges(
        make_df(spark, zip(signed.values()), "fingerprint long"), max_distance
    ).collect()
    expected_edges = (
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    assert reference_connected_components(
        actual_edges
    ) == reference_connected_components(expected_edges)


def test_probe_plan_covers_every_anchor_within_radius_plus_threshold():
    fingerprint = np.array([0x9E3779B97F4A7C15], np.uint64)
    probe_plan = ProbePlan(3, district_bits=9)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    hamming_ball = fingerprint ^ np.array(flip_masks, np.uint64)
    probed_anchors = [
        probe_plan.anchors_visited(fingerprint, bucket)[1]
        for bucket in probe_plan.districts_visited(fingerprint)[1]
    ]
    assert sorted(np.concatenate(probed_anchors)) == sorted(
        hamming_ball[compute_syndromes(hamming_ball) == 0]
    )
    assert (
        not compute_syndromes(nearest_anchors(hamming_ball)).any()
        and (np.bitwise_count(hamming_ball ^ nearest_anchors(hamming_ball)) <= 1).all()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (None, generate_clean_text(1)),
        (7, generate_clean_text(1)),
        (7, generate_clean_text(1)),
        (9, generate_clean_text(1).upper()),
        (None, generate_clean_text(2)),
        (7, generate_clean_text(3)),
    ]
    rows += [(doc_id, generate_clean_text(4)) for doc_id in range(100, 3000)]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert tuples(deduplicated_df) == [
        (None, generate_clean_text(2)),
        *sorted([(7, generate_clean_text(1)), (7, generate_clean_text(3))]),
        (100, generate_clean_text(4)),
    ]
