import random
import tracemalloc
from contextlib import closing
from os.path import commonprefix

import numpy as np
import pytest

from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.spilling import SpillingQueue, Workspace


@pytest.mark.parametrize(
    "space", [Workspace(), Workspace(256, 16), Workspace(2048, 64)]
)
def test_suffix_array_and_lcp_match_naive_sort(space):
    rng = random.Random(space.block)
    for _ in range(60):
        alphabet_size, length, text = (
            rng.choice([1, 2, 3, 5, 40]),
            rng.choice([0, 1, 2, 5, 30, 300]),
            [],
        )
        while len(text) < length:
            pattern = [rng.randint(1, alphabet_size) for _ in range(rng.randint(1, 6))]
            text += rng.choice(
                [pattern, pattern, pattern * 20, text[rng.randint(0, len(text)) :][:80]]
            )
        text.append(0)
        depth = rng.choice([1, 2, 3, 7, 20, 1000])

        suffix_array, lcp = map(
            np.concatenate,
            zip(
                *sort_suffixes(
                    np.array(text, np.uint16), alphabet_size + 1, depth, space
                )
            ),
        )
        prefixes = [text[start : start + depth] for start in suffix_array]
        assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
            prefixes
        )
        assert list(lcp) == [
            0,
            *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        ]


def test_peak_memory_stays_well_below_output_size():
    half = np.random.default_rng(0).integers(1, 5, 300_000, np.uint16)
    text = np.concatenate([half, half, np.zeros(1, np.uint16)])
    workspace = Workspace(memory_bytes=1 << 16, block=1 << 12)
    list(sort_suffixes(text[-50_000:], 5, 64, workspace))
    tracemalloc.start()
    try:
        n_repeats = sum(
            int((lcp == 64).sum()) for _, lcp in sort_suffixes(text, 5, 64, workspace)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_repeats == len(half) - 63
    assert peak_bytes < 6 * len(text) / 2


def test_queue_preserves_order_across_spills():
    with closing(SpillingQueue(Workspace(memory_bytes=64, block=4))) as queue:
        for value in range(100):
            queue.push(np.array([value % 3]), np.array([[value]]))
        drained = [
            np.concatenate(list(queue.drain(priority)), axis=1)[0].tolist()
            for priority in range(3)
        ]
    assert drained == [list(range(priority, 100, 3)) for priority in range(3)]
