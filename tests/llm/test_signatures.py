"""Minimum hashes of a text's shingles: equal to a plain loop over hash functions, in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tidemark.llm.near_duplicates import HASHED, TREES, hash_factors, mix, signature

LENGTH = 5


def one_by_one(shingles, factors):
    high = [int(s) >> 32 for s in shingles]
    least = [min((h * int(a)) % 2**32 ^ ((h >> 15) * int(b)) % 2**32 for h in high) for a, b in factors]
    prefixes = []
    for tree in range(TREES):
        prefix = np.zeros(1, np.uint64)
        for k in range(LENGTH):
            prefix = mix(prefix + np.uint64(least[tree * LENGTH + k]) + np.uint64(k + 1))
        prefixes += prefix.view(np.int64).tolist()
    return prefixes


@pytest.mark.parametrize("size", [1, 2, HASHED, HASHED + 1, 2 * HASHED + 7])
def test_signature_equals_a_plain_loop(size):
    shingles = np.unique(np.random.default_rng(size).integers(0, 2**64, size, np.uint64))
    factors = hash_factors(TREES * LENGTH)
    assert signature(shingles, factors, LENGTH) == one_by_one(shingles, factors)


def test_long_texts_take_no_more_memory():
    shingles, factors = np.arange(2_000_000, dtype=np.uint64) << np.uint64(20), hash_factors(TREES * LENGTH)
    tracemalloc.start()
    signature(shingles, factors, LENGTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < shingles.nbytes / 4
