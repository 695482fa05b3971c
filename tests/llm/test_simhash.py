"""Tests that bit-sliced search and bucket splitting give no false negatives or false positives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import batches, simhash
from dockledger.llm.bit_planes import find_hamming_pairs
from dockledger.operators.components import find_connected_components
from tests.llm import brute_force
from tests.support.tables import assert_rows_equal, create_df


def make_clustered_fingerprints(count, centres, flips):
    """Generate distinct unsigned fingerprints, each within `flips` bits of a cluster centre."""
    rng = random.Random(count)
    centre_values = [0, *(rng.getrandbits(64) for _ in range(centres - 1))]
    bits_to_flip = [rng.sample(range(64), rng.randint(0, flips)) for _ in range(count)]
    return list(
        {
            rng.choice(centre_values) ^ sum(1 << bit for bit in bits)
            for bits in bits_to_flip
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6, 9])
def test_hamming_pairs_match_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300, centres=3, flips=5) * 2
    group_starts = np.array(
        [0 if row < 130 else 130 for row in range(len(fingerprints))]
    )
    pairs = zip(
        *find_hamming_pairs(np.array(fingerprints, np.uint64), group_starts, radius),
        strict=True
    )
    assert sorted(pairs) == [
        (row, other)
        for row, start in enumerate(group_starts)
        for other in range(start, row)
        if (fingerprints[row] ^ fingerprints[other]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(make_clustered_fingerprints(600, centres=2, flips=6), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = simhash.build_similarity_edges(fingerprints_df, radius=3, bucket_size=48)
    components = brute_force.linked_groups(fingerprints, 3)
    expected = [
        (value, min(component))
        for value, component in components.items()
        if value != min(component)
    ]
    assert_rows_equal(find_connected_components(edges_df), expected)


def test_groups_are_never_split_between_batches():
    batch_keys = [[1, 1], [], [1, 2, 3], [3], [3, 3, 4]]
    input_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    aligned_keys = [
        batch["key"].to_pylist()
        for batch in batches.align_to_groups(input_batches, "key")
    ]
    assert aligned_keys == [[1, 1, 1, 2], [3, 3, 3, 3], [4]]
