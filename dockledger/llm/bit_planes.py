"""Compute Hamming distances between many 64-bit fingerprints at once using bit slicing.

A *block* is 64 transposed fingerprints: word b holds bit b of each, one per *lane*. A single XOR
compares one query bit with 64 fingerprints, and a few words hold 64 distance counters.
"""

import numpy as np

from dockledger.llm.batches import concat_ranges

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``starts[i] <= j < i`` and Hamming distance <= `radius`."""
    indices = np.arange(len(fingerprints))
    n_blocks = indices // LANES - starts // LANES + 1
    queries, blocks = np.repeat(indices, n_blocks), concat_ranges(
        starts // LANES, n_blocks
    )
    active_lanes = _lane_mask_from(starts[queries] - blocks * LANES) & ~_lane_mask_from(
        queries - blocks * LANES
    )

    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full(len(active_lanes), _ALL_LANES * (bias >> digit & 1))
        for digit in range(counter_width)
    ]

    planes = _to_bit_planes(fingerprints)
    for first_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query_fingerprints = fingerprints[queries]
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            low, high = (
                planes[b][blocks] ^ (query_fingerprints >> b & 1) * _ALL_LANES
                for b in (bit, bit + 1)
            )
            active_lanes &= ~_carry_save_add(counters, low, high)
        remaining = np.flatnonzero(active_lanes)
        queries, blocks, active_lanes, *counters = (
            a[remaining] for a in (queries, blocks, active_lanes, *counters)
        )

    matches, lanes = np.nonzero(unpack_bits(active_lanes))
    return queries[matches], blocks[matches] * LANES + lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by (bit, block)."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def _lane_mask_from(start_lanes: np.ndarray) -> np.ndarray:
    return _ALL_LANES << np.clip(start_lanes, 0, LANES).astype(np.uint64)


def _carry_save_add(
    counters: list[np.ndarray], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Add two planes to the bit-sliced counters with a carry-save adder; return the overflow."""
    partial_sum = low ^ high
    carry = (low & high) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for digit in range(1, len(counters)):
        counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
    return carry
