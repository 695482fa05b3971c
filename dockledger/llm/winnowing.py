"""Sliding-window hashes and their minimizers.

A window's minimizer, or *anchor*, is the minimum hash of the shorter n-grams it contains. Identical
windows have the same anchor and adjacent windows usually share one, so a few anchors per text can
filter duplicate candidates with no false negatives. See Schleimer et al., "Winnowing" (2003).
"""

import numpy as np

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
MULTIPLIER = 0x9E3779B97F4A7C15


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window. The high bits are best mixed."""
    hashes = values.astype(np.uint64) * np.uint64(MULTIPLIER)
    for step in _doubling_steps(window_size):
        combined = hashes[:-step] * np.uint64(pow(MULTIPLIER, step, 1 << 64))
        combined += hashes[step:]
        hashes = combined
    return hashes.view(np.int64)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> list[int]:
    """Return the successive offsets at which to combine windows until they span `window_size`."""
    lengths = (1 << exponent for exponent in range((window_size - 1).bit_length()))
    return [min(length, window_size - length) for length in lengths]
