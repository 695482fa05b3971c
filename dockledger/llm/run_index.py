"""A run-length Burrows-Wheeler (BWT) index that samples the suffix array only at run boundaries.

More repetitive texts have fewer runs. See Gagie, Navarro and Prezza, "Fully Functional
Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space" (2020).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dockledger.llm.batches import find_run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1
_MAX_COMPARISON_WIDTH = 256


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix position of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "RunIndex":
        """Build the index for an array of small integers terminated by a unique 0 sentinel."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts = find_run_starts(bwt)
        ends = np.append(starts[1:], len(text))
        return cls(
            bwt[starts], ends - starts, suffix_array[starts], suffix_array[ends - 1]
        )

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring at each position of the indexed text.

        The longest match is with an adjacent suffix in the suffix array. Inside a run, both
        neighbours are preceded by the same symbol, so the length is that of the previous position
        minus one. Only the samples on either side of a run boundary need to be compared; a single
        pass over the text derives the rest.
        """
        prev_suffixes = self.last_suffixes[:-1]
        next_suffixes = self.first_suffixes[1:]
        lcp_lengths = _common_prefix_lengths(text, prev_suffixes, next_suffixes)
        match_ends = np.zeros(len(text), np.int64)
        match_ends[prev_suffixes] = prev_suffixes + lcp_lengths
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp_lengths
        )
        return np.maximum.accumulate(match_ends) - np.arange(len(text))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling, packing as many ranks as fit per key."""
    n_symbols = len(text)
    if n_symbols > MAX_SYMBOLS:
        raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols.")
    positions = np.arange(n_symbols, dtype=np.uint64)
    position_bits = n_symbols.bit_length()
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for rank_index in range(1, ranks_per_key):
            shifted_ranks = ranks[rank_index * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & (1 << position_bits) - 1).view(np.int64)
        keys >>= position_bits
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array[1:]] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct positions.

    The comparison window starts small because most pairs mismatch early.
    """
    padded_text = np.pad(text, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    width = 16
    while len(active_pairs):
        windows = sliding_window_view(padded_text, width)
        offsets = lengths[active_pairs]
        is_mismatch = (
            windows[left[active_pairs] + offsets]
            != windows[right[active_pairs] + offsets]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~is_mismatch[:, 0]
        lengths[active_pairs] += np.where(is_full_match, width, first_mismatch)
        active_pairs = active_pairs[is_full_match]
        width = min(4 * width, _MAX_COMPARISON_WIDTH)
    return lengths
