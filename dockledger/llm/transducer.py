"""Streaming byte-pair encoding (BPE): a token is emitted as soon as no later byte can change it.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from dockledger.llm.batches import slice_by_size, concat_ranges

_NO_MERGE = np.iinfo(np.uint32).max
_BYTES_PER_CHUNK = 1 << 17
_LOCKSTEP_PASSES = 24


class MergeTransducer:
    """Encodes words as token ids, processing at most `window` bytes of each word at a time.

    `merges` lists (left, right, merged) token ids in rank order. `byte_ids` and `last_byte_ids` map
    each byte to its token id within a word and at the end of a word. The window is `stride` times
    the minimum size guaranteed to contain a stable token; a wider window reprocesses fewer bytes.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
        stride: int = 16,
    ):
        token_sizes = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
        for left, right, merged_id in merges:
            if (
                left not in token_sizes
                or right not in token_sizes
                or merged_id in token_sizes
            ):
                raise ValueError(
                    "Each merge must make a new token from tokens made before it."
                )
            token_sizes[merged_id] = token_sizes[left] + token_sizes[right]
        self.lookahead = _compute_lookahead(merges, token_sizes)
        self.window = stride * (self.lookahead + max(token_sizes.values()))

        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._sizes = np.zeros(max(token_sizes) + 1, np.int32)
        self._sizes[list(token_sizes)] = list(token_sizes.values())
        self._pairs = pd.Index(left * len(self._sizes) + right)
        self._products = merged_ids.astype(np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._last_byte_ids = np.array(last_byte_ids, np.int32)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets for the non-empty words at `offsets` in `data`."""
        emitted = np.full(len(data), -1, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        for chunk in slice_by_size(
            np.minimum(ends - starts, self.window), _BYTES_PER_CHUNK
        ):
            for positions, tokens in self.stream(data, starts[chunk], ends[chunk]):
                emitted[positions] = tokens
        positions = np.flatnonzero(emitted >= 0)
        return emitted[positions], np.searchsorted(positions, offsets)

    def stream(
        self, data: np.ndarray, cursors: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slide a window over many words at once, yielding positions and ids of stable tokens."""
        while len(cursors):
            sizes = np.minimum(ends - cursors, self.window)
            is_final = cursors + sizes == ends
            positions = concat_ranges(cursors, sizes)
            word_ids = np.repeat(np.arange(len(sizes)), sizes)
            symbols = self._byte_ids[data[positions]]
            symbols[np.cumsum(sizes)[is_final] - 1] = self._last_byte_ids[
                data[ends[is_final] - 1]
            ]

            merged = self._merge(symbols, sizes)
            indices = np.flatnonzero(merged >= 0)
            positions = positions[indices]
            tokens = merged[indices]
            word_ids = word_ids[indices]
            stable_ends = np.where(is_final, ends, cursors + sizes - self.lookahead)
            is_stable = positions + self._sizes[tokens] <= stable_ends[word_ids]
            yield positions[is_stable], tokens[is_stable]

            cursors = cursors + np.bincount(
                word_ids, self._sizes[tokens] * is_stable
            ).astype(np.int64)
            cursors = cursors[~is_final]
            ends = ends[~is_final]

    def _merge(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge each window in rank order, storing each token at the position of its first byte.

        Each vectorised pass applies one rank per window, so typical words finish quickly. Long
        words with many distinct pairs would need hundreds of passes and fall back to `_merge_alone`.
        """
        merged = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks, is_stale = np.empty(len(tokens), np.uint32), np.ones(len(tokens), bool)
        for _ in range(_LOCKSTEP_PASSES):
            if not len(sizes):
                break
            stale = np.flatnonzero(is_stale[:-1])
            ends = np.cumsum(sizes)
            pair_keys = (
                tokens[stale].astype(np.int64) * len(self._sizes) + tokens[stale + 1]
            )
            # get_indexer returns -1 for a pair with no merge, which wraps to _NO_MERGE as uint32.
            ranks[stale] = self._pairs.get_indexer(pair_keys).astype(np.uint32)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            merged[positions[finished]] = tokens[finished]

            matches = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            tokens[matches] = self._products[ranks[matches]]
            is_active[matches + 1] = False
            is_stale = np.zeros(len(tokens), bool)
            is_stale[matches] = is_stale[matches - 1] = True
            sizes = np.add.reduceat(is_active, ends - sizes)[min_ranks != _NO_MERGE]
            active = np.flatnonzero(is_active)
            tokens, positions, ranks, is_stale = (
                a[active] for a in (tokens, positions, ranks, is_stale)
            )
        for start, end in pairwise([0, *np.cumsum(sizes)]):
            merged[positions[start:end]] = self._merge_alone(tokens[start:end].tolist())
        return merged

    def _merge_alone(self, window: list[int]) -> list[int]:
        """Merge one window using a min-heap of pairs. The right token of each merge becomes -1."""
        tokens = [*window, -1]
        size = len(window)
        merges = self._merges_by_pair
        heap = []
        # The trailing -1 is a sentinel that links both ends of the list and never merges.
        prev_pos = [size, *range(size)]
        next_pos = [*range(1, size + 1), 0]

        def push_candidate(pos: int) -> None:
            if merge := merges.get((tokens[pos], tokens[next_pos[pos]])):
                heappush(heap, (*merge, pos))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, merged_id, pos = heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) == (rank, merged_id):
                tokens[pos], tokens[right_pos] = merged_id, -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:size]

    @cached_property
    def _merges_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Lookup from pair to (rank, merged id), built lazily by tasks that process a long word."""
        pairs = (
            divmod(pair_key, len(self._sizes)) for pair_key in self._pairs.tolist()
        )
        return dict(zip(pairs, enumerate(self._products.tolist()), strict=True))


def _compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_sizes: dict[int, int]
) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with more input.

    Instability propagates left only when a stable token merges with the unstable one after it, and
    each further step requires a later merge. One pass in rank order therefore finds, for each
    token, the maximum distance from the end at which it can be the first unstable token.
    """
    max_distance = defaultdict(int)
    for left, right, merged_id in merges:
        max_distance[left] = max_distance[merged_id] = max(
            max_distance[left], max_distance[right] + token_sizes[left]
        )
    return max(max_distance.values(), default=0)


def _drop_overlapping_pairs(matches: np.ndarray) -> np.ndarray:
    """Keep every other match, from the first, in each run of consecutive positions (e.g. "aaaa")."""
    is_consecutive = np.diff(matches, prepend=-2) == 1
    if not is_consecutive.any():
        return matches
    return matches[
        (matches - np.maximum.accumulate(np.where(is_consecutive, 0, matches))) % 2 == 0
    ]
