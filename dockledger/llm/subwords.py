"""A linear text classifier on the mean of hashed word and character n-gram embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from dockledger.llm.batches import (
    TEXT_END,
    WORD_END,
    Tokens,
    concat_ranges,
    find_run_starts,
)
from dockledger.llm.winnowing import window_hashes

CHAR_NGRAM_SIZES = (2, 3, 4)

# Averaging spreads the gradient over hundreds of features, so embeddings use a higher learning rate.
EMBEDDING_BOOST = 300


class Features(NamedTuple):
    """Hashed features for a batch of texts.

    Unigram and character n-gram features are stored once per distinct token: ``buckets`` holds
    their hash buckets and ``sources`` their token indices. ``pairs`` holds the bucket of the bigram
    ending at each token. Bigrams are hashed as the difference of their token hashes, so all
    immediate word repetitions share a bucket and are detected even for out-of-vocabulary words.
    """

    tokens: Tokens
    buckets: np.ndarray
    sources: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "Features":
        tokens = Tokens.of(texts)
        vocab = tokens.distinct.to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
        hashes = [token_hashes.view(np.int64)]
        sources = [np.arange(len(vocab))]

        # Tokens already end in whitespace; prepend a tab as the start-of-token marker.
        utf32_bytes = (
            b"\t".join([b"", *vocab]).decode(errors="replace").encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        is_token_end = (code_points == WORD_END) | (code_points == TEXT_END)
        token_indices = np.cumsum(is_token_end) - is_token_end
        for size in CHAR_NGRAM_SIZES:
            ngram_starts = np.flatnonzero(
                token_indices[: 1 - size] == token_indices[size - 1 :]
            )
            hashes.append(window_hashes(code_points, size)[ngram_starts])
            sources.append(token_indices[ngram_starts])

        # Wrap around to the last text's end token so that every text is preceded by one.
        bigram_hashes = np.diff(hashes[0][np.append(tokens.codes[-1], tokens.codes)])
        buckets = np.concatenate(
            [_hashes_to_buckets(group, n_buckets) for group in hashes]
        )
        return cls(
            tokens,
            buckets,
            np.concatenate(sources),
            _hashes_to_buckets(bigram_hashes, n_buckets),
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average `values`, which has one entry per bucket, over the features of each text."""
        token_sums = self.tokens.total(np.bincount(self.sources, values[self.buckets]))
        bigram_sums = np.bincount(self.tokens.owners, values[self.pairs])
        return (token_sums + bigram_sums) / self.tokens.total(
            np.bincount(self.sources) + 1.0
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        buckets_by_token = self.buckets[np.argsort(self.sources, kind="stable")]
        sizes = np.bincount(self.sources)
        offsets = np.cumsum(sizes) - sizes
        for start, end in pairwise(
            [*find_run_starts(self.tokens.owners), len(self.pairs)]
        ):
            codes = self.tokens.codes[start:end]
            bigrams = self.pairs[start:end]
            features = np.append(
                buckets_by_token[concat_ranges(offsets[codes], sizes[codes])], bigrams
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / len(features)).astype(np.float32)


class SubwordModel(NamedTuple):
    """A binary classifier with one embedding per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_buckets: int, embedding_dim: int) -> "SubwordModel":
        """Initialize a model with zero embeddings, so unseen features contribute nothing."""
        output = (
            np.random.default_rng(0).normal(size=(embedding_dim, 2)).astype(np.float32)
        )
        output /= np.linalg.norm(output[:, 1] - output[:, 0])
        return cls(
            np.zeros((n_buckets, embedding_dim), np.float32),
            output,
            np.zeros(2, np.float32),
        )

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "SubwordModel":
        return cls(matrix[:-4].copy(), matrix[-4:-2].T.copy(), matrix[-2:, 0].copy())

    def to_matrix(self) -> np.ndarray:
        """Stack all parameters into a single matrix for averaging across model replicas."""
        biases = np.repeat(self.bias[:, None], len(self.output), axis=1)
        return np.vstack([self.embeddings, self.output.T, biases])

    def step(
        self,
        buckets: np.ndarray,
        weights: np.ndarray,
        label: float,
        learning_rate: float,
    ) -> None:
        """Apply one SGD step on the cross-entropy loss of an example from `Features.bags`."""
        vectors = self.embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max())
        error = np.float32(learning_rate) * (
            np.array([1 - label, label], np.float32) - exp_logits / exp_logits.sum()
        )
        vectors += np.outer(weights, EMBEDDING_BOOST * self.output @ error)
        self.embeddings[buckets] = vectors
        self.output[:] += np.outer(hidden, error)
        self.bias[:] += error

    def log_odds(self) -> np.ndarray:
        """Return the log odds of class 1 for each bucket.

        The model is linear, so a text's log odds are the mean over its features.
        """
        logits = self.embeddings @ self.output + self.bias
        return (logits[:, 1] - logits[:, 0]).astype(np.float64)


def _hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Scale the upper 32 bits of each hash to a bucket index."""
    return ((((hashes >> 32) & 0xFFFFFFFF) * n_buckets) >> 32).astype(np.int32)
