"""Predict the bits of a byte from several contexts and mix the predictions.

An *event* is a byte and its preceding context, packed into one integer with the most recent byte in
the lowest bits. See Mahoney, "Adaptive Weighing of Context Models" (2005).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dockledger.llm.batches import BATCH_BYTES, TEXT_END, WORD_END
from dockledger.llm.winnowing import MULTIPLIER

# Bytes of context per predictor. The longer contexts stop at the start of the current word.
ORDERS = (0, 1, 2, 3, 4, 5)
MAX_CROSS_WORD_ORDER = 3

# A typical batch fits in one block of events; only a very long text spans several.
BLOCK_BYTES = 2 * BATCH_BYTES

_PRIOR_COUNT = 0.3
_CONFIDENCE_LEVELS = 8
_N_GATES = _CONFIDENCE_LEVELS**2 * 8
_MAX_LOGIT = 12
_N_KNOTS = 2 * _MAX_LOGIT + 2
_N_WEIGHTS = _N_GATES * len(ORDERS)
_LEARNING_RATE = 0.05
_BIT_POSITIONS = np.arange(8)[:, None]


def iter_event_blocks(
    stream: np.ndarray, block_size: int = BLOCK_BYTES
) -> Iterator[np.ndarray]:
    """Yield one event per byte of a token stream, in blocks. Contexts never span texts."""
    padded = np.concatenate([np.full(7, TEXT_END, np.uint8), stream])
    masks = (1 << 8 * np.arange(1, max(ORDERS) + 2)) - 1
    for start in range(0, len(stream), block_size):
        block = padded[start : start + block_size + 7]
        size = len(block) - 7
        in_text = np.ones(size, bool)
        in_word = np.ones(size, bool)
        context_len = np.ones(size, np.uint8)
        for lag in range(1, max(ORDERS)):
            in_text &= block[7 - lag : -lag] != TEXT_END
            in_word &= block[7 - lag : -lag] != WORD_END
            context_len += in_text if lag < MAX_CROSS_WORD_ORDER else in_text & in_word
        events = np.ndarray(size, ">i8", block, strides=(1,)).astype(np.int64)
        events &= masks[context_len]
        yield events


class Bits(NamedTuple):
    """Events split into bits, indexed by (bit, event). ``slots`` has a leading predictor axis.

    A bit's ``node`` is a leading 1 followed by the preceding bits of its byte.
    """

    values: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray, n_slots: int) -> "Bits":
        """Split events into bits. `n_slots` is the counter hash table size, a power of two."""
        prefixed_bytes = (events & 0xFF) | 0x100
        nodes = prefixed_bytes >> (8 - _BIT_POSITIONS)
        leading_ones = 1 << (8 * np.array(ORDERS)[:, None])
        hashes = (((events >> 8) & (leading_ones - 1)) | leading_ones).view(np.uint64)
        for _ in range(2):
            hashes *= np.uint64(MULTIPLIER)
            hashes ^= hashes >> 32
        slots = (hashes.view(np.int64) & (n_slots - 1))[:, None] ^ nodes
        return cls((prefixed_bytes >> (7 - _BIT_POSITIONS)) & 1, nodes, slots)


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    upper_share: np.ndarray
    refined: np.ndarray


class Mixer:
    """Combines the predictors' log odds and calibrates the result.

    `counters` holds the zero and one counts per slot. A gate selects the weight set from the bit
    position and the counts of the two longest contexts. A per-node adaptive map then corrects the
    mixed log odds, interpolating between knots. `parameters` holds the weights and maps.
    """

    def __init__(self, counters: np.ndarray, parameters: np.ndarray):
        self.counters = counters
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[:_N_WEIGHTS].reshape(len(ORDERS), _N_GATES)
        self._corrections = self.parameters[_N_WEIGHTS:]
        self._squared_gradients = np.ones(len(parameters))

    @staticmethod
    def initial_parameters() -> np.ndarray:
        return np.append(
            np.full(_N_WEIGHTS, 1 / len(ORDERS)), np.zeros(0x100 * _N_KNOTS)
        )

    def code_lengths(self, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's byte."""
        bits = Bits.of(events, len(self.counters))
        logits = self._predict(bits, leave_out=False).refined
        error_logits = np.where(bits.values, -logits, logits)
        return np.log1p(np.exp(error_logits)).sum(axis=0, dtype=np.float64) / np.log(2)

    def learn(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Take one AdaGrad step on the log loss of `events`, weighted by `counts`.

        Predictions are leave-one-out: each bit's own occurrence is excluded from the counters.
        Otherwise the mixer would overfit to the longest context.
        """
        bits = Bits.of(events, len(self.counters))
        prediction = self._predict(bits, leave_out=True)
        mixing_errors = (bits.values - _sigmoid(prediction.mixed)) * counts
        final_errors = (bits.values - _sigmoid(prediction.refined)) * counts
        upper_errors = final_errors * prediction.upper_share
        n_knots = len(self._corrections)
        gradient = np.concatenate(
            [
                *(
                    _sum_by_index(prediction.gates, mixing_errors * logits, _N_GATES)
                    for logits in prediction.inputs
                ),
                _sum_by_index(prediction.knots, final_errors - upper_errors, n_knots)
                + _sum_by_index(prediction.knots + 1, upper_errors, n_knots),
            ]
        )
        self._squared_gradients += gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def _predict(self, bits: Bits, leave_out: bool) -> _Prediction:
        n_zeros, n_ones = np.moveaxis(self.counters.take(bits.slots, axis=0), -1, 0)
        if leave_out:
            n_zeros = n_zeros - (bits.values == 0)
            n_ones = n_ones - (bits.values == 1)
        inputs = np.log((n_ones + _PRIOR_COUNT) / (n_zeros + _PRIOR_COUNT))
        confidence = np.log1p(2 * (n_zeros[-2:] + n_ones[-2:]))
        shorter_level, longest_level = np.minimum(
            confidence, _CONFIDENCE_LEVELS - 1
        ).astype(np.intp)
        gates = (
            longest_level * _CONFIDENCE_LEVELS + shorter_level
        ) * 8 + _BIT_POSITIONS
        mixed = (self._weights.take(gates, axis=1) * inputs).sum(axis=0)
        mixed = np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT)

        lower_logit = np.floor(mixed)
        knots = bits.nodes * _N_KNOTS + lower_logit.astype(np.intp) + _MAX_LOGIT
        lower_correction = self._corrections.take(knots)
        upper_correction = self._corrections.take(knots + 1)
        refined = (
            mixed
            + lower_correction
            + (mixed - lower_logit) * (upper_correction - lower_correction)
        )
        return _Prediction(inputs, gates, mixed, knots, mixed - lower_logit, refined)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices.ravel(), values.ravel(), size)
