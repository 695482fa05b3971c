"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text a task processes at a time. Its arrays use a few dozen times as much memory.
BATCH_BYTES = 2 << 20

WORD_END, TEXT_END = b" \n"


def split_by_size(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so that `column` exceeds `limit` bytes by at most one value."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def align_to_groups(batches: Batches, key: str) -> Batches:
    """Realign batch boundaries so that no group is split. Input must be sorted by `key`."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds `limit` by at most one item."""
    boundaries = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)]))


def replace_column(
    batch: pa.RecordBatch, name: str, /, **new_columns
) -> pa.RecordBatch:
    """Return the batch with column `name` dropped and `new_columns` appended."""
    other_columns = {
        column: batch[column] for column in batch.schema.names if column != name
    }
    return pa.record_batch(other_columns | new_columns)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def unpack_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(texts) + 1`` boundary offsets."""
    if texts.type != pa.large_binary():
        texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_token_stream(texts: pa.Array) -> np.ndarray:
    """Flatten texts into a byte stream, ending words with `WORD_END` and texts with `TEXT_END`."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "  ")
    )
    is_whitespace = (data == WORD_END) | ((data >= ord("\t")) & (data <= ord("\r")))
    keep_mask = ~(is_whitespace & np.roll(is_whitespace, 1))
    stream = np.maximum(data, is_whitespace * np.uint8(WORD_END))
    stream[offsets[1:] - 1] = TEXT_END
    keep_mask[offsets[1:] - 1] = True
    return stream[keep_mask]


class Tokens(NamedTuple):
    """Dictionary-encoded words and end-of-text markers. ``owners`` is each token's text index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        stream = to_token_stream(texts)
        token_ends = np.flatnonzero((stream == WORD_END) | (stream == TEXT_END))
        encoded = pack_binary(stream, np.append(0, token_ends + 1)).dictionary_encode()
        is_text_end = stream[token_ends] == TEXT_END
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.cumsum(is_text_end) - is_text_end,
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the tokens of each text. `values` has one entry per distinct token."""
        return np.bincount(self.owners, values[self.codes])
