"""A byte-level language model based on online logistic context mixing.

Text is normalized to ASCII-lowercased words, each followed by one space, plus an end-of-text marker.
Training counts every byte of the corpus in its context. These counts populate the hashed bit
counters and are then streamed through the mixer, which predicts each bit before updating on it.
Shards are trained in parallel and their parameters averaged, so the result does not depend on the
input's partitioning.
"""

import math
import warnings
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from dockledger.llm import batches
from dockledger.llm.batches import TEXT_END, Batches
from dockledger.llm.bit_mixer import BLOCK_BYTES, Bits, Mixer, iter_event_blocks
from dockledger.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from dockledger.runtime.workspace import Materializer, working_tables

_EVENTS_PER_SHARD = 1 << 18
_EVENTS_PER_STEP = 256
# Small shards are repeated, because convergence depends on the number of steps, not epochs.
_MIN_STEPS = 500
_EVENTS_PER_CHUNK = 2048
_EVENTS_PER_COUNT_CHUNK = 1 << 14
_CELLS_PER_CHUNK = 1 << 23
# Prose has about eight bit contexts per distinct event, so this gives each at least two slots.
_SLOTS_PER_EVENT = 16
_MIN_SLOTS = 1 << 22
_SLOT_BYTES = 8


class MixingModel(NamedTuple):
    """The trained state of a `Mixer`. Only the counters grow with the corpus, up to a memory limit."""

    counters: np.ndarray
    parameters: np.ndarray


def train_mixing_model(
    training_docs: DataFrame,
    table_bits: int | None = None,
    max_table_bytes: int = 256 << 20,
) -> MixingModel:
    """Train on all texts, including duplicate rows. Empty input gives every bit probability 0.5.

    The predictors share a hash table of eight-byte slots, which is collected to the driver and held
    in memory by each scoring worker. It is sized from the number of distinct events, up to
    `max_table_bytes`. Beyond that limit no counts are dropped, but hash collisions increase and a
    warning is emitted. Passing `table_bits` fixes the size at 2**`table_bits` slots instead.
    """
    if table_bits is not None and not 8 <= table_bits <= 27:
        raise ValueError("table_bits must be between 8 and 27.")
    if not _SLOT_BYTES << 8 <= max_table_bytes <= _SLOT_BYTES << 27:
        raise ValueError("max_table_bytes must be between 2 KiB and 1 GiB.")
    with working_tables(training_docs.sparkSession) as materialize_temp:
        partial_counts = (
            select_keyed_text(training_docs)
            .select("text")
            .mapInArrow(_count_events, "event long, n long")
        )
        events = materialize_temp(
            partial_counts.groupBy("event").agg(F.sum("n").alias("n"))
        )
        n_slots = (
            1 << table_bits
            if table_bits
            else _choose_slot_count(events.count(), max_table_bytes)
        )
        counters = _build_counters(events, n_slots, materialize_temp)
        return MixingModel(counters, _fit_parameters(events, counters))


def compute_mixing_scores(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each row's key, ``doc_id, n_bytes, bits_per_byte`` and log10 probability ``score``.

    Scoring does not update the model, so each score depends only on its own text. An empty text is
    scored as a single end-of-text byte.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(incoming: Batches) -> Batches:
        mixer = Mixer(*broadcast_model.value)
        for batch in batches.split_by_size(incoming):
            n_bytes, bits = compute_text_costs(mixer, _tokenize_batch(batch))
            yield batches.replace_column(batch, "text", n_bytes=n_bytes, bits=bits)

    scored = select_keyed_text(docs).mapInArrow(
        score_batches, f"{DOC_KEY_SCHEMA}, doc_id long, n_bytes long, bits double"
    )
    return scored.select(
        *DOC_KEY,
        "doc_id",
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("score"),
    )


def compute_text_costs(
    mixer: Mixer, stream: np.ndarray, block_size: int = BLOCK_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte count and code length in bits, processing the stream in blocks."""
    ends = np.flatnonzero(stream == TEXT_END) + 1
    starts = np.append(0, ends[:-1])
    bits = np.zeros(len(ends))
    blocks = zip(
        _chunk_slices(len(stream), block_size),
        iter_event_blocks(stream, block_size),
        strict=True,
    )
    for block, events in blocks:
        text_slice = slice(
            ends.searchsorted(block.start, "right"), starts.searchsorted(block.stop)
        )
        offsets = np.maximum(starts[text_slice] - block.start, 0)
        bits[text_slice] += np.add.reduceat(
            _compute_event_costs(mixer, events), offsets
        )
    return ends - starts, bits


def _tokenize_batch(batch: pa.RecordBatch) -> np.ndarray:
    return batches.to_token_stream(pc.ascii_lower(batch["text"]))


def _chunk_slices(size: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, size, chunk_size)]


def _compute_event_costs(mixer: Mixer, events: np.ndarray) -> np.ndarray:
    """Return each event's code length. Most events repeat, so only distinct ones are scored."""
    encoded = pa.array(events).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    costs = [
        mixer.code_lengths(distinct[chunk])
        for chunk in _chunk_slices(len(distinct), _EVENTS_PER_CHUNK)
    ]
    return np.concatenate(costs)[encoded.indices.to_numpy()]


def _count_events(incoming: Batches) -> Batches:
    for batch in batches.split_by_size(incoming):
        for events in iter_event_blocks(_tokenize_batch(batch)):
            distinct, counts = np.unique(events, return_counts=True)
            yield pa.record_batch({"event": distinct, "n": counts})


def _choose_slot_count(n_events: int, max_bytes: int) -> int:
    """Return the smallest power of two >= `_MIN_SLOTS` that fits the events, capped by `max_bytes`."""
    required_slots = 1 << (n_events * _SLOTS_PER_EVENT - 1).bit_length()
    max_slots = 1 << ((max_bytes // _SLOT_BYTES).bit_length() - 1)
    if required_slots > max_slots:
        warnings.warn(
            f"{n_events} distinct events call for {required_slots * _SLOT_BYTES} bytes of counters, but "
            f"max_table_bytes is {max_bytes}. More contexts share a slot, which blunts the scores.",
            stacklevel=3,
        )
    return min(max(required_slots, _MIN_SLOTS), max_slots)


def _build_counters(
    events: DataFrame, n_slots: int, materialize_temp: Materializer
) -> np.ndarray:
    """Aggregate bit counts and collect them in chunks, so only the result grows with `n_slots`."""

    def count_cells(incoming: Batches) -> Batches:
        for batch in incoming:
            for chunk in _chunk_slices(len(batch), _EVENTS_PER_COUNT_CHUNK):
                bits = Bits.of(batch["event"][chunk].to_numpy(), n_slots)
                cells, counts = np.broadcast_arrays(
                    2 * bits.slots + bits.values, batch["n"][chunk]
                )
                encoded = pa.array(cells.astype(np.int32).ravel()).dictionary_encode()
                totals = np.zeros(len(encoded.dictionary), np.int64)
                np.add.at(totals, encoded.indices.to_numpy(), counts.ravel())
                yield pa.record_batch({"cell": encoded.dictionary, "n": totals})

    grouped_cells = events.mapInArrow(count_cells, "cell int, n long").groupBy("cell")
    cell_counts = materialize_temp(
        grouped_cells.agg(F.sum("n").cast("float").alias("n"))
    )
    counters = np.zeros(2 * n_slots, np.float32)
    for chunk in _chunk_slices(len(counters), _CELLS_PER_CHUNK):
        chunk_counts = cell_counts.filter(
            col("cell").between(chunk.start, chunk.stop - 1)
        )
        for batch in chunk_counts.toArrow().to_batches():
            counters[batch["cell"].to_numpy()] = batch["n"].to_numpy()
    return counters.reshape(n_slots, 2)


def _fit_parameters(events: DataFrame, counters: np.ndarray) -> np.ndarray:
    broadcast_counters = events.sparkSession.sparkContext.broadcast(counters)

    def train_shard(shard: pa.Table) -> pa.Table:
        mixer = Mixer(broadcast_counters.value, Mixer.initial_parameters())
        shuffled = shard.sort_by("draw")
        n_samples = max(len(shard), _MIN_STEPS * _EVENTS_PER_STEP)
        samples, counts = (
            np.resize(shuffled[name], n_samples) for name in ("event", "n")
        )
        for minibatch in _chunk_slices(n_samples, _EVENTS_PER_STEP):
            mixer.learn(samples[minibatch], counts[minibatch])
        return pa.table(
            {"index": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    n_shards = events.count() // _EVENTS_PER_SHARD + 1
    averaged = (
        events.withColumn("draw", xxhash64("event"))
        .withColumn("shard", pmod("draw", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "index long, value float")
        .groupBy("index")
        .agg(avg("value").alias("value"))
        .toArrow()
    )
    broadcast_counters.destroy()
    parameters = Mixer.initial_parameters()
    parameters[averaged["index"].to_numpy()] = averaged["value"].to_numpy()
    return parameters
