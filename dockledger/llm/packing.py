"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the
best-fitting pair of unpacked pieces, if that leaves less unused space. See Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm" (1991).

Pieces of equal length are interchangeable, so the plan is computed from a histogram with at most
one row per length. Spark then ranks the pieces of each length and assigns them to the plan's slots.
The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from dockledger.llm.bpe import count_ids, encode
from dockledger.llm.documents import evaluate_once
from dockledger.llm.tokenizer import ID_TYPE
from dockledger.operators.ordering import SlicedWindow
from dockledger.runtime.workspace import working_tables

_SLOT_COLUMNS = [
    "size",
    "first_rank",
    "end_rank",
    "abreast",
    "first_sequence",
    "first_offset",
]


def build_layout(
    docs_df: DataFrame, tokenizer_path: str | Path, capacity: int = 2048
) -> DataFrame:
    """Tokenize, split and pack documents. ``ids_crc32`` replaces the ids to avoid shuffling them."""
    pieces_df = split_into_pieces(encode(docs_df, tokenizer_path), capacity)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def split_into_pieces(
    encoded_df: DataFrame, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Append `end_id` to each row's ``ids`` and split them only if they exceed `capacity`.

    Returns ``doc_id, piece, start, length, ids``. Only a document's first piece can be shorter than
    `capacity`. Null or empty ids produce a single piece containing `end_id`. Duplicate rows each
    produce their own pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")

    def split_ids(ids: Column) -> Column:
        def build_piece(end: Column) -> Column:
            start = greatest(end - capacity, lit(0))
            piece_ids = ids.substr(
                start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            )
            return struct(
                start.alias("start"),
                (end - start).alias("length"),
                piece_ids.alias("ids"),
            )

        n_ids = count_ids(ids)
        return transform(
            sequence((n_ids - 1) % capacity + 1, n_ids, lit(capacity)), build_piece
        )

    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    exploded_df = encoded_df.select(
        "doc_id",
        posexplode(evaluate_once(terminated_ids, split_ids)).alias("piece", "cut"),
    )
    return exploded_df.select("doc_id", "piece", "cut.*")


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, overwriting any existing values.

    `pieces_df` must have ``doc_id``, ``piece`` and a ``length`` from 1 to `capacity`; other columns
    are passed through. Pieces of equal length are assigned in ``doc_id, piece`` order.
    """
    spark = pieces_df.sparkSession
    window = SlicedWindow(["length"], ["doc_id", "piece", "number"])
    with working_tables(spark) as materialize_temp:
        rows_df = pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row")
        )
        rows_df = materialize_temp(
            rows_df.withColumn("number", monotonically_increasing_id())
        )
        rows_df = rows_df.select("*", "row.length", "row.doc_id", "row.piece")
        # Group out-of-range lengths under null, so at most capacity + 1 rows are collected.
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(rows_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}."
            )
        ranked_df = window.with_columns(rows_df, nth=window.row_number())

    slots_df = spark.createDataFrame(_build_slot_table(histogram, capacity))
    rank = col("nth") - 1
    rank_in_slot = rank - col("first_rank")
    join_condition = [
        col("length") == col("size"),
        rank_in_slot >= 0,
        rank < col("end_rank"),
    ]
    sequence_index = call_function("div", rank_in_slot, col("abreast"))
    piece_index = rank_in_slot % col("abreast")
    # Safe to broadcast: each length appears in only a few patterns, so capacity bounds the plan size.
    return ranked_df.join(broadcast(slots_df), join_condition).select(
        "row.*",
        (col("first_sequence") + sequence_index).alias("sequence_id"),
        (col("first_offset") + piece_index * col("length")).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and piece ``lengths`` per ``sequence_id``, in offset order."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), pieces["length"].alias("lengths")
    )


def plan(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a sequence's piece counts by length) and its repeat count."""
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        pattern = _fill_greedily(remaining_counts, capacity)
        if pattern.total() > 1:
            pattern = _exchange_smallest(pattern, remaining_counts, capacity)
        n_repeats = min(
            int(remaining_counts[length]) // count for length, count in pattern.items()
        )
        remaining_counts[list(pattern)] -= n_repeats * np.array(list(pattern.values()))
        yield pattern, n_repeats


def _fill_greedily(remaining_counts: np.ndarray, capacity: int) -> Counter:
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: max_length + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = min(int(remaining_counts[length]), free_space // length)
        free_space -= length * pattern[length]
        max_length = min(free_space, length - 1)
    return pattern


def _exchange_smallest(
    pattern: Counter, remaining_counts: np.ndarray, capacity: int
) -> Counter:
    """Swap the smallest piece for the best-fitting unpacked pair, if that reduces unused space.

    Ties go to the pair closest in length, which saves short pieces for small gaps.
    """
    min_length = min(pattern)
    free_space = (
        capacity - sum(length * count for length, count in pattern.items()) + min_length
    )
    unpacked_counts = remaining_counts.copy()
    unpacked_counts[list(pattern)] -= list(pattern.values())
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(unpacked_counts[: free_space + 1], 2)
    )
    pair_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    pair_totals = np.where(
        pair_indices > np.arange(len(lengths)), lengths + lengths[pair_indices], 0
    )
    if pair_totals.max(initial=0) <= min_length:
        return pattern
    best_index = np.flatnonzero(pair_totals == pair_totals.max())[-1]
    return (
        pattern
        - Counter([min_length])
        + Counter(lengths[[best_index, pair_indices[best_index]]].tolist())
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the rank range and pieces per sequence (``abreast``) for each pattern and length."""
    slots = []
    assigned_counts = Counter()
    n_sequences = 0
    for pattern, n_repeats in plan(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * n_repeats
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    count,
                    n_sequences,
                    offset,
                )
            )
            offset += length * count
        n_sequences += n_repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
