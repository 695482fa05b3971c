"""Tests that histogram-based packing matches best-two-fit and preserves every token."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm import packing
from tests.llm import brute_force
from tests.llm.brute_force import pack_token_ids
from tests.support.tables import assert_rows_equal, create_df


def plan_sequence_lengths(lengths, capacity):
    patterns = packing.plan(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    ]


def test_swap_step_uses_fewer_sequences_than_greedy_packing():
    assert plan_sequence_lengths([5, 4, 4, 3, 2, 2], capacity=10) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@given(st.lists(st.integers(1, 20), max_size=50))
@settings(deadline=None, database=None)
def test_plan_matches_brute_force_best_two_fit(lengths):
    assert plan_sequence_lengths(lengths, 20) == list(
        brute_force.pack_best_two_fit(lengths, 20)
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // (length + 7) for length in range(1, 513)}
    assert len(list(packing.plan(histogram, 512))) < 4 * 512


def test_splits_packs_and_assembles_sequences(spark):
    rows = [
        (1, pack_token_ids([1, 2, 3, 4, 5])),
        (2, None),
        (3, pack_token_ids([6, 7, 8])),
        (None, b""),
    ]
    pieces_df = packing.split_into_pieces(
        create_df(spark, rows, "doc_id long, ids binary"), 4, end_id=99
    )
    assert_rows_equal(
        packing.assemble_sequences(packing.pack_pieces(pieces_df, 4)),
        [
            (0, pack_token_ids([3, 4, 5, 99]), [4]),
            (1, pack_token_ids([6, 7, 8, 99]), [4]),
            (2, pack_token_ids([1, 2, 99, 99]), [2, 1, 1]),
        ],
    )


def test_duplicate_pieces_get_distinct_positions_and_keep_extra_columns(spark):
    schema = (
        "doc_id long, piece int, length long, size string, number string, offset string"
    )
    pieces_df = create_df(
        spark, [(1, 0, 3, "big", "one", "old")] * 300, schema
    ).repartition(5)
    expected = [
        (1, 0, 3, "big", "one", index // 3, index % 3 * 3) for index in range(300)
    ]
    assert_rows_equal(packing.pack_pieces(pieces_df, 10), expected)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 10)
