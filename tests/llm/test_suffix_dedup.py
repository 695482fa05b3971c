"""Tests that run-length index matching statistics are exact and sharding misses no duplicates."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm import spans
from dockledger.llm.run_index import RunIndex
from dockledger.llm.suffix_dedup import MAX_ANCHOR_BYTES, remove_duplicate_byte_spans
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal, collect_rows


@given(st.lists(st.integers(1, 3), max_size=25), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_bwt_and_matching_statistics_match_brute_force(pattern, repeats):
    text = [*pattern * repeats, 0]
    positions = range(len(text))
    symbols = np.array(text, np.uint16)
    index = RunIndex.of(symbols)

    expected_bwt = [
        text[pos - 1] for pos in sorted(positions, key=lambda pos: text[pos:])
    ]
    assert np.repeat(index.symbols, index.lengths).tolist() == expected_bwt
    assert index.matching_statistics(symbols).tolist() == [
        max(
            (len(commonprefix([text[i:], text[j:]])) for j in positions if j != i),
            default=0,
        )
        for i in positions
    ]


def test_repeated_text_adds_few_bwt_runs():
    def count_runs(copies):
        text = corpus.prose(1, 200).encode() * copies + b"\0"
        return len(RunIndex.of(np.frombuffer(text, np.uint8)).symbols)

    assert count_runs(50) <= count_runs(1) + 4


def test_removes_duplicate_byte_spans(spark):
    rows = [
        (1, "abcdé-one"),
        (2, "two-abcdè"),
        (3, "xxxxxx"),
        (4, "yyyyy"),
        (5, "ab"),
        (6, "cdé"),
    ]
    actual = remove_duplicate_byte_spans(
        corpus.create_documents_df(spark, rows), window_bytes=5
    ).collect()
    assert sorted((row.doc_id, row.spans, row.kept) for row in actual) == [
        (1, [(0, 5)], b"\xa9-one"),
        (2, [(4, 9)], b"two-\xa8"),
        (3, [(0, 6)], b""),
        (4, [], b"yyyyy"),
        (5, [], b"ab"),
        (6, [], "cdé".encode()),
    ]


def test_removal_threshold_is_400_bytes_regardless_of_word_count(spark):
    # Synthetic passages, each longer than 50 words.
    text_a, text_b = (" ".join(f"{letter}{n}" for n in range(200)) for letter in "ab")
    passages = [text_a[:399], text_a[:399], text_b[:400], text_b[:400]]
    rows = [
        (doc_id, f"{doc_id}{passage}{doc_id}")
        for doc_id, passage in enumerate(passages)
    ]
    result_df = remove_duplicate_byte_spans(corpus.create_documents_df(spark, rows))
    counts_df = result_df.select("doc_id", "n_bytes", spans.total_span_length("spans"))
    assert_rows_equal(
        counts_df, [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400)]
    )


@pytest.mark.parametrize("anchor_bytes", [MAX_ANCHOR_BYTES, 100])
def test_matches_brute_force_on_common_phrase_in_varied_contexts(spark, anchor_bytes):
    rng = random.Random(3)

    def random_padding():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 40)))

    texts = [
        f"{random_padding()}all rights are reserved{random_padding()}"
        for _ in range(80)
    ]
    rows = list(enumerate([*texts, texts[0], "abc" * 11, "z" * 500]))
    actual = remove_duplicate_byte_spans(
        corpus.create_documents_df(spark, rows), 30, anchor_bytes
    )
    actual = collect_rows(
        actual.select(
            "doc_id", "n_bytes", spans.total_span_length("spans"), "spans", "kept"
        )
    )
    summaries = [
        (*counts, len(removed_spans), brute_force.sha256(retained_bytes))
        for *counts, removed_spans, retained_bytes in actual
    ]
    assert_rows_equal(summaries, brute_force.suffix_dedup(rows, 30))
