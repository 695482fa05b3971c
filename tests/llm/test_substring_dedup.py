"""Tests for passage deduplication using compacted graph paths.

A window is removed if and only if it occurs in a document with a lower ID, for any graph shape.
"""

import random

import pytest

from dockledger.llm.substring_dedup import deduplicate_passages
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal


def test_removes_passages_seen_in_lower_id_documents(spark):
    rows = [
        (1, "a b c d e"),
        (2, " x\ny a  b c\td z\n"),
        (3, "p q r p q r"),
        (4, "y a b c d e"),
        (5, "a b x c d"),
    ]
    actual = deduplicate_passages(
        corpus.create_documents_df(spark, rows), window_words=3
    ).collect()
    assert sorted((row.doc_id, row.spans, row.text) for row in actual) == [
        (1, [], "a b c d e"),
        (2, [(2, 6)], " x\ny z\n"),
        (3, [], "p q r p q r"),
        (4, [(0, 6)], ""),
        (5, [], "a b x c d"),
    ]


@pytest.mark.parametrize("window_words", [1, 5, 11])
def test_matches_brute_force_on_graphs_with_branches_and_cycles(spark, window_words):
    rng = random.Random(window_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(50)]
    rows = [
        (rng.randrange(40), text)
        for text in [*texts, "a b " * 30, "b a " * 20, "a " * 25]
    ]
    summaries = []
    for row in deduplicate_passages(
        corpus.create_documents_df(spark, rows), window_words
    ).collect():
        retained_words = row.text.split()
        n_removed = sum(end - start for start, end in row.spans)
        digest = brute_force.sha256(" ".join(retained_words))
        summaries.append(
            (row.doc_id, len(retained_words) + n_removed, n_removed, digest)
        )
    assert_rows_equal(summaries, brute_force.substring_dedup(rows, window_words))
