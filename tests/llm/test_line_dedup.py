"""Tests that line deduplication by deletion variants matches exactly the lines within max_edits."""

import random

import pytest

from dockledger.llm.documents import DOC_KEY
from dockledger.llm.line_dedup import deduplicate_lines
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal


def test_removes_exact_and_near_duplicate_lines(spark):
    rows = [
        (2, "copyright 2025\ncopyright 2035\ncopyrihgt 2024\nshort\n          "),
        (
            1,
            "copyright 2024\nshort\n          \ncopyright 2024\ncopyright 20244\nopyright 2024\n",
        ),
    ]
    assert_rows_equal(
        deduplicate_lines(corpus.create_documents_df(spark, rows), min_chars=8).drop(
            *DOC_KEY
        ),
        [
            (1, 7, 3, "copyright 2024\nshort\n          \n"),
            (2, 5, 3, "copyrihgt 2024\n          "),
        ],
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_on_many_similar_lines(spark, max_edits):
    rng = random.Random(max_edits)

    def random_line():
        return "".join(rng.choices("aab🙂", k=rng.randint(2, 6 + 3 * max_edits)))

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(8))) for doc_id in range(40)
    ]
    result_df = deduplicate_lines(
        corpus.create_documents_df(spark, rows), max_edits, min_chars=3
    )
    assert_rows_equal(
        result_df.drop(*DOC_KEY), brute_force.line_dedup(rows, max_edits, min_chars=3)
    )


def test_common_short_line_is_kept_only_in_first_document(spark):
    # Synthetic web page boilerplate.
    boilerplate = "Privacy Policy\n\n*\nAdvertisement"
    rows = [
        *((doc_id, boilerplate) for doc_id in range(200)),
        (200, "Privacy policy\n-\n-"),
    ]
    assert_rows_equal(
        deduplicate_lines(corpus.create_documents_df(spark, rows)).drop(*DOC_KEY),
        [
            (0, 4, 0, boilerplate),
            *((doc_id, 4, 3, "") for doc_id in range(1, 200)),
            (200, 3, 2, "-"),
        ],
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_when_line_length_is_near_max_edits(spark, max_edits):
    rng = random.Random(max_edits)

    def random_line():
        return "".join(rng.choices("abcdefghij 🙂", k=rng.randint(0, max_edits + 3)))

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(8))) for doc_id in range(30)
    ]
    result_df = deduplicate_lines(corpus.create_documents_df(spark, rows), max_edits)
    assert_rows_equal(result_df.drop(*DOC_KEY), brute_force.line_dedup(rows, max_edits))


def test_deduplicates_very_long_lines_one_edit_apart(spark):
    line = corpus.prose(1, 40_000, per_line=40_000)
    middle = len(line) // 2
    one_edit, two_edits = (
        f"{line[:middle]}{inserted}{line[middle:]}" for inserted in ("🙂", "##")
    )
    result_df = deduplicate_lines(
        corpus.create_documents_df(spark, enumerate([line, one_edit, two_edits]))
    )
    assert_rows_equal(
        result_df.drop(*DOC_KEY), [(0, 1, 0, line), (1, 1, 1, ""), (2, 1, 0, two_edits)]
    )
