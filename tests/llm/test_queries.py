"""Tests each report's schema and compares its rows to brute force on sample and edge-case data."""

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import accumulate

import duckdb
import pytest

from dockledger.llm import definitions, queries
from tests.llm import brute_force, corpus
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    collect_rows,
    settings,
)

# Expected schema and reference implementation for each report. The reference covers only the
# leading columns that are fully determined by the input.
REPORTS = {
    "language_model_scores": (
        "doc_id:bigint held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint "
        "base_score:double score:double bits_per_byte:double",
        brute_force.word_model_scores,
    ),
    "line_dedup": (
        "doc_id:bigint n_lines:bigint n_removed:bigint text:string",
        brute_force.line_dedup,
    ),
    "bpe_round_trip": (
        "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
        brute_force.bpe_round_trip,
    ),
    "substring_dedup": (
        "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
        brute_force.substring_dedup,
    ),
    "packed_sequences": (
        "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint sequence_id:bigint "
        "offset:bigint",
        brute_force.pieces,
    ),
    "exact_dedup": (
        "doc_id:bigint keep_id:bigint group_size:bigint kept:boolean text_sha256:string",
        brute_force.exact_dedup,
    ),
    "quality_rules": (
        "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
        "n_repeat_words:bigint base_failed:boolean kept:boolean broken_rules:string",
        brute_force.base_measures,
    ),
    "quality_classifier": (
        "doc_id:bigint held_out:boolean score:double predicted:int",
        lambda rows: [
            (doc_id, brute_force.assign_fold(doc_id) == 0) for doc_id, _ in rows
        ],
    ),
    "simhash_dedup": (
        "doc_id:bigint fingerprint:string component_id:bigint",
        brute_force.simhash_dedup,
    ),
    "suffix_dedup": (
        "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string",
        brute_force.suffix_dedup,
    ),
}
SETTINGS_BY_DATASET = {
    "tiny_dir": {},
    "awkward_corpus": LARGE_DATA_SETTINGS,
    "empty_corpus": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def results(spark, tables, data_dir) -> dict[str, Future]:
    """Return a future with each report's rows. The reports are small, so they run concurrently."""

    def run_report(name):
        report_df = getattr(queries, name)(spark, data_dir)
        assert " ".join(map(":".join, report_df.dtypes)) == REPORTS[name][0]
        return collect_rows(report_df)

    with settings(spark, SETTINGS_BY_DATASET[tables]), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_report, name) for name in REPORTS}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_brute_force(results, data_dir, name):
    expected = list(REPORTS[name][1](corpus.read_rows(data_dir)))
    n_columns = len(expected[0]) if expected else 0
    assert_rows_equal([row[:n_columns] for row in results[name].result()], expected)


def test_every_document_has_valid_language_model_score(results):
    for *_, score, bits_per_byte in results["language_model_scores"].result():
        assert score < 0 < bits_per_byte < 64


def test_every_document_has_valid_quality_score(results):
    for *_, score, predicted in results["quality_classifier"].result():
        assert 0 <= score <= 1
        assert predicted == (score >= 0.3)


def test_only_base_rules_apply_with_too_few_labels(results):
    for *_, base_failed, kept, broken_rules in results["quality_rules"].result():
        assert (kept, broken_rules) == (not base_failed, "")


def test_sequences_have_no_gaps_and_do_not_overflow(results):
    sequences = defaultdict(list)
    for *_, length, _, sequence_id, offset in results["packed_sequences"].result():
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= 2048


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(queries.exact_dedup, definitions.EXACT_DEDUP_SQL, id="exact"),
        pytest.param(
            queries.substring_dedup, definitions.SUBSTRING_DEDUP_SQL, id="substring"
        ),
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_rows_equal(report(spark, sample_dir), conn.sql(sql).fetchall())
