"""Tests that each corpus pipeline stage filters as expected and handles edge-case rows."""

import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from dockledger.errors import DockledgerError
from dockledger.llm.documents import read_table
from dockledger.llm.tokenizer import ID_TYPE
from dockledger.runtime.workspace import new_scratch_path, materialize
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def planted_corpus(tmp_path_factory):
    """Return a data directory with a test case for each stage, and the expected output rows."""
    rows, labels = corpus.make_labelled_rows(400)
    long_text = corpus.prose(900, 4000)
    shared_passage = corpus.prose(901, 55)
    unique_text = corpus.prose(902, 80)
    first_occurrence = f"{corpus.prose(903, 80)} {shared_passage}"
    injected_rows = [
        (1000, "too short"),
        (1001, corpus.junk(1, 100)),
        (1002, long_text),
        (1003, f"{long_text}\n"),
        (1004, f"{long_text} more"),
        (1005, first_occurrence),
        (1006, f"{shared_passage}\n{unique_text}"),
    ]
    data_dir = corpus.write_corpus(
        tmp_path_factory.mktemp("planted"), rows + injected_rows, labels
    )

    good_rows = [row for row, (_, quality) in zip(rows, labels, strict=True) if quality]
    return data_dir, [
        *good_rows,
        (1003, f"{long_text}\n"),
        (1005, first_occurrence),
        (1006, unique_text),
    ]


def test_each_stage_handles_its_injected_case(spark, planted_corpus):
    data_dir, expected = planted_corpus
    layout_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        layout_df.drop("sequence_id", "offset"), brute_force.pieces(expected)
    )
    assert not list(Path(new_scratch_path(spark, "any")).parent.glob("working-*"))


def test_export_writes_cleaned_documents_and_all_tokens(
    spark, planted_corpus, tmp_path
):
    (data_dir, expected), out_dir = planted_corpus, str(tmp_path / "corpus")
    corpus_pipeline.export(spark, data_dir, out_dir)
    assert_rows_equal(
        read_table(spark, out_dir, "documents").select("doc_id", "text"), expected
    )

    actual_pieces = []
    for sequence in read_table(spark, out_dir, "sequences").collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) == sum(sequence.lengths) <= corpus_pipeline.SEQUENCE_TOKENS
        actual_pieces += np.split(ids, np.cumsum(sequence.lengths)[:-1])
    expected_pieces = [
        (length, checksum) for *_, length, checksum in brute_force.pieces(expected)
    ]
    assert sorted((len(ids), zlib.crc32(ids)) for ids in actual_pieces) == sorted(
        expected_pieces
    )


def test_export_fails_if_output_exists(spark, planted_corpus):
    data_dir, _ = planted_corpus
    with pytest.raises(DockledgerError, match="already exists"):
        corpus_pipeline.export(spark, data_dir, data_dir)


def expected_retained_ids(stage_name, rows):
    """Return the document IDs a stage should retain. Identical rows are collapsed into one."""
    distinct_rows = list(dict.fromkeys(rows))
    match stage_name:
        case "quality_rules":
            return [
                row[0]
                for row in brute_force.base_measures(distinct_rows)
                if not row[-1]
            ]
        case "exact_dedup":
            return [
                doc_id
                for doc_id, _, _, kept, _ in brute_force.exact_dedup(rows)
                if kept
            ]
        case "simhash_near_dedup":
            components = brute_force.simhash_dedup(distinct_rows)
            return [
                doc_id
                for doc_id, _, component_id in components
                if doc_id == component_id
            ]
        case "substring_dedup":
            counts = brute_force.substring_dedup(distinct_rows)
            return [
                doc_id
                for doc_id, n_words, n_removed, _ in counts
                if not 0 < n_words == n_removed
            ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, awkward_corpus, name, stage
):
    docs_df = read_table(spark, awkward_corpus, "documents")
    retained_df = materialize(stage(spark, docs_df, awkward_corpus))
    assert retained_df.dtypes == docs_df.dtypes

    actual = collect_rows(retained_df)
    expected = expected_retained_ids(name, corpus.make_edge_case_rows())
    assert_rows_equal([row[:1] for row in actual], [(doc_id,) for doc_id in expected])
    for _, text, _, _, n_chars, *extras in actual:
        assert n_chars == (None if text is None else len(text))
        assert set(extras) == {"extra"}


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert_rows_equal(corpus_pipeline.run(spark, empty_corpus), [])
