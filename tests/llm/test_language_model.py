"""Test that the context-mixing model is a valid probability distribution and fits its corpus."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm.batches import to_token_stream
from dockledger.llm.bit_mixer import Mixer, iter_event_blocks
from dockledger.llm.context_mixing import (
    compute_mixing_scores,
    compute_text_costs,
    train_mixing_model,
)
from dockledger.llm.documents import DOC_KEY
from dockledger.llm.unigram import compute_unigram_scores
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal

TRAINING_ROWS = [(doc_id, corpus.prose(doc_id, 200)) for doc_id in range(100)]
HELD_OUT_TEXT = corpus.prose(1000, 2000)


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(
        corpus.create_documents_df(spark, TRAINING_ROWS), table_bits=20
    )


def collect_events(*texts, block_size=10**6):
    return np.concatenate(
        list(iter_event_blocks(to_token_stream(pa.array(texts)), block_size))
    )


def test_history_stops_at_text_boundary_and_at_word_boundary_beyond_three_bytes():
    histories = [
        event.to_bytes(8).lstrip(b"\0")
        for event in collect_events("abcdef\t g", "h").tolist()
    ]
    assert histories == [
        *[b"\na", b"\nab", b"\nabc", b"\nabcd", b"\nabcde", b"abcdef", b"bcdef "],
        *[b"ef g", b"f g ", b" g \n", b"\nh", b"\nh ", b"\nh \n"],
    ]
    assert np.array_equal(
        collect_events(HELD_OUT_TEXT, block_size=7), collect_events(HELD_OUT_TEXT)
    )


@pytest.mark.parametrize("history", [b"\n", b" kalo", b"never"])
def test_next_byte_probabilities_sum_to_one(model, history):
    code_lengths = Mixer(*model).code_lengths(
        (int.from_bytes(history) << 8) + np.arange(256)
    )
    assert np.exp2(-code_lengths).sum() == pytest.approx(1, abs=1e-5)


def test_training_closes_most_of_the_gap_to_source_entropy(model):
    # Each word has one to three syllables (two on average), followed by a space.
    mean_syllable_bytes = np.mean(
        [len(syllable.encode()) for syllable in corpus.SYLLABLES]
    )
    entropy = (np.log2(3) + 2 * np.log2(len(corpus.SYLLABLES))) / (
        2 * mean_syllable_bytes + 1
    )
    held_out_events = collect_events(HELD_OUT_TEXT.lower())
    trained_loss = Mixer(*model).code_lengths(held_out_events).mean()
    baseline_loss = (
        Mixer(model.counters, Mixer.initial_parameters())
        .code_lengths(held_out_events)
        .mean()
    )
    assert 0 < trained_loss - entropy < (baseline_loss - entropy) / 2


def test_scores_rank_prose_above_noise_and_ignore_case_and_spacing(spark, model):
    scrambled = "".join(random.Random(1).sample(HELD_OUT_TEXT, len(HELD_OUT_TEXT)))
    rows = enumerate(
        [HELD_OUT_TEXT, scrambled, HELD_OUT_TEXT.replace(" ", "\t ").replace("k", "K")]
    )
    scores_df = compute_mixing_scores(
        corpus.create_documents_df(spark, rows).coalesce(1), model
    )
    original, noise, reformatted = scores_df.orderBy("doc_id").collect()
    assert original.bits_per_byte < 2 < 5 < noise.bits_per_byte
    assert reformatted.score == pytest.approx(original.score)
    assert original.score == pytest.approx(
        -original.bits_per_byte * original.n_bytes * np.log10(2)
    )


@pytest.mark.parametrize("block_size", [1, 4, 7, 1000])
def test_text_costs_are_independent_of_block_size(model, block_size):
    mixer = Mixer(*model)
    texts = ["", "ka", "", HELD_OUT_TEXT[:100], "lo mi", ""]
    n_bytes, bits = compute_text_costs(
        mixer, to_token_stream(pa.array(texts)), block_size
    )
    assert n_bytes.tolist() == [len(collect_events(text)) for text in texts]
    assert bits == pytest.approx(
        [mixer.code_lengths(collect_events(text)).sum() for text in texts]
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_mixing_model(
        corpus.create_documents_df(spark, TRAINING_ROWS[::-1]).repartition(3), 20
    )
    assert all(map(np.array_equal, retrained_model, model))


def test_diverse_corpus_gets_larger_table_and_lower_loss(spark):
    # Synthetic noise in which nearly every byte produces a distinct event.
    noise = "".join(
        random.Random(1).choices(string.digits + string.punctuation, k=300_000)
    )
    training_df = corpus.create_documents_df(spark, [*TRAINING_ROWS, (100, noise)])
    auto_sized_model = train_mixing_model(training_df)
    fixed_size_model = train_mixing_model(training_df, table_bits=22)
    assert len(auto_sized_model.counters) == 1 << 23
    assert auto_sized_model.counters.sum(dtype=float) == fixed_size_model.counters.sum(
        dtype=float
    )
    held_out_events = collect_events(HELD_OUT_TEXT.lower())
    assert (
        Mixer(*auto_sized_model).code_lengths(held_out_events).mean()
        < Mixer(*fixed_size_model).code_lengths(held_out_events).mean()
    )


def test_table_at_memory_limit_warns_and_preserves_counts(spark, model):
    with pytest.warns(UserWarning, match="max_table_bytes"):
        capped_model = train_mixing_model(
            corpus.create_documents_df(spark, TRAINING_ROWS), max_table_bytes=100_000
        )
    assert capped_model.counters.nbytes == 1 << 16
    assert capped_model.counters.sum(dtype=float) == model.counters.sum(dtype=float)


def test_rare_word_join_matches_reference_scores(spark):
    rows = TRAINING_ROWS[:20]
    training_df = corpus.create_documents_df(
        spark, [row for row in rows if brute_force.assign_fold(row[0]) != 1]
    )
    scores_df = compute_unigram_scores(
        corpus.create_documents_df(spark, rows), training_df, n_frequent=5
    ).drop(*DOC_KEY)
    assert_rows_equal(
        scores_df, [(row[0], *row[2:]) for row in brute_force.word_model_scores(rows)]
    )


def test_scoring_with_empty_training_set(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "ab c")])
    empty_df = corpus.create_documents_df(spark, [])
    assert_rows_equal(
        compute_unigram_scores(docs_df, empty_df).drop(*DOC_KEY), [(1, 3, 0, 0, 0.0)]
    )
    untrained_scores_df = compute_mixing_scores(
        docs_df, train_mixing_model(empty_df, table_bits=8)
    )
    assert untrained_scores_df.first().bits_per_byte == pytest.approx(8)
