"""Tests that calibrated cutoffs and the classifier reject low-quality text and keep good text."""

import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from dockledger.llm import quality_rules, queries
from dockledger.llm.quality_classifier import (
    compute_quality_scores,
    train_quality_model,
)
from dockledger.llm.subwords import Features
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def binomial_tail(events, trials, rate=Fraction(1, 20)):
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    return float(sum(terms))


def test_binomial_p_values_are_exact(spark):
    cases = [(0, 1), (0, 60), (1, 130), (7, 400), (90, 2000)]
    cases_df = create_df(
        spark, [*cases, (5, 100), (49_000, 10**6)], "events long, trials long"
    )
    p_value = quality_rules.binomial_p_value(col("events"), col("trials"), 0.05)
    *p_values, p_at_mean, p_large_sample = (
        value for (value,) in collect_rows(cases_df.select(p_value))
    )
    assert p_values == pytest.approx([binomial_tail(*case) for case in cases], rel=1e-9)
    assert p_at_mean == 1
    assert 1e-6 < p_large_sample < 4e-6


def test_metrics_match_brute_force_on_repetitive_text(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "ab ", "#\n", "\n", " \n"]
    rows = [(doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(120)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics_df = quality_rules.compute_document_metrics(
        corpus.create_documents_df(spark, rows), stratum=None
    )
    assert_rows_equal(
        metrics_df.select("doc_id", *columns), brute_force.base_measures(rows)
    )


@pytest.fixture(scope="module")
def strata(spark):
    """Return documents stratified by language, and labels for a subset of them.

    Some good documents in the "loud" stratum are uppercase. The "rare" stratum has few labels.
    """
    rows, labels = corpus.make_labelled_rows(6000)
    loud_rows = [(doc_id, corpus.prose(doc_id, 60)) for doc_id in range(6000, 6200)]
    docs = [
        *[
            (doc_id, text, "plain" if doc_id % 5 else None)
            for doc_id, text in rows[:5950]
        ],
        *[(doc_id, text, "rare") for doc_id, text in rows[5950:]],
        *[
            (doc_id, text if doc_id % 16 else text.upper(), "loud")
            for doc_id, text in loud_rows
        ],
    ]
    known_labels = labels[1000:] + [(doc_id, 1) for doc_id, _ in loud_rows]
    return create_df(spark, docs, "doc_id long, text string, lang string"), create_df(
        spark, known_labels, LABELS_SCHEMA
    )


def test_cutoffs_are_calibrated_per_stratum(strata):
    results = quality_rules.apply_quality_rules(*strata).collect()
    unlabelled = [row for row in results if row.doc_id < 1000]
    assert not any(row.kept for row in unlabelled if row.doc_id % 7 == 0)
    assert np.mean([row.kept for row in unlabelled if row.doc_id % 7]) > 0.99
    assert np.mean([row.kept for row in results if row.stratum == "loud"]) > 0.95
    assert all(row.kept for row in results if row.stratum == "rare")


def test_significance_level_is_split_across_strata(strata):
    docs_df, labels_df = strata
    cutoffs = quality_rules.calibrate_cutoffs(
        quality_rules.compute_document_metrics(docs_df), labels_df, 0.05, 0.05
    ).collect()
    assert {row.stratum: row.slack > 0 for row in cutoffs} == {
        "plain": 0,
        None: 0,
        "loud": 1,
    }
    for row in cutoffs:
        assert row.p_value == pytest.approx(binomial_tail(row.n_rejected, row.n_good))
        assert row.p_value <= 0.05 / 4


def test_scoring_and_training_average_the_same_features():
    texts = pa.array(
        [text or "" for text in corpus.EDGE_CASE_TEXTS] + [corpus.prose(1, 300)]
    )
    values = np.random.default_rng(1).normal(size=1000)
    per_text_means = [
        Features.of(texts.slice(row, 1), 1000).means(values)[0]
        for row in range(len(texts))
    ]
    batch_features = Features.of(texts, 1000)
    training_means = [
        weights @ values[buckets] for buckets, weights in batch_features.bags()
    ]
    assert batch_features.means(values) == pytest.approx(per_text_means)
    assert training_means == pytest.approx(per_text_means, abs=1e-6)


def test_model_trained_on_capped_sample_classifies_unseen_documents(spark):
    rows, labels = corpus.make_labelled_rows(400)
    model = train_quality_model(
        corpus.create_documents_df(spark, rows),
        create_df(spark, labels, LABELS_SCHEMA),
        150,
    )
    unseen_rows, expected_labels = corpus.make_labelled_rows(100, first=400)
    scores_df = compute_quality_scores(
        corpus.create_documents_df(spark, unseen_rows), model
    )
    assert_rows_equal(
        scores_df.select("doc_id", F.round("score").cast("int")), expected_labels
    )


def test_held_out_accuracy_beats_baseline_on_sample_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = queries.quality_classifier(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy, baseline_accuracy = held_out_df.agg(
        avg(is_correct), avg("quality")
    ).first()
    assert accuracy > max(0.9, baseline_accuracy)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = corpus.make_labelled_rows(100)
    flipped_labels = [
        (doc_id, quality ^ (brute_force.assign_fold(doc_id) == 0))
        for doc_id, quality in labels
    ]
    expected = collect_rows(
        queries.quality_classifier(spark, corpus.write_corpus(tmp_path, rows, labels))
    )
    result_df = queries.quality_classifier(
        spark, corpus.write_corpus(tmp_path, rows, flipped_labels)
    )
    assert_rows_equal(result_df, expected)
