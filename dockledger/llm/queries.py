"""Queries that run each operator on a directory's ``documents`` table and report per document.

Text and token id outputs are generally reported as digests. Tokenizer files are read from
`tokenizer_dir`, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from dockledger.llm import bpe, packing, spans
from dockledger.llm.context_mixing import compute_mixing_scores, train_mixing_model
from dockledger.llm.documents import DOC_KEY, read_table, split_words
from dockledger.llm.exact_dedup import find_exact_duplicates
from dockledger.llm.line_dedup import deduplicate_lines
from dockledger.llm.quality_classifier import (
    compute_quality_scores,
    train_quality_model,
)
from dockledger.llm.quality_rules import apply_quality_rules
from dockledger.llm.simhash import find_near_duplicates
from dockledger.llm.substring_dedup import deduplicate_passages
from dockledger.llm.suffix_dedup import remove_duplicate_byte_spans
from dockledger.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from dockledger.llm.unigram import compute_unigram_scores
from dockledger.operators.relational import join_lookup

N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with context-mixing and unigram language models, holding out fold 1."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1)
    train_df = docs_df.filter(~is_held_out)
    mixing_scores_df = (
        compute_mixing_scores(docs_df, train_mixing_model(train_df))
        .drop("doc_id")
        .dropDuplicates(DOC_KEY)
    )
    unigram_scores_df = compute_unigram_scores(docs_df, train_df).withColumnRenamed(
        "score", "base_score"
    )
    return join_lookup(unigram_scores_df, mixing_scores_df, DOC_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after removing lines within one edit of an earlier line."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).drop(*DOC_KEY)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), path, with_decoded=True
    ).select(
        "doc_id",
        bpe.count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 50-word windows found in documents with smaller ids."""
    n_removed = spans.total_span_length("spans")
    return (
        deduplicate_passages(read_table(spark, data_dir, "documents"))
        .withColumn("kept", split_words("text"))
        .select(
            "doc_id",
            (size("kept") + n_removed).alias("n_words"),
            n_removed.alias("n_removed"),
            sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2048-token training sequences."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return packing.build_layout(read_table(spark, data_dir, "documents"), path)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        *DOC_KEY
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's metrics and whether it passes the cutoffs calibrated for its language."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs_df, labels_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's quality, holding out the labels in fold 0 from training."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0)
    return compute_quality_scores(
        docs_df, train_quality_model(docs_df, labels_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    components_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components_df.select("doc_id", fingerprint, "component_id")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 400-byte substrings that are repeated in the corpus."""
    return remove_duplicate_byte_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)
