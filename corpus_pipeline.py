"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
whatever their names. Each stage deduplicates rows with the same id and text. Null text is treated
as empty, null ids sort last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dockledger.errors import DockledgerError
from dockledger.llm import bpe, packing
from dockledger.llm.documents import read_table, filter_by_keys, rewrite_text
from dockledger.llm.exact_dedup import find_exact_duplicates
from dockledger.llm.quality_rules import apply_quality_rules
from dockledger.llm.simhash import find_near_duplicates
from dockledger.llm.substring_dedup import find_duplicate_passages, without_passages
from dockledger.llm.tokenizer import BYTE_TOKENIZER, tokenizer_path
from dockledger.runtime.files import child, exists
from dockledger.runtime.session import start_session
from dockledger.runtime.workspace import Materializer, materialize, working_tables

SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with thresholds derived from the ``labels`` table."""
    quality_results = apply_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_keys(docs, quality_results.filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return filter_by_keys(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each cluster."""
    return filter_by_keys(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=3).filter("kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents left with no words are dropped.
    """
    return rewrite_text(
        docs, find_duplicate_passages(docs, window_words=50), without_passages
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks to sequences of `SEQUENCE_TOKENS` tokens."""
    return packing.build_layout(docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    _, final_stage = STAGES[-1]
    with working_tables(spark) as materializer:
        return materialize(
            final_stage(spark, _clean_documents(spark, sf_dir, materializer), sf_dir)
        )


def export(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned ``documents`` and their token id ``sequences`` for training.

    By contrast, `run` returns only the packing layout. Fails fast if `out_dir` already exists.
    """
    if exists(spark, out_dir):
        raise DockledgerError(
            f"{out_dir} already exists. Name a new folder for the corpus."
        )
    with working_tables(spark) as materializer:
        docs = _clean_documents(spark, data_dir, materializer)
        docs.write.parquet(child(out_dir, "documents.parquet"))
        encoded = bpe.encode(docs, tokenizer_path(BYTE_TOKENIZER))
        packed = packing.pack_pieces(
            packing.split_into_pieces(encoded, SEQUENCE_TOKENS), SEQUENCE_TOKENS
        )
        packing.assemble_sequences(packed).write.parquet(
            child(out_dir, "sequences.parquet")
        )


def _clean_documents(
    spark: SparkSession, data_dir: str, materializer: Materializer
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materializer(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the cleaned documents and the sequences"
    )
    arguments = parser.parse_args()
    export(start_session(), arguments.data_dir, arguments.out_dir)
