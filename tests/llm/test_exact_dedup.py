"""Test bucket splitting and byte-wise collision resolution in the extendible hash index."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from dockledger.llm import exact_dedup
from dockledger.llm.documents import DOC_KEY
from dockledger.llm.exact_dedup import find_exact_duplicates
from tests.llm import brute_force, corpus
from tests.support.tables import assert_rows_equal

ROWS = [(doc_id, f"text {' ' * (doc_id % 3)}{doc_id % 150}") for doc_id in range(400)]


def test_hash_collisions_are_chained_without_merging_distinct_texts(spark, tmp_path):
    result_df = find_exact_duplicates(
        corpus.create_documents_df(spark, ROWS), str(tmp_path), 2, hash_bits=3
    )
    assert_rows_equal(result_df.drop(*DOC_KEY), brute_force.exact_dedup(ROWS))

    entries = spark.read.parquet(str(tmp_path / "entries")).collect()
    chain_lengths = Counter(entry.hash for entry in entries)
    expected_links = [
        (hash_value, link + 1)
        for hash_value, length in chain_lengths.items()
        for link in range(length)
    ]
    assert (len(entries), len(chain_lengths)) == (150, 8)
    assert sorted((entry.hash, entry.link) for entry in entries) == sorted(
        expected_links
    )


def test_lookup_probes_only_the_bucket_assigned_by_directory(spark, monkeypatch):
    original_chained_entries = exact_dedup._chained_entries

    def build_entries_with_decoys(records_df, directory):
        # Add a synthetic copy of each entry with an incorrect keep_id in a different bucket.
        entries_df = original_chained_entries(records_df, directory)
        decoys_df = entries_df.withColumns(
            {"bucket": col("bucket") + 1, "keep_id": lit(-1)}
        )
        return entries_df.unionByName(decoys_df)

    monkeypatch.setattr(exact_dedup, "_chained_entries", build_entries_with_decoys)
    result_df = find_exact_duplicates(
        corpus.create_documents_df(spark, ROWS), bucket_capacity=6, hash_bits=8
    )
    assert_rows_equal(result_df.drop(*DOC_KEY), brute_force.exact_dedup(ROWS))


def test_splits_only_buckets_over_capacity(spark, tmp_path):
    find_exact_duplicates(
        corpus.create_documents_df(spark, ROWS),
        str(tmp_path),
        bucket_capacity=6,
        hash_bits=40,
    )
    slots = spark.read.parquet(str(tmp_path / "directory")).collect()
    entries = spark.read.parquet(str(tmp_path / "entries")).collect()

    def get_bucket_entries(bucket, depth):
        return [
            entry for entry in entries if (entry.hash ^ bucket) >> (40 - depth) == 0
        ]

    depths = {slot.local_depth for slot in slots}
    assert len(depths) > 1
    assert sorted(slot.slot for slot in slots) == list(range(2 ** max(depths)))
    for slot in slots:
        bucket_entries = get_bucket_entries(slot.bucket, slot.local_depth)
        assert len(bucket_entries) <= 6
        assert all(entry.bucket == slot.bucket for entry in bucket_entries)
        assert (
            slot.local_depth == min(depths)
            or len(get_bucket_entries(slot.bucket, slot.local_depth - 1)) > 6
        )


@pytest.mark.parametrize("part", ["directory", "entries"])
def test_does_not_overwrite_existing_files_in_index_folder(spark, tmp_path, part):
    existing_file = tmp_path / part / "earlier.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        find_exact_duplicates(corpus.create_documents_df(spark, ROWS), str(tmp_path))
    assert existing_file.read_text() == "mine"
