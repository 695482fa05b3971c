"""SimHash near-duplicate detection: find documents whose fingerprints differ in only a few bits.

If fingerprints are split into k + 1 blocks, any two within Hamming distance k match on at least one
block. Fingerprints are bucketed by block, and each bucket is searched with bit-sliced comparisons.
Oversized buckets are split recursively on the remaining bits, so no match is missed and the work
per task does not grow with the corpus. See Manku et al., "Detecting Near-Duplicates" (2007).
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from dockledger.llm import batches
from dockledger.llm.batches import Batches
from dockledger.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs
from dockledger.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from dockledger.operators.components import find_connected_components
from dockledger.operators.relational import join_lookup, union_all
from dockledger.runtime.workspace import Materializer, materialize, working_tables

SEED = 42
_SHINGLES_PER_CHUNK = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance `max_distance`.

    Returns the document key and ``doc_id, fingerprint, component_id, kept``. Each component is
    identified by its smallest document id, and that document is marked ``kept``; ties on id are
    broken by hash. Texts without words have fingerprint 0 and are clustered like any other.
    `bucket_size` caps the number of fingerprints compared pairwise and does not affect the result.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be at least 0, bucket_size at least 2**max_distance."
        )
    with working_tables(docs.sparkSession) as checkpoint:
        fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        distinct_df = checkpoint(fingerprints.groupBy("fingerprint").agg(first_doc))
        edges = build_similarity_edges(
            distinct_df.select("fingerprint"), max_distance, bucket_size, checkpoint
        )
        roots = find_connected_components(edges, checkpoint).toDF("fingerprint", "root")
        members = distinct_df.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        canonical_docs = members.groupBy("root").agg(F.min("first").alias("leader"))
        components = join_lookup(members.drop("first"), canonical_docs, "root")
        return materialize(
            fingerprints.join(components, "fingerprint").select(
                *fingerprints.columns,
                col("leader.doc_id").alias("component_id"),
                (struct(*DOC_KEY, "doc_id") == col("leader")).alias("kept"),
            )
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the document key, ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Only ASCII letters are lowercased, duplicate shingles are counted, and a text shorter than
    `shingle_words` is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(incoming: Batches) -> Batches:
        for batch in batches.split_by_size(incoming):
            simhashes = [
                _compute_simhash(text, shingle_words)
                for text in batches.as_bytes(batch["text"])
            ]
            yield batches.replace_column(
                batch, "text", fingerprint=np.concatenate(simhashes)
            )

    return select_keyed_text(docs).mapInArrow(
        fingerprint_batches, f"{DOC_KEY_SCHEMA}, doc_id long, fingerprint long"
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int,
    checkpoint: Materializer = materialize,
) -> DataFrame:
    """Return ``node, parent`` edges between similar `fingerprints`, which must be distinct.

    The edges form the same connected components as all pairs within Hamming distance `radius`.
    """
    return (
        _assign_buckets(fingerprints, radius, bucket_size, checkpoint)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_link_within_buckets, radius=radius), "node long, parent long"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").view(np.int64)


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int, checkpoint: Materializer
) -> DataFrame:
    """Return ``bucket, fingerprint`` rows where pairs within `radius` share a bounded bucket."""
    pending, masks, bucketed_dfs = fingerprints.withColumn("mask", lit(0)), [0], []
    while masks:
        refined_masks = map_from_arrays(
            lit(masks).cast("array<long>"),
            lit([_refine_masks(mask, radius + 1) for mask in masks]).cast(
                "array<array<long>>"
            ),
        )
        exploded = pending.select(
            "fingerprint", explode(refined_masks[col("mask")]).alias("mask")
        )
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        exploded = exploded.withColumn("bucket", xxhash64("mask", masked_bits))
        bucket_counts = exploded.groupBy("bucket").count().filter(col("count") > 1)
        with_counts = checkpoint(join_lookup(exploded, bucket_counts, "bucket"))
        bucketed_dfs.append(with_counts.filter(col("count") <= bucket_size))
        pending = with_counts.filter(col("count") > bucket_size)
        # Safe to collect: the masks depend on the radius and split depth, not on the fingerprints.
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    return union_all(bucketed_dfs).select("bucket", "fingerprint")


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the signed `mask`'s unset bits evenly into blocks and return it extended by each."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _link_within_buckets(incoming: Batches, radius: int) -> Batches:
    """Yield edges connecting similar fingerprints within each bucket, at most one per row."""
    for batch in batches.align_to_groups(incoming, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_starts = np.searchsorted(buckets, buckets)
        roots = _find_component_roots(
            len(fingerprints),
            *find_hamming_pairs(fingerprints.view(np.uint64), bucket_starts, radius),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"node": fingerprints[non_roots], "parent": fingerprints[roots[non_roots]]}
        )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (left, right)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
