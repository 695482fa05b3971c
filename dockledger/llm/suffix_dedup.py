"""Exact deduplication of long byte substrings using sharded run-length indexes.

Texts are split into overlapping *fragments* of consecutive windows with the same anchor
(minimizer). Identical windows have identical anchors, so partitioning by anchor sends all
duplicates to the same task. Each task indexes its fragments, streams their matching statistics and
flags the long matches. If an anchor has too many distinct fragments for one index, they are split
recursively using longer, more selective n-grams, up to the full window length.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    first,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from dockledger.llm import batches, spans
from dockledger.llm.batches import Batches
from dockledger.llm.documents import DOC_KEY, evaluate_once, select_keyed_text
from dockledger.llm.run_index import RunIndex
from dockledger.llm.winnowing import window_hashes, window_minima
from dockledger.operators.relational import join_lookup
from dockledger.runtime.workspace import Materializer, materialize, working_tables

MAX_WINDOW_BYTES = 2**16
MAX_ANCHOR_BYTES = 2**18

# Small anchor groups share an index up to this size, which keeps the arrays in the CPU cache.
_INDEX_BYTES = 56_000
_WINDOWS_PER_CHUNK = 100_000
_END, _SEPARATOR, _FIRST_BYTE_SYMBOL = range(3)


def remove_duplicate_byte_spans(
    docs: DataFrame, window_bytes: int = 400, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove each UTF-8 byte covered by a window that occurs more than once in the corpus.

    Returns the document key, ``doc_id, n_bytes``, the removed ``spans`` (0-based, half-open) and
    the ``kept`` bytes, which may be split mid-character. All occurrences are removed, including
    overlapping ones and those within one text. Duplicate rows count as separate occurrences. Texts
    shorter than a window are unchanged. `anchor_bytes` caps the bytes indexed per anchor and does
    not affect the result.
    """
    if not 1 <= window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"window_bytes must be between 1 and {MAX_WINDOW_BYTES}.")
    if anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(f"anchor_bytes must be at most {MAX_ANCHOR_BYTES}.")
    texts = select_keyed_text(docs).withColumn("data", col("text").cast("binary"))
    texts = texts.withColumn("text_id", _sha256_digest("data"))
    with working_tables(docs.sparkSession) as checkpoint:
        occurrences = texts.select("text_id", "data", lit(1).alias("copies"))
        cutter = _Cutter(window_bytes, n_grams=window_bytes - window_bytes // 6)
        duplicate_spans = materialize(
            _find_duplicate_spans(occurrences, cutter, anchor_bytes, checkpoint)
        )
    return (
        texts.join(duplicate_spans, "text_id", "left")
        .withColumn("spans", spans.spans_or_empty("spans"))
        .select(
            *DOC_KEY,
            "doc_id",
            length("data").cast("long").alias("n_bytes"),
            "spans",
            evaluate_once("data", _remove_spans).alias("kept"),
        )
    )


@dataclass(frozen=True)
class _Cutter:
    """Splits texts wherever the minimum of a window's `n_grams` n-gram hashes changes."""

    window: int
    n_grams: int

    SCHEMA = "text_id binary, anchor long, offset int, size int, repeats boolean"

    def finer(self) -> "_Cutter":
        return replace(self, n_grams=max(self.n_grams // 7, 1))

    def outline(self, incoming: Batches) -> Batches:
        """Yield one metadata row per fragment, without its bytes.

        ``repeats`` is true if the anchor recurs within the fragment or the text has several copies.
        """
        for batch in batches.split_by_size(incoming, "data"):
            chunk_rows, chunks = [], []
            for row, text in enumerate(batches.as_bytes(batch["data"])):
                for chunk_start in range(
                    0, len(text) - self.window + 1, _WINDOWS_PER_CHUNK
                ):
                    chunk_rows.append(row)
                    chunks.append(self._cut(text, chunk_start))
            anchors, offsets, sizes, repeats = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            row_indices = np.repeat(chunk_rows, [len(chunk[0]) for chunk in chunks])
            repeats |= batch["copies"].to_numpy()[row_indices] > 1
            yield pa.record_batch(
                [batch["text_id"].take(row_indices), anchors, offsets, sizes, repeats],
                names=["text_id", "anchor", "offset", "size", "repeats"],
            )

    def _cut(self, text: bytes, chunk_start: int) -> tuple[np.ndarray, ...]:
        chunk = np.frombuffer(text, np.uint8)[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1
        ]
        ngram_hashes = window_hashes(chunk, self.window - self.n_grams + 1)
        anchors = window_minima(ngram_hashes, self.n_grams)
        starts = batches.find_run_starts(anchors)
        n_windows = np.append(starts[1:], len(anchors)) - starts
        # Periodic text can keep the same anchor indefinitely, so split long runs at fixed intervals.
        if n_windows.max() > self.window:
            n_parts = -(-n_windows // self.window)
            part_indices = batches.concat_ranges(np.zeros_like(starts), n_parts)
            starts = np.repeat(starts, n_parts) + part_indices * self.window
            n_windows = np.append(starts[1:], len(anchors)) - starts
        # If the anchor is unchanged after its n-gram leaves the window, it must occur again.
        anchor_recurs = (ngram_hashes[: len(anchors) - 1] == anchors[1:]) & (
            anchors[:-1] == anchors[1:]
        )
        repeats = np.logical_or.reduceat(np.append(anchor_recurs, False), starts)
        sizes = n_windows + self.window - 1
        return (
            anchors[starts],
            (chunk_start + starts).astype(np.int32),
            sizes.astype(np.int32),
            repeats,
        )


def _sha256_digest(data: Column | str) -> Column:
    return unhex(sha2(data, 256))


def _find_duplicate_spans(
    texts: DataFrame, cutter: _Cutter, anchor_bytes: int, checkpoint: Materializer
) -> DataFrame:
    """Return the merged duplicate ``spans`` per text, given rows of ``text_id, data, copies``."""
    candidates = checkpoint(
        _find_candidate_fragments(
            texts.filter(length("data") >= cutter.window), cutter, checkpoint
        )
    )
    fragments = checkpoint(
        _deduplicate_with_counts(candidates, "fragment_id", "anchor")
    )
    needs_split = (
        (F.sum("size") > anchor_bytes) & (count("*") > 1) & lit(cutter.n_grams > 1)
    )
    skewed_anchors = checkpoint(
        fragments.groupBy("anchor")
        .agg(needs_split.alias("is_crowded"))
        .filter("is_crowded")
    )

    if skewed_anchors.isEmpty():
        matches = _find_fragment_matches(fragments, cutter.window)
    else:
        skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi")
        skewed_fragments = checkpoint(
            skewed_fragments.select(
                col("fragment_id").alias("text_id"), "data", "copies"
            )
        )
        refined_spans = checkpoint(
            _find_duplicate_spans(
                skewed_fragments, cutter.finer(), anchor_bytes, checkpoint
            )
        )
        matches = _find_fragment_matches(
            fragments.join(skewed_anchors, "anchor", "anti"), cutter.window
        )
        matches = matches.union(refined_spans.select("text_id", inline("spans")))
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return spans.merge_spans(
        candidates.join(matches, "fragment_id").select("text_id", *absolute_bounds),
        ["text_id"],
    )


def _deduplicate_with_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys` and sum ``copies``, combining identical ``data`` before the shuffle."""
    deduplicated = df.groupBy(*keys).agg(
        first("data").alias("data"), F.sum("copies").alias("copies")
    )
    return deduplicated.withColumn("size", length("data"))


def _find_candidate_fragments(
    texts: DataFrame, cutter: _Cutter, checkpoint: Materializer
) -> DataFrame:
    """Return the bytes and position of each fragment whose anchor occurs more than once.

    No other fragment can contain a duplicate window.
    """
    metadata = checkpoint(texts.mapInArrow(cutter.outline, cutter.SCHEMA))
    is_shared = ((count("*") > 1) | F.max("repeats")).alias("is_shared")
    shared_anchors = metadata.groupBy("anchor").agg(is_shared).filter("is_shared")
    # Sort fragments by offset so that their overlapping bytes compress well when stored.
    candidates_by_text = (
        join_lookup(metadata, shared_anchors, "anchor", "left_semi")
        .groupBy("text_id")
        .agg(
            sort_array(collect_set(struct("offset", "size", "anchor"))).alias("wanted")
        )
    )

    def extract_fragments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda fragment: fragment.withField(
                "data", data.substr(fragment["offset"] + 1, fragment["size"])
            ),
        )

    return (
        _deduplicate_with_counts(texts, "text_id")
        .join(candidates_by_text, "text_id")
        .select("text_id", "copies", inline(evaluate_once("data", extract_fragments)))
        .withColumn("fragment_id", _sha256_digest("data"))
    )


def _find_fragment_matches(fragments: DataFrame, window_bytes: int) -> DataFrame:
    def search_partition(incoming: Batches) -> Batches:
        for batch in batches.align_to_groups(incoming, "anchor"):
            # Two copies are enough to detect a duplicate fragment.
            n_copies = np.minimum(batch["copies"].to_numpy(), 2)
            batch = batch.take(np.repeat(np.arange(len(batch)), n_copies))
            group_starts = batches.find_run_starts(batch["anchor"].to_numpy())
            group_bytes = np.add.reduceat(
                pc.binary_length(batch["data"]).to_numpy(), group_starts
            )
            bounds = np.append(group_starts, len(batch))
            for shard in batches.slice_by_size(group_bytes, _INDEX_BYTES):
                yield _find_shard_matches(
                    batch[bounds[shard.start] : bounds[shard.stop]], window_bytes
                )

    return (
        fragments.select("anchor", "fragment_id", "data", "copies")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "fragment_id binary, start int, end int")
    )


def _find_shard_matches(shard: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Index the concatenated fragments and return duplicate spans of at least `window_bytes`."""
    data, offsets = batches.unpack_binary(shard["data"])
    text = np.insert(
        data.astype(np.uint16) + _FIRST_BYTE_SYMBOL, offsets[1:], _SEPARATOR
    )
    text = np.append(text, np.uint16(_END))
    fragment_starts = offsets + np.arange(len(offsets))
    remaining_bytes = np.repeat(
        fragment_starts[1:] - 1, np.diff(fragment_starts)
    ) - np.arange(len(text) - 1)
    is_match = (
        np.minimum(RunIndex.of(text).matching_statistics(text)[:-1], remaining_bytes)
        >= window_bytes
    )

    starts, stops = np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(fragment_starts, starts, side="right") - 1
    return pa.record_batch(
        {
            "fragment_id": shard["fragment_id"].take(row_indices),
            "start": (starts - fragment_starts[row_indices]).astype(np.int32),
            "end": (stops - 1 + window_bytes - fragment_starts[row_indices]).astype(
                np.int32
            ),
        }
    )


def _remove_spans(data: Column) -> Column:
    gaps = spans.complement_spans(col("spans"), length(data))
    segments = transform(
        gaps, lambda gap: data.substr(gap["first"], gap["size"]).cast("string")
    )
    # array_join only supports strings. The casts preserve the bytes without validating UTF-8.
    return array_join(segments, "").cast("binary")
