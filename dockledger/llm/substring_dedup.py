"""Cross-document passage deduplication using De Bruijn graph compaction.

Each k-word window is an *edge*, and each document is a walk through the graph. An edge is
*repeated* if it occurs in documents with different ids. If all walks through a repeated edge
continue to the same next edge and no other walk enters it, the path is non-branching and its edges
are compacted into one. Each occurrence of such a path is then verified against the source text.

The graph is built from *runs* of consecutive windows with the same anchor (minimizer), identified
by the ``stretch`` column. Runs are deduplicated first, so graph processing scales with the amount
of distinct text rather than the number of copies.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from dockledger.llm import batches, spans
from dockledger.llm.batches import Batches
from dockledger.llm.documents import (
    WHITESPACE_CLASS,
    DOC_KEY,
    DOC_KEY_SCHEMA,
    evaluate_once,
    select_keyed_text,
    split_words,
)
from dockledger.llm.winnowing import window_hashes, window_minima
from dockledger.operators.relational import join_lookup
from dockledger.runtime.workspace import Materializer, materialize, working_tables


def deduplicate_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller id.

    Returns the document key, ``doc_id``, the removed ``spans`` (0-based, half-open word offsets)
    and the remaining ``text``, with each word's trailing whitespace preserved. Windows are matched
    against the original input. Duplicates within one id and texts shorter than a window are kept.
    """
    # The spans grow with the corpus, so use a shuffle hash join. It also avoids sorting the texts.
    duplicate_spans = find_duplicate_passages(docs, window_words).hint("shuffle_hash")
    joined = select_keyed_text(docs).join(duplicate_spans, DOC_KEY, "left")
    text = coalesce(without_passages(col("text")), "text").alias("text")
    return joined.select(
        *DOC_KEY, "doc_id", spans.spans_or_empty("spans").alias("spans"), text
    )


def find_duplicate_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return the document key and ``spans`` to remove, omitting documents that have none."""
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    with working_tables(docs.sparkSession) as checkpoint:
        candidates = checkpoint(
            _find_candidate_documents(
                select_keyed_text(docs).drop("doc_id"), window_words, checkpoint
            )
        )
        runs = checkpoint(_extract_candidate_runs(candidates, window_words))
        steps = _explode_steps(checkpoint(_deduplicate_runs(runs)))
        paths = _compact_paths(checkpoint(_find_repeated_edges(steps)), checkpoint)
        start = col("start") + col("step")
        end = start + col("n_edges") + (window_words - 1)
        passages = runs.join(steps.join(paths, "edge"), "stretch").select(
            *DOC_KEY, start.alias("start"), end.alias("end")
        )
        hashed_passages = checkpoint(
            _with_digests(passages, candidates.drop("anchors"))
        )
        return materialize(
            spans.merge_spans(_find_later_duplicates(hashed_passages), DOC_KEY)
        )


def without_passages(text: Column) -> Column:
    """Remove the words covered by the row's ``spans`` from `text`. Null spans give null."""

    def concat_remaining_words(words: Column) -> Column:
        gaps = spans.complement_spans(col("spans"), size(words))
        remaining = transform(
            gaps, lambda gap: F.slice(words, gap["first"], gap["size"])
        )
        return array_join(flatten(remaining), "")

    word_pattern = f"[{WHITESPACE_CLASS}]*[^{WHITESPACE_CLASS}]+[{WHITESPACE_CLASS}]*"
    words = regexp_extract_all(text, lit(word_pattern), 0)
    return when(col("spans").isNotNull(), evaluate_once(words, concat_remaining_words))


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _compute_anchors(word_hashes: np.ndarray, window_words: int) -> np.ndarray:
    ngram_size = max(window_words // 3, 1)
    return window_minima(
        window_hashes(word_hashes, ngram_size), window_words - ngram_size + 1
    )


def _find_candidate_documents(
    texts: DataFrame, window_words: int, checkpoint: Materializer
) -> DataFrame:
    """Return the documents that share anchors with another id, along with those ``anchors``.

    Windows with any other anchor cannot be cross-document duplicates.
    """

    def extract_anchors(incoming: Batches) -> Batches:
        for batch in batches.split_by_size(incoming):
            word_hashes = map(_hash_words, batches.as_bytes(batch["text"]))
            window_anchors = (
                _compute_anchors(hashes, window_words) for hashes in word_hashes
            )
            run_anchors = [
                anchors[batches.find_run_starts(anchors)] for anchors in window_anchors
            ]
            yield batches.replace_column(
                batch, "text", found=pa.array(run_anchors, pa.list_(pa.int64()))
            )

    anchor_arrays = checkpoint(
        texts.mapInArrow(extract_anchors, f"{DOC_KEY_SCHEMA}, found array<long>")
    )
    anchors = anchor_arrays.select(*DOC_KEY, explode("found").alias("anchor"))
    is_shared = (F.min("doc_rank") < F.max("doc_rank")).alias("is_shared")
    shared_anchors = anchors.groupBy("anchor").agg(is_shared).filter("is_shared")
    anchors_by_doc = (
        join_lookup(anchors, shared_anchors, "anchor", "left_semi")
        .groupBy(*DOC_KEY)
        .agg(collect_set("anchor").alias("anchors"))
    )
    return texts.dropDuplicates(DOC_KEY).join(anchors_by_doc, DOC_KEY)


def _extract_candidate_runs(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return the ``start`` and ``edges`` of each run of windows with a shared anchor.

    ``edges`` includes the edge after the run, or the sentinel 0 at the end of a text. ``stretch``
    is a hash of the edges.
    """

    def extract_runs(incoming: Batches) -> Batches:
        for batch in batches.split_by_size(incoming):
            starts, sizes, edges = [], [], []
            for text, shared_anchors in zip(
                batches.as_bytes(batch["text"]), batch["anchors"], strict=True
            ):
                hashes = _hash_words(text)
                anchors = _compute_anchors(hashes, window_words)
                bounds = np.append(batches.find_run_starts(anchors), len(anchors))
                shared_runs = np.flatnonzero(
                    np.isin(anchors[bounds[:-1]], shared_anchors.values.to_numpy())
                )
                starts.append(bounds[shared_runs].astype(np.int32))
                sizes.append(bounds[shared_runs + 1] - bounds[shared_runs] + 1)
                doc_edges = np.append(window_hashes(hashes, window_words), 0)
                edges.append(doc_edges[batches.concat_ranges(starts[-1], sizes[-1])])
            keys = batch.select(DOC_KEY).take(
                np.repeat(np.arange(len(batch)), list(map(len, starts)))
            )
            offsets = np.cumsum(np.concatenate([[0], *sizes]))
            edge_lists = pa.ListArray.from_arrays(offsets, np.concatenate(edges))
            columns = [*keys.columns, np.concatenate(starts), edge_lists]
            yield pa.record_batch(columns, names=[*DOC_KEY, "start", "edges"])

    runs = candidates.mapInArrow(
        extract_runs, f"{DOC_KEY_SCHEMA}, start int, edges array<long>"
    )
    return runs.withColumn("stretch", xxhash64("edges"))


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("stretch").agg(
        first("edges").alias("edges"),
        count("*").alias("n_walks"),
        F.min(struct(*DOC_KEY, "start")).alias("place"),
        F.max("doc_rank").alias("last_rank"),
    )


def _explode_steps(distinct_runs: DataFrame) -> DataFrame:
    """Explode each distinct run into one row per ``step``, with its ``edge`` and ``next_edge``."""
    n_steps = size("edges") - 1
    edge_pairs = arrays_zip(
        F.slice("edges", 1, n_steps).alias("edge"),
        F.slice("edges", 2, n_steps).alias("next_edge"),
    )
    position = col("place").withField("start", col("place.start") + col("step"))
    return distinct_runs.select(
        "*", posexplode(edge_pairs).alias("step", "pair")
    ).select(
        "stretch", "step", "pair.*", "n_walks", "last_rank", position.alias("place")
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return each repeated edge with its ``n_walks``, first occurrence and ``successor``.

    The successor is 0 if the edge has no unique next edge.
    """
    successor = F.min("next_edge")
    return (
        steps.groupBy("edge")
        .agg(
            F.sum("n_walks").alias("n_walks"),
            when(successor == F.max("next_edge"), successor)
            .otherwise(0)
            .alias("successor"),
            F.min("place").alias("place"),
            F.max("last_rank").alias("last_rank"),
        )
        .filter(col("place.doc_rank") < col("last_rank"))
        .drop("last_rank")
    )


def _compact_paths(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return the first ``edge`` and the length ``n_edges`` of each maximal non-branching path.

    An edge is joined to its successor if both have the same walk count. The unmatched rows of this
    join are the heads and tails of paths. All edges of a path first occur consecutively in one
    document, so the nth head in that document pairs with its nth tail.
    """
    # Terminal edges use the join key (edge, 0), which never matches and avoids a hot key at edge 0.
    has_successor = col("successor") != 0
    predecessors = edges.select(
        when(has_successor, col("successor")).otherwise(col("edge")).alias("edge"),
        when(has_successor, col("n_walks")).otherwise(0).alias("n_walks"),
        col("place").alias("tail"),
    )
    successors = edges.select("edge", "n_walks", col("place").alias("head"))
    joined = predecessors.join(successors, ["edge", "n_walks"], "full")
    unmatched = checkpoint(joined.filter(col("head").isNull() | col("tail").isNull()))

    def rank_endpoints(endpoint_col: str) -> DataFrame:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*DOC_KEY).orderBy("start"))
            .alias("nth")
        )
        endpoints = unmatched.filter(col(endpoint_col).isNotNull()).select(
            "edge", f"{endpoint_col}.*"
        )
        return endpoints.select(
            *DOC_KEY, row_number, "edge", col("start").alias(endpoint_col)
        )

    paths = rank_endpoints("head").join(
        rank_endpoints("tail").drop("edge"), [*DOC_KEY, "nth"]
    )
    return paths.select("edge", (col("tail") - col("head") + 1).alias("n_edges"))


def _with_digests(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each passage's words, read from the source text."""

    def hash_passages(words: Column) -> Column:
        def with_digest(span: Column) -> Column:
            passage = F.slice(words, span["start"] + 1, span["end"] - span["start"])
            return span.withField("digest", unhex(sha2(array_join(passage, " "), 256)))

        return transform("walks", with_digest)

    passages_by_doc = passages.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "end")).alias("walks")
    )
    return texts.join(passages_by_doc, DOC_KEY).select(
        *DOC_KEY, inline(evaluate_once(split_words("text"), hash_passages))
    )


def _find_later_duplicates(passages: DataFrame) -> DataFrame:
    first_ranks = passages.groupBy("digest").agg(F.min("doc_rank").alias("first_rank"))
    return join_lookup(passages, first_ranks, "digest").filter(
        col("doc_rank") > col("first_rank")
    )
