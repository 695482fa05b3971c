"""A smoothed unigram model, used as the baseline for other language models.

Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The vocabulary stays
distributed: frequent tokens are broadcast and the rest are joined, so no hot keys are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from dockledger.llm import batches
from dockledger.llm.batches import Batches, Tokens
from dockledger.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from dockledger.runtime.workspace import materialize, working_tables

SMOOTHING = 0.5
_MAX_FREQUENT_TOKEN_LENGTH = 32


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, n_frequent: int = 1_000_000
) -> DataFrame:
    """Score `docs` using token counts from all `train_docs` rows, including duplicates.

    Returns the document key, ``doc_id, n_tokens, n_known, train_tokens`` and the log10 probability
    ``score``. Out-of-vocabulary (OOV) tokens share one extra vocabulary entry. An empty text has
    only the end-of-text token. `n_frequent` caps the number of broadcast tokens, each at most
    32 bytes, and does not affect the result.
    """
    with working_tables(docs.sparkSession) as materialize_temp:
        partial_counts = (
            select_keyed_text(train_docs)
            .select("text")
            .mapInArrow(_count_tokens, "token binary, n long")
        )
        counts = materialize_temp(
            partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        )
        vocab_size, total_tokens = counts.agg(
            count("*"), coalesce(F.sum("n"), lit(0))
        ).first()

        # Fewer than n_frequent tokens can each exceed 1 / n_frequent of the total count.
        is_short = length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
        frequent_counts = counts.filter(
            is_short & (col("n") > total_tokens / n_frequent)
        ).toArrow()
        scored = _with_frequent_tokens(select_keyed_text(docs), frequent_counts)
        scored = materialize_temp(
            scored.withColumn("row", monotonically_increasing_id())
        )
        rare_scores = (
            scored.select("row", explode("rare").alias("token"))
            .join(counts, "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("n") / SMOOTHING)).alias("rare_gain"),
            )
        )
        oov_log_prob = math.log10(
            SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
        )
        return materialize(
            scored.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_gain"])
            .select(
                *DOC_KEY,
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("n_left") + col("n_rare")).alias("n_known"),
                lit(total_tokens).cast("long").alias("train_tokens"),
                (col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain")).alias(
                    "score"
                ),
            )
        )


def _count_tokens(incoming: Batches) -> Batches:
    for batch in batches.split_by_size(incoming):
        tokens = Tokens.of(pc.ascii_lower(batch["text"]))
        distinct = tokens.distinct.cast(pa.binary())
        yield pa.record_batch({"token": distinct, "n": np.bincount(tokens.codes)})


def _with_frequent_tokens(texts: DataFrame, frequent_counts: pa.Table) -> DataFrame:
    """Per text, sum the log10 ``gain`` of frequent tokens over OOV and list the other tokens."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )

    def score_batches(incoming: Batches) -> Batches:
        vocab = broadcast_vocab.value
        gains = np.append(np.log10(1 + vocab["n"].to_numpy() / SMOOTHING), 0)
        for batch in batches.split_by_size(incoming):
            tokens = Tokens.of(pc.ascii_lower(batch["text"]))
            distinct = tokens.distinct.cast(pa.binary())
            vocab_indices = (
                pc.index_in(distinct, vocab["token"]).fill_null(-1).to_numpy()
            )
            rare_positions = np.flatnonzero((vocab_indices < 0)[tokens.codes])
            offsets = np.searchsorted(
                tokens.owners[rare_positions], np.arange(len(batch) + 1)
            )
            yield batches.replace_column(
                batch,
                "text",
                n_tokens=np.bincount(tokens.owners),
                gain=tokens.total(gains[vocab_indices]),
                n_left=np.diff(offsets),
                rare=pa.ListArray.from_arrays(
                    offsets, distinct.take(tokens.codes[rare_positions])
                ),
            )

    score_schema = "n_tokens long, gain double, n_left long, rare array<binary>"
    return texts.mapInArrow(
        score_batches, f"{DOC_KEY_SCHEMA}, doc_id long, {score_schema}"
    )
