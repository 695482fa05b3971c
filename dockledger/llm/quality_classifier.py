"""Train a document quality classifier on labels and use it to score documents.

Stochastic gradient descent runs in parallel on shards of the training sample, and the shard models
are averaged after each epoch. Scoring is a single pass over the texts without a shuffle.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from dockledger.llm import batches
from dockledger.llm.batches import Batches
from dockledger.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from dockledger.llm.subwords import Features, SubwordModel
from dockledger.runtime.workspace import working_tables

_EXAMPLES_PER_SHARD = 4000
# Small samples are repeated within an epoch, since convergence depends on SGD steps, not passes.
_MIN_STEPS_PER_EPOCH = 1000


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 18,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.05,
) -> SubwordModel:
    """Train on the full text of at most `max_examples` labelled documents, sampled by id hash.

    `labels_df` has ``doc_id`` and ``quality`` (0 or 1). Nulls are ignored, and multiple labels for
    an id are averaged. With no training examples, the model scores every text 0.5. The embedding
    matrix is `n_buckets` by `dimensions`, which bounds the data broadcast and collected.
    """
    if min(max_examples, n_buckets, dimensions, epochs) < 1:
        raise ValueError(
            "max_examples, n_buckets, dimensions and epochs must be positive."
        )
    model = SubwordModel.untrained(n_buckets, dimensions)
    with working_tables(docs_df.sparkSession) as materialize_temp:
        examples_df = materialize_temp(
            _sample_examples(select_keyed_text(docs_df), labels_df, max_examples)
        )
        n_examples = examples_df.count()
        lr_schedule = np.linspace(learning_rate, 0, epochs + 1)
        for epoch in range(epochs if n_examples else 0):
            model = _run_epoch(
                model, examples_df, n_examples, epoch, lr_schedule[epoch : epoch + 2]
            )
    return model


def compute_quality_scores(docs_df: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``score``, the probability of label 1 given its text.

    Every text has an end token, so null and empty texts are also scored.
    """
    broadcast_log_odds = docs_df.sparkSession.sparkContext.broadcast(model.log_odds())

    def score_batches(input_batches: Batches) -> Batches:
        for batch in batches.split_by_size(input_batches):
            log_odds = Features.of(batch["text"], len(broadcast_log_odds.value)).means(
                broadcast_log_odds.value
            )
            yield batches.replace_column(
                batch, "text", score=np.exp(-np.logaddexp(0, -log_odds))
            )

    return select_keyed_text(docs_df).mapInArrow(
        score_batches, f"{DOC_KEY_SCHEMA}, doc_id long, score double"
    )


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` ids and return the mean ``label`` and one ``text`` for each."""
    targets_df = (
        labels_df.select(col("doc_id").cast("long"), col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    labelled_ids_df = texts_df.select("doc_id").distinct().join(targets_df, "doc_id")
    sampled_ids_df = labelled_ids_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    return (
        texts_df.join(broadcast(sampled_ids_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_by("text", struct(*DOC_KEY)).alias("text"))
    )


def _run_epoch(
    model: SubwordModel,
    examples_df: DataFrame,
    n_examples: int,
    epoch: int,
    lr_range: np.ndarray,
) -> SubwordModel:
    """Train a copy of `model` on each shard and average the weights.

    The learning rate decays linearly between the two values in `lr_range`.
    """
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(
        model.to_matrix()
    )
    n_buckets, dimensions = model.embeddings.shape
    weight_cols = [f"dimension_{index}" for index in range(dimensions)]
    n_shards = -(-n_examples // _EXAMPLES_PER_SHARD)
    n_passes = -(-_MIN_STEPS_PER_EPOCH // n_examples)
    n_steps = n_examples * n_passes / n_shards

    def iter_examples(input_batches: Batches) -> Iterator[tuple]:
        for batch in batches.split_by_size(input_batches):
            shard_ids = batch["shard"].to_pylist()
            labels = batch["label"].to_pylist()
            feature_bags = Features.of(batch["text"], n_buckets).bags()
            yield from zip(shard_ids, labels, feature_bags, strict=True)

    def train_shards(input_batches: Batches) -> Batches:
        for _, shard_examples in groupby(iter_examples(input_batches), itemgetter(0)):
            local_model = SubwordModel.from_matrix(broadcast_weights.value)
            for step, (_, label, feature_bag) in enumerate(shard_examples):
                local_model.step(
                    *feature_bag, label, np.interp(step, [0, n_steps], lr_range)
                )
            weights = local_model.to_matrix()
            yield pa.record_batch(
                [np.arange(len(weights)), *weights.T], names=["row", *weight_cols]
            )

    averaged_weights = (
        examples_df.withColumn("pass", explode(sequence(lit(1), lit(n_passes))))
        .withColumn("draw", xxhash64(lit(epoch), "pass", "doc_id"))
        .withColumn("shard", pmod("draw", lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", "draw")
        .mapInArrow(
            train_shards,
            ", ".join(["row long", *(f"{name} float" for name in weight_cols)]),
        )
        .groupBy("row")
        .agg(*[avg(name).cast("float").alias(name) for name in weight_cols])
        .toArrow()
        .sort_by("row")
    )
    broadcast_weights.destroy()
    return SubwordModel.from_matrix(
        np.column_stack([averaged_weights[name] for name in weight_cols])
    )
