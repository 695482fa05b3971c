"""Scale shuffle partition counts with input size to keep the data per task roughly constant.

By default, Spark sizes tasks by compressed shuffle bytes and caps their number at the session's
shuffle partition count. Narrow rows of ids, dates and amounts take ten to twenty times as much
space in hash tables and sort buffers as they do in a shuffle.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.dockledger.inputBytesPerTask"
DEFAULT_TASK_BYTES = 8 * 2**20

# Spark estimates a source of unknown size at 2^63 bytes, or less after column pruning.
_UNKNOWN_BYTES = 2**50
_MEMORY_EXPANSION_FACTOR = 10
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `rows` by `keys`, with one partition per few megabytes of source data.

    Downstream aggregations, joins and windows on those keys reuse the partitioning. If the input
    needs at most one partition per core, adaptive query execution (AQE) chooses the count.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        _estimate_source_bytes(rows) / _get_bytes_per_task(spark)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def repartition_by_key_range(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition `rows` by `key` so that sorting by it needs no further shuffle.

    Partitions are sized as in `spread_by`. Spark reruns the last stage of `rows` to sample the
    range boundaries.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        _estimate_source_bytes(rows) / _get_bytes_per_task(spark)
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return rows.repartitionByRange(key)
    return rows.repartitionByRange(num_partitions, key)


@contextmanager
def in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the AQE advisory partition size at the configured bytes per task.

    Unlike `spread_by`, this uses actual shuffle bytes, so a small load into a large table runs in
    few tasks. Only the call that lowered the session setting restores it.
    """
    previous_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None)
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if as_bytes(
        previous_size or spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING)
    ) <= _get_bytes_per_task(spark):
        yield
        return
    spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, str(_get_bytes_per_task(spark)))
    try:
        yield
    finally:
        if previous_size:
            spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, previous_size)
        else:
            spark.conf.unset(_ADVISORY_PARTITION_SIZE_SETTING)


def hint_shuffle_if_large(lookup_df: DataFrame, join_hint: str = "merge") -> DataFrame:
    """Add a shuffle join hint if the estimated in-memory size exceeds the broadcast threshold.

    Spark compares the threshold with compressed file sizes and ignores generated rows. Without the
    hint, it could collect a much larger table on the driver and broadcast it.
    """
    threshold = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    is_large = _estimate_source_bytes(lookup_df) * _MEMORY_EXPANSION_FACTOR > threshold
    return lookup_df.hint(join_hint) if is_large else lookup_df


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `lookup_df` is within the broadcast threshold."""
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        int(str(estimated_bytes))
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source files, caches and micro-batches without reading them.

    The estimate for `rows` itself is unusable because Spark multiplies the sizes of joined tables.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
