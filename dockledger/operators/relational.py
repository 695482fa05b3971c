"""Joins and aggregations that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, xxhash64
from pyspark.sql.types import StringType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepare_for_skew_join(lookup: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregated `lookup` so that Spark can apply skew join optimization on `key`.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle. A lookup just grouped by the join key reuses its partitioning,
    which sends all fact rows for a hot key to one task. Recomputing the key forces Spark to
    shuffle the lookup for the join. If the lookup is small enough to broadcast, this adds no cost.
    """
    return lookup.withColumn(key, explode(array(key)))


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts that may be skewed on `key` to a lookup that has few rows per key."""
    return facts.join(
        prepare_for_skew_join(lookup, key if isinstance(key, str) else key[0]), key, how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hash_string_keys: bool = True,
) -> DataFrame:
    """Return the maximum tuple of `order_by` columns per key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    The aggregate is sort-based and string keys often share a prefix, so `hash_string_keys` sorts
    by a hash first. This speeds up the sort, but the shuffle data is larger and compresses worse.
    """
    is_string_key = isinstance(df.schema[keys[0]].dataType, StringType)
    group_keys = (
        [xxhash64(*keys), *keys] if hash_string_keys and is_string_key else keys
    )
    max_rows = df.groupBy(*group_keys).agg(F.max(struct(*order_by)).alias("winner"))
    return max_rows.select(*keys, "winner.*")
