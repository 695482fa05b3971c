"""Parquet tables that apply each load exactly once, even if a job is interrupted and rerun.

A load writes only its inserted or updated rows, into its own folders. Concurrent writers to the
same table are not supported.
"""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from dockledger.errors import DockledgerError
from dockledger.operators.relational import join_lookup, join_null_safe
from dockledger.runtime import files
from dockledger.runtime.manifest import Manifest
from dockledger.runtime.session import cached, create_empty_df
from dockledger.runtime.sizing import in_small_tasks, is_broadcastable

MAX_PARTS = 16
MAX_KEY_RANGES = 64


def build_partition_filter(rows: DataFrame, partition: str) -> Column:
    """Build a filter for the partition values in `rows`, using literals for partition pruning."""
    values = [row[0] for row in rows.select(partition).distinct().collect()]
    predicate = col(partition).isin([value for value in values if value is not None])
    return predicate | col(partition).isNull() if None in values else predicate


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a range filter covering every `key` in `rows`. It is exact if there are few keys.

    In files sorted by the key, the scan skips row groups and pages outside the ranges.
    """
    ranges = (
        rows.select(key)
        .distinct()
        .repartitionByRange(MAX_KEY_RANGES, key)
        .groupBy(spark_partition_id(), col(key).isNull())
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .collect()
    )
    predicates = [
        (
            col(key).isNull()
            if bounds.low is None
            else col(key).between(bounds.low, bounds.high)
        )
        for bounds in ranges
    ]
    return reduce(operator.or_, predicates, lit(False))


def filter_by_load_keys(
    load_df: DataFrame, records_df: DataFrame, key: str
) -> DataFrame:
    """Return the records whose `key` appears in `load_df`.

    Ids increase over time, so the range filter skips most older files.
    """
    keys_df = load_df.select(key).distinct()
    return join_lookup(
        records_df.filter(build_key_range_filter(keys_df, key)),
        keys_df,
        key,
        "left_semi",
    )


class AppendTable:
    """An append-only table. Each load has its own ``load_id`` folder in the partitions it writes."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partitions: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, load_id string"
        self._partitions = partitions

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._folder):
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def append(self, load_id: str, rows: DataFrame) -> None:
        """Append a load's rows. Replaying the load overwrites its previous output."""
        load_df = rows.withColumn("load_id", lit(validate_load_id(load_id)))
        rebalanced_df = load_df.hint("rebalance", *self._partitions)
        _overwrite(
            rebalanced_df, self._folder, "dynamic", [*self._partitions, "load_id"]
        )


class MergeTable:
    """A merge-on-read table with upserts by key, stored as a snapshot plus delta parts.

    The current rows for a key come from the latest part that contains it. A load is committed when
    the manifest lists its part, so readers never see a partial load and uncommitted output is
    overwritten. At `MAX_PARTS`, the deltas are compacted into one part. The snapshot is rewritten
    only once they reach half its size, which keeps that cost proportional to the data loaded.

    A load reads only its own `partition` values, which must be determined by the key. If the table
    is `sorted_by` a key column, the load also reads only its own ranges of that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition: str | None = None,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._partition = partition
        self._sorted_by = sorted_by
        self._manifest = Manifest(spark, folder)

    def read(
        self, key_filter: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to those matching `key_filter` and `keys`."""
        return self._read(self._state()["parts"], key_filter, keys)

    def is_new(self) -> bool:
        """Return whether the table has no committed loads."""
        return not self._state()["parts"]

    def has(self, load_id: str) -> bool:
        """Return whether the load is committed. The latest load may not have a marker file yet."""
        is_latest = self._state()["last_load"] == load_id
        return is_latest or files.exists(self._spark, self._marker(load_id))

    def upsert(self, load_id: str, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all rows with matching keys. Skip loads already committed."""
        if self.has(load_id):
            return
        state = self._state()
        if state["parts"] and not files.exists(
            self._spark, self._marker(state["last_load"])
        ):
            files.write_text(self._spark, self._marker(state["last_load"]))

        num_retained = self._parts_to_keep(state["parts"])
        # Keep compacted parts until the next compaction, as readers may still be using them.
        parts_to_compact = state["parts"][num_retained:]
        retired_parts = parts_to_compact or state["retired"]
        new_part = next(
            part for part in count() if part not in [*state["parts"], *retired_parts]
        )
        updates_df = self._in_schema(rows)
        if parts_to_compact:
            with cached(updates_df):
                updated_keys_df = updates_df.select(*self._keys)
                unchanged_df = join_null_safe(
                    self._read(parts_to_compact),
                    updated_keys_df,
                    self._keys,
                    "left_anti",
                )
                self._write(unchanged_df.unionByName(updates_df), new_part)
        else:
            self._write(updates_df, new_part)
        parts = [*state["parts"][:num_retained], new_part]
        self._manifest.write(last_load=load_id, parts=parts, retired=retired_parts)
        files.write_text(self._spark, self._marker(load_id))

    def merge(
        self,
        load_id: str,
        load_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        on: Sequence[str] | None = None,
    ) -> None:
        """Upsert `merge_fn(stored_df, load_df)`, passing the stored rows with the load's keys.

        If `on` is a subset of the key, `merge_fn` must also join on it, as it may get extra rows.
        """
        if self.has(load_id):
            return
        parts = self._state()["parts"]
        if not parts:
            self.upsert(load_id, merge_fn(self.read(), load_df))
            return
        with cached(load_df):
            # Materialize the cache so Spark knows the load's actual size. If it is small, its keys
            # are broadcast and the stored rows are not shuffled.
            load_df.count()
            key_filter = (
                build_partition_filter(load_df, self._partition)
                if self._partition
                else lit(True)
            )
            if self._sorted_by:
                key_filter &= build_key_range_filter(load_df, self._sorted_by)
            keys = load_df.select(*on or self._keys).distinct()
            if on and len(parts) == 1 and not is_broadcastable(keys):
                # Skip the semi join: it would shuffle the snapshot, which `merge_fn` does again.
                # With multiple parts it is kept, as it shrinks the join that finds current rows.
                keys = None
            self.upsert(load_id, merge_fn(self.read(key_filter, keys), load_df))

    def add_totals(
        self,
        load_id: str,
        totals_df: DataFrame,
        derive_columns: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add a load's totals to the stored totals by key; `derive_columns` computes the rest."""
        keys = [
            name for name in totals_df.columns if name in (*self._keys, self._partition)
        ]
        sums = [
            F.sum(name).alias(name) for name in totals_df.columns if name not in keys
        ]

        def merge_totals(stored_df: DataFrame, load_df: DataFrame) -> DataFrame:
            return derive_columns(
                stored_df.select(*load_df.columns)
                .unionByName(load_df)
                .groupBy(*keys)
                .agg(*sums)
            )

        self.merge(load_id, totals_df, merge_totals)

    def _state(self) -> dict:
        has_loads = files.exists(self._spark, files.child(self._folder, "loads"))
        state = self._manifest.read()
        if has_loads and not state:
            raise DockledgerError(
                f"The table in {self._folder} has taken loads but has no manifest, so it is "
                "damaged or from an earlier version. Rebuild into an empty output folder."
            )
        return state or {"last_load": None, "parts": [], "retired": []}

    def _in_schema(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self._schema))

    def _read(
        self,
        parts: list[int],
        key_filter: Column | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, part int")
        stored_df = reader.option("basePath", self._folder).parquet(
            *map(self._location, parts)
        )
        if key_filter is not None:
            stored_df = stored_df.filter(key_filter)

        rows = (
            stored_df
            if keys is None
            else join_null_safe(stored_df, keys, keys.columns, "left_semi")
        )
        if len(parts) > 1:
            commit_order = array_position(lit(parts), col("part"))
            deltas_df = stored_df.filter(col("part") != parts[0])
            latest_df = deltas_df.groupBy(*self._keys).agg(
                F.max(commit_order).alias("latest")
            )
            is_current = commit_order == coalesce("latest", lit(1))
            rows = join_null_safe(rows, latest_df, self._keys, "left").filter(
                is_current
            )
        return self._in_schema(rows)

    def _parts_to_keep(self, parts: list[int]) -> int:
        if len(parts) < MAX_PARTS:
            return len(parts)
        snapshot_size, *delta_sizes = (
            files.get_folder_size(self._spark, self._location(part)) for part in parts
        )
        return 1 if 2 * sum(delta_sizes) < snapshot_size else 0

    def _write(self, rows: DataFrame, part: int) -> None:
        partition_columns = [self._partition] if self._partition else []
        if self._sorted_by:
            rows = rows.orderBy(*partition_columns, self._sorted_by)
        elif partition_columns:
            rows = rows.hint("rebalance", *partition_columns)
        _overwrite(rows, self._location(part), "static", partition_columns)

    def _location(self, part: int) -> str:
        return files.child(self._folder, f"part={part}")

    def _marker(self, load_id: str) -> str:
        return files.child(self._folder, "loads", validate_load_id(load_id))


def validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", load_id):
        raise ValueError(f"A load id must be usable as a file name, unlike {load_id!r}")
    return load_id


def _overwrite(
    rows: DataFrame, folder: str, scope: str, partitions: Sequence[str]
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    # Keep tasks small: each buffers all of its rows to merge them with stored rows and sort them.
    with in_small_tasks(rows.sparkSession):
        writer.partitionBy(*partitions).parquet(folder)
