"""Ranks, running totals and lag/lead for groups that are too large for one task.

A standard window sends a whole group to a single task. Here the rows are first range-partitioned
into evenly sized slices. Window functions run within each slice, and one summary row per slice
propagates their results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from dockledger.operators.relational import join_lookup, join_null_safe
from dockledger.runtime.workspace import materialize

SLICE_COLUMN = "_slice"


class SlicedFunction(NamedTuple):
    """A window function in three steps: aggregate per slice, combine across slices, finalize per row."""

    summary: Column
    carry: Callable[[Column], Column]
    finish: Callable[[Column], Column]


class SlicedWindow:
    """An equivalent of ``Window.partitionBy(*by).orderBy(*order)`` for groups of any size.

    `order` is ascending and must be unique within a group; negate a numeric column to sort descending.
    """

    def __init__(self, by: Sequence[str], order: Sequence[Column | str]):
        self._by = list(by)
        self._order = list(order)
        self._rows = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order)
        # This window has one row per slice. Without group keys, partition by an always-true
        # expression to avoid Spark's misleading warning about moving all data to one partition.
        self._slices = Window.partitionBy(*by or [col(SLICE_COLUMN) >= 0]).orderBy(
            SLICE_COLUMN
        )

    def slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` into slices, materialized to keep the sampled boundaries stable."""
        partitioned = rows.repartitionByRange(*self._by, *self._order)
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def evaluate(self, sliced: DataFrame, /, **functions: SlicedFunction) -> DataFrame:
        """Add a column per function to the output of `slice`, which may have been filtered."""
        keys = [SLICE_COLUMN, *self._by]
        carry_values = (
            sliced.groupBy(*keys)
            .agg(
                *[function.summary.alias(name) for name, function in functions.items()]
            )
            .withColumns(
                {
                    name: function.carry(col(name))
                    for name, function in functions.items()
                }
            )
        )
        return join_null_safe(sliced, carry_values, keys, "inner").withColumns(
            {name: function.finish(col(name)) for name, function in functions.items()}
        )

    def with_columns(
        self, rows: DataFrame, /, **functions: SlicedFunction
    ) -> DataFrame:
        """Slice `rows` and add a column per function."""
        return self.evaluate(self.slice(rows), **functions).drop(SLICE_COLUMN)

    def running_total(self, amount: Column | str) -> SlicedFunction:
        """Sum a non-null `amount` from the group's first row through the current row."""
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        cumulative_window = self._rows.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return SlicedFunction(
            summary=F.sum(amount),
            carry=lambda summary: F.sum(summary).over(preceding_slices),
            finish=lambda offset: coalesce(offset, lit(0))
            + F.sum(amount).over(cumulative_window),
        )

    def row_number(self) -> SlicedFunction:
        return self.running_total(lit(1))

    def group_total(self, amount: Column | str) -> SlicedFunction:
        all_slices = self._slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return SlicedFunction(
            summary=F.sum(amount),
            carry=lambda summary: F.sum(summary).over(all_slices),
            finish=lambda total: total,
        )

    def previous(self, value: Column | str) -> SlicedFunction:
        return self._neighbour(value, lag, max_by)

    def next(self, value: Column | str) -> SlicedFunction:
        return self._neighbour(value, lead, min_by)

    def _neighbour(
        self, value: Column | str, offset_fn: Callable, boundary_agg: Callable
    ) -> SlicedFunction:
        is_boundary_row = offset_fn(lit(True)).over(self._rows).isNull()
        in_slice_value = offset_fn(value).over(self._rows)
        return SlicedFunction(
            summary=boundary_agg(value, struct(*self._order)),
            carry=lambda summary: offset_fn(summary).over(self._slices),
            finish=lambda carry_value: when(is_boundary_row, carry_value).otherwise(
                in_slice_value
            ),
        )


def with_shared_rank(rows: DataFrame, value: str, key: str, name: str) -> DataFrame:
    """Rank rows with a unique `key` by descending non-null `value`; equal values share a rank.

    Ranks are computed over distinct values rather than rows, so any number of rows may tie.
    """
    sliced = SlicedWindow([], [-col(value), key]).slice(rows)
    value_counts = sliced.groupBy(value).agg(
        F.min(SLICE_COLUMN).alias(SLICE_COLUMN), count("*").alias("tied")
    )
    window = SlicedWindow([], [-col(value)])
    ranks = window.evaluate(value_counts, reached=window.running_total("tied")).select(
        value, (col("reached") - col("tied") + 1).alias(name)
    )
    return join_lookup(sliced, ranks, value).drop(SLICE_COLUMN)
