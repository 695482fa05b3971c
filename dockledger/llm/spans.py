"""Utilities for half-open spans of word or byte offsets within a text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` rows into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(spans: Column | str) -> Column:
    """Replace null `spans`, such as those from an outer join, with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def complement_spans(spans: Column, text_length: Column) -> Column:
    """Return the ranges not covered by merged `spans`, as ``first`` (1-based) and ``size``."""
    return zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], text_length),
        lambda start, end: struct(
            (start + 1).alias("first"), (end - start).alias("size")
        ),
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of `spans`, which must already be merged."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
