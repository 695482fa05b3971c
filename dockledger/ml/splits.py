"""Chronological train/test splitting and labelling of feature rows.

A split with only one ``target_late`` class cannot be used to train or evaluate a classifier. Its
label falls back to whether ``roll_on_time_7`` is below the split's median. That label is derived
from a model input and says nothing about future lateness, so ``label_fallback`` flags those rows.
"""

import logging
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, row_number, when

from dockledger.functions.measures import round_for_comparison
from dockledger.operators.features import supplier_day_window
from dockledger.operators.ordering import SlicedWindow

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = Fraction(4, 5)


class _DayCount(NamedTuple):
    date: date
    rows: int
    positives: int


@dataclass(frozen=True)
class DayCounts:
    """Row and positive label counts per date. Size scales with distinct dates, not row count."""

    days: list[_DayCount]

    @classmethod
    def of(cls, df: DataFrame, label: str) -> Self:
        counts = df.groupBy("date").agg(count("*"), F.sum(label)).collect()
        return cls(sorted(_DayCount(*row) for row in counts))

    @property
    def rows(self) -> int:
        return sum(day.rows for day in self.days)

    @property
    def positives(self) -> int:
        return sum(day.positives for day in self.days)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    def cut(self, quantile: Fraction) -> date:
        """Return the last date at or before the exact `quantile` of the rows' dates."""
        remaining_rows = int(quantile * (self.rows - 1))
        for day in self.days:
            remaining_rows -= day.rows
            if remaining_rows < 0:
                return day.date
        return date.max

    def through(self, cutoff: date) -> Self:
        return type(self)([day for day in self.days if day.date <= cutoff])

    def after(self, cutoff: date) -> Self:
        return type(self)([day for day in self.days if day.date > cutoff])


def in_split(name: str) -> Column:
    return col("split") == name


def _rolling_on_time_rate() -> Column:
    return round_for_comparison("roll_on_time_7")


def _with_label(df: DataFrame, fallback_median: Column) -> DataFrame:
    """Add ``label`` and ``label_fallback``. A null `fallback_median` means no fallback applies."""
    fallback_label = (_rolling_on_time_rate() < fallback_median).cast("int")
    return df.withColumns(
        {
            "label": coalesce(fallback_label, "target_late"),
            "label_fallback": fallback_median.isNotNull(),
        }
    )


def split_by_time(
    features: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` and labels using one global cutoff date. `features` should be materialized."""
    counts = DayCounts.of(features, "target_late")
    cutoff = counts.cut(train_fraction)
    split_df = features.withColumn(
        "split", when(col("date") <= cutoff, TRAIN).otherwise(TEST)
    )
    fallback_median = lit(None).cast("double")
    for name, split_counts in (
        (TRAIN, counts.through(cutoff)),
        (TEST, counts.after(cutoff)),
    ):
        if split_counts.rows and not split_counts.has_both_classes:
            median = exact_median(
                split_df.filter(in_split(name)), _rolling_on_time_rate()
            )
            log.warning(
                "The %s split has one class; late is now roll_on_time_7 < %s",
                name,
                median,
            )
            fallback_median = when(in_split(name), median).otherwise(fallback_median)
    return _with_label(split_df, fallback_median)


def exact_median(df: DataFrame, value: Column) -> float:
    """Compute the median of a non-null `value` without moving all distinct values to one task."""
    window = SlicedWindow([], ["value"])
    cumulative_counts = window.with_columns(
        df.groupBy(value.alias("value")).count(),
        reached=window.running_total("count"),
        rows=window.group_total("count"),
    )
    preceding_rows = col("reached") - col("count")
    is_middle_value = col("rows").between(preceding_rows * 2, col("reached") * 2)
    return cumulative_counts.filter(is_middle_value).agg(avg("value")).first()[0]


def split_per_supplier(
    features: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``, using the `train_fraction` quantile of each supplier's dates as its cutoff."""
    full_window = supplier_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_index = row_number().over(supplier_day_window()).cast("long") - 1
    last_index = count("*").over(full_window) - 1
    is_train = (
        row_index * train_fraction.denominator <= last_index * train_fraction.numerator
    )
    return features.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def label_per_supplier(split_df: DataFrame) -> DataFrame:
    """Label the output of `split_per_supplier`, applying the fallback per supplier and split."""
    window = Window.partitionBy("supplier_id", "split")
    has_one_class = F.min("target_late").over(window) == F.max("target_late").over(
        window
    )
    median = when(has_one_class, F.median(_rolling_on_time_rate()).over(window))
    return _with_label(split_df.withColumn("median", median), col("median")).drop(
        "median"
    )
