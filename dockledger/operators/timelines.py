"""Point-in-time lookups that avoid a many-to-many join between facts and terms.

A timeline splits all dates into contiguous, non-overlapping periods per key. Each period is the
half-open interval [``from_day``, ``until_day``), where null means unbounded. Each fact therefore
matches exactly one period, and a key has at most one period per day regardless of its term count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_date,
    date_add,
    inline,
    lead,
    lit,
    struct,
    when,
)

from dockledger.operators.relational import prepare_for_skew_join
from dockledger.runtime.sizing import hint_shuffle_if_large


def get_latest_valid_date(df: DataFrame, date_column: str) -> date | None:
    """Return the latest date on or before its row's load date, ignoring mistyped future dates."""
    load_date = coalesce(col("loaded_at").cast("date"), current_date())
    return df.filter(col(date_column) <= load_date).agg(F.max(date_column)).first()[0]


def build_term_timeline(
    terms: DataFrame, keys: Sequence[str], peak: str | None = None
) -> DataFrame:
    """Build a timeline from terms valid from ``start_date`` to ``end_date`` inclusive.

    ``terms`` counts all rows for a key and ``covering`` those active in the period. A term that
    has a null date or ends before it starts is never active. If `peak` names a column, the result
    includes its running maximum over the terms that have started so far.
    """
    is_valid_range = col("start_date") <= col("end_date")
    boundaries = array(
        _step(lit(None).cast("date"), 0),
        _step(col("start_date"), 1),
        _step(date_add("end_date", 1), -1),
    )
    events = terms.select("*", inline(boundaries)).filter(
        is_valid_range | (col("change") == 0)
    )

    ordered_window = Window.partitionBy(*keys).orderBy("from_day")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily_aggs = [
        F.sum("change").alias("change"),
        count_if(col("change") == 0).alias("terms"),
    ]
    window_exprs = [
        lead("from_day").over(ordered_window).alias("until_day"),
        F.sum("change").over(cumulative_window).alias("covering"),
        F.sum("terms").over(cumulative_window).alias("terms"),
    ]
    if peak:
        daily_aggs.append(F.max(when(col("change") == 1, col(peak))).alias(peak))
        window_exprs.append(F.max(peak).over(cumulative_window).alias(peak))
    return (
        events.groupBy(*keys, "from_day")
        .agg(*daily_aggs)
        .select(*keys, "from_day", *window_exprs)
    )


def _step(event_date: Column, delta: int) -> Column:
    return struct(event_date.alias("from_day"), lit(delta).alias("change"))


def join_timeline(
    facts: DataFrame,
    timeline: DataFrame,
    key: str,
    date_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to its key's period as of `date_column`.

    Facts with a null date match the first period, which has no lower bound.
    """
    periods = prepare_for_skew_join(timeline, key).withColumnRenamed(
        key, "_timeline_key"
    )
    has_started = col("from_day").isNull() | (col(date_column) >= col("from_day"))
    has_ended = coalesce(col(date_column) >= col("until_day"), lit(False))
    join_condition = (col(key) == col("_timeline_key")) & has_started & ~has_ended
    return facts.join(hint_shuffle_if_large(periods), join_condition, how).drop(
        "_timeline_key"
    )
