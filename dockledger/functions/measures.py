"""Business measures and shared arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    datediff,
    format_string,
    lit,
    try_divide,
    when,
)

ROUNDING_SCALE = 9


def order_value() -> Column:
    """Return quantity times price as an exact decimal, so sums do not depend on partitioning."""
    return col("qty_ordered") * col("unit_price")


def transit_days() -> Column:
    """Return the number of days from shipping to delivery."""
    return datediff("delivered_date", "shipped_date")


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Return the `total` over rows matching `condition`. A null condition is treated as false."""
    return total(when(condition, _to_column(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning 0 if the result is undefined."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))


def clip(value: Column | str, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    value = _to_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error so that comparisons at a threshold are deterministic."""
    return F.round(value, ROUNDING_SCALE)


def format_percent(ratio: Column | str) -> Column:
    """Format a ratio as a percentage such as ``12.3%``, rounding half to even. Preserves nulls."""
    ratio = _to_column(ratio)
    return when(
        ratio.isNotNull(),
        format_string("%.1f%%", bround(round_for_comparison(ratio * 100), 1)),
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
