"""Conversions between dates, month labels and sequential month numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    make_date,
    month,
    trunc,
    year,
)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month. Much cheaper than a label as a grouping key on large inputs."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_from_label(label: Column | str) -> Column:
    """Parse a ``YYYY-MM`` label into the first day of that month."""
    return concat(label, lit("-01")).cast("date")


def month_number(date_col: Column | str) -> Column:
    """Return the months elapsed since the start of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_number(number: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return make_date((number / 12).cast("int"), number % 12 + 1, lit(1))


def label_months(rows: DataFrame) -> DataFrame:
    """Replace the ``month`` date column with a ``year_month`` label, preserving column order."""
    return rows.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "year_month"
    )
