"""Supplier attribute history, derived from load timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, last, lead, lit, struct, when

from dockledger.operators.ordering import SlicedWindow
from dockledger.operators.relational import max_row_per_key

TRACKED_ATTRIBUTES = ("supplier_name", "country", "lead_time_days", "quality_score")

_TIE_BREAK_COLUMNS = ("lead_time_days", "quality_score", "supplier_name", "country")


def _reports(suppliers: DataFrame) -> DataFrame:
    """Deduplicate by supplier and load timestamp, keeping the highest row by `_TIE_BREAK_COLUMNS`."""
    suppliers_with_id = suppliers.filter(col("supplier_id").isNotNull())
    return max_row_per_key(
        suppliers_with_id, ["supplier_id", "loaded_at"], _TIE_BREAK_COLUMNS
    )


def build_supplier_scd2(suppliers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 supplier dimension, starting a version when a tracked attribute changes.

    A feed may contain any number of records per supplier, so no window spans a whole supplier.
    """
    window = SlicedWindow(["supplier_id"], ["loaded_at"])
    attributes = struct(*TRACKED_ATTRIBUTES)
    records = window.evaluate(
        window.slice(_reports(suppliers)), before=window.previous(attributes)
    )
    versions = window.evaluate(
        records.filter(~attributes.eqNullSafe(col("before"))),
        version_no=window.row_number(),
        valid_to=window.next("loaded_at"),
    )
    return versions.select(
        "supplier_id",
        col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        col("loaded_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def build_lead_time_timeline(suppliers: DataFrame) -> DataFrame:
    """Build a timeline of each supplier's end-of-day lead time, alongside its current lead time.

    The supplier's earliest lead time is backfilled to cover the period before it was loaded.
    """
    record = struct("loaded_at", "lead_time_days")
    is_before_first_load = col("from_day").isNull()
    daily_lead_times = (
        _reports(suppliers)
        .withColumn(
            "from_day", explode(array(lit(None), col("loaded_at").cast("date")))
        )
        .groupBy("supplier_id", "from_day")
        .agg(
            when(is_before_first_load, F.min(record))
            .otherwise(F.max(record))
            .alias("report")
        )
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("from_day")
    unbounded_window = supplier_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_lead_times.select(
        "supplier_id",
        "from_day",
        lead("from_day").over(supplier_window).alias("until_day"),
        "report.lead_time_days",
        last("report.lead_time_days")
        .over(unbounded_window)
        .alias("current_lead_time_days"),
    )
