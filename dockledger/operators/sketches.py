"""Distinct counts, quantiles and heavy hitters from mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from dockledger.functions.measures import transit_days
from dockledger.functions.months import label_months, month_label, month_start
from dockledger.functions.text import ALL

# 2^14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Tracking this many suppliers bounds each count's error at 0.1% of the month's rows.
TRACKED_SUPPLIERS = 3_000


def build_monthly_activity_sketches(shipments: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of orders and suppliers per delivery month."""
    return (
        shipments.filter(col("delivered_date").isNotNull())
        .groupBy(month_start("delivered_date").alias("month"))
        .agg(
            count("*").alias("shipment_rows"),
            hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
            hll_sketch_agg("supplier_id", DISTINCT_SKETCH_BITS).alias("suppliers"),
        )
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and suppliers by month, year and overall from monthly sketches."""
    periods = array(month_label("month"), date_format("month", "yyyy"), lit(ALL))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("shipment_rows").alias("shipment_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("distinct_orders"),
            hll_sketch_estimate(hll_union_agg("suppliers")).alias("distinct_suppliers"),
        )
    )


def compute_transit_quantiles(
    shipments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute transit time quantiles per supplier and overall (``All``).

    Transit time has low cardinality, so a histogram is both exact and smaller than a sketch.
    """
    histogram = (
        shipments.filter(col("supplier_id").isNotNull() & (transit_days() >= 0))
        .select(
            explode(array("supplier_id", lit(None))).alias("supplier_id"),
            transit_days().alias("days"),
        )
        .groupBy("supplier_id", "days")
        .count()
    )
    cumulative_window = Window.partitionBy("supplier_id").orderBy("days")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_quantile_expr(percentile: int) -> Column:
        meets_percentile = col("reached") * 100 >= col("deliveries") * percentile
        return F.min(when(meets_percentile, col("days"))).alias(f"p{percentile}")

    return (
        histogram.withColumns(
            {
                "reached": F.sum("count").over(cumulative_window),
                "deliveries": F.sum("count").over(unbounded_window),
            }
        )
        .groupBy("supplier_id", "deliveries")
        .agg(*[build_quantile_expr(percentile) for percentile in percentiles])
        .withColumn(
            "supplier_id", coalesce(col("supplier_id").cast("string"), lit(ALL))
        )
    )


def estimate_column_quantiles(
    df: DataFrame,
    by: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles for each of `columns` per value of `by`, in a single pass."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = df.groupBy(by).agg(
        count("*").alias("row_count"),
        *[
            percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias(name)
            for name in columns
        ],
    )
    values_by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return (
        quantiles.unpivot([by, "row_count"], list(columns), "feature", "values")
        .select(
            by,
            "feature",
            "row_count",
            explode(values_by_percentile).alias("pct", "value"),
        )
        .select(by, "feature", "pct", "row_count", "value")
    )


def find_heavy_hitter_suppliers(
    shipments: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return suppliers estimated to account for at least `min_share` of a month's shipment rows."""
    top_k = int(1 / min_share) * 2
    frequent_suppliers = call_function(
        "approx_top_k", col("supplier_id"), lit(top_k), lit(TRACKED_SUPPLIERS)
    )
    return (
        shipments.dropna(subset=["supplier_id", "shipped_date"])
        .groupBy(month_start("shipped_date").alias("month"))
        .agg(count("*").alias("month_rows"), frequent_suppliers.alias("frequent"))
        .select(
            "month",
            inline("frequent").alias("supplier_id", "estimated_rows"),
            "month_rows",
        )
        .filter(col("estimated_rows") >= col("month_rows") * min_share)
        .transform(label_months)
    )
