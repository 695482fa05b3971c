"""Delivery performance beyond the KPIs: lateness by supplier, country and period, and defects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    stddev_samp,
    when,
)

from dockledger.functions.measures import (
    round_for_comparison,
    safe_divide,
    total,
    sum_if,
    transit_days,
)
from dockledger.functions.months import (
    label_months,
    month_from_label,
    month_number,
    month_start,
)
from dockledger.functions.text import ALL, normalize_country_code
from dockledger.operators.history import build_lead_time_timeline
from dockledger.operators.kpis import count_lead_time_versions, is_within_lead_time
from dockledger.operators.relational import union_all
from dockledger.operators.timelines import join_timeline
from dockledger.runtime.workspace import materialize


def rollup_deliveries_by_country(
    shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate deliveries by supplier country and month, with ``All`` subtotals and a grand total."""
    delivery_totals = (
        shipments.filter(col("delivered_date").isNotNull())
        .groupBy(
            "supplier_id",
            month_start("delivered_date").alias("month"),
            transit_days().alias("transit_days"),
        )
        .agg(
            count("*").alias("deliveries"),
            F.sum("qty_delivered").alias("qty_delivered"),
            F.sum("defect_units").alias("defect_units"),
        )
    )
    measure_columns = (
        "deliveries",
        "on_time_deliveries",
        "qty_delivered",
        "defect_units",
    )
    lead_times = count_lead_time_versions(
        suppliers, normalize_country_code("country").alias("country")
    )
    by_country = (
        delivery_totals.join(lead_times, "supplier_id")
        .withColumn(
            "on_time_deliveries", when(is_within_lead_time(), col("deliveries"))
        )
        .groupBy("country", "month")
        .agg(
            *[
                F.sum(col(name) * col("versions")).alias(name)
                for name in measure_columns
            ]
        )
        .transform(label_months)
    )
    with_subtotals = by_country.withColumn(
        "country", explode(array("country", lit(ALL)))
    ).withColumn("year_month", explode(array("year_month", lit(ALL))))
    # A cube over empty input has no grand total row, so add a placeholder.
    grand_total = shipments.sparkSession.range(0, 1, numPartitions=1).select(
        lit(ALL).alias("country"), lit(ALL).alias("year_month")
    )
    return (
        union_all([with_subtotals, grand_total])
        .groupBy("country", "year_month")
        .agg(
            total("deliveries").alias("deliveries"),
            safe_divide(total("on_time_deliveries"), total("deliveries")).alias(
                "on_time_rate"
            ),
            total("qty_delivered").alias("qty_delivered"),
            total("defect_units").alias("defect_units"),
        )
    )


def get_max_lead_times(suppliers: DataFrame) -> DataFrame:
    """Return each supplier's maximum historical lead time, excluding suppliers without one."""
    max_lead_times = suppliers.groupBy("supplier_id").agg(
        F.max("lead_time_days").alias("allowed_days")
    )
    return max_lead_times.filter(col("allowed_days").isNotNull())


def count_shipments_by_days_late(
    shipments: DataFrame, suppliers: DataFrame, period_column: str
) -> DataFrame:
    """Count ``shipments`` by supplier, `period_column` and ``days_late``.

    Lateness is measured against `get_max_lead_times`. Shipments with a missing date or lead time
    are excluded; early shipments have negative ``days_late``.
    """
    return (
        shipments.dropna(subset=["shipped_date", "delivered_date"])
        .groupBy(
            "supplier_id",
            period_column,
            transit_days().cast("long").alias("transit_days"),
        )
        .agg(count("*").alias("shipments"))
        .join(get_max_lead_times(suppliers), "supplier_id")
        .select(
            "supplier_id",
            period_column,
            (col("transit_days") - col("allowed_days")).alias("days_late"),
            "shipments",
        )
    )


def aggregate_monthly_lateness(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sum ``deliveries``, ``late_shipments`` and their ``days_late`` per supplier and ``month``."""
    with_month = shipments.withColumn("month", month_start("delivered_date"))
    is_late = col("days_late") > 0
    return (
        count_shipments_by_days_late(with_month, suppliers, "month")
        .groupBy("supplier_id", "month")
        .agg(
            F.sum("shipments").alias("deliveries"),
            sum_if(is_late, "shipments").alias("late_shipments"),
            sum_if(is_late, col("shipments") * col("days_late")).alias("days_late"),
        )
    )


def rank_worst_suppliers(
    shipments: DataFrame, suppliers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` suppliers, ranked by late shipments and then total days late."""
    # Spark applies the top-N limit per task before the shuffle, so no task receives a whole month.
    rank_window = Window.partitionBy("month").orderBy(
        desc("late_shipments"), desc("days_late"), "supplier_id"
    )
    return (
        aggregate_monthly_lateness(shipments, suppliers)
        .filter(col("late_shipments") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("month", "rank_no", "supplier_id", "late_shipments", "days_late")
        .transform(label_months)
    )


def build_single_day_bursts(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Convert late deliveries to single-day bursts (date intervals) for `merge_bursts`."""
    return (
        count_shipments_by_days_late(shipments, suppliers, "delivered_date")
        .filter(col("days_late") > 0)
        .select(
            "supplier_id",
            col("delivered_date").alias("first_date"),
            col("delivered_date").alias("last_date"),
            col("shipments").alias("late_shipments"),
            col("days_late").alias("worst_days_late"),
        )
    )


def merge_bursts(bursts: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Merge a supplier's bursts that overlap or are at most `max_gap_days` apart.

    Merging incrementally gives the same result as merging all bursts at once.
    """
    supplier_window = Window.partitionBy("supplier_id").orderBy(
        "first_date", "last_date"
    )
    max_prior_end = F.max("last_date").over(
        supplier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = supplier_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregations = [
        F.max("last_date").alias("last_date"),
        F.sum("late_shipments").alias("late_shipments"),
        F.max("worst_days_late").alias("worst_days_late"),
    ]
    return (
        bursts.groupBy("supplier_id", "first_date")
        .agg(*aggregations)
        .withColumn("after_gap", datediff("first_date", max_prior_end) > max_gap_days)
        .withColumn("burst_no", count_if("after_gap").over(cumulative_window))
        .groupBy("supplier_id", "burst_no")
        .agg(F.min("first_date").alias("first_date"), *aggregations)
        .drop("burst_no")
    )


def find_missed_target_streaks(
    on_time_rates: DataFrame, target: float = 0.95
) -> DataFrame:
    """Find runs of consecutive calendar months in which a supplier's on-time KPI was below `target`.

    For a supplier with multiple names, the lowest rate is used. A streak is ``ongoing`` if it
    ends in the latest month across all suppliers.
    """
    monthly_rates = materialize(
        on_time_rates.filter(col("year_month").isNotNull())
        .groupBy("supplier_id", "year_month")
        .agg(F.min("on_time_rate").alias("rate"))
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    supplier_window = Window.partitionBy("supplier_id").orderBy("year_month")
    streak_id = month_number(month_from_label("year_month")) - row_number().over(
        supplier_window
    )
    return (
        monthly_rates.filter(round_for_comparison("rate") < target)
        .withColumn("streak", streak_id)
        .groupBy("supplier_id", "streak")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.min("rate").alias("worst_rate"),
        )
        .withColumn(
            "ongoing",
            col("last_month") == monthly_rates.agg(F.max("year_month")).scalar(),
        )
        .drop("streak")
    )


def compare_historical_and_current_on_time(
    shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute monthly on-time rates using the lead time as of the ship date and the current one."""
    shipment_counts = (
        shipments.dropna(subset=["shipped_date", "delivered_date"])
        .groupBy("supplier_id", "shipped_date", "delivered_date")
        .agg(count("*").alias("shipments"))
        .withColumn("transit_days", transit_days())
    )

    def compute_on_time_rate(lead_time_column: str) -> Column:
        return safe_divide(
            sum_if(is_within_lead_time(lead_time_column), "shipments"),
            F.sum("shipments"),
        )

    return (
        join_timeline(
            shipment_counts,
            build_lead_time_timeline(suppliers),
            "supplier_id",
            "shipped_date",
        )
        .groupBy("supplier_id", month_start("delivered_date").alias("month"))
        .agg(
            F.sum("shipments").alias("deliveries"),
            compute_on_time_rate("lead_time_days").alias("rate_then"),
            compute_on_time_rate("current_lead_time_days").alias("rate_now"),
        )
        .transform(label_months)
    )


def detect_defect_anomalies(
    shipments: DataFrame,
    baseline_days: int = 30,
    min_days: int = 10,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Find days when a supplier's defect rate is over `num_stddevs` standard deviations above baseline.

    The baseline is the mean rate over the supplier's preceding `baseline_days` delivery days.
    """
    daily_rates = (
        shipments.dropna(subset=["supplier_id", "delivered_date", "defect_units"])
        .filter(col("qty_delivered") > 0)
        .groupBy("supplier_id", col("delivered_date").alias("date"))
        .agg(
            safe_divide(F.sum("defect_units"), F.sum("qty_delivered")).alias(
                "defect_rate"
            )
        )
    )
    baseline_window = (
        Window.partitionBy("supplier_id")
        .orderBy("date")
        .rowsBetween(-baseline_days, -1)
    )
    excess = (
        col("defect_rate") - col("baseline_mean") - num_stddevs * col("baseline_sd")
    )
    return daily_rates.withColumns(
        {
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "baseline_mean": avg("defect_rate").over(baseline_window),
            "baseline_sd": stddev_samp("defect_rate").over(baseline_window),
        }
    ).filter((col("baseline_days") >= min_days) & (round_for_comparison(excess) > 0))
