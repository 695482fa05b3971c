"""Arrival predictions for in-transit shipments, from per-supplier Kaplan-Meier transit time curves.

In-transit shipments are right-censored at their current age. Excluding them would underestimate
every supplier's transit times.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    least,
    lit,
    product,
    struct,
    when,
)

from dockledger.functions.measures import round_for_comparison
from dockledger.operators.deliveries import get_max_lead_times
from dockledger.operators.fulfilment import get_latest_shipments
from dockledger.operators.relational import join_lookup
from dockledger.operators.timelines import get_latest_valid_date
from dockledger.runtime.workspace import materialize


def predict_arrivals(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Predict the probability of lateness and the median arrival date of each in-transit shipment.

    The as-of date is the latest valid shipping date, and lateness is measured against the
    supplier's maximum lead time. The arrival date is null if the conditional survival curve never
    falls to 0.5.
    """
    as_of = lit(get_latest_valid_date(shipments, "shipped_date")).cast("date")
    transit_times = materialize(
        get_latest_shipments(shipments)
        .filter(col("shipped_date") <= as_of)
        .select(
            "shipment_id",
            "supplier_id",
            datediff(least("delivered_date", as_of), "shipped_date").alias("days"),
            (col("delivered_date") <= as_of).eqNullSafe(True).alias("arrived"),
        )
        .filter(col("days") >= 0)
    )
    forecasts = _forecast_by_age(
        _compute_survival_curves(transit_times).join(
            get_max_lead_times(suppliers), "supplier_id"
        )
    )
    return join_lookup(
        transit_times.filter(~col("arrived")), forecasts, ["supplier_id", "days"]
    ).select(
        "shipment_id",
        "supplier_id",
        as_of.alias("as_of"),
        col("days").alias("age_days"),
        col("allowed_days").alias("lead_time_days"),
        "late_probability",
        date_add(as_of, col("median_days") - col("days")).alias("expected_date"),
    )


def _compute_survival_curves(transit_times: DataFrame) -> DataFrame:
    """Estimate ``surviving``, the probability that transit time exceeds ``days``, per supplier."""
    supplier_window = Window.partitionBy("supplier_id")
    at_risk = F.sum("lasting").over(supplier_window.orderBy(desc("days")))
    return (
        transit_times.groupBy("supplier_id", "days")
        .agg(count("*").alias("lasting"), count_if("arrived").alias("arrivals"))
        .withColumn("staying", 1 - col("arrivals") / at_risk)
        .withColumn(
            "surviving", product("staying").over(supplier_window.orderBy("days"))
        )
    )


def _forecast_by_age(curves: DataFrame) -> DataFrame:
    """Condition each survival curve (at most one row per day) on each in-transit shipment age."""
    supplier_window = Window.partitionBy("supplier_id")
    survival = col("surviving")
    is_within_lead_time = col("days") <= col("allowed_days")
    survival_at_deadline = F.min(
        when(is_within_lead_time, survival).otherwise(1.0)
    ).over(supplier_window)
    events = collect_list(when(col("arrivals") > 0, struct("days", survival)))
    median_candidates = F.filter(
        "drops",
        lambda event: round_for_comparison(event["surviving"] / survival) <= 0.5,
    )
    is_overdue = col("days") >= col("allowed_days")
    late_probability = when(is_overdue, 1.0).otherwise(col("at_deadline") / survival)
    return (
        curves.withColumns(
            {"at_deadline": survival_at_deadline, "drops": events.over(supplier_window)}
        )
        .filter(col("lasting") > col("arrivals"))
        .select(
            "supplier_id",
            "days",
            "allowed_days",
            late_probability.alias("late_probability"),
            array_min(median_candidates["days"]).alias("median_days"),
        )
    )
