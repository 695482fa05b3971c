"""Jobs that analyse deliveries: lateness, defects, fulfilment and volume."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.ml import arrivals, effects
from dockledger.operators import deliveries, fulfilment, sketches
from dockledger.plans.common import resolve_output_folder
from dockledger.plans.kpis import kpi_on_time_rate
from dockledger.runtime.files import child
from dockledger.runtime.workspace import store
from dockledger.sources.tables import InputTables


def country_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume-weighted delivery performance by supplier country and month, with subtotals."""
    tables = InputTables(spark, data_dir)
    return deliveries.rollup_deliveries_by_country(tables.shipments, tables.suppliers)


def worst_suppliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten suppliers with the most late deliveries in each month."""
    tables = InputTables(spark, data_dir)
    return deliveries.rank_worst_suppliers(tables.shipments, tables.suppliers)


def on_time_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a supplier missed the 95% on-time target."""
    return deliveries.find_missed_target_streaks(kpi_on_time_rate(spark, data_dir))


def on_time_by_lead_time_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time rates using the lead time as of the ship date and the current lead time."""
    tables = InputTables(spark, data_dir)
    return deliveries.compare_historical_and_current_on_time(
        tables.shipments, tables.suppliers
    )


def lateness_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's effect on lateness, controlling for month effects."""
    tables = InputTables(spark, data_dir)
    return effects.fit_lateness_effects(
        deliveries.aggregate_monthly_lateness(tables.shipments, tables.suppliers)
    )


def defect_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a supplier's defect rate spiked well above its recent baseline."""
    return deliveries.detect_defect_anomalies(InputTables(spark, data_dir).shipments)


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's delivered quantity and completion date from its shipments."""
    tables = InputTables(spark, data_dir)
    return fulfilment.order_fulfilment(tables.orders, tables.shipments)


def on_time_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each supplier's monthly orders fully delivered with no late shipment."""
    tables = InputTables(spark, data_dir)
    return fulfilment.on_time_in_full(tables.orders, tables.shipments, tables.suppliers)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders and units per supplier at each month end, with the oldest order's age."""
    tables = InputTables(spark, data_dir)
    return fulfilment.compute_month_end_backlog(tables.orders, tables.shipments)


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail transit times per supplier and overall to assess agreed lead times."""
    return sketches.compute_transit_quantiles(InputTables(spark, data_dir).shipments)


def approx_heavy_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that account for roughly 1% or more of a month's shipments."""
    return sketches.find_heavy_hitter_suppliers(InputTables(spark, data_dir).shipments)


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct orders and suppliers per period."""
    folder = resolve_output_folder(spark, out_dir, "approx_distinct_activity")
    monthly_sketches = sketches.build_monthly_activity_sketches(
        InputTables(spark, data_dir).shipments
    )
    return sketches.estimate_distinct_activity(
        store(monthly_sketches, child(folder, "monthly_activity_sketches"))
    )


def predict_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival date and probability of late delivery for each in-transit shipment."""
    tables = InputTables(spark, data_dir)
    return arrivals.predict_arrivals(tables.shipments, tables.suppliers)
