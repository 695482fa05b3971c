"""Jobs for supplier profiling, segmentation and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockledger.ml import forecasts
from dockledger.ml.segments import segment_suppliers
from dockledger.operators import kpis, suppliers
from dockledger.operators.timelines import get_latest_valid_date
from dockledger.plans.common import cast_money_to_double
from dockledger.plans.kpis import kpi_fill_rate, kpi_on_time_rate
from dockledger.sources.tables import InputTables


def latest_supplier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest on-time rate and fill rate for each supplier."""
    return suppliers.get_latest_rates(
        InputTables(spark, data_dir).suppliers,
        kpi_on_time_rate(spark, data_dir),
        kpi_fill_rate(spark, data_dir),
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per supplier: on-time and fill rates, contract utilization, spend, defects."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        suppliers.build_scorecard(
            tables.suppliers, tables.contracts, tables.orders, tables.shipments
        )
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve supplier ids to companies by current or former name, with each company's spend."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        suppliers.resolve_supplier_identities(tables.suppliers, tables.orders)
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into four performance segments by on-time rate, fill rate and defects."""
    tables = InputTables(spark, data_dir)
    profiles = suppliers.build_delivery_profiles(
        tables.suppliers, tables.orders, tables.shipments
    )
    return segment_suppliers(profiles)


def supplier_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ordered units for the next three months from each supplier's trend."""
    return forecasts.forecast_demand(InputTables(spark, data_dir).orders)


def kpi_seasonal_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast three months of on-time and fill rates per supplier, with prediction intervals.

    Uses orders and deliveries through `as_of` (inclusive), by default the latest valid order date.
    Both rates are clipped to [0, 1] to match the dashboard, though the raw fill rate can exceed 1.
    """
    tables = InputTables(spark, data_dir)
    cutoff = lit(as_of or get_latest_valid_date(tables.orders, "order_date"))
    orders = tables.orders.filter(col("order_date") <= cutoff)
    shipments = tables.shipments.filter(col("delivered_date") <= cutoff)
    on_time_rate = kpis.on_time_rate(shipments, tables.suppliers, orders)
    fill_rate = kpis.fill_rate(orders, shipments, tables.suppliers)
    return forecasts.forecast_seasonal_rates(
        forecasts.build_rate_series(on_time_rate, fill_rate)
    )
