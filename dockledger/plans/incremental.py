"""Jobs that incrementally update a table from the input files added since their last run.

On an empty output folder, a job first backfills the table from the rows received before `cutoff`
and then merges the rest as one load. Later runs on that folder merge all new files, regardless of
when their rows were received.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockledger.incremental.features import FeatureStore
from dockledger.incremental.kpis import ClosedMonths, MonthlyFillRate
from dockledger.incremental.loads import ProcessedFileLedger, apply_new_loads
from dockledger.incremental.orders import MonthlyOrderFact
from dockledger.incremental.records import CurrentShipments, SupplierHistory
from dockledger.operators import closing
from dockledger.operators.features import aggregate_delivery_totals
from dockledger.operators.relational import join_lookup
from dockledger.operators.star import dim_supplier
from dockledger.operators.suppliers import get_distinct_supplier_ids
from dockledger.plans.common import cast_money_to_double, resolve_state_folder
from dockledger.schemas import ORDERS, SHIPMENTS, SUPPLIERS
from dockledger.sources.tables import InputTables

FACT_CUTOFF = date(2025, 12, 1)
SUPPLIER_CUTOFF = date(2025, 1, 1)


def upsert_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = FACT_CUTOFF,
) -> DataFrame:
    """Upsert one row per shipment, with deliveries and corrections replacing dispatch notices."""
    folder = resolve_state_folder(spark, out_dir, "upsert_shipments")
    shipments = CurrentShipments(spark, folder)
    apply_new_loads(
        InputTables(spark, data_dir), [SHIPMENTS], shipments.apply, folder, cutoff
    )
    return shipments.read()


def supplier_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = SUPPLIER_CUTOFF,
) -> DataFrame:
    """Maintain supplier attribute history as a slowly changing dimension (SCD Type 2)."""
    folder = resolve_state_folder(spark, out_dir, "supplier_history")
    history = SupplierHistory(spark, folder)
    apply_new_loads(
        InputTables(spark, data_dir), [SUPPLIERS], history.apply, folder, cutoff
    )
    return history.read()


def reload_late_order_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = FACT_CUTOFF,
) -> DataFrame:
    """Apply a load to the month-partitioned order fact table and report the affected months."""
    folder = resolve_state_folder(spark, out_dir, "reload_late_order_months")
    fact = MonthlyOrderFact(spark, folder)
    last_load = apply_new_loads(
        InputTables(spark, data_dir), [ORDERS], fact.apply, folder, cutoff
    )
    return cast_money_to_double(fact.effect_of(last_load))


def incremental_fill_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = FACT_CUTOFF,
) -> DataFrame:
    """Incrementally update the stored monthly fill rates and report the last load's changes."""
    tables = InputTables(spark, data_dir)
    folder = resolve_state_folder(spark, out_dir, "incremental_fill_rate")
    rates = MonthlyFillRate(spark, folder)
    last_load = apply_new_loads(
        tables, [ORDERS, SHIPMENTS], rates.apply, folder, cutoff
    )
    return rates.effect_of(last_load, tables.suppliers)


def incremental_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = FACT_CUTOFF,
) -> DataFrame:
    """Incrementally update the feature store, recomputing affected rolling means and labels."""
    tables = InputTables(spark, data_dir)
    folder = resolve_state_folder(spark, out_dir, "incremental_feature_store")
    ledger = ProcessedFileLedger(tables, [SUPPLIERS, ORDERS, SHIPMENTS], folder)
    for batch in ledger.arrivals():
        suppliers = batch.rows[SUPPLIERS]
        backfill_totals = []
        if batch.number > 1:
            prior_suppliers = batch.earlier_rows(SUPPLIERS)
            new_dim_rows = dim_supplier(suppliers).subtract(
                dim_supplier(prior_suppliers)
            )
            suppliers = prior_suppliers.unionByName(suppliers)
            if not new_dim_rows.isEmpty():
                prior_shipments = batch.earlier_rows(SHIPMENTS)
                affected_shipments = join_lookup(
                    prior_shipments,
                    get_distinct_supplier_ids(new_dim_rows),
                    "supplier_id",
                )
                backfill_totals = [
                    aggregate_delivery_totals(affected_shipments, new_dim_rows)
                ]
        for load in batch.loads([ORDERS, SHIPMENTS], cutoff):
            FeatureStore(suppliers, folder).apply(*load, *backfill_totals)
    return cast_money_to_double(
        FeatureStore(tables.suppliers, folder).effect_of(ledger.last_load)
    )


def close_kpi_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot each month's KPIs as of its close and report restatements from late-arriving rows.

    A snapshot changes only if new input contains rows received before that month closed.
    """
    tables = InputTables(spark, data_dir)
    inputs = tables.suppliers, tables.contracts, tables.orders, tables.shipments
    is_closed = col("year_month") < lit(closing.first_open_month(*inputs))
    snapshots = ClosedMonths(
        spark, resolve_state_folder(spark, out_dir, "close_kpi_months")
    )
    snapshots.record(closing.compute_closing_figures(*inputs).filter(is_closed))
    return closing.detect_restatements(
        snapshots.read(), closing.compute_current_figures(*inputs).filter(is_closed)
    )
