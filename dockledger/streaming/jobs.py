"""Streaming jobs. Each reads its input tables as file streams and returns the table it maintains.

By default a job processes the available files and stops. Rerunning it with the same output folder
resumes from the checkpoint. A `Pace` with an interval keeps it running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger.errors import ModelMissingError
from dockledger.incremental.alerts import ContractOverruns, LateBursts
from dockledger.incremental.features import DailyActivity, SupplierRisk
from dockledger.incremental.kpis import MonthlyLeakage, MonthlyOnTime
from dockledger.incremental.orders import OrderDispatches, OrderIntake
from dockledger.incremental.records import InventoryPositions
from dockledger.ml.logistic import LogisticModel
from dockledger.operators.features import build_activity_events
from dockledger.operators.relational import union_all
from dockledger.plans.common import (
    cast_money_to_double,
    resolve_output_folder,
    resolve_state_folder,
)
from dockledger.plans.features import build_features, write_features
from dockledger.plans.risk import fit_and_save, model_path
from dockledger.runtime.files import child
from dockledger.schemas import INVENTORY, ORDERS, SHIPMENTS, Entity
from dockledger.sources.tables import InputTables
from dockledger.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _read_table_stream(
    tables: InputTables, entity: Entity, pace: Pace, *columns: str
) -> DataFrame:
    """Stream a table, selecting `columns` here as Spark cannot prune them inside foreachBatch."""
    return tables.stream(entity, pace.source_options).select(*columns or "*")


def _read_activity_stream(tables: InputTables, pace: Pace) -> DataFrame:
    return build_activity_events(
        _read_table_stream(tables, ORDERS, pace),
        _read_table_stream(tables, SHIPMENTS, pace),
    )


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest orders, deduplicating resent records and quarantining those that fail validation."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_order_intake")
    intake = OrderIntake(tables.suppliers, state_folder)
    run_stream(
        _read_table_stream(tables, ORDERS, pace, *ORDERS.columns),
        intake.apply,
        state_folder,
        pace,
    )
    return cast_money_to_double(intake.read())


def stream_on_time_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the monthly on-time KPI as shipment reports arrive."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_on_time_rate")
    kpi = MonthlyOnTime(tables.suppliers, tables.orders, state_folder)
    columns = ("order_id", "supplier_id", "shipped_date", "delivered_date")
    run_stream(
        _read_table_stream(tables, SHIPMENTS, pace, *columns),
        kpi.apply,
        state_folder,
        pace,
    )
    return kpi.read()


def stream_spend_leakage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly spend leakage as orders arrive."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_spend_leakage")
    kpi = MonthlyLeakage(tables.contracts, state_folder)
    columns = ("contract_id", "order_date", "qty_ordered", "unit_price")
    run_stream(
        _read_table_stream(tables, ORDERS, pace, *columns),
        kpi.apply,
        state_folder,
        pace,
    )
    return cast_money_to_double(kpi.read())


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the daily supplier time series from the order and shipment streams."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_daily_activity")
    activity = DailyActivity(tables.suppliers, state_folder)
    run_stream(_read_activity_stream(tables, pace), activity.apply, state_folder, pace)
    return cast_money_to_double(activity.read())


def stream_contract_overruns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track contracts whose spend exceeds their commitment as orders arrive."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_contract_overruns")
    overruns = ContractOverruns(tables.contracts, state_folder)
    columns = ("contract_id", "qty_ordered", "unit_price")
    run_stream(
        _read_table_stream(tables, ORDERS, pace, *columns),
        overruns.apply,
        state_folder,
        pace,
    )
    return cast_money_to_double(overruns.read())


def stream_order_shipment_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match the order and shipment streams to identify orders not shipped within 30 days."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_order_shipment_match")
    dispatches = OrderDispatches(spark, state_folder)
    orders_df = _read_table_stream(tables, ORDERS, pace, "order_id", "order_date")
    shipments_df = _read_table_stream(
        tables, SHIPMENTS, pace, "order_id", "shipped_date"
    )

    def apply_load(load_id: str, batch_df: DataFrame) -> None:
        is_order = col("order_date").isNotNull()
        dispatches.apply(
            load_id,
            orders=batch_df.filter(is_order),
            shipments=batch_df.filter(~is_order),
        )

    run_stream(union_all([orders_df, shipments_df]), apply_load, state_folder, pace)
    return dispatches.read()


def stream_inventory_position(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each SKU's stock position as inventory counts and recounts arrive."""
    state_folder = resolve_state_folder(spark, out_dir, "stream_inventory_position")
    positions = InventoryPositions(spark, state_folder)
    inventory_df = _read_table_stream(InputTables(spark, data_dir), INVENTORY, pace)
    run_stream(inventory_df, positions.apply, state_folder, pace)
    return positions.read()


def stream_late_delivery_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect supply disruptions as bursts of late deliveries from one supplier."""
    tables = InputTables(spark, data_dir)
    state_folder = resolve_state_folder(spark, out_dir, "stream_late_delivery_bursts")
    bursts = LateBursts(tables.suppliers, state_folder)
    columns = ("supplier_id", "shipped_date", "delivered_date")
    run_stream(
        _read_table_stream(tables, SHIPMENTS, pace, *columns),
        bursts.apply,
        state_folder,
        pace,
    )
    return bursts.read()


def stream_supplier_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each supplier's late-shipment risk score using the model saved in the output folder.

    If there is no saved model, one is first trained on the current input tables. After the model
    is replaced, a supplier is rescored only on its next order or delivery.
    """
    tables = InputTables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "stream_supplier_risk")
    state_folder = child(out_dir, "stream_supplier_risk")
    risk = SupplierRisk(
        _load_or_train_model(tables, out_dir), tables.suppliers, state_folder
    )
    run_stream(_read_activity_stream(tables, pace), risk.apply, state_folder, pace)
    return risk.read()


def _load_or_train_model(tables: InputTables, out_dir: str) -> LogisticModel:
    try:
        return LogisticModel.load(tables.spark, model_path(out_dir))
    except ModelMissingError:
        fit_and_save(write_features(build_features(tables), out_dir), out_dir)
        return LogisticModel.load(tables.spark, model_path(out_dir))
