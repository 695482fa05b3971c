"""Jobs that build the full star schema or its individual tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.incremental.loads import ProcessedFileLedger, received_before
from dockledger.incremental.warehouse import apply_load
from dockledger.operators import star
from dockledger.plans.common import (
    cast_money_to_double,
    resolve_output_folder,
    resolve_state_folder,
)
from dockledger.runtime.files import child
from dockledger.runtime.workspace import store
from dockledger.schemas import ENTITIES
from dockledger.sources.stores import MergeTable
from dockledger.sources.tables import InputTables
from dockledger.sources.warehouse import (
    DEFAULT_SCHEMA,
    TABLES,
    Warehouse,
    control_totals,
)

WAREHOUSE_FOLDER = "warehouse"
LOAD_CUTOFFS = (date(2025, 1, 1), date(2025, 12, 1))

_LOAD_TOTALS_SCHEMA = "load_no int, object_name string, object_kind string, row_count bigint, control_total double"


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish staging views, dimensions, facts and KPI views, and return their control totals."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(
        spark,
        child(
            resolve_output_folder(spark, out_dir, "build_warehouse"), WAREHOUSE_FOLDER
        ),
    )
    warehouse.build({entity: tables.path(entity) for entity in ENTITIES})
    warehouse.register()
    return control_totals(spark)


def serve_sql_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    cutoffs: tuple[date, date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load the warehouse in `schema` and return the control totals after each load.

    Totals are queried from a new session, so they reflect what SQL users see.

    The first run applies three loads: rows received between the two `cutoffs`, then a backfill of
    earlier rows, then the rest. Each later run applies the new input files as one more load.
    """
    folder = resolve_state_folder(spark, out_dir, "serve_sql_warehouse")
    warehouse = Warehouse(spark, child(folder, WAREHOUSE_FOLDER), schema)
    audit_table = MergeTable(
        spark, child(folder, "control_totals"), _LOAD_TOTALS_SCHEMA, ["load_no"]
    )
    for batch in ProcessedFileLedger(
        InputTables(spark, data_dir), ENTITIES, folder
    ).arrivals():
        load_predicates = (
            _first_load_predicates(*cutoffs)
            if batch.number == 1
            else {batch.number + 2: lit(True)}
        )
        for load_no, predicate in load_predicates.items():
            if not audit_table.has(load_id := f"load-{load_no}"):
                load = {
                    entity: df.filter(predicate) for entity, df in batch.rows.items()
                }
                apply_load(warehouse, load_id, load)
                warehouse.register()
                totals = control_totals(spark.newSession(), schema)
                audit_table.upsert(load_id, totals.withColumn("load_no", lit(load_no)))
    warehouse.register()
    return audit_table.read()


def _first_load_predicates(start: date, end: date) -> dict[int, Column]:
    is_early = received_before(start)
    is_late = ~received_before(end)
    return {1: ~is_early & ~is_late, 2: is_early, 3: ~is_early & is_late}


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, dropping exact duplicate rows."""
    return star.dim_supplier(InputTables(spark, data_dir).suppliers)


def dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract dimension, dropping exact duplicate rows."""
    return cast_money_to_double(
        star.dim_contract(InputTables(spark, data_dir).contracts)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first order to the last."""
    return star.dim_date(InputTables(spark, data_dir).orders)


def fact_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, including each order's value."""
    return _replace_table(spark, data_dir, out_dir, "fact_order")


def fact_shipment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the shipment fact table."""
    return _replace_table(spark, data_dir, out_dir, "fact_shipment")


def fact_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inventory snapshot fact table."""
    return _replace_table(spark, data_dir, out_dir, "fact_inventory")


def _replace_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    transform, entity = TABLES[name]
    df = transform(InputTables(spark, data_dir).read(entity))
    return cast_money_to_double(
        store(df, child(resolve_output_folder(spark, out_dir, name), name))
    )
