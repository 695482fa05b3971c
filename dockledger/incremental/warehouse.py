"""Apply incremental loads to the warehouse, in any order, without rebuilding fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockledger.runtime.session import map_concurrently
from dockledger.runtime.workspace import store
from dockledger.schemas import CONTRACTS, ORDERS, SUPPLIERS, Entity
from dockledger.sources.stores import AppendTable, validate_load_id
from dockledger.sources.warehouse import (
    FACT_DATE_COLUMNS,
    TABLES,
    Warehouse,
    build_warehouse_table,
)


def apply_load(
    warehouse: Warehouse, load_id: str, load: Mapping[Entity, DataFrame]
) -> None:
    """Ingest the rows of all five entities. Reapplying a load overwrites its previous output.

    Facts are appended to their monthly partitions. Dimensions are rebuilt from the supplier rows,
    contract rows and order dates of all loads so far.
    """
    spark = warehouse.spark
    generation = warehouse.next_generation()
    load_partition = f"load_id={validate_load_id(load_id)}"

    def get_received_path(entity: Entity) -> str:
        return warehouse.location("received", entity.name)

    def get_table_path(name: str) -> str:
        return warehouse.location(
            "loaded" if name in FACT_DATE_COLUMNS else generation, name
        )

    def append_fact(name: str, df: DataFrame) -> AppendTable:
        df = build_warehouse_table(name, df)
        fact_table = AppendTable(
            spark, get_table_path(name), df.schema.toDDL(), ["year_month"]
        )
        fact_table.append(load_id, df)
        return fact_table

    def rebuild_dimension(name: str, df: DataFrame) -> None:
        folder = get_received_path(TABLES[name][1])
        store(df, f"{folder}/{load_partition}")
        store(
            build_warehouse_table(name, spark.read.schema(df.schema).parquet(folder)),
            get_table_path(name),
        )

    def write_table(name: str) -> None:
        _, entity = TABLES[name]
        if name not in FACT_DATE_COLUMNS:
            rebuild_dimension(name, load[entity].select(*entity.columns))
            return
        fact_table = append_fact(name, load[entity])
        if entity is ORDERS:
            # Read back only this load's files; filtering the source may require a full scan.
            appended_orders = fact_table.read().filter(col("load_id") == load_id)
            rebuild_dimension(
                "dim_date", appended_orders.select("order_date").distinct()
            )

    map_concurrently(
        spark, write_table, [name for name in TABLES if name != "dim_date"]
    )
    table_paths = {name: get_table_path(name) for name in TABLES}
    warehouse.publish(
        table_paths,
        {entity: get_received_path(entity) for entity in (SUPPLIERS, CONTRACTS)},
    )
