"""Current and historical records: shipments, suppliers and stock positions."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators.fulfilment import get_latest_shipments
from dockledger.operators.history import build_supplier_scd2
from dockledger.operators.inventory import get_current_positions
from dockledger.operators.relational import join_lookup, union_all
from dockledger.operators.suppliers import get_distinct_supplier_ids
from dockledger.runtime.files import child
from dockledger.schemas import SHIPMENTS, SUPPLIERS
from dockledger.sources.stores import AppendTable, MergeTable


class CurrentShipments:
    """The latest record for each shipment. Loads may arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SHIPMENTS.loaded_schema.toDDL()
        self._table = MergeTable(
            spark, folder, schema, SHIPMENTS.key, sorted_by="shipment_id"
        )

    def apply(self, load_id: str, shipments: DataFrame) -> None:
        def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return get_latest_shipments(existing.unionByName(incoming))

        self._table.merge(load_id, shipments, merge_latest)

    def read(self) -> DataFrame:
        return self._table.read()


class SupplierHistory:
    """The SCD Type 2 supplier dimension. Loads may arrive out of order.

    All source records are retained, because a late-arriving record may fall between two with
    identical attributes and create two new versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        source_schema = SUPPLIERS.loaded_schema.toDDL()
        self._reports = AppendTable(
            spark, child(folder, "reports"), source_schema, partitions=[]
        )
        self._table = MergeTable(
            spark,
            folder,
            "supplier_id bigint, version_no int, supplier_name string, country string, "
            "lead_time_days int, quality_score double, valid_from timestamp_ntz, "
            "valid_to timestamp_ntz, is_current boolean",
            keys=["supplier_id"],
        )

    def apply(self, load_id: str, suppliers: DataFrame) -> None:
        if not self._table.has(load_id):
            self._reports.append(load_id, suppliers)
            affected_records = join_lookup(
                self._reports.read(),
                get_distinct_supplier_ids(suppliers),
                "supplier_id",
            )
            self._table.upsert(load_id, build_supplier_scd2(affected_records))

    def read(self) -> DataFrame:
        return self._table.read()


class InventoryPositions:
    """The latest stock count for each SKU."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeTable(
            spark,
            folder,
            "sku string, date date, on_hand bigint, backorder bigint, out_of_stock boolean, "
            "loaded_at timestamp_ntz",
            keys=["sku"],
        )

    def apply(self, load_id: str, inventory: DataFrame) -> None:
        def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return get_current_positions(union_all([existing, incoming]))

        self._table.merge(load_id, inventory, merge_latest)

    def read(self) -> DataFrame:
        return self._table.read().drop("loaded_at")
