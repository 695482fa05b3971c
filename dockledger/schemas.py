"""Schemas and keys of the procurement entities, and their names at each pipeline stage."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
LOADED_AT = StructField("loaded_at", TimestampNTZType())


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type exported by source systems.

    ``key`` is the business key. Uniqueness is not enforced, and every column is nullable.
    """

    name: str
    file_name: str
    curated_name: str
    staging_view: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def loaded_schema(self) -> StructType:
        """The entity schema plus the ``loaded_at`` ingestion timestamp."""
        return StructType([*self.schema.fields, LOADED_AT])


SUPPLIERS = Entity(
    name="suppliers",
    file_name="suppliers.csv",
    curated_name="dim_suppliers",
    staging_view="stg_suppliers",
    key=("supplier_id",),
    schema=_schema(
        supplier_id=LongType(),
        supplier_name=StringType(),
        country=StringType(),
        lead_time_days=IntegerType(),
        quality_score=DoubleType(),
    ),
)

CONTRACTS = Entity(
    name="contracts",
    file_name="contracts.csv",
    curated_name="stg_contracts",
    staging_view="stg_contracts",
    key=("contract_id",),
    schema=_schema(
        contract_id=LongType(),
        supplier_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        committed_value=MONEY,
        currency=StringType(),
    ),
)

ORDERS = Entity(
    name="purchase_orders",
    file_name="orders.csv",
    curated_name="stg_orders",
    staging_view="stg_orders",
    key=("order_id",),
    schema=_schema(
        order_id=LongType(),
        supplier_id=LongType(),
        order_date=DateType(),
        qty_ordered=LongType(),
        unit_price=MONEY,
        contract_id=LongType(),
    ),
)

SHIPMENTS = Entity(
    name="shipments",
    file_name="shipments.csv",
    curated_name="stg_shipments",
    staging_view="stg_shipments",
    key=("shipment_id",),
    schema=_schema(
        shipment_id=StringType(),
        order_id=LongType(),
        supplier_id=LongType(),
        shipped_date=DateType(),
        delivered_date=DateType(),
        qty_delivered=LongType(),
        defect_units=LongType(),
    ),
)

INVENTORY = Entity(
    name="inventory",
    file_name="inventory.csv",
    curated_name="stg_inventory",
    staging_view="stg_inventory",
    key=("date", "sku"),
    schema=_schema(
        date=DateType(),
        sku=StringType(),
        on_hand=LongType(),
        backorder=LongType(),
    ),
)

ENTITIES = (SUPPLIERS, CONTRACTS, ORDERS, SHIPMENTS, INVENTORY)

CSV_LINES = _schema(
    drop_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

DASHBOARD_FILTERS = _schema(
    filter_id=LongType(),
    supplier_labels=ArrayType(StringType()),
    smoothing_months=IntegerType(),
    on_time_target_pct=IntegerType(),
    fill_target_pct=IntegerType(),
    clip_rates=BooleanType(),
)
