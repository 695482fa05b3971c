"""Dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, month, sequence, year

from dockledger.functions.measures import order_value
from dockledger.functions.months import month_label
from dockledger.schemas import CONTRACTS, INVENTORY, ORDERS, SHIPMENTS, SUPPLIERS


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Build the supplier dimension. Only exact duplicates are dropped, so ids may repeat."""
    return suppliers.select(*SUPPLIERS.columns).distinct()


def dim_contract(contracts: DataFrame) -> DataFrame:
    """Build the contract dimension. Only exact duplicates are dropped, so ids may repeat."""
    return contracts.select(*CONTRACTS.columns).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first to the last order date."""
    date_range = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    return date_range.select(explode(sequence("first", "last")).alias("date")).select(
        "date",
        year("date").cast("long").alias("year"),
        month("date").cast("long").alias("month"),
        month_label("date").alias("year_month"),
    )


def fact_order(orders: DataFrame) -> DataFrame:
    """Build the order fact table with ``order_value``, keeping duplicates."""
    return orders.select(*ORDERS.columns, order_value().alias("order_value"))


def fact_shipment(shipments: DataFrame) -> DataFrame:
    """Build the shipment fact table, keeping duplicates."""
    return shipments.select(*SHIPMENTS.columns)


def fact_inventory(inventory: DataFrame) -> DataFrame:
    """Build the inventory fact table from all stock counts, including recounts."""
    return inventory.select(*INVENTORY.columns)
