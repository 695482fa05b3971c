"""Incremental order tables: the monthly fact table, validated orders and dispatch status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode_outer,
    lit,
    sequence,
    when,
)

from dockledger.functions.measures import total
from dockledger.functions.months import month_label
from dockledger.operators.fulfilment import DISPATCH_WINDOW_DAYS, find_first_dispatches
from dockledger.operators.quality import with_quarantine_reason
from dockledger.operators.relational import join_null_safe, union_all
from dockledger.operators.star import fact_order
from dockledger.runtime.files import child
from dockledger.schemas import ORDERS
from dockledger.sources.stores import AppendTable, MergeTable, build_partition_filter

_ORDER_SCHEMA = (
    "order_id bigint, supplier_id bigint, order_date date, qty_ordered bigint, "
    "unit_price decimal(18,2), contract_id bigint"
)


def _with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("year_month", month_label(date_col))


def _month_partition_filter(dates: DataFrame, margin_days: int = 0) -> Column:
    """Build a partition filter for months within `margin_days` of the single-column `dates`."""
    expanded_dates = explode_outer(
        sequence(date_sub("day", margin_days), date_add("day", margin_days))
    )
    months = _with_year_month(
        dates.toDF("day").distinct().select(expanded_dates.alias("day")), "day"
    )
    return build_partition_filter(months, "year_month")


class MonthlyOrderFact:
    """The order fact table, partitioned by order month.

    Late-arriving orders only append files to their month's partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_ORDER_SCHEMA}, order_value decimal(38,2), year_month string"
        self._table = AppendTable(
            spark, child(folder, "fact_order"), schema, ["year_month"]
        )

    def apply(self, load_id: str, orders: DataFrame) -> None:
        self._table.append(load_id, _with_year_month(fact_order(orders), "order_date"))

    def read(self) -> DataFrame:
        return self._table.read()

    def effect_of(self, load_id: str) -> DataFrame:
        """Return monthly row counts before and after a load, and the order value including it."""
        in_load = col("load_id") == load_id
        return (
            self.read()
            .groupBy("year_month")
            .agg(
                count_if(~in_load).alias("rows_before"),
                count("*").alias("rows_after"),
                total("order_value").alias("order_value"),
                bool_or(in_load).alias("touched"),
            )
        )


class OrderIntake:
    """Deduplicates orders and appends them to a curated table, or to quarantine with a reason.

    The tables are the partitions ``destination=curated`` and ``destination=quarantine``, so one
    write populates both. Duplicates share an order date, so only the load's months are scanned.
    """

    def __init__(self, suppliers: DataFrame, folder: str):
        self._suppliers = suppliers
        self._tables = AppendTable(
            suppliers.sparkSession,
            child(folder, "orders"),
            f"{_ORDER_SCHEMA}, reason string, destination string, year_month string",
            ["destination", "year_month"],
        )

    def apply(self, load_id: str, orders: DataFrame) -> None:
        # Don't deduplicate against an interrupted attempt at this load; its rows will be overwritten.
        previous_loads = self._tables.read().filter(col("load_id") != load_id)
        existing = previous_loads.filter(
            _month_partition_filter(orders.select("order_date"))
        )
        incoming = _with_year_month(
            orders.select(*ORDERS.columns).distinct(), "order_date"
        )
        new_orders = join_null_safe(incoming, existing, ORDERS.columns, "left_anti")
        validated = with_quarantine_reason(ORDERS, new_orders, self._suppliers)
        destination = when(col("reason").isNull(), "curated").otherwise("quarantine")
        self._tables.append(load_id, validated.withColumn("destination", destination))

    def read(self) -> DataFrame:
        outcome = coalesce("reason", lit("accepted")).alias("outcome")
        return self._tables.read().select(*ORDERS.columns, outcome)


class OrderDispatches:
    """Tracks whether and when each order was first shipped within the dispatch window.

    Ship dates are also stored, since a shipment record may arrive before its order. Both tables are
    partitioned by month, and a load reads only the partitions within the window of its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._shipping_days = AppendTable(
            spark,
            child(folder, "shipping_days"),
            "order_id bigint, shipped_date date, year_month string",
            ["year_month"],
        )
        self._matches = MergeTable(
            spark,
            child(folder, "matches"),
            "order_id bigint, order_date date, first_shipped date, days_to_ship int, "
            "dispatched boolean, year_month string",
            keys=["order_id", "order_date"],
            partition="year_month",
        )

    def apply(self, load_id: str, orders: DataFrame, shipments: DataFrame) -> None:
        ship_dates = shipments.select("order_id", "shipped_date").dropna()
        self._shipping_days.append(
            load_id, _with_year_month(ship_dates, "shipped_date")
        )

        dates = orders.select("order_date").union(ship_dates.select("shipped_date"))
        partition_filter = _month_partition_filter(dates, DISPATCH_WINDOW_DAYS)
        affected_orders = self._matches.read(
            partition_filter, ship_dates.select("order_id").distinct()
        )
        existing_matches = affected_orders.withColumnRenamed(
            "first_shipped", "shipped_date"
        )
        candidate_dates = union_all(
            [self._shipping_days.read().filter(partition_filter), existing_matches]
        )
        matches = find_first_dispatches(
            union_all([orders, affected_orders]), candidate_dates
        )
        self._matches.upsert(load_id, _with_year_month(matches, "order_date"))

    def read(self) -> DataFrame:
        return self._matches.read().drop("year_month")
