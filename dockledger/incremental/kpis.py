"""Monthly KPIs, stored with their additive totals so that loads can be merged incrementally."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dockledger.operators import closing, kpis
from dockledger.operators.suppliers import get_distinct_supplier_ids
from dockledger.runtime.workspace import working_tables
from dockledger.sources.stores import MergeTable, filter_by_load_keys


class MonthlyOnTime:
    """The on-time delivery KPI, updated from shipments against static suppliers and orders."""

    def __init__(self, suppliers: DataFrame, orders: DataFrame, folder: str):
        self._suppliers = suppliers
        self._orders = orders
        self._table = MergeTable(
            suppliers.sparkSession,
            folder,
            "supplier_id bigint, supplier_name string, year_month string, deliveries bigint, "
            "on_time_deliveries bigint, on_time_rate double",
            keys=["supplier_id", "supplier_name", "year_month"],
            partition="year_month",
        )

    def apply(self, load_id: str, shipments: DataFrame) -> None:
        orders = filter_by_load_keys(shipments, self._orders, "order_id")
        counts = kpis.count_on_time_deliveries(shipments, self._suppliers, orders)
        self._table.add_totals(load_id, counts, kpis.with_on_time_rate)

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlyLeakage:
    """The spend leakage KPI, updated from orders against static contracts."""

    def __init__(self, contracts: DataFrame, folder: str):
        self._contracts = contracts
        self._table = MergeTable(
            contracts.sparkSession,
            folder,
            "year_month string, spend_in_contract decimal(38,2), "
            "spend_outside_contract decimal(38,2), total_spend decimal(38,2), leakage_rate double",
            keys=["year_month"],
        )

    def apply(self, load_id: str, orders: DataFrame) -> None:
        contracts = filter_by_load_keys(orders, self._contracts, "contract_id")
        spend = kpis.aggregate_monthly_contract_spend(orders, contracts)
        self._table.add_totals(load_id, spend, kpis.with_leakage_rate)

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlyFillRate:
    """Units ordered and delivered per supplier and month, with the load that last changed them.

    Months with deliveries but no orders are also stored, since their orders may arrive later.
    """

    _KEYS = ("supplier_id", "year_month")
    _TOTALS = ("order_rows", "qty_ordered", "qty_delivered")

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeTable(
            spark,
            folder,
            "supplier_id bigint, year_month string, order_rows bigint, qty_ordered bigint, "
            "qty_delivered bigint, change_type string, load_id string",
            keys=self._KEYS,
            partition="year_month",
        )

    def apply(self, load_id: str, orders: DataFrame, shipments: DataFrame) -> None:
        before_cols = {name: f"{name}_before" for name in self._TOTALS}
        change_type = (
            when(col("order_rows_before") == 0, "inserted")
            .when((col("qty_ordered") != 0) | (col("qty_delivered") != 0), "updated")
            .otherwise("unchanged")
        )

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                updates.join(
                    existing.withColumnsRenamed(before_cols), list(self._KEYS), "left"
                )
                .fillna(0, list(before_cols.values()))
                .select(
                    *self._KEYS,
                    *[
                        (col(name) + col(before_cols[name])).alias(name)
                        for name in self._TOTALS
                    ],
                    change_type.alias("change_type"),
                    lit(load_id).alias("load_id"),
                )
            )

        dated_orders = orders.filter(col("order_date").isNotNull())
        self._table.merge(
            load_id,
            kpis.aggregate_monthly_quantities(dated_orders, shipments),
            merge_updates,
        )

    def read(self) -> DataFrame:
        return kpis.with_fill_rate(self._table.read())

    def effect_of(self, load_id: str, suppliers: DataFrame) -> DataFrame:
        """Return fill rates for known `suppliers`, with each row's change type in the latest load."""
        change_type = when(col("load_id") == load_id, col("change_type"))
        return (
            self.read()
            .join(get_distinct_supplier_ids(suppliers), "supplier_id", "left_semi")
            .withColumn("change_type", change_type.otherwise("unchanged"))
            .select(
                *self._KEYS, "qty_ordered", "qty_delivered", "fill_rate", "change_type"
            )
        )


class ClosedMonths:
    """KPI values recorded at each month-end close."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "kpi string, supplier_id bigint, year_month string, rate double"
        self._table = MergeTable(
            spark, folder, schema, closing.FIGURE_KEY, partition="year_month"
        )

    def record(self, kpi_values: DataFrame) -> None:
        """Upsert new or changed `kpi_values`, skipping the write if there are none."""
        changes = closing.detect_restatements(self.read(), kpi_values).filter(
            col("status") != "unchanged"
        )
        with working_tables(kpi_values.sparkSession) as materializer:
            changes = materializer(changes.withColumnRenamed("current_rate", "rate"))
            if not changes.isEmpty():
                self._table.upsert(uuid4().hex, changes)

    def read(self) -> DataFrame:
        return self._table.read()
