"""Incrementally updated alerts for contract overruns and bursts of late deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockledger.operators.contracts import aggregate_orders, with_overrun
from dockledger.operators.deliveries import build_single_day_bursts, merge_bursts
from dockledger.sources.stores import MergeTable, filter_by_load_keys

MIN_BURST_SHIPMENTS = 3


class ContractOverruns:
    """Contracts whose spend exceeds a positive committed value, updated from orders.

    Every referenced contract has a stored row. Its ``overrun`` is set while the alert is active,
    and is cleared when credits bring the spend back within the committed value.
    """

    def __init__(self, contracts: DataFrame, folder: str):
        self._contracts = contracts
        self._table = MergeTable(
            contracts.sparkSession,
            folder,
            "contract_id bigint, committed_value decimal(18,2), actual_spend decimal(38,2), "
            "overrun decimal(38,2), order_rows bigint",
            keys=["contract_id"],
        )

    def apply(self, load_id: str, orders: DataFrame) -> None:
        contract_orders = orders.filter(col("contract_id").isNotNull())
        spend = aggregate_orders(contract_orders, "contract_id").withColumnRenamed(
            "spend", "actual_spend"
        )
        contracts = filter_by_load_keys(contract_orders, self._contracts, "contract_id")
        self._table.add_totals(
            load_id, spend, lambda totals: with_overrun(totals, contracts)
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(col("overrun").isNotNull())


class LateBursts:
    """Each supplier's late deliveries sessionized into bursts, updated from shipments.

    Bursts below the alert threshold are also stored, as late-arriving data may extend or merge them.
    """

    def __init__(self, suppliers: DataFrame, folder: str):
        self._suppliers = suppliers
        self._table = MergeTable(
            suppliers.sparkSession,
            folder,
            "supplier_id bigint, first_date date, last_date date, late_shipments bigint, "
            "worst_days_late bigint",
            keys=["supplier_id"],
        )

    def apply(self, load_id: str, shipments: DataFrame) -> None:
        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return merge_bursts(existing.unionByName(updates))

        self._table.merge(
            load_id, build_single_day_bursts(shipments, self._suppliers), merge_updates
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(col("late_shipments") >= MIN_BURST_SHIPMENTS)
