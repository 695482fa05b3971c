"""Supplier-level outputs: latest KPI rates, scorecards and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from dockledger.functions.measures import order_value, safe_divide, total
from dockledger.functions.text import normalize_company_name
from dockledger.operators import kpis
from dockledger.operators.components import find_connected_components
from dockledger.operators.ordering import with_shared_rank
from dockledger.operators.relational import max_row_per_key, join_lookup


def get_distinct_supplier_ids(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id").dropna().distinct()


def aggregate_supplier_spend(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum ``spend`` for every known supplier, defaulting to 0 for those without orders."""
    spend = orders.groupBy("supplier_id").agg(F.sum(order_value()).alias("spend"))
    supplier_spend = get_distinct_supplier_ids(suppliers).join(
        spend, "supplier_id", "left"
    )
    return supplier_spend.withColumn("spend", coalesce("spend", lit(0)))


def _drop_null_months(kpi: DataFrame) -> DataFrame:
    return kpi.filter(col("year_month").isNotNull())


def get_latest_rates(
    suppliers: DataFrame, on_time: DataFrame, fill_rate: DataFrame
) -> DataFrame:
    """Return each supplier's latest month and rate for each KPI, even if that rate is null."""

    def get_latest_rate(
        kpi: DataFrame, month_alias: str, rate_column: str
    ) -> DataFrame:
        latest = max_row_per_key(
            _drop_null_months(kpi), ["supplier_id"], ["year_month", rate_column]
        )
        return latest.withColumnRenamed("year_month", month_alias)

    return (
        get_distinct_supplier_ids(suppliers)
        .join(
            get_latest_rate(on_time, "on_time_month", "on_time_rate"),
            "supplier_id",
            "left",
        )
        .join(
            get_latest_rate(fill_rate, "fill_month", "fill_rate"), "supplier_id", "left"
        )
    )


def _mean_rate_by_supplier(kpi: DataFrame, rate_column: str) -> DataFrame:
    return kpi.groupBy("supplier_id").agg(avg(rate_column).alias(rate_column))


def build_delivery_profiles(
    suppliers: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute each known supplier's mean monthly on-time and fill rates and overall defect rate."""
    on_time = _mean_rate_by_supplier(
        _drop_null_months(kpis.on_time_rate(shipments, suppliers, orders)),
        "on_time_rate",
    )
    fill_rate = _mean_rate_by_supplier(
        _drop_null_months(kpis.fill_rate(orders, shipments, suppliers)), "fill_rate"
    )
    defect_rate = (
        shipments.dropna(subset=["qty_delivered", "defect_units"])
        .groupBy("supplier_id")
        .agg(
            safe_divide(F.sum("defect_units"), F.sum("qty_delivered")).alias(
                "defect_rate"
            )
        )
    )
    return (
        get_distinct_supplier_ids(suppliers)
        .join(on_time, "supplier_id", "left")
        .join(fill_rate, "supplier_id", "left")
        .join(defect_rate, "supplier_id", "left")
    )


def build_scorecard(
    suppliers: DataFrame, contracts: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Combine on-time, fill and defect rates, contract utilization and spend per known supplier."""
    per_contract = kpis.contract_utilization(contracts, orders, suppliers)
    utilization = _mean_rate_by_supplier(per_contract, "utilization_ratio")
    spend = with_shared_rank(
        aggregate_supplier_spend(suppliers, orders),
        value="spend",
        key="supplier_id",
        name="spend_rank",
    )
    return (
        build_delivery_profiles(suppliers, orders, shipments)
        .join(utilization, "supplier_id", "left")
        .join(spend, "supplier_id")
        .select(
            "supplier_id",
            "on_time_rate",
            "fill_rate",
            "utilization_ratio",
            "spend",
            "defect_rate",
            "spend_rank",
        )
    )


def resolve_supplier_identities(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group supplier ids that are transitively linked by shared current or former names.

    Each id is linked only to the smallest id with the same name, so a common name adds one edge
    per id rather than one per pair.
    """
    names = suppliers.select(
        col("supplier_id").alias("node"),
        normalize_company_name("supplier_name").alias("name"),
    ).filter(col("node").isNotNull() & (col("name") != ""))
    min_id_by_name = names.groupBy("name").agg(F.min("node").alias("parent"))
    components = find_connected_components(join_lookup(names, min_id_by_name, "name"))

    def with_group_id(df: DataFrame) -> DataFrame:
        joined = df.join(
            components.withColumnRenamed("node", "supplier_id"), "supplier_id", "left"
        )
        return joined.withColumn("group_id", coalesce("parent", "supplier_id"))

    groups = (
        with_group_id(aggregate_supplier_spend(suppliers, orders))
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), total("spend").alias("group_spend"))
    )
    return join_lookup(
        with_group_id(get_distinct_supplier_ids(suppliers)), groups, "group_id"
    ).select("supplier_id", "group_id", "group_size", "group_spend")
