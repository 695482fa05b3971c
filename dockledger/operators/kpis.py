"""The four supplier KPIs: on-time rate, fill rate, contract utilization and spend leakage.

The star schema enforces no keys, so a fact is counted once for every distinct dimension row with its
id. Those duplicates are applied as weights to avoid join fan-out. The rates are derived from totals
that are additive across loads, which the incremental and streaming jobs rely on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from dockledger.functions.measures import (
    order_value,
    safe_divide,
    total,
    sum_if,
    transit_days,
)
from dockledger.functions.months import label_months, month_start
from dockledger.operators.relational import join_lookup, union_all
from dockledger.operators.star import dim_contract, dim_supplier
from dockledger.operators.timelines import join_timeline, build_term_timeline


def count_lead_time_versions(
    suppliers: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Count each supplier's distinct rows (``versions``) per lead time and `attributes`."""
    grouped = dim_supplier(suppliers).groupBy(
        "supplier_id", "lead_time_days", *attributes
    )
    return grouped.agg(count("*").alias("versions"))


def is_within_lead_time(lead_time_column: str = "lead_time_days") -> Column:
    """Check whether ``transit_days``, measured from the ship date, is within the lead time."""
    return col("transit_days") <= col(lead_time_column)


def count_on_time_deliveries(
    shipments: DataFrame, suppliers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count ``deliveries`` and ``on_time_deliveries`` per supplier, name and delivery month.

    Only shipments with a known supplier and a dated order are included. A missing date or lead time
    counts as late, so in-transit shipments fall into a null month with no on-time deliveries.
    """
    order_counts = (
        orders.dropna(subset=["order_id", "order_date"])
        .groupBy("order_id")
        .agg(count("*").alias("order_rows"))
    )
    shipment_counts = (
        join_lookup(shipments, order_counts, "order_id")
        .groupBy(
            "supplier_id",
            month_start("delivered_date").alias("month"),
            transit_days().alias("transit_days"),
        )
        .agg(F.sum("order_rows").alias("shipments"))
    )
    weighted_count = col("shipments") * col("versions")
    return (
        shipment_counts.join(
            count_lead_time_versions(suppliers, "supplier_name"), "supplier_id"
        )
        .groupBy("supplier_id", "supplier_name", "month")
        .agg(
            total(weighted_count).alias("deliveries"),
            sum_if(is_within_lead_time(), weighted_count).alias("on_time_deliveries"),
        )
        .transform(label_months)
    )


def with_on_time_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "on_time_rate", safe_divide("on_time_deliveries", "deliveries")
    )


def on_time_rate(
    shipments: DataFrame, suppliers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the share of shipments delivered within the lead time, per supplier, name and month."""
    rates = with_on_time_rate(count_on_time_deliveries(shipments, suppliers, orders))
    return rates.select("supplier_id", "supplier_name", "year_month", "on_time_rate")


def aggregate_monthly_quantities(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Sum ``order_rows``, ``qty_ordered`` and ``qty_delivered`` per supplier and calendar month.

    Undated orders are grouped under a null month; undelivered shipments are excluded.
    """
    ordered = orders.select(
        "supplier_id",
        month_start("order_date").alias("month"),
        lit(1).alias("order_rows"),
        "qty_ordered",
    )
    delivered = shipments.filter(col("delivered_date").isNotNull()).select(
        "supplier_id", month_start("delivered_date").alias("month"), "qty_delivered"
    )
    return (
        union_all([ordered, delivered])
        .filter(col("supplier_id").isNotNull())
        .groupBy("supplier_id", "month")
        .agg(
            *[
                total(name).alias(name)
                for name in ("order_rows", "qty_ordered", "qty_delivered")
            ]
        )
        .transform(label_months)
    )


def with_fill_rate(quantities: DataFrame) -> DataFrame:
    """Filter `aggregate_monthly_quantities` output to rows with orders and add ``fill_rate``."""
    return quantities.filter(col("order_rows") > 0).withColumn(
        "fill_rate", safe_divide("qty_delivered", "qty_ordered")
    )


def fill_rate(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute the ratio of units delivered to units ordered per known supplier and month.

    Monthly totals are compared without matching shipments to orders, so the rate may exceed 1.
    """
    return (
        with_fill_rate(aggregate_monthly_quantities(orders, shipments))
        .join(dim_supplier(suppliers), "supplier_id")
        .select("supplier_id", "supplier_name", "year_month", "fill_rate")
    )


def contract_utilization(
    contracts: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each contract's ratio of spend to committed value, including spend outside its term."""
    contract_spend = orders.groupBy("contract_id").agg(
        F.sum(order_value()).alias("spend")
    )
    actual_spend = coalesce("spend", lit(0))
    return (
        join_lookup(dim_contract(contracts), contract_spend, "contract_id", "left")
        .join(dim_supplier(suppliers), "supplier_id")
        .select(
            "contract_id",
            "supplier_id",
            "supplier_name",
            "committed_value",
            actual_spend.alias("actual_spend"),
            safe_divide(actual_spend, "committed_value").alias("utilization_ratio"),
        )
    )


def aggregate_monthly_contract_spend(
    orders: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Sum spend inside and outside the referenced contract's term, per order month."""
    daily_spend = orders.groupBy("contract_id", "order_date").agg(
        F.sum(order_value()).alias("spend")
    )
    timeline = build_term_timeline(dim_contract(contracts), ["contract_id"])
    versions = coalesce("terms", lit(1))
    active_versions = coalesce("covering", lit(0))
    return (
        join_timeline(daily_spend, timeline, "contract_id", "order_date", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            _sum_weighted_spend(active_versions, versions).alias("spend_in_contract"),
            _sum_weighted_spend(versions - active_versions, versions).alias(
                "spend_outside_contract"
            ),
            F.sum(col("spend") * versions).alias("total_spend"),
        )
        .transform(label_months)
    )


def _sum_weighted_spend(weight: Column, versions: Column) -> Column:
    """Sum weighted spend for one category (in or outside contract).

    The result is null only if all orders fall into this category and none has a value.
    """
    return F.sum(coalesce(col("spend") * weight, when(weight < versions, 0)))


def with_leakage_rate(monthly_spend: DataFrame) -> DataFrame:
    return monthly_spend.withColumn(
        "leakage_rate", safe_divide("spend_outside_contract", "total_spend")
    )


def spend_leakage(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the share of each month's spend whose contract is missing, unknown or out of term."""
    return with_leakage_rate(aggregate_monthly_contract_spend(orders, contracts))
