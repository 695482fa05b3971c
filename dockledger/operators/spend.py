"""Spend analysis by date and supplier, and reconciliation of reports against the fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    year,
)

from dockledger.functions.measures import order_value, safe_divide, total, sum_if
from dockledger.operators import kpis
from dockledger.operators.features import aggregate_daily_activity
from dockledger.operators.ordering import SlicedWindow
from dockledger.operators.relational import union_all
from dockledger.operators.star import dim_date

CLASS_A_PCT = 80
CLASS_B_PCT = 95


def classify_suppliers_abc(orders: DataFrame) -> DataFrame:
    """Rank suppliers with positive spend within each year and assign an ABC class.

    A supplier is class A if higher-ranked suppliers account for less than 80% of the spend,
    B if they account for less than 95%, and C otherwise.
    """
    yearly_spend = (
        orders.dropna(subset=["supplier_id", "order_date"])
        .groupBy(year("order_date").alias("year"), "supplier_id")
        .agg(F.sum(order_value()).alias("spend"))
        .filter(col("spend") > 0)
    )
    window = SlicedWindow(["year"], [-col("spend"), "supplier_id"])
    ranked = window.with_columns(
        yearly_spend,
        rank_no=window.row_number(),
        reached=window.running_total("spend"),
        year_spend=window.group_total("spend"),
    )

    def is_preceding_share_below(percent: int) -> Column:
        return (col("reached") - col("spend")) * 100 < col("year_spend") * percent

    abc_class = (
        when(is_preceding_share_below(CLASS_A_PCT), "A")
        .when(is_preceding_share_below(CLASS_B_PCT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "year",
        "supplier_id",
        "spend",
        "rank_no",
        safe_divide("reached", "year_spend").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_daily_spend_calendar(orders: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date spend for every day in the date dimension."""
    daily_spend = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("supplier_id").alias("active_suppliers"),
            total(order_value()).alias("spend"),
        )
    )
    # Explode each day into the seven rolling windows containing it to avoid an unpartitioned window.
    window_end_dates = sequence("order_date", date_add("order_date", 6))
    exploded = daily_spend.withColumn("date", explode(window_end_dates))
    is_same_day = col("date") == col("order_date")
    month_to_date_window = Window.partitionBy("year_month").orderBy("date")
    return (
        dim_date(orders)
        .join(exploded, "date", "left")
        .groupBy("year_month", "date")
        .agg(
            sum_if(is_same_day, "order_rows").alias("order_rows"),
            sum_if(is_same_day, "active_suppliers").alias("active_suppliers"),
            sum_if(is_same_day, "spend").alias("spend"),
            total("spend").alias("spend_7d"),
        )
        .withColumn("month_to_date", F.sum("spend").over(month_to_date_window))
        .drop("year_month")
    )


def reconcile_report_totals(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compare report totals with the fact tables to detect dropped rows or join fan-out."""
    leakage = "kpi_spend_leakage"
    utilization = "kpi_contract_utilization"
    activity = "supplier_daily_activity"
    spend = total(order_value())
    contract_spend = sum_if(col("contract_id").isNotNull(), order_value())
    fact_totals = [
        _sum_measures(
            orders,
            "fact_total",
            {
                ("spend", leakage): spend,
                ("spend", utilization): contract_spend,
                ("spend", activity): spend,
                ("qty_ordered", activity): total("qty_ordered"),
            },
        ),
        _sum_measures(
            shipments,
            "fact_total",
            {("qty_delivered", activity): total("qty_delivered")},
        ),
    ]
    output_totals = [
        _sum_measures(
            kpis.spend_leakage(orders, contracts),
            "output_total",
            {("spend", leakage): total("total_spend")},
        ),
        _sum_measures(
            kpis.contract_utilization(contracts, orders, suppliers),
            "output_total",
            {("spend", utilization): total("actual_spend")},
        ),
        _sum_measures(
            aggregate_daily_activity(orders, shipments, suppliers),
            "output_total",
            {
                ("spend", activity): total("order_value"),
                ("qty_ordered", activity): total("qty_ordered"),
                ("qty_delivered", activity): total("qty_delivered"),
            },
        ),
    ]
    return (
        union_all([*fact_totals, *output_totals])
        .groupBy("measure_name", "output_name")
        .agg(
            F.sum("fact_total").alias("fact_total"),
            F.sum("output_total").alias("output_total"),
        )
        .withColumn("difference", col("output_total") - col("fact_total"))
    )


def _sum_measures(
    df: DataFrame, total_column: str, sum_exprs: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return one row per (measure, output) in `sum_exprs`, with its sum in `total_column`."""
    measure_structs = [
        struct(
            lit(measure).alias("measure_name"),
            lit(output).alias("output_name"),
            amount.cast("decimal(38,2)").alias(total_column),
        )
        for (measure, output), amount in sum_exprs.items()
    ]
    return df.agg(array(*measure_structs).alias("lines")).select(inline("lines"))
