"""Order fulfilment: join shipments to their orders to track receipts, backlog and dispatch dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    last_day,
    lead,
    least,
    sequence,
    when,
)

from dockledger.functions.measures import safe_divide, total, sum_if, transit_days
from dockledger.functions.months import (
    label_months,
    month_from_number,
    month_number,
    month_start,
)
from dockledger.operators.deliveries import get_max_lead_times
from dockledger.operators.relational import max_row_per_key, union_all
from dockledger.runtime.workspace import materialize
from dockledger.schemas import SHIPMENTS

DISPATCH_WINDOW_DAYS = 30

# Deduplication keeps the shipment record with the highest values in these columns, compared in order.
SHIPMENT_PRECEDENCE = (
    "loaded_at",
    "delivered_date",
    "qty_delivered",
    "defect_units",
    "shipped_date",
    "order_id",
    "supplier_id",
)


def get_latest_shipments(
    shipments: DataFrame, columns: Sequence[str] | None = None, hash_ids: bool = True
) -> DataFrame:
    """Return each shipment's latest record, so deliveries and corrections replace dispatch notices.

    If only some `columns` are selected, tie-breakers that cannot affect them are skipped. See
    `max_row_per_key` for the trade-offs of `hash_ids`.
    """
    columns = columns or SHIPMENTS.loaded_schema.fieldNames()
    last_index = max(
        (i for i, name in enumerate(SHIPMENT_PRECEDENCE) if name in columns), default=0
    )
    shipments_with_id = shipments.filter(col("shipment_id").isNotNull())
    precedence = SHIPMENT_PRECEDENCE[: last_index + 1]
    return max_row_per_key(
        shipments_with_id, ["shipment_id"], precedence, hash_ids
    ).select(*columns)


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the supplier, date and quantity from each order's latest record."""
    orders_with_id = orders.filter(col("order_id").isNotNull())
    precedence = ["loaded_at", "qty_ordered", "order_date", "supplier_id"]
    return max_row_per_key(orders_with_id, ["order_id"], precedence).drop("loaded_at")


def _get_valid_orders(orders: DataFrame) -> DataFrame:
    return get_latest_orders(orders).filter(
        col("order_date").isNotNull() & (col("qty_ordered") > 0)
    )


def _get_delivered_shipments(shipments: DataFrame) -> DataFrame:
    required_columns = ["order_id", "delivered_date", "qty_delivered"]
    # Each shipment has few records, so nearly every row is shuffled and row width dominates the cost.
    latest = get_latest_shipments(
        shipments, [*required_columns, "shipped_date"], hash_ids=False
    )
    return latest.dropna(subset=required_columns)


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each order's received quantity, status and completion date."""
    cumulative_window = Window.partitionBy("order_id").orderBy("delivered_date")
    daily_receipts = (
        _get_delivered_shipments(shipments)
        .groupBy("order_id", "delivered_date")
        .agg(F.sum("qty_delivered").alias("received"))
        .withColumn("received_so_far", F.sum("received").over(cumulative_window))
    )
    qty_ordered = col("qty_ordered")
    qty_received = col("qty_received")
    filled_date = when(col("received_so_far") >= qty_ordered, col("delivered_date"))
    status = (
        when(qty_ordered.isNull() | (qty_ordered <= 0), "void")
        .when(qty_received >= qty_ordered, "complete")
        .when(qty_received > 0, "partial")
        .otherwise("open")
    )
    return (
        get_latest_orders(orders)
        .join(daily_receipts, "order_id", "left")
        .groupBy("order_id", "supplier_id", "order_date", "qty_ordered")
        .agg(
            total("received").alias("qty_received"),
            F.min(filled_date).alias("first_filled"),
        )
        .withColumn("status", status)
        .withColumn(
            "completed_date", when(col("status") == "complete", col("first_filled"))
        )
        .drop("first_filled")
    )


def on_time_in_full(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute on-time in-full (OTIF) order counts and rates per supplier and order month.

    An order is on time if every delivery is within its supplier's maximum lead time. Orders without
    a date, a positive quantity or a supplier lead time are excluded.
    """
    receipts = (
        _get_delivered_shipments(shipments)
        .groupBy("order_id")
        .agg(
            F.sum("qty_delivered").alias("received"),
            when(count("shipped_date") == count("*"), F.max(transit_days())).alias(
                "slowest"
            ),
        )
    )
    is_in_full = col("received") >= col("qty_ordered")
    outcome_counts = (
        _get_valid_orders(orders)
        .join(receipts, "order_id", "left")
        .withColumns({"month": month_start("order_date"), "whole": is_in_full})
        .groupBy("supplier_id", "month", "whole", "slowest")
        .count()
    )
    is_on_time_in_full = col("whole") & (col("slowest") <= col("allowed_days"))
    return (
        outcome_counts.join(get_max_lead_times(suppliers), "supplier_id")
        .groupBy("supplier_id", "month")
        .agg(
            F.sum("count").alias("orders"),
            sum_if(col("whole"), "count").alias("in_full_orders"),
            sum_if(is_on_time_in_full, "count").alias("on_time_in_full_orders"),
        )
        .withColumn(
            "on_time_in_full_rate", safe_divide("on_time_in_full_orders", "orders")
        )
        .transform(label_months)
    )


def compute_month_end_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each supplier's open orders at every month end through the latest order month."""
    valid_orders = materialize(_get_valid_orders(orders))
    last_order_month = valid_orders.agg(month_number(F.max("order_date"))).scalar()

    # An order's open quantity changes only in the month it is placed and in months with receipts.
    events = union_all(
        [
            valid_orders.withColumn("month", month_number("order_date")),
            _get_delivered_shipments(shipments).select(
                "order_id",
                month_number("delivered_date").alias("month"),
                "qty_delivered",
            ),
        ]
    )
    order_attributes = ("supplier_id", "order_date", "qty_ordered")
    order_window = Window.partitionBy("order_id").orderBy("month")
    cumulative_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_intervals = (
        events.groupBy("order_id", "month")
        .agg(
            total("qty_delivered").alias("received"),
            *[F.max(name).alias(name) for name in order_attributes],
        )
        .select(
            *[
                F.max(name).over(cumulative_window).alias(name)
                for name in order_attributes
            ],
            F.sum("received").over(cumulative_window).alias("received"),
            col("month").alias("first_month"),
            lead("month").over(order_window).alias("next_change"),
        )
        .withColumn("last_month", least(col("next_change") - 1, last_order_month))
        .filter(col("received") < col("qty_ordered"))
        .filter(col("first_month") <= col("last_month"))
    )
    # Aggregate orders with the same open interval before exploding it into months.
    return (
        open_intervals.groupBy("supplier_id", "first_month", "last_month")
        .agg(
            count("*").alias("orders"),
            F.sum(col("qty_ordered") - col("received")).alias("units"),
            F.min("order_date").alias("oldest"),
        )
        .withColumn("month", explode(sequence("first_month", "last_month")))
        .withColumn("month_end", last_day(month_from_number(col("month"))))
        .groupBy("supplier_id", "month_end")
        .agg(
            F.sum("orders").alias("open_orders"),
            F.sum("units").alias("open_units"),
            datediff("month_end", F.min("oldest")).alias("oldest_age_days"),
        )
    )


def find_first_dispatches(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find the first ship date within `DISPATCH_WINDOW_DAYS`, if any, per order id and order date."""
    order_dates = orders.select("order_id", "order_date").dropna().distinct()
    ship_dates = shipments.select(
        col("order_id").alias("shipped_id"), "shipped_date"
    ).distinct()
    days_to_ship = datediff("shipped_date", "order_date")
    join_condition = (col("order_id") == col("shipped_id")) & days_to_ship.between(
        0, DISPATCH_WINDOW_DAYS
    )
    return (
        order_dates.join(ship_dates, join_condition, "left")
        .groupBy("order_id", "order_date")
        .agg(
            F.min("shipped_date").alias("first_shipped"),
            F.min(days_to_ship).alias("days_to_ship"),
            (count("shipped_date") > 0).alias("dispatched"),
        )
    )
