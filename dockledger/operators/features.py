"""Daily supplier time series and the features derived from it for the late-shipment model.

Facts are aggregated per supplier and day before any grouping by supplier alone, so a window
partition holds at most one row per calendar day regardless of the supplier's volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    lead,
    least,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from dockledger.functions.measures import (
    round_for_comparison,
    order_value,
    safe_divide,
    divide_or_zero,
    total,
    sum_if,
    transit_days,
)
from dockledger.operators.kpis import count_lead_time_versions, is_within_lead_time
from dockledger.operators.relational import join_lookup, union_all
from dockledger.runtime.session import create_empty_df
from dockledger.runtime.sizing import hint_shuffle_if_large, spread_by
from dockledger.schemas import ORDERS

DAY_KEY = ("supplier_id", "date")
QUANTITY_COLUMNS = ("qty_ordered", "order_value", "qty_delivered", "defect_units")
DAILY_TOTAL_COLUMNS = (*QUANTITY_COLUMNS, "deliveries", "on_time_deliveries")
ACTIVITY_COLUMNS = (*DAY_KEY, *QUANTITY_COLUMNS, "on_time")
ROLLING_MEANS = {
    "roll_on_time_7": "on_time",
    "roll_defect_7": "defect_rate",
    "roll_fill_7": "fill_rate",
}
FEATURE_COLUMNS = (
    *ACTIVITY_COLUMNS,
    "target_late",
    "defect_rate",
    "fill_rate",
    *ROLLING_MEANS,
)

# Window sizes in active days, and the mean future on-time rate below which a row is labeled late.
ROLLING_ROWS = 7
LABEL_HORIZON_ROWS = 7
LABEL_MIN_ROWS = 3
LABEL_THRESHOLD = 0.8


def supplier_day_window() -> WindowSpec:
    return Window.partitionBy("supplier_id").orderBy("date")


def build_activity_events(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Union orders and deliveries into one table of dated events. Both inputs may be streams."""
    order_events = orders.select(
        "supplier_id",
        col("order_date").alias("date"),
        lit(False).alias("is_delivery"),
        "qty_ordered",
        order_value().alias("order_value"),
    )
    delivery_events = shipments.select(
        "supplier_id",
        col("delivered_date").alias("date"),
        lit(True).alias("is_delivery"),
        transit_days().alias("transit_days"),
        "qty_delivered",
        "defect_units",
    )
    return union_all([order_events, delivery_events]).filter(
        col("supplier_id").isNotNull() & col("date").isNotNull()
    )


def aggregate_daily_totals(events: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate `build_activity_events` output into `DAILY_TOTAL_COLUMNS` per supplier and day.

    The totals are additive across loads. Every order is counted. A delivery is counted once per
    distinct row of its supplier, so deliveries from unknown suppliers are excluded.
    """
    group_keys = (*DAY_KEY, "is_delivery", "transit_days")
    # The join, the second aggregation and any downstream window all reuse the shuffle by supplier.
    event_totals = (
        spread_by(events, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("events"),
            *[F.sum(name).alias(name) for name in QUANTITY_COLUMNS],
        )
        .transform(spread_by, "supplier_id")
    )
    lead_times = count_lead_time_versions(suppliers).withColumnRenamed(
        "supplier_id", "known_id"
    )
    join_condition = (col("supplier_id") == col("known_id")) & col("is_delivery")
    versions = col("versions")
    return (
        event_totals.join(
            hint_shuffle_if_large(lead_times, "shuffle_hash"), join_condition, "left"
        )
        .filter(~col("is_delivery") | versions.isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            total("qty_ordered").alias("qty_ordered"),
            total("order_value").alias("order_value"),
            total(col("qty_delivered") * versions).alias("qty_delivered"),
            total(col("defect_units") * versions).alias("defect_units"),
            total(col("events") * versions).alias("deliveries"),
            sum_if(is_within_lead_time(), col("events") * versions).alias(
                "on_time_deliveries"
            ),
        )
    )


def with_daily_ratios(totals: DataFrame) -> DataFrame:
    """Add ``on_time``, ``defect_rate`` and ``fill_rate``, each defaulting to 0 when undefined.

    A day with only orders therefore looks like a day on which every delivery was late.
    """
    return totals.withColumns(
        {
            "on_time": divide_or_zero("on_time_deliveries", "deliveries"),
            "defect_rate": divide_or_zero("defect_units", "qty_delivered"),
            "fill_rate": divide_or_zero("qty_delivered", "qty_ordered"),
        }
    )


def with_late_label(
    daily_rates: DataFrame,
    horizon: int = LABEL_HORIZON_ROWS,
    min_rows: int = LABEL_MIN_ROWS,
    threshold: float = LABEL_THRESHOLD,
) -> DataFrame:
    """Add ``target_late``: 1 if mean ``on_time`` over the lookahead window is below `threshold`.

    The window covers the next `horizon` active days. With fewer than `min_rows` rows, the label is 0.
    """
    lookahead_window = supplier_day_window().rowsBetween(1, horizon)
    has_min_rows = lead("date", min_rows).over(supplier_day_window()).isNotNull()
    is_late = has_min_rows & (
        round_for_comparison(avg("on_time").over(lookahead_window)) < threshold
    )
    return daily_rates.withColumn("target_late", when(is_late, 1).otherwise(0))


def with_rolling_means(
    daily_rates: DataFrame, window_size: int = ROLLING_ROWS
) -> DataFrame:
    """Add `ROLLING_MEANS` over a supplier's last `window_size` active days, including the current row."""
    rolling_window = supplier_day_window().rowsBetween(1 - window_size, 0)
    means = {
        name: avg(rate).over(rolling_window) for name, rate in ROLLING_MEANS.items()
    }
    return daily_rates.withColumns(means)


def with_features(totals: DataFrame) -> DataFrame:
    """Add ratios, the label and rolling means to daily totals covering each supplier's full history."""
    return with_rolling_means(with_late_label(with_daily_ratios(totals)))


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Sum ordered quantity and value per supplier and order date."""
    return (
        orders.dropna(subset=["supplier_id", "order_date"])
        .groupBy("supplier_id", col("order_date").alias("date"))
        .agg(
            total("qty_ordered").alias("qty_ordered"),
            total(order_value()).alias("order_value"),
        )
    )


def aggregate_delivery_totals(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute daily totals for deliveries only. They are additive across distinct supplier rows."""
    empty_orders = create_empty_df(shipments.sparkSession, ORDERS.schema.toDDL())
    return aggregate_daily_totals(
        build_activity_events(empty_orders, shipments), suppliers
    )


def aggregate_daily_deliveries(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute delivered units, defects and on-time rate per known supplier and delivery date."""
    totals = aggregate_delivery_totals(shipments, suppliers)
    return with_daily_ratios(totals).select(
        *DAY_KEY, "qty_delivered", "defect_units", "on_time"
    )


def aggregate_daily_activity(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate orders and deliveries per supplier for each day with any activity."""
    totals = aggregate_daily_totals(build_activity_events(orders, shipments), suppliers)
    return with_daily_ratios(totals).select(*ACTIVITY_COLUMNS)


def build_supplier_features(
    orders: DataFrame, shipments: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the late-shipment model's feature table, with one row per supplier and active day."""
    totals = aggregate_daily_totals(build_activity_events(orders, shipments), suppliers)
    return with_features(totals).select(*FEATURE_COLUMNS)


def merge_daily_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add `incoming` daily totals to `stored` ones. ``in_load`` flags the days in the incoming load."""
    return (
        union_all(
            [
                stored.select(*DAY_KEY, *DAILY_TOTAL_COLUMNS),
                incoming.withColumn("in_load", lit(True)),
            ]
        )
        .transform(spread_by, "supplier_id")
        .groupBy(*DAY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in DAILY_TOTAL_COLUMNS],
            (count("in_load") > 0).alias("in_load"),
            (count("in_load") == count("*")).alias("is_new"),
        )
    )


def recompute_affected_features(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recompute the feature rows that `incoming` daily totals insert into or may update in `stored`.

    A changed day affects the labels of preceding rows and the rolling means of following rows.
    """
    dependency_window = supplier_day_window().rowsBetween(
        1 - ROLLING_ROWS, LABEL_HORIZON_ROWS
    )
    return (
        with_features(
            merge_daily_totals(_select_days_for_recompute(incoming, stored), incoming)
        )
        .withColumn("in_reach", F.max("in_load").over(dependency_window))
        .filter("in_reach")
        .drop("in_load", "in_reach")
    )


def _select_days_for_recompute(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Select each supplier's stored days from its earliest `incoming` date onward, plus a lookback.

    The lookback covers the rows whose labels may change and the rows their rolling means depend on.
    """
    start_dates = incoming.groupBy("supplier_id").agg(F.min("date").alias("start"))
    # A plain join would shuffle the stored days into only as many partitions as `start_dates` has.
    stored_days = join_lookup(
        spread_by(stored, "supplier_id"), start_dates, "supplier_id"
    )
    # All days on or after the start date share rank 1.
    lookback_window = Window.partitionBy("supplier_id").orderBy(
        least("date", "start").desc()
    )
    ranked = stored_days.withColumn("back", dense_rank().over(lookback_window))
    return ranked.filter(col("back") <= LABEL_HORIZON_ROWS + ROLLING_ROWS)


def get_latest_supplier_days(features: DataFrame, num_rows: int = 1) -> DataFrame:
    """Return the `num_rows` most recent rows for each supplier."""
    if num_rows == 1:
        # Aggregating holds one row per supplier in each task; a window would sort all input rows.
        value_columns = [name for name in features.columns if name != "supplier_id"]
        latest_values = [max_by(name, "date").alias(name) for name in value_columns]
        return (
            features.groupBy("supplier_id")
            .agg(*latest_values)
            .select(*features.columns)
        )
    recency_window = Window.partitionBy("supplier_id").orderBy(desc("date"))
    ranked = features.withColumn("recency", row_number().over(recency_window))
    return ranked.filter(col("recency") <= num_rows).drop("recency")


def compute_trailing_week_rates(activity: DataFrame) -> DataFrame:
    """Compute volume-weighted fill and defect rates over the seven calendar days ending on each row."""
    week_window = (
        Window.partitionBy("supplier_id").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    unit_columns = ("qty_ordered", "qty_delivered", "defect_units")
    return activity.select(
        *DAY_KEY,
        count("*").over(week_window).cast("int").alias("active_days"),
        *[F.sum(name).over(week_window).alias(f"{name}_7d") for name in unit_columns],
    ).withColumns(
        {
            "fill_rate_7d": safe_divide("qty_delivered_7d", "qty_ordered_7d"),
            "defect_rate_7d": safe_divide("defect_units_7d", "qty_delivered_7d"),
        }
    )
