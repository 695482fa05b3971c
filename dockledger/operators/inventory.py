"""Stock levels from daily counts. A recount replaces the earlier count for the same day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lag, max_by, when

from dockledger.functions.measures import safe_divide
from dockledger.functions.months import label_months, month_start
from dockledger.operators.relational import max_row_per_key

_RECOUNT_PRECEDENCE = ("loaded_at", "on_hand", "backorder")


def _is_out_of_stock() -> Column:
    return col("on_hand") <= 0


def deduplicate_daily_counts(inventory: DataFrame) -> DataFrame:
    """Keep the most recently loaded count for each SKU and date."""
    valid_counts = inventory.dropna(subset=["sku", "date"])
    return max_row_per_key(valid_counts, ["sku", "date"], _RECOUNT_PRECEDENCE)


def get_current_positions(inventory: DataFrame) -> DataFrame:
    """Return each SKU's deduplicated count for its latest date, regardless of when it was loaded."""
    latest = max_row_per_key(
        inventory.dropna(subset=["sku", "date"]),
        ["sku"],
        ["date", *_RECOUNT_PRECEDENCE],
    )
    return latest.withColumn("out_of_stock", _is_out_of_stock())


def compute_monthly_stock_health(inventory: DataFrame) -> DataFrame:
    """Compute mean and closing stock, stockout days and peak backorder per SKU and month."""
    on_hand_date = when(col("on_hand").isNotNull(), col("date"))
    return (
        deduplicate_daily_counts(inventory)
        .groupBy("sku", month_start("date").alias("month"))
        .agg(
            count("*").cast("int").alias("days_counted"),
            avg("on_hand").alias("mean_on_hand"),
            count_if(_is_out_of_stock()).cast("int").alias("stockout_days"),
            F.max("backorder").alias("peak_backorder"),
            max_by("on_hand", on_hand_date).alias("closing_on_hand"),
        )
        .transform(label_months)
    )


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Find each SKU's runs of consecutive out-of-stock counts and their recovery dates."""
    is_stockout = _is_out_of_stock()
    # Gaps and islands: a run and its recovery row have the same number of preceding in-stock rows.
    preceding_window = (
        Window.partitionBy("sku")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicate_daily_counts(inventory.filter(col("on_hand").isNotNull()))
        .withColumn("episode", count_if(~is_stockout).over(preceding_window))
        .groupBy("sku", "episode")
        .agg(
            F.min("date").alias("first_date"),
            F.max(when(is_stockout, col("date"))).alias("last_date"),
            count_if(is_stockout).cast("int").alias("days_counted"),
            F.max(when(is_stockout, col("backorder"))).alias("peak_backorder"),
            F.max(when(~is_stockout, col("date"))).alias("recovered_date"),
        )
        .filter(col("days_counted") > 0)
        .drop("episode")
    )


def compute_days_of_cover(inventory: DataFrame) -> DataFrame:
    """Compute each SKU's mean daily usage and how many days its latest stock covers at that rate.

    Usage is measured only between counts on consecutive days, if stock neither rose nor ran out.
    """
    sku_window = Window.partitionBy("sku").orderBy("date")
    on_hand = col("on_hand")
    decrease = lag(on_hand).over(sku_window) - on_hand
    is_consecutive_day = datediff("date", lag("date").over(sku_window)) == 1
    days_of_cover = when(_is_out_of_stock(), 0.0).otherwise(
        safe_divide(on_hand, "daily_usage")
    )
    return (
        deduplicate_daily_counts(inventory.filter(on_hand.isNotNull()))
        .withColumn(
            "usage",
            when(is_consecutive_day & ~_is_out_of_stock() & (decrease >= 0), decrease),
        )
        .groupBy("sku")
        .agg(
            F.max("date").alias("last_date"),
            max_by(on_hand, "date").alias("on_hand"),
            count("usage").cast("int").alias("usage_days"),
            avg("usage").alias("daily_usage"),
        )
        .withColumn("days_of_cover", days_of_cover)
    )
