"""Jobs that analyse inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import inventory
from dockledger.sources.tables import InputTables


def inventory_monthly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock level, stockout days and backorders per SKU and month."""
    return inventory.compute_monthly_stock_health(
        InputTables(spark, data_dir).inventory
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each SKU's stockout periods and their recovery dates."""
    return inventory.stockout_episodes(InputTables(spark, data_dir).inventory)


def inventory_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's daily usage from snapshots, and days of cover for its latest stock."""
    return inventory.compute_days_of_cover(InputTables(spark, data_dir).inventory)
