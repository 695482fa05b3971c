"""Jobs that build the daily supplier time series and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import features
from dockledger.plans.common import cast_money_to_double, resolve_output_folder
from dockledger.runtime.files import child
from dockledger.runtime.workspace import store
from dockledger.sources.tables import InputTables

FEATURE_TABLE = "supplier_daily_features"


def build_features(tables: InputTables) -> DataFrame:
    return features.build_supplier_features(
        tables.orders, tables.shipments, tables.suppliers
    )


def write_features(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the feature table under `folder` and return the stored table."""
    return store(rows, child(folder, "feature_store", FEATURE_TABLE))


def supplier_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ordered units and order value by supplier and day."""
    return cast_money_to_double(
        features.aggregate_daily_orders(InputTables(spark, data_dir).orders)
    )


def supplier_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered units, defects and on-time rate by supplier and day."""
    tables = InputTables(spark, data_dir)
    return features.aggregate_daily_deliveries(tables.shipments, tables.suppliers)


def supplier_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and deliveries by supplier for every day that has either."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        features.aggregate_daily_activity(
            tables.orders, tables.shipments, tables.suppliers
        )
    )


def trailing_week_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume-weighted fill and defect rates per supplier over 7 trailing calendar days."""
    return features.compute_trailing_week_rates(
        supplier_daily_activity(spark, data_dir)
    )


def build_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily supplier features: ratios, rolling means and the late-shipment label."""
    folder = resolve_output_folder(spark, out_dir, "build_feature_store")
    return cast_money_to_double(
        write_features(build_features(InputTables(spark, data_dir)), folder)
    )
