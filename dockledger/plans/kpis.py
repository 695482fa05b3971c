"""Jobs that compute and export the four KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from dockledger.operators import kpis
from dockledger.operators.relational import union_all
from dockledger.plans.common import cast_money_to_double, resolve_output_folder
from dockledger.runtime.files import child
from dockledger.sources.exports import export_kpis
from dockledger.sources.tables import InputTables


def kpi_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of shipments delivered within lead time, by supplier and delivery month."""
    tables = InputTables(spark, data_dir)
    return kpis.on_time_rate(tables.shipments, tables.suppliers, tables.orders)


def kpi_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units delivered to units ordered in the same month, per supplier."""
    tables = InputTables(spark, data_dir)
    return kpis.fill_rate(tables.orders, tables.shipments, tables.suppliers)


def kpi_contract_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual spend with committed spend for each contract."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        kpis.contract_utilization(tables.contracts, tables.orders, tables.suppliers)
    )


def kpi_spend_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of monthly spend outside an active contract, sorted by month."""
    tables = InputTables(spark, data_dir)
    leakage = kpis.spend_leakage(tables.orders, tables.contracts)
    return cast_money_to_double(leakage).orderBy(asc_nulls_last("year_month"))


def export_kpi_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export on-time rate, fill rate and leakage as sorted CSV files, and read them back."""
    tables = InputTables(spark, data_dir)
    exports = export_kpis(
        kpi_on_time_rate(spark, data_dir),
        kpi_fill_rate(spark, data_dir),
        kpis.spend_leakage(tables.orders, tables.contracts),
        child(resolve_output_folder(spark, out_dir, "export_kpi_files"), "exports"),
    )
    rename_map = dict.fromkeys(["on_time_rate", "fill_rate", "leakage_rate"], "rate")
    return cast_money_to_double(
        union_all(
            df.select(lit(name).alias("export_name"), "*").withColumnsRenamed(
                rename_map
            )
            for name, df in exports.items()
        )
    )
