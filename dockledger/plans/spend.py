"""Jobs that analyse spend and contract utilization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import contracts, spend
from dockledger.plans.common import cast_money_to_double
from dockledger.sources.tables import InputTables


def leakage_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate off-contract spend by supplier, month and reason."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        contracts.leakage_by_reason(tables.orders, tables.contracts)
    )


def avoidable_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find off-contract orders placed while the supplier had an eligible contract."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        contracts.avoidable_leakage(tables.orders, tables.contracts)
    )


def contract_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's utilization by month and when its commitment was first reached."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        contracts.compute_burn_down(tables.contracts, tables.orders)
    )


def contract_outlook(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each active contract's spend, so it can be renegotiated before it expires."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        contracts.forecast_contract_spend(tables.contracts, tables.orders, as_of)
    )


def contract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between each supplier's contract terms and the spend during each gap."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        contracts.find_coverage_gaps(tables.contracts, tables.orders)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by annual spend and assign ABC classes to show spend concentration."""
    return cast_money_to_double(
        spend.classify_suppliers_abc(InputTables(spark, data_dir).orders)
    )


def daily_spend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend for every calendar day, with trailing-week and month-to-date totals."""
    return cast_money_to_double(
        spend.build_daily_spend_calendar(InputTables(spark, data_dir).orders)
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spend and unit totals in the KPIs and features against the fact tables."""
    tables = InputTables(spark, data_dir)
    return cast_money_to_double(
        spend.reconcile_report_totals(
            tables.orders, tables.shipments, tables.suppliers, tables.contracts
        )
    )
