"""Jobs that report on data quality without modifying the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.operators import quality
from dockledger.operators.relational import union_all
from dockledger.plans.common import resolve_output_folder
from dockledger.runtime.files import child
from dockledger.runtime.workspace import store
from dockledger.schemas import CONTRACTS, ENTITIES, ORDERS, SHIPMENTS, SUPPLIERS, Entity
from dockledger.sources.tables import InputTables

log = logging.getLogger(__name__)


def _with_table_name(entity: Entity, report: DataFrame) -> DataFrame:
    return report.select(lit(entity.name).alias("table_name"), "*")


def dq_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of all default data quality rules in a single report."""
    return quality.count_rule_violations(
        InputTables(spark, data_dir).by_entity(SUPPLIERS, ORDERS, SHIPMENTS)
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the five input tables."""
    tables = InputTables(spark, data_dir)
    return union_all(
        _with_table_name(
            entity, quality.count_nulls(tables.read(entity), entity.columns)
        )
        for entity in ENTITIES
    )


def dq_negative_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample up to five violations per non-negative column, and write and log the full records."""
    tables = InputTables(spark, data_dir)
    samples = union_all(
        _with_table_name(
            rule.entity,
            quality.negative_samples(
                tables.read(rule.entity), rule.column, rule.entity.columns[0]
            ),
        )
        for rule in quality.DEFAULT_RULES
        if rule.check is quality.CheckType.NOT_NEGATIVE
    )
    folder = resolve_output_folder(spark, out_dir, "dq_negative_samples")
    stored_samples = store(samples, child(folder, "negative_samples"))
    for sample in stored_samples.collect():
        log.warning(
            "Negative %s in %s: %s",
            sample.column_name,
            sample.table_name,
            sample.record,
        )
    return stored_samples.drop("record")


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier, contract and order foreign keys with no match in their parent table."""
    tables = InputTables(spark, data_dir).by_entity(
        SUPPLIERS, CONTRACTS, ORDERS, SHIPMENTS
    )
    return quality.find_foreign_key_violations(tables)


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, which inflate KPIs whether their rows are identical or conflicting."""
    tables = InputTables(spark, data_dir)
    return union_all(
        _with_table_name(
            entity,
            quality.find_duplicate_keys(
                tables.read(entity), entity.key, entity.columns
            ),
        )
        for entity in ENTITIES
    )


def dq_shipment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent shipments that the default rules do not catch, per supplier."""
    tables = InputTables(spark, data_dir)
    return quality.check_shipment_consistency(tables.shipments, tables.orders)
