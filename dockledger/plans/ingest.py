"""Jobs that read raw CSV drops and publish curated tables.

The raw folder contains either ``<drop id>/*.csv`` files or their lines as ``csv_lines.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger.errors import DockledgerError
from dockledger.plans.common import cast_money_to_double, resolve_output_folder
from dockledger.runtime.files import child, qualify_path
from dockledger.runtime.workspace import store, working_tables
from dockledger.schemas import ENTITIES, ORDERS, SUPPLIERS, Entity
from dockledger.sources.csv_drops import (
    LINE_REPORT_COLUMNS,
    CsvDropReader,
    to_typed_rows,
)
from dockledger.sources.curation import DropQualityGate, curate_rows
from dockledger.sources.tables import InputTables

CURATED_FOLDER = "curated"
QUARANTINE_FOLDER = "quarantine"
DROP_FINDINGS_TABLE = "drop_findings"


def _read_entity_csv(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return to_typed_rows(
        CsvDropReader(spark, data_dir, [entity]).checked_lines(), entity
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order files into typed rows, skipping malformed lines."""
    return cast_money_to_double(_read_entity_csv(spark, data_dir, ORDERS))


def read_supplier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw supplier files into typed rows, skipping malformed lines."""
    return _read_entity_csv(spark, data_dir, SUPPLIERS)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each malformed CSV line with its failure reason, so it can be fixed upstream."""
    lines = CsvDropReader(spark, data_dir).checked_lines()
    return lines.filter(col("reason").isNotNull()).select(*LINE_REPORT_COLUMNS)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from its values to detect schema drift between drops."""
    return CsvDropReader(spark, data_dir).infer_schemas()


def curate_csv_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the drops that pass the quality gate and record why the others were rejected."""
    folder = resolve_output_folder(spark, out_dir, "curate_csv_drops")
    with working_tables(spark) as working_table:
        quality_gate = DropQualityGate(spark, data_dir, working_table)
        quality_gate.log_findings()
        store(quality_gate.findings, child(folder, DROP_FINDINGS_TABLE))
        return quality_gate.summary(quality_gate.publish(child(folder, CURATED_FOLDER)))


def curate_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid rows and quarantine the rest, so a few bad rows do not block a large load."""
    folder = resolve_output_folder(spark, out_dir, "curate_with_quarantine")
    if qualify_path(spark, data_dir) == qualify_path(
        spark, child(folder, CURATED_FOLDER)
    ):
        raise DockledgerError(
            f"The curated tables would replace their own input in {data_dir}."
        )
    tables = InputTables(spark, data_dir).by_entity(*ENTITIES)
    return curate_rows(
        tables, child(folder, CURATED_FOLDER), child(folder, QUARANTINE_FOLDER)
    )
