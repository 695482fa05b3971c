"""End-to-end pipeline: raw CSV drops, quality gate, warehouse, features and model.

Every stage overwrites its outputs, so an interrupted run can safely be rerun from the start.
"""

import logging
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockledger.errors import DockledgerError, NoDropPublishedError
from dockledger.operators.features import build_supplier_features
from dockledger.operators.relational import union_all
from dockledger.plans.common import resolve_output_folder
from dockledger.plans.features import FEATURE_TABLE, write_features
from dockledger.plans.ingest import CURATED_FOLDER, DROP_FINDINGS_TABLE
from dockledger.plans.risk import TEST_SCORES_TABLE, train_and_report
from dockledger.plans.warehouse import WAREHOUSE_FOLDER
from dockledger.runtime.files import child
from dockledger.runtime.session import create_empty_df
from dockledger.runtime.workspace import store, working_tables
from dockledger.sources.curation import DropQualityGate, curated_paths
from dockledger.sources.warehouse import KPI_VIEWS, TABLES, Warehouse

log = logging.getLogger(__name__)

Outputs = dict[str, DataFrame]


@dataclass
class PipelineRun:
    """A single pipeline run that tracks each stage's outputs and the failed stage, if any."""

    spark: SparkSession
    raw_dir: str
    out_dir: str
    outputs: dict[str, Outputs] = field(default_factory=dict, init=False)
    failed_stage: str | None = field(default=None, init=False)

    def run(self) -> Self:
        """Run the stages in order, stopping at the first failure.

        A `DockledgerError` is logged and sets `failed_stage`. Other exceptions propagate.
        """
        stages = {
            "curate": self._curate,
            "warehouse": self._publish_warehouse,
            "features": self._store_features,
            "model": self._train,
        }
        for name, stage in stages.items():
            try:
                self.outputs[name] = stage()
            except DockledgerError as exc:
                log.error("Stage %s failed, so the run stops: %s", name, exc)
                self.failed_stage = name
                break
            except Exception as exc:
                exc.add_note(f"Stage {name} failed, so the run stopped.")
                raise
            log.info("Stage %s is done", name)
        return self

    def row_counts(self) -> DataFrame:
        """Return the row count of each output of the completed stages."""
        count_dfs = [
            df.agg(
                lit(stage).alias("stage"),
                lit(name).alias("output_name"),
                count("*").alias("row_count"),
            )
            for stage, outputs in self.outputs.items()
            for name, df in outputs.items()
        ]
        empty_df = create_empty_df(
            self.spark, "stage string, output_name string, row_count bigint"
        )
        return union_all(count_dfs) if count_dfs else empty_df

    def _curate(self) -> Outputs:
        with working_tables(self.spark) as working_table:
            quality_gate = DropQualityGate(self.spark, self.raw_dir, working_table)
            quality_gate.log_findings()
            if not quality_gate.admits_any():
                message = f"No drop in {self.raw_dir} passes the quality gate."
                raise NoDropPublishedError(f"{message} {quality_gate.whereabouts()}")
            store(quality_gate.findings, child(self.out_dir, DROP_FINDINGS_TABLE))
            curated = quality_gate.publish(child(self.out_dir, CURATED_FOLDER))
        return {entity.curated_name: df for entity, df in curated.items()}

    def _publish_warehouse(self) -> Outputs:
        warehouse = Warehouse(self.spark, child(self.out_dir, WAREHOUSE_FOLDER))
        warehouse.build(curated_paths(child(self.out_dir, CURATED_FOLDER)))
        warehouse.register()
        return {name: warehouse.read(name) for name in (*TABLES, *KPI_VIEWS)}

    def _store_features(self) -> Outputs:
        tables = self.outputs["warehouse"]
        features = build_supplier_features(
            tables["fact_order"], tables["fact_shipment"], tables["dim_supplier"]
        )
        return {FEATURE_TABLE: write_features(features, self.out_dir)}

    def _train(self) -> Outputs:
        features = self.outputs["features"][FEATURE_TABLE]
        return {TEST_SCORES_TABLE: train_and_report(features, self.out_dir)}


def run_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw CSV drops to the trained model and return output row counts."""
    return (
        PipelineRun(
            spark, data_dir, resolve_output_folder(spark, out_dir, "run_end_to_end")
        )
        .run()
        .row_counts()
    )
