"""Curate raw input, either by rejecting whole drops or by quarantining individual rows."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    lit,
    min_by,
    when,
)

from dockledger.functions.measures import total
from dockledger.operators import quality
from dockledger.operators.quality import DEFAULT_RULES, QualityRule, Tables
from dockledger.operators.relational import union_all
from dockledger.runtime.files import child, write_text
from dockledger.runtime.session import map_concurrently
from dockledger.runtime.workspace import (
    Materializer,
    new_scratch_path,
    store,
    store_all,
)
from dockledger.schemas import (
    CONTRACTS,
    ENTITIES,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    SUPPLIERS,
    Entity,
)
from dockledger.sources.csv_drops import CsvDropReader, to_typed_rows
from dockledger.sources.raw_files import read_drop_ids
from dockledger.sources.tables import REPLACEMENT_MARKER

log = logging.getLogger(__name__)

PUBLISHED = "published"
# Reasons for rejecting a drop, most severe first.
REJECTION_STATUSES = ("incomplete", "malformed", "invalid")

_MAX_LOGGED_FINDINGS = 50
_ROW_COUNT_COLUMNS = {
    SUPPLIERS: "supplier_rows",
    CONTRACTS: "contract_rows",
    ORDERS: "order_rows",
    SHIPMENTS: "shipment_rows",
    INVENTORY: "inventory_rows",
}


def curated_paths(curated_dir: str) -> dict[Entity, str]:
    return {entity: child(curated_dir, entity.curated_name) for entity in ENTITIES}


class DropQualityGate:
    """Validates each CSV drop as a whole, and publishes only the drops with no findings.

    Lines are parsed once and materialized with `table`, so the published data is exactly what was
    validated. ``findings`` has one row per drop, file, ``problem`` and column, with its
    ``occurrences``. It is written to ``findings_path`` in the shared folder, even if nothing is
    published.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        table: Materializer,
        rules: Sequence[QualityRule] = DEFAULT_RULES,
    ):
        self._drops = CsvDropReader(spark, raw_dir)
        self._drop_ids = read_drop_ids(spark, raw_dir)
        self._lines = table(self._drops.checked_lines().drop("line_text"), "file_name")
        self._rows = {entity: to_typed_rows(self._lines, entity) for entity in ENTITIES}
        findings = [
            self._missing_parts(),
            self._malformed_lines(),
            self._broken_rules(rules),
        ]
        self.findings_path = new_scratch_path(spark, "drop_findings")
        self.findings = store(union_all(findings), self.findings_path)

    def statuses(self) -> DataFrame:
        """Return each drop's ``status``: its most severe rejection status, or ``published``."""
        severity_rank = array_position(lit(list(REJECTION_STATUSES)), col("status"))
        rejected_df = self.findings.groupBy("drop_id").agg(
            min_by("status", severity_rank).alias("status")
        )
        return self._drop_ids.join(rejected_df, "drop_id", "left").fillna(
            PUBLISHED, "status"
        )

    def admits_any(self) -> bool:
        return not self.statuses().filter(col("status") == PUBLISHED).isEmpty()

    def log_findings(self) -> None:
        """Log findings up to the limit, plus their total count and path if the limit is reached."""
        findings = self.findings.orderBy(*self.findings.columns).take(
            _MAX_LOGGED_FINDINGS
        )
        for finding in findings:
            location = " ".join(filter(None, [finding.file_name, finding.column_name]))
            detail = f"{finding.problem} in {location} ({finding.occurrences})"
            log.warning(
                "Drop %s is refused as %s: %s", finding.drop_id, finding.status, detail
            )
        if len(findings) == _MAX_LOGGED_FINDINGS:
            log.warning("These are the first findings. %s", self.whereabouts())

    def whereabouts(self) -> str:
        return f"All {self.findings.count()} findings are in the Parquet table {self.findings_path}"

    def publish(self, curated_dir: str) -> dict[Entity, DataFrame]:
        """Overwrite the five curated tables with accepted drops, and return the stored tables."""
        rejected_df = self.findings.select("drop_id")
        accepted_tables = {
            entity.curated_name: rows.join(rejected_df, "drop_id", "left_anti")
            for entity, rows in self._rows.items()
        }
        with _guard_table_replacement(rejected_df.sparkSession, curated_dir):
            stored_tables = store_all(accepted_tables, curated_dir)
        return {entity: stored_tables[entity.curated_name] for entity in ENTITIES}

    def summary(self, curated_tables: Tables) -> DataFrame:
        """Return each drop's status and its row counts in `curated_tables`."""
        indicator_dfs = [
            rows.select("drop_id", lit(1).alias(_ROW_COUNT_COLUMNS[entity]))
            for entity, rows in curated_tables.items()
        ]
        has_contract = (
            col("contract_id").isNotNull().cast("int").alias("orders_with_contract")
        )
        return (
            union_all(
                [
                    self.statuses(),
                    *indicator_dfs,
                    curated_tables[ORDERS].select("drop_id", has_contract),
                ]
            )
            .groupBy("drop_id")
            .agg(
                F.max("status").alias("status"),
                *[total(name).alias(name) for name in _ROW_COUNT_COLUMNS.values()],
                total("orders_with_contract").alias("orders_with_contract"),
            )
        )

    def _missing_parts(self) -> DataFrame:
        problem = when(col("column_name").isNull(), "no_file_or_header").otherwise(
            "no_column"
        )
        missing_df = self._drops.missing_parts(self._drop_ids)
        return _select_findings(missing_df, "incomplete", problem, lit(1).cast("long"))

    def _malformed_lines(self) -> DataFrame:
        malformed_df = self._lines.filter(col("reason").isNotNull())
        counts_df = malformed_df.groupBy(
            "drop_id", "file_name", "reason", "column_name"
        ).count()
        return _select_findings(counts_df, "malformed", col("reason"), col("count"))

    def _broken_rules(self, rules: Sequence[QualityRule]) -> DataFrame:
        file_names = lit([rule.entity.file_name for rule in rules])
        violations_df = (
            quality.count_rule_violations(self._rows, rules, by=["drop_id"])
            .filter(~col("passed"))
            .withColumn("file_name", element_at(file_names, col("rule_no")))
        )
        return _select_findings(
            violations_df, "invalid", col("rule_name"), col("violations")
        )


@contextmanager
def _guard_table_replacement(spark: SparkSession, curated_dir: str) -> Iterator[None]:
    """Set a marker, cleared only on success, so jobs do not read a mix of old and new tables."""
    marker_path = child(curated_dir, REPLACEMENT_MARKER)
    write_text(
        spark,
        marker_path,
        "These tables are only partly replaced. Let curation run to its end.",
    )
    yield
    write_text(spark, marker_path)


def _select_findings(
    rows: DataFrame, status: str, problem: Column, occurrences: Column
) -> DataFrame:
    return rows.select(
        "drop_id",
        lit(status).alias("status"),
        "file_name",
        problem.alias("problem"),
        "column_name",
        occurrences.alias("occurrences"),
    )


def curate_rows(
    tables: Tables,
    curated_dir: str,
    quarantine_dir: str,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Write each row, unchanged, to its curated table or to quarantine with its ``reason``.

    A supplier reference is valid only if at least one of that supplier's rows is curated. Returns
    row counts per table and outcome, computed from the written data.
    """
    is_valid = col("reason").isNull()
    checked_suppliers_df = quality.with_quarantine_reason(
        SUPPLIERS, tables[SUPPLIERS], rules=rules
    )
    valid_suppliers_df = checked_suppliers_df.filter(is_valid)
    paths = curated_paths(curated_dir)

    def write_rows(destination: tuple[Entity, bool]) -> DataFrame:
        entity, is_curated = destination
        checked_df = quality.with_quarantine_reason(
            entity, tables[entity], valid_suppliers_df, rules
        )
        if is_curated:
            written_df = store(
                checked_df.filter(is_valid).drop("reason"), paths[entity]
            )
            outcome = lit("curated")
        else:
            written_df = store(
                checked_df.filter(~is_valid), child(quarantine_dir, entity.name)
            )
            outcome = col("reason")
        return written_df.select(
            lit(entity.name).alias("table_name"), outcome.alias("outcome")
        )

    with _guard_table_replacement(valid_suppliers_df.sparkSession, curated_dir):
        outcomes = map_concurrently(
            valid_suppliers_df.sparkSession, write_rows, product(tables, (True, False))
        )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )
