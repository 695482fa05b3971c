"""SQL interface to the star schema: staging views, stored tables and KPI views.

The tables are external Parquet tables, and all fifteen objects are stored in one catalog schema.
A manifest in the warehouse folder tracks which files are current.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dockledger.errors import WarehouseMissingError
from dockledger.functions.months import month_label
from dockledger.operators import kpis, star
from dockledger.runtime import files
from dockledger.runtime.manifest import Manifest
from dockledger.runtime.session import create_empty_df, map_concurrently
from dockledger.runtime.workspace import store
from dockledger.schemas import (
    CONTRACTS,
    ENTITIES,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    SUPPLIERS,
    Entity,
)
from dockledger.sources.tables import InputTables

DEFAULT_SCHEMA = "analytics"

# Maps each stored table to the operator that builds it and its source entity.
TABLES: dict[str, tuple[Callable[[DataFrame], DataFrame], Entity]] = {
    "dim_supplier": (star.dim_supplier, SUPPLIERS),
    "dim_contract": (star.dim_contract, CONTRACTS),
    "dim_date": (star.dim_date, ORDERS),
    "fact_order": (star.fact_order, ORDERS),
    "fact_shipment": (star.fact_shipment, SHIPMENTS),
    "fact_inventory": (star.fact_inventory, INVENTORY),
}

# Fact tables are partitioned by ``year_month``, derived from this date column, then by ``load_id``.
FACT_DATE_COLUMNS = {
    "fact_order": "order_date",
    "fact_shipment": "delivered_date",
    "fact_inventory": "date",
}

ON_TIME_VIEW = "v_kpi_supplier_ontime"
FILL_RATE_VIEW = "v_kpi_supplier_fillrate"
UTILIZATION_VIEW = "v_kpi_contract_utilization"
LEAKAGE_VIEW = "v_kpi_spend_leakage"

# Maps each KPI view to its operator and input tables. The ``views`` folder duplicates this logic
# in SQL, since a catalog can only store views defined in SQL.
KPI_VIEWS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    ON_TIME_VIEW: (kpis.on_time_rate, ("fact_shipment", "dim_supplier", "fact_order")),
    FILL_RATE_VIEW: (kpis.fill_rate, ("fact_order", "fact_shipment", "dim_supplier")),
    UTILIZATION_VIEW: (
        kpis.contract_utilization,
        ("dim_contract", "fact_order", "dim_supplier"),
    ),
    LEAKAGE_VIEW: (kpis.spend_leakage, ("fact_order", "dim_contract")),
}

CATALOG_OBJECTS = (*(entity.staging_view for entity in ENTITIES), *TABLES, *KPI_VIEWS)

_FACT_AND_STAGING_NAMES = {
    *FACT_DATE_COLUMNS,
    *(TABLES[name][1].staging_view for name in FACT_DATE_COLUMNS),
}

_CONTROL_COLUMNS = {
    "fact_order": "order_value",
    "fact_shipment": "qty_delivered",
    "fact_inventory": "on_hand",
    ON_TIME_VIEW: "on_time_rate",
    FILL_RATE_VIEW: "fill_rate",
    UTILIZATION_VIEW: "utilization_ratio",
    LEAKAGE_VIEW: "leakage_rate",
}


def build_warehouse_table(name: str, rows: DataFrame) -> DataFrame:
    """Build one of the `TABLES` from its source entity's rows, adding ``year_month`` to facts."""
    table_df = TABLES[name][0](rows)
    date_column = FACT_DATE_COLUMNS.get(name)
    return (
        table_df.withColumn("year_month", month_label(date_column))
        if date_column
        else table_df
    )


@dataclass(frozen=True)
class UnpublishedViews:
    """Computes warehouse tables and KPIs from input files without storing or publishing them."""

    inputs: InputTables

    def read(self, name: str) -> DataFrame:
        if name in KPI_VIEWS:
            return _build_kpi(name, self.read)
        return build_warehouse_table(name, self.inputs.read(TABLES[name][1]))


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored in `folder` and registered in the catalog under `schema`."""

    spark: SparkSession
    folder: str
    schema: str = DEFAULT_SCHEMA

    def build(self, curated_paths: Mapping[Entity, str]) -> None:
        """Rebuild the stored tables from the five Parquet tables at `curated_paths`.

        New tables go to a separate folder. Readers see the old ones until the manifest is updated.
        """
        generation = self.next_generation()
        locations = {name: self.location(generation, name) for name in TABLES}

        def write_table(name: str) -> None:
            _, entity = TABLES[name]
            df = build_warehouse_table(
                name,
                self.spark.read.schema(entity.schema).parquet(curated_paths[entity]),
            )
            if name in FACT_DATE_COLUMNS:
                df = df.withColumn("load_id", lit("full")).hint(
                    "rebalance", "year_month"
                )
            store(
                df,
                locations[name],
                ["year_month", "load_id"] if name in FACT_DATE_COLUMNS else None,
            )

        map_concurrently(self.spark, write_table, TABLES)
        self.publish(locations, curated_paths)

    def next_generation(self) -> str:
        """Return the next of two alternating folders, so a rebuild never overwrites live tables."""
        return f"generation-{Manifest(self.spark, self.folder).next_version() % 2}"

    def location(self, *names: str) -> str:
        return files.qualify_path(self.spark, files.child(self.folder, *names))

    def publish(self, tables: Mapping[str, str], staged: Mapping[Entity, str]) -> None:
        """Write the locations to the manifest. Entities not in `staged` use their fact table."""
        paths = {
            entity.name: files.qualify_path(self.spark, path)
            for entity, path in staged.items()
        }
        Manifest(self.spark, self.folder).write(tables=tables, staged=paths)

    def read(self, name: str) -> DataFrame:
        """Read a published table or KPI view without using or modifying the catalog."""
        if name in KPI_VIEWS:
            return _build_kpi(name, self.read)
        location = self._published()["tables"][name]
        return self.spark.read.schema(self._columns(name)).parquet(location)

    def register(self) -> list[str]:
        """Register this warehouse's tables and views in the catalog and return their names.

        Any session sharing the catalog can query them. This one also gets unqualified temp views.
        """
        manifest = self._published()
        schema = _quote_identifier(self.schema)
        create_schema_sql = f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder"
        self.spark.sql(create_schema_sql, {"folder": self.location()})
        for name, location in manifest["tables"].items():
            self._register_table(name, location)

        view_queries = {name: _kpi_sql(name, schema) for name in KPI_VIEWS}
        for entity in ENTITIES:
            path = manifest["staged"].get(entity.name)
            view_queries[entity.staging_view] = _staging_sql(entity, path, schema)

        def create_view(name: str) -> None:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema}.{name} AS {view_queries[name]}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {schema}.{name}"
            )

        map_concurrently(self.spark, create_view, view_queries)
        return list(CATALOG_OBJECTS)

    def _register_table(self, name: str, location: str) -> None:
        """Create or repoint a catalog table. It is never dropped, as it may have active readers.

        Partitions are discovered from the folder layout, so one location change covers them all.
        """
        qualified_name = f"{_quote_identifier(self.schema)}.{name}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :location",
                {"location": location},
            )
        else:
            self.spark.catalog.createTable(
                qualified_name, location, "parquet", self._columns(name)
            )

    def _columns(self, name: str) -> StructType:
        table_schema = build_warehouse_table(
            name, create_empty_df(self.spark, TABLES[name][1].schema.toDDL())
        ).schema
        return (
            table_schema.add("load_id", "string")
            if name in FACT_DATE_COLUMNS
            else table_schema
        )

    def _published(self) -> dict:
        if manifest := Manifest(self.spark, self.folder).read():
            return manifest
        raise WarehouseMissingError(
            f"There is no complete warehouse in {self.folder}. "
            "Run build_warehouse or run_end_to_end first."
        )


def control_totals(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Compute each object's row count and, for facts and KPIs, its measure total using only SQL."""
    totals_df = spark.sql(
        " UNION ALL ".join(
            _totals_sql(name, _quote_identifier(schema)) for name in CATALOG_OBJECTS
        )
    )
    return totals_df.toDF("object_name", "object_kind", "row_count", "control_total")


def _totals_sql(name: str, schema: str) -> str:
    labels = f"'{name}', '{'table' if name in TABLES else 'view'}'"
    from_clause = f"FROM {schema}.{name}"
    measure = _CONTROL_COLUMNS.get(name)
    if name not in _FACT_AND_STAGING_NAMES:
        return (
            f"SELECT {labels}, count(*), double(sum({measure or 'NULL'})) {from_clause}"
        )
    # Spark merges scalar subqueries on the same table into one scan, so a staging view backed by
    # a fact table is counted in the same scan as that table.
    total_sql = f"(SELECT sum({measure}) {from_clause})" if measure else "NULL"
    return f"SELECT {labels}, (SELECT count(*) {from_clause}), double({total_sql})"


def _build_kpi(name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    compute_kpi, table_names = KPI_VIEWS[name]
    return compute_kpi(*map(read_table, table_names))


def _kpi_sql(name: str, schema: str) -> str:
    sql_template = (resources.files(__package__) / "views" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return Template(sql_template).substitute(schema=schema)


def _staging_sql(entity: Entity, path: str | None, schema: str) -> str:
    fact_tables = {TABLES[name][1]: f"{schema}.{name}" for name in FACT_DATE_COLUMNS}
    source = f"parquet.{_quote_identifier(path)}" if path else fact_tables[entity]
    return f"SELECT {', '.join(entity.columns)} FROM {source}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
