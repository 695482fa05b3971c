"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from dockledger import schemas
from dockledger.errors import DockledgerError
from dockledger.runtime import files
from dockledger.schemas import Entity

# Marker file next to the curated tables. It is non-empty while they are being replaced.
REPLACEMENT_MARKER = "_notice"


@dataclass(frozen=True)
class InputTables:
    """Reader for tables stored in a folder as ``<name>.parquet``, each a file or a subfolder.

    Also accepts a folder of curated tables. If they came from CSV drops, ``loaded_at`` is null.
    """

    spark: SparkSession
    folder: str

    @property
    def suppliers(self) -> DataFrame:
        return self.read(schemas.SUPPLIERS)

    @property
    def contracts(self) -> DataFrame:
        return self.read(schemas.CONTRACTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def shipments(self) -> DataFrame:
        return self.read(schemas.SHIPMENTS)

    @property
    def inventory(self) -> DataFrame:
        return self.read(schemas.INVENTORY)

    @property
    def dashboard_filters(self) -> DataFrame:
        path = files.child(self.folder, "dashboard_filters.parquet")
        return self.spark.read.schema(schemas.DASHBOARD_FILTERS).parquet(path)

    def path(self, entity: Entity) -> str:
        curated_path = files.child(self.folder, entity.curated_name)
        if not files.exists(self.spark, curated_path):
            return files.child(self.folder, f"{entity.name}.parquet")
        if marker_text := files.read_text(
            self.spark, files.child(self.folder, REPLACEMENT_MARKER)
        ):
            raise DockledgerError(f"{self.folder}: {marker_text}")
        return curated_path

    def source_file(self) -> Column:
        """Return each row's source file path, relative to the input folder."""
        prefix_regex = files.folder_prefix_regex(self.spark, self.folder)
        return regexp_replace("_metadata.file_path", prefix_regex, "")

    def read(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.loaded_schema).parquet(self.path(entity))

    def by_entity(self, *entities: Entity) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity) for entity in entities}

    def stream(self, entity: Entity, options: Mapping[str, str]) -> DataFrame:
        """Read a table as a file stream that picks up new files in its folder."""
        path = self.path(entity)
        if files.is_file(self.spark, path):
            # The file stream source requires a folder or glob, so match a single file with a glob.
            path = files.child(self.folder, f"{{{entity.name}.parquet}}")
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.options(maxFileAge="36500d", **options)
        return reader.schema(entity.loaded_schema).parquet(path)
