"""Incremental loading of append-only input tables, using a ledger of processed files."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from dockledger.errors import DockledgerError
from dockledger.operators.relational import union_all
from dockledger.runtime.files import child
from dockledger.runtime.manifest import Manifest
from dockledger.runtime.session import create_empty_df
from dockledger.runtime.workspace import materialize, store
from dockledger.schemas import Entity
from dockledger.sources.tables import InputTables

_LEDGER_SCHEMA = "file string, file_size bigint, arrival int"


@dataclass(frozen=True)
class FileBatch:
    """The `rows` from new input files discovered in one run. Batch numbers start at 1."""

    number: int
    rows: Mapping[Entity, DataFrame]
    earlier_rows: Callable[[Entity], DataFrame]

    def loads(self, entities: Sequence[Entity], cutoff: date) -> Iterator[tuple]:
        """Yield tuples of a load id followed by one DataFrame per entity.

        The first batch starts with a separate backfill load of rows received before `cutoff`.
        """
        inputs = [self.rows[entity] for entity in entities]
        if self.number == 1:
            yield "backfill", *[df.filter(received_before(cutoff)) for df in inputs]
            inputs = [df.filter(~received_before(cutoff)) for df in inputs]
        yield f"load-{self.number}", *inputs


class ProcessedFileLedger:
    """Tracks which input files a job has processed, storing its state in the job's `folder`.

    New files are ingested regardless of the timestamps they contain. The input directory may be
    moved as a whole, but processed files must be immutable: rows rewritten into other files would
    be counted twice.
    """

    def __init__(self, tables: InputTables, entities: Sequence[Entity], folder: str):
        self._tables = tables
        self._entities = entities
        self._folder = child(folder, "applied_files")
        self._progress = Manifest(tables.spark, self._folder)

    @property
    def last_load(self) -> str:
        return f"load-{self._progress.read().get('done', 1)}"

    def arrivals(self) -> Iterator[FileBatch]:
        """Yield unprocessed batches, committing each one when the caller requests the next.

        A batch's file list is persisted first, so an interrupted run replays the same loads.
        """
        progress = {"planned": 0, "done": 0} | self._progress.read()
        batch_number = progress["planned"]
        if batch_number > progress["done"]:
            yield self._arrival(batch_number)
            self._progress.write(planned=batch_number, done=batch_number)
        if batch := self._plan(batch_number + 1):
            self._progress.write(planned=batch.number, done=batch_number)
            yield batch
            self._progress.write(planned=batch.number, done=batch.number)

    def _plan(self, batch_number: int) -> FileBatch | None:
        input_files = union_all(
            _list_files(self._tables, entity) for entity in self._entities
        )
        processed_files = self._files_before(batch_number).withColumnRenamed(
            "file_size", "known_size"
        )
        joined = input_files.join(processed_files, "file", "full")
        is_new = col("known_size").isNull()
        is_unchanged = col("file_size").eqNullSafe(col("known_size"))
        if changed := joined.filter(~is_new & ~is_unchanged).first():
            raise DockledgerError(
                f"{changed.file} has changed or gone since it was applied. Deliver new rows as "
                "further files, or rebuild into an empty output folder."
            )
        new_files = joined.filter(is_new).select("file", "file_size")
        if store(new_files, child(self._folder, f"arrival={batch_number}")).isEmpty():
            return None
        batch = self._arrival(batch_number)
        if (
            null_count := union_all(batch.rows.values())
            .filter(col("loaded_at").isNull())
            .count()
        ):
            raise DockledgerError(
                f"{null_count} rows have no loaded_at, so they belong to no load."
            )
        return batch

    def _arrival(self, batch_number: int) -> FileBatch:
        new_files = self._files_before(batch_number + 1).filter(
            col("arrival") == batch_number
        )
        entity_dfs = {
            entity: _read_selected_files(new_files, self._tables, entity)
            for entity in self._entities
        }
        return FileBatch(
            batch_number,
            entity_dfs,
            partial(
                _read_selected_files, self._files_before(batch_number), self._tables
            ),
        )

    def _files_before(self, batch_number: int) -> DataFrame:
        spark = self._tables.spark
        if batch_number == 1:
            return create_empty_df(spark, _LEDGER_SCHEMA)
        ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)
        return ledger_df.filter(col("arrival") < batch_number)


def apply_new_loads(
    tables: InputTables,
    entities: Sequence[Entity],
    apply_load: Callable[..., None],
    folder: str,
    cutoff: date,
) -> str:
    """Call `apply_load(load_id, *dfs)` for each pending load and return the last load id."""
    ledger = ProcessedFileLedger(tables, entities, folder)
    for batch in ledger.arrivals():
        for load in batch.loads(entities, cutoff):
            apply_load(*load)
    return ledger.last_load


def received_before(cutoff: date) -> Column:
    return col("loaded_at") < lit(str(cutoff)).cast("timestamp_ntz")


def _list_files(tables: InputTables, entity: Entity) -> DataFrame:
    """List a table's files and their metadata without opening them."""
    files_df = tables.spark.read.format("binaryFile").load(tables.path(entity))
    mtime = unix_micros("_metadata.file_modification_time").alias("written")
    file_name = tables.source_file().alias("file")
    return files_df.select(
        file_name, "_metadata.file_path", "_metadata.file_size", mtime
    )


def _read_selected_files(
    chosen: DataFrame, tables: InputTables, entity: Entity
) -> DataFrame:
    """Read rows from the `chosen` files, pruning files outside their modification time range."""
    matched_files = materialize(
        _list_files(tables, entity).join(chosen, "file", "left_semi")
    )
    mtime_range = matched_files.agg(F.min("written"), F.max("written")).first()
    min_mtime, max_mtime = (
        timestamp_micros(lit(micros).cast("long")) for micros in mtime_range
    )
    return (
        tables.read(entity)
        .filter(col("_metadata.file_modification_time").between(min_mtime, max_mtime))
        .select("*", "_metadata.file_path")
        .join(matched_files, "file_path", "left_semi")
        .drop("file_path")
    )
