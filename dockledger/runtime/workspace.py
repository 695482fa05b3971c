"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockledger.errors import DockledgerError
from dockledger.runtime.files import child, resolve_hadoop_path
from dockledger.runtime.session import map_concurrently, switched_on

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise DockledgerError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="dockledger-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder, grouped by Spark application."""
    app_id = spark.sparkContext.applicationId
    return child(
        get_shared_folder(spark), f"dockledger-{app_id}", f"{prefix}-{uuid4().hex}"
    )


def store(
    rows: DataFrame, path: str, partition: str | list[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows`, and return the stored table."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write `tables` concurrently with `store`, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: store(tables[name], child(folder, name)), tables
    )
    return dict(zip(tables, stored_dfs, strict=True))


def materialize(rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder, so the result survives executor loss.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    """
    return store(rows, new_scratch_path(rows.sparkSession, "scratch"), partition)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `materialize` whose tables are deleted on exit.

    Inside the block, shuffle files are cleaned up after each table is written, so a long job needs
    disk space only for its largest step rather than for all steps combined.
    """
    folder = new_scratch_path(spark, "working")

    def materialize_temp_table(
        rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        return store(rows, child(folder, uuid4().hex), partition)

    try:
        with switched_on(spark, SHUFFLE_CLEANUP_SETTING):
            yield materialize_temp_table
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
