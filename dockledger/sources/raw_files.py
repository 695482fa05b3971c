"""Read a raw folder as numbered CSV lines: ``drop_id, file_name, line_no, line_text``.

The folder contains either those lines in ``csv_lines.parquet`` or CSV files at ``<drop id>/*.csv``.
Drop folder names are positive integers without leading zeros, which keeps ids unique. Files
directly in the raw folder belong to drop 0.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)

from dockledger.runtime import files
from dockledger.runtime.workspace import materialize
from dockledger.schemas import CSV_LINES

log = logging.getLogger(__name__)

LOOSE_FILES_DROP_ID = 0

_LANDED_LINES_FILE = "csv_lines.parquet"
_BLOCK_KEY_COLUMNS = ["file_path", "file_block_start", "file_block_length"]
_BLOCKS_CHANGED_MESSAGE = (
    "The CSV files changed, or were cut into other blocks, after their lines were counted. "
    "If the cluster changes size, set spark.sql.files.minPartitionNum."
)


def read_drop_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct drop ids in a raw folder. CSV files are listed but not opened."""
    if (landed_df := _read_landed_lines(spark, raw_dir)) is not None:
        return landed_df.select("drop_id").distinct()
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    files_df = reader.format("binaryFile").load(raw_dir)
    paths_df = files_df.select("_metadata.file_path").withColumn(
        "drop_id", _extract_drop_id(spark, raw_dir)
    )
    unmatched_count, example_path = (
        paths_df.filter("drop_id IS NULL").agg(count("*"), F.min("file_path")).first()
    )
    if unmatched_count:
        log.warning(
            "%d CSV files belong to no drop, such as %s", unmatched_count, example_path
        )
    return paths_df.select("drop_id").dropna().distinct()


def read_raw_lines(
    spark: SparkSession, raw_dir: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Read numbered lines from a raw folder's CSV files, opening only `file_names` if given.

    Large files are split into blocks and read in parallel. Each task numbers its own lines, and a
    separate counting pass computes each block's line offset within its file.
    """
    if (landed_df := _read_landed_lines(spark, raw_dir)) is not None:
        return (
            landed_df.filter(col("file_name").isin(*file_names))
            if file_names
            else landed_df
        )

    pattern = f"{{{','.join(file_names)}}}" if file_names else "*.csv"
    lines_df = spark.read.text(
        raw_dir, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        *[f"_metadata.{name}" for name in _BLOCK_KEY_COLUMNS],
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    blocks_df = materialize(
        lines_df.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("drop_id", _extract_drop_id(spark, raw_dir))
        .withColumn("last_no", F.sum("lines").over(cumulative_window))
    )
    lines_after = col("last_serial") - col("serial")
    line_no = when(
        lines_after.between(0, col("lines") - 1), col("last_no") - lines_after
    )
    return (
        lines_df.join(blocks_df, _BLOCK_KEY_COLUMNS, "left")
        .filter(col("drop_id").isNotNull() | col("lines").isNull())
        .withColumn("file_name", substring_index("file_path", "/", -1))
        .withColumn("line_no", line_no.otherwise(raise_error(_BLOCKS_CHANGED_MESSAGE)))
        .select(*CSV_LINES.fieldNames())
    )


def _read_landed_lines(spark: SparkSession, raw_dir: str) -> DataFrame | None:
    path = files.child(raw_dir, _LANDED_LINES_FILE)
    return (
        spark.read.schema(CSV_LINES).parquet(path)
        if files.exists(spark, path)
        else None
    )


def _extract_drop_id(spark: SparkSession, raw_dir: str) -> Column:
    """Extract the drop id from ``file_path``, or null if the file is not part of a drop."""
    drop_path_regex = (
        files.folder_prefix_regex(spark, raw_dir) + "(?:([1-9][0-9]{0,17})/)?[^/]+$"
    )
    folder_number = regexp_extract("file_path", drop_path_regex, 1).try_cast("long")
    drop_id = coalesce(folder_number, lit(LOOSE_FILES_DROP_ID))
    return when(col("file_path").rlike(drop_path_regex), drop_id)
