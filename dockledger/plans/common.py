"""Helpers shared by all jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from dockledger.runtime.files import child
from dockledger.runtime.workspace import new_scratch_path

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir`, or a new scratch folder in shared storage if none was given."""
    folder = str(out_dir) if out_dir else new_scratch_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def resolve_state_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return the output subfolder where a job persists its state table between runs."""
    return child(resolve_output_folder(spark, out_dir, job_name), job_name)


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply last, so that sums and stored tables stay exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
