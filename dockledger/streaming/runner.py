"""Run a file stream, applying each micro-batch as one incremental load of a stored table.

Records can arrive months late and must not be dropped, so a watermark could never evict anything
from Spark's state store. State is kept in the stored table instead. On restart, Spark replays the
last batch with the same batch ID, and the table recognises the load as already applied.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dockledger.errors import DockledgerError
from dockledger.runtime import files


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger mode. By default the stream stops once caught up.

    With an `interval` such as ``"5 minutes"``, it polls for new files at that rate until stopped.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        if self.max_files:
            return {"maxFilesPerTrigger": str(self.max_files)}
        return {"maxBytesPerTrigger": str(self.max_bytes)}

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    apply_load: Callable[[str, DataFrame], None],
    folder: str,
    trigger_config: Pace,
) -> None:
    """Call `apply_load(load_id, df)` per micro-batch, resuming from the checkpoint in `folder`.

    Batch IDs are unique only within a checkpoint, so the table is bound to its original checkpoint.
    """
    spark = stream_df.sparkSession
    checkpoint_path = files.child(folder, "checkpoint")
    metadata_path = files.child(checkpoint_path, "metadata")
    marker_path = files.child(folder, "_fed_by")
    saved_metadata = files.read_text(spark, marker_path)
    if saved_metadata and saved_metadata != files.read_text(spark, metadata_path):
        raise DockledgerError(
            f"The checkpoint that fed the table in {folder} was reset, so new rows cannot be told "
            "from old ones. Restore it, or rebuild into an empty output folder."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not saved_metadata and batch_id == 0:
            files.write_text(spark, marker_path, files.read_text(spark, metadata_path))
        apply_load(f"batch-{batch_id}", batch_df)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_config.trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
