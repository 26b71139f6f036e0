"""Run checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tapcast.sources.workspace import scratch_scope


def run_micro_batches(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    poll_seconds: int | None,
) -> None:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint in `folder`.

    With `poll_seconds`, the stream runs until it is stopped. Otherwise it processes all available data and exits.
    Scratch tables are deleted after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = writer.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer.trigger(**trigger).start().awaitTermination()
