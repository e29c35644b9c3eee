"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    out: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID, checkpointing to ``out/checkpoint``.

    After a failure, Spark replays the unfinished batch with the same rows and ID, so ``process_batch`` must be
    idempotent and overwrite anything a previous attempt wrote for that ID.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
