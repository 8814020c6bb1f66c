"""Run a streaming query over the currently available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def catch_up(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass all unprocessed input to ``process_batch``, one micro-batch at a time, then stop.

    Progress is checkpointed in ``output_dir``, so the next call resumes from there. After a failure the last batch
    is replayed with the same batch id, so ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
