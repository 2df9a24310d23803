"""Structured Streaming jobs that process their inputs incrementally.

These jobs exist to catch late-arriving runs, so none uses a watermark. State is kept in Parquet
tables next to the checkpoints rather than in executor memory, and every batch can be replayed
after a restart without losing or duplicating data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridgecast.sources.folders import join_path


def run_foreach_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, checkpointing under ``output``.

    With a ``trigger_interval``, poll until stopped. Otherwise, process the available data and return.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", join_path(output, "progress")
    )
    writer.trigger(**trigger).start().awaitTermination()
