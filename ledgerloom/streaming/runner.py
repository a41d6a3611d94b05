"""Start streaming queries that store their checkpoints alongside their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sinks.merged_table import MergedTable


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    the data that has arrived since its last run and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode("update").foreachBatch(write_batch).start()


def start_merge_stream(
    changes: DataFrame, table: MergedTable, folder: str, every: str | None
) -> StreamingQuery:
    """Merge each micro-batch into a table, recording its batch ID; see ``start``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_id, batch_df):
            # Already merged before a crash, but the batch must run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    return start(changes, merge_batch, folder, every)
