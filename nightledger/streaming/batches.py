"""Write streams to a table store idempotently, so that a retried micro-batch is committed only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightledger.schemas import Table
from nightledger.sources.scratch import scratch_scope
from nightledger.sources.store import Store, Write


def work_off(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available data to ``batch_handler`` in micro-batches, then stop.

    On restart, Spark replays the unfinished batch with the same batch ID. The checkpoint is kept in
    the store, so a handler can look up that ID in the store's commits. Each batch's scratch space
    is freed before the next batch starts.
    """
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(batch_handler)).trigger(
        availableNow=True
    )
    writer.option(
        "checkpointLocation", store.checkpoint_folder(checkpoint_name)
    ).start().awaitTermination()


def append_to_table(
    stream_df: DataFrame,
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Append a stream to a table exactly once, optionally applying ``transform`` to each micro-batch."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.finished(table.name, batch_id):
            # Force evaluation: a stateful stream only saves its state when the batch is computed.
            batch_df.count()
        else:
            store.commit(table.name, batch_id, [Write(table, transform(batch_df))])

    work_off(stream_df, store, table.name, append_batch)
