"""Run a streaming query that writes micro-batches to a store with exactly-once semantics."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.staging import stage, staging_scope
from tallyhouse.sources.store import COMPACTION_THRESHOLD, Store


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger, batch size and compaction settings for a stream.

    Each micro-batch reads about `batch_bytes` of files. If `every_seconds` is set, the stream polls for new
    files at that interval until stopped. Otherwise it processes the available files and terminates. Data
    appended to a table is compacted into one directory every `compact_after` micro-batches.
    """

    batch_bytes: int = 64 * 2**30
    every_seconds: int | None = None
    compact_after: int = COMPACTION_THRESHOLD


CATCH_UP_TRIGGER = StreamTrigger()


def get_last_batch_id(store: Store, stream_name: str) -> int:
    """Return the ID of the last micro-batch that the stream committed to the store, or -1 if there is none."""
    return store.notes.get("batches", {}).get(stream_name, -1)


def run_stream(
    stream_name: str,
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], None],
    trigger: StreamTrigger,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Pass the new or updated rows of each micro-batch to `write_batch`, then publish its writes.

    Rows are reduced by `pre_aggregate`, if given, and then staged so that `write_batch` can read them repeatedly.

    The batch ID is published together with the writes, so when Spark replays the last batch after a restart, it is
    skipped if already committed. The checkpoint is kept inside the store so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(store.spark):
            # Evaluate the batch even if it will be skipped, because that is what commits Spark's state.
            staged_df = stage(
                pre_aggregate(batch_df) if pre_aggregate else batch_df,
                store.spark,
                compact=True,
            )
            if batch_id > get_last_batch_id(store, stream_name):
                write_batch(staged_df)
                store.compact(trigger.compact_after)
                store.publish(
                    batches={**store.notes.get("batches", {}), stream_name: batch_id}
                )

    trigger_options = (
        {"processingTime": f"{trigger.every_seconds} seconds"}
        if trigger.every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.path}/_checkpoints/{stream_name}")
        .trigger(**trigger_options)
        .start()
    )
    try:
        # Poll in Python so that an interrupt can stop a long-running stream cleanly.
        while trigger.every_seconds and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()
