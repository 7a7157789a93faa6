"""Streaming sinks for stored tables. Spark replays the last batch after a restart, so every write is idempotent.

A query triggers at an interval such as ``every="1 minute"``. Without one, it processes all available data and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorcast.runtime import is_local, apply_streaming_defaults
from sensorcast.sources.warehouse import StoredTable

# Number of pending upserts that triggers compaction.
COMPACT_AFTER = 32

BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a batch. Lost blocks are recomputed from the batch's source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    if not is_local(stream.sparkSession):
        apply_streaming_defaults(stream.sparkSession)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
    )
    return writer.foreachBatch(handler).start()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Fully materialize each batch once and pass it to ``handler``, skipping empty batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count():
                handler(batch, batch_id)

    return start(stream, process_batch, checkpoint, every, mode)


def upsert_and_compact(table: StoredTable, rows: DataFrame) -> None:
    table.upsert(rows)
    table.merge_upserts(COMPACT_AFTER)


def start_upsert_stream(
    updates: DataFrame, table: StoredTable, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each batch."""
    return start(
        updates,
        lambda batch, _: upsert_and_compact(table, batch),
        checkpoint,
        every,
        "update",
    )
