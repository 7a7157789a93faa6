"""Streaming queries over API responses from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators import responses
from sensorcast.sources.warehouse import StoredTable
from sensorcast.streaming.sinks import for_each_batch, start_upsert_stream


def append_readings(
    raw_responses: DataFrame,
    table: StoredTable,
    quarantine: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first valid response per key as a reading, and quarantine invalid responses.

    Keys are deduplicated against the target table. A watermark would either drop late responses or allow late
    duplicates.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        table.append_absent(responses.extract_live_readings(batch))
        quarantine.append_absent(responses.get_rejected_responses(batch))

    return for_each_batch(
        responses.classify_responses(raw_responses), write_batch, checkpoint, every
    )


def track_current_readings(
    raw_responses: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each city's latest valid response by receipt time, regardless of ingestion order.

    Ties are broken by the lowest response ID.
    """
    reading = struct("response_id", "ts", "temperature", "humidity")
    latest = max_by(reading, struct("ts", bitwise_not("response_id"))).alias("newest")
    current = (
        responses.valid(responses.classify_responses(raw_responses))
        .groupBy("city")
        .agg(latest)
        .select("city", "newest.*")
    )
    return start_upsert_stream(current, table, checkpoint, every)
