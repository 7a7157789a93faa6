"""Streaming queries that maintain daily aggregates.

No watermark is set, because a late reading must update its day regardless of age. For a generic source, the state
is one small row per city and day, like the target table; the RocksDB state store keeps it off the heap.
Warehouse sources need no state: the days affected by each batch are re-read, which also picks up corrections.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators import accuracy, cleaning, logs, series
from sensorcast.sources.warehouse import StoredTable
from sensorcast.streaming.sinks import cached, upsert_and_compact, start


def _aggregate_daily_means(readings: DataFrame) -> DataFrame:
    grouped = series.observed(readings).groupBy("city", "day")
    return grouped.agg(
        avg("temperature").alias("temperature"),
        count("*").alias("n_readings"),
        F.max("ts").alias("last_ts"),
    )


def _recompute_affected_days(batch: DataFrame, stored: StoredTable) -> DataFrame:
    """Recompute means from ``stored`` for each city and day in ``batch``. Days without temperatures get a null mean."""
    affected_days = batch.select("city", to_date("ts").alias("day")).distinct()
    means = _aggregate_daily_means(stored.matching(affected_days, ["city", "day"]))
    return affected_days.join(means, ["city", "day"], "left").fillna({"n_readings": 0})


def _track_daily_stats(
    readings: DataFrame,
    stored: StoredTable | None,
    compute_stats: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the output of ``compute_stats`` into ``table`` for each day whose mean changes.

    If a day no longer has a mean, its existing statistics are set to null.
    """

    def recompute_and_upsert(batch: DataFrame, _: int) -> None:
        with cached(_recompute_affected_days(batch, stored)) as means:
            empty_days = means.filter("n_readings = 0").select(
                "city", "day", "n_readings"
            )
            to_clear = empty_days.join(
                table.matching(empty_days), ["city", "day"], "left_semi"
            )
            upsert_and_compact(
                table,
                compute_stats(means.filter("n_readings > 0")).unionByName(
                    to_clear, allowMissingColumns=True
                ),
            )

    def upsert_running_stats(means: DataFrame, _: int) -> None:
        with cached(means):
            upsert_and_compact(table, compute_stats(means))

    if stored:
        return start(readings, recompute_and_upsert, checkpoint, every)
    return start(
        _aggregate_daily_means(readings),
        upsert_running_stats,
        checkpoint,
        every,
        "update",
    )


def track_daily_means(
    readings: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    stored: StoredTable | None = None,
) -> StreamingQuery:
    """Maintain the daily mean temperature per city, including the latest, incomplete day.

    ``stored`` is the warehouse table that the ``readings`` are appended or upserted to, if there is one.
    """
    return _track_daily_stats(
        readings, stored, lambda means: means, table, checkpoint, every
    )


def track_forecast_errors(
    readings: DataFrame,
    forecasts: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    stored: StoredTable | None = None,
) -> StreamingQuery:
    """Maintain the error of each day's served forecast against the readings received so far.

    A late reading may clear an alert. Each batch scans only the forecasts within its date range.
    See ``track_daily_means`` for ``stored``.
    """

    def compute_errors(means: DataFrame) -> DataFrame:
        in_range = forecasts.filter(
            col("forecast_date").between(*means.agg(F.min("day"), F.max("day")).first())
        )
        matched = in_range.join(
            means.withColumnRenamed("day", "forecast_date"),
            ["city", "forecast_date"],
            "left_semi",
        )
        return accuracy.daily_forecast_errors(means, matched)

    return _track_daily_stats(
        readings, stored, compute_errors, table, checkpoint, every
    )


def track_daily_log_means(
    lines: DataFrame,
    sums_table: StoredTable,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain range-checked daily means of the sensor logs as files arrive, parsing each file once.

    A later file can add measurements to any timestamp, so per-timestamp sums must be persisted. There are too many
    for a state store, so each batch appends its partial sums to ``sums_table`` and recomputes only the affected days.
    Like a state store, ``sums_table`` is tied to its ``checkpoint``; always reset them together.
    """

    def write_batch(measurements: DataFrame, batch_id: int) -> None:
        with cached(
            logs.sum_by_timestamp(measurements).withColumn("day", to_date("ts"))
        ) as sums:
            sums_table.append(sums.withColumn("batch_id", lit(batch_id)))
            affected_sums = sums_table.matching(
                sums.select("city", "day").distinct(), ["city", "day"]
            )
            partitioned = affected_sums.withColumn("day", to_date("ts")).repartition(
                "city", "day"
            )
            # Deduplicate, because a batch replayed after a restart appends its sums twice.
            deduplicated = partitioned.dropDuplicates(["day", *sums_table.layout.key])
            upsert_and_compact(
                table,
                cleaning.mask_out_of_range(logs.daily_means_from_sums(deduplicated)),
            )

    return start(
        logs.extract_measurements(lines).drop("sensor_id"),
        write_batch,
        checkpoint,
        every,
    )
