"""Backfill the streaming jobs from a snapshot, restarting halfway through. Each query returns its output table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, to_date, unix_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sensorcast.operators import registry
from sensorcast.runtime import scratch_path
from sensorcast.sources import feeds, restore, schemas
from sensorcast.sources.schemas import (
    API_RESPONSES,
    SENSOR_DATA,
    SENSOR_LOG_LINES,
    Layout,
)
from sensorcast.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)
from sensorcast.streaming import daily, forecasts, observations
from sensorcast.streaming.backfill import backfill

_StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def _backfill_table(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    order: Column,
    job: _StreamingJob,
) -> None:
    landing_dir = scratch_path(spark, "landing")
    checkpoint_dir = scratch_path(spark, "progress")
    backfill(
        read_table(spark, data_dir, layout),
        order,
        land=lambda df: df.write.mode("append").parquet(landing_dir),
        start=lambda: job(
            feeds.read_table_stream(spark, landing_dir, layout), checkpoint_dir
        ),
    )


def _backfill_responses(
    spark: SparkSession, data_dir: str, order: Column, job: _StreamingJob
) -> None:
    landing_dir = scratch_path(spark, "landing")
    checkpoint_dir = scratch_path(spark, "progress")
    backfill(
        read_table(spark, data_dir, API_RESPONSES),
        order,
        land=lambda df: restore.write_responses(df, landing_dir),
        start=lambda: job(
            feeds.read_response_stream(spark, landing_dir), checkpoint_dir
        ),
    )


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append live readings to an empty table as responses arrive, deduplicating by key."""
    warehouse = create_sandbox_warehouse(spark, data_dir)

    def start_query(responses: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return observations.append_readings(
            responses, warehouse.readings, warehouse.quarantine, checkpoint_dir
        )

    _backfill_responses(spark, data_dir, col("response_id"), start_query)
    return warehouse.readings.read()


def stream_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's latest temperature and humidity from responses that may arrive out of order."""
    table = create_sandbox_warehouse(spark, data_dir).table(schemas.CURRENT_READINGS)

    def start_query(responses: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return observations.track_current_readings(responses, table, checkpoint_dir)

    _backfill_responses(spark, data_dir, xxhash64("response_id"), start_query)
    return table.read()


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's daily mean temperature from readings that may arrive out of order."""
    table = create_sandbox_warehouse(spark, data_dir).table(schemas.DAILY_MEANS)

    def start_query(readings: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return daily.track_daily_means(readings, table, checkpoint_dir)

    _backfill_table(
        spark, data_dir, SENSOR_DATA, xxhash64(*SENSOR_DATA.key), start_query
    )
    return table.read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served forecasts with incoming readings, and flag days with an absolute error above 2 degrees."""
    table = create_sandbox_warehouse(spark, data_dir).table(schemas.FORECAST_ERRORS)
    served_forecasts = read_table(spark, data_dir, schemas.DAILY_FORECASTS)

    def start_query(readings: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return daily.track_forecast_errors(
            readings, served_forecasts, table, checkpoint_dir
        )

    _backfill_table(
        spark, data_dir, SENSOR_DATA, xxhash64(*SENSOR_DATA.key), start_query
    )
    return table.read()


def stream_sensor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain range-checked daily means from complete log files that may arrive out of order."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    table = warehouse.table(schemas.LOG_DAYS)

    def start_query(lines: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return daily.track_daily_log_means(
            lines, warehouse.table(schemas.LOG_INSTANTS), table, checkpoint_dir
        )

    _backfill_table(
        spark, data_dir, SENSOR_LOG_LINES, xxhash64("city", "file_name"), start_query
    )
    return table.read()


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a three-day forecast from each production model whenever a daily window closes for its city."""
    table = create_sandbox_warehouse(spark, data_dir).table(schemas.LIVE_FORECASTS)
    models = registry.get_production_models(
        *read_tables(spark, data_dir, schemas.MODEL_VERSIONS, schemas.MODEL_PROMOTIONS)
    )

    def start_query(readings: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        return forecasts.start_forecast_stream(readings, models, table, checkpoint_dir)

    _backfill_table(
        spark,
        data_dir,
        SENSOR_DATA,
        unix_date(to_date("ts")) + hour("ts") / 24,
        start_query,
    )
    return table.read()
