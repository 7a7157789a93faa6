"""Run the load jobs against a sandbox copy of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators.readings import READING_KEY
from sensorcast.plans import loading
from sensorcast.runtime import broadcast_if_small
from sensorcast.sources.schemas import (
    API_RESPONSES,
    DAILY_SERIES,
    GAP_FILL_FILES,
    READING_EXPORTS,
    SENSOR_DATA,
    SENSOR_LOG_LINES,
)
from sensorcast.sources.snapshot import read_table, create_sandbox_warehouse


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor logs as cleaned, gap-filled daily rows; ``loaded`` is false for cities with a key conflict.

    ``sensorcast load-history`` runs the same job on directories of log files.
    """
    table = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    return loading.load_history(
        read_table(spark, data_dir, SENSOR_LOG_LINES), table
    ).rows


def load_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gap-fill files, all-or-nothing per file, and return the appended readings.

    ``sensorcast load-gap-fill`` runs the same job on CSV files.
    """
    table = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    return loading.load_gap_fill(
        read_table(spark, data_dir, GAP_FILL_FILES), table
    ).rows


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid API responses, skipping existing keys, and return the appended readings.

    ``sensorcast load-observations`` runs the same job on a landing directory.
    """
    table = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    return loading.load_observations(
        read_table(spark, data_dir, API_RESPONSES), table
    ).rows


def import_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import other sites' exports, all-or-nothing per export except for replays, and return the appended readings.

    ``sensorcast import-readings`` runs the same job on a Parquet directory.
    """
    table = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    return loading.import_readings(
        read_table(spark, data_dir, READING_EXPORTS), table
    ).rows


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that contain no valid reading, and return each with its rejection reason."""
    quarantine = create_sandbox_warehouse(spark, data_dir).quarantine
    result = loading.quarantine_responses(
        read_table(spark, data_dir, API_RESPONSES), quarantine
    )
    return result.rows.select(
        "response_id", "city", "received_at", "http_status", "reason"
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds, skipping only rows whose key already exists, and return the full table."""
    feed_dfs = (
        read_table(spark, data_dir, feed)
        for feed in (SENSOR_LOG_LINES, GAP_FILL_FILES, API_RESPONSES)
    )
    return loading.merge_feeds(
        *feed_dfs,
        create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    ).rows


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected responses into the stored readings, and return the full table with each row's ``change``."""
    table = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA]).readings
    changes = loading.upsert_responses(
        read_table(spark, data_dir, API_RESPONSES), table
    ).rows
    joined = table.read().join(
        broadcast_if_small(changes.select(*READING_KEY, "change")), READING_KEY, "left"
    )
    return joined.select(*SENSOR_DATA.columns, "change").fillna({"change": "unchanged"})


def refresh_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily series, refresh it incrementally from API responses, and return the upserted days."""
    warehouse = create_sandbox_warehouse(spark, data_dir, copy=[SENSOR_DATA])
    tables = warehouse.readings, warehouse.table(DAILY_SERIES)
    loading.build_series(*tables)
    changes = loading.refresh_series(
        read_table(spark, data_dir, API_RESPONSES), *tables
    ).rows
    return changes.select(
        "city", "day", "temperature", "is_imputed", "old_temperature", "change"
    )
