"""Read-only profiling and data quality queries for feeds pending ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorcast.operators import gap_files, logs, network, readings, responses, series
from sensorcast.runtime import materialize
from sensorcast.settings import GAP_FILL_SOURCE, LIVE_SOURCE
from sensorcast.sources.schemas import (
    API_RESPONSES,
    GAP_FILL_FILES,
    SENSOR_DATA,
    SENSOR_LOG_LINES,
)
from sensorcast.sources.snapshot import open_read_only_table, read_table


def _load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.extract_measurements(read_table(spark, data_dir, SENSOR_LOG_LINES))


def _load_gap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        gap_files.parse_records(read_table(spark, data_dir, GAP_FILL_FILES))
    )


def _load_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(read_table(spark, data_dir, API_RESPONSES))


def parse_sensor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines with valid timestamps into typed rows, keeping the file name and line number for lineage."""
    lines = logs.extract_timestamped_lines(
        read_table(spark, data_dir, SENSOR_LOG_LINES)
    )
    return lines.select("city", "file_name", "line_no", "ts", "value_type", "value")


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the history load reads each file, with counts of dropped lines by reason."""
    return logs.audit_files(read_table(spark, data_dir, SENSOR_LOG_LINES))


def copied_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that duplicate another file's measurements, causing double counting in the means."""
    return logs.find_duplicate_files(read_table(spark, data_dir, SENSOR_LOG_LINES))


def pivot_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot measurements to one row per city and timestamp, before range checks and daily aggregation."""
    return logs.pivot_metrics(_load_measurements(spark, data_dir))


def daily_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with out-of-range raw values and report whether the load masks the day or keeps its skewed mean."""
    return logs.find_days_with_spikes(_load_measurements(spark, data_dir))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range values, days with stuck readings and reporting gaps per device and metric."""
    return network.device_health(_load_measurements(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of raw values per city and metric, for setting local range limits."""
    return network.value_quantiles(_load_measurements(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active devices and cities per day and per month."""
    return network.coverage(_load_measurements(spark, data_dir))


def gap_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each gap-fill file independently and report its rejection reason, if any."""
    records = _load_gap_records(spark, data_dir)
    return gap_files.validate_files(
        records, open_read_only_table(spark, data_dir, SENSOR_DATA).matching(records)
    ).drop("file_name")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the live feed per city and day: failed requests, invalid responses, redeliveries and maximum delay."""
    return responses.summarise_daily_health(_load_classified_responses(spark, data_dir))


def reading_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys on which the waiting feeds collide with the warehouse, with each other or with themselves."""
    records = _load_gap_records(spark, data_dir)
    valid_responses = responses.valid(_load_classified_responses(spark, data_dir))
    return readings.find_key_conflicts(
        {
            "n_stored": read_table(spark, data_dir, SENSOR_DATA),
            "n_history": logs.history_keys(_load_measurements(spark, data_dir)),
            "n_gap": gap_files.readable_records(records),
            "n_live": valid_responses.select(
                "response_id", *readings.READING_KEY
            ).distinct(),
        }
    )


def gap_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each temperature gap the readable gap-fill files cover and what is still missing."""
    gaps = series.gaps(series.daily_means(read_table(spark, data_dir, SENSOR_DATA)))
    return series.compute_gap_coverage(
        gaps,
        series.observed(gap_files.readable_records(_load_gap_records(spark, data_dir))),
    )


def suspect_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and pending temperatures likely in Fahrenheit or kelvin; gap-fill and live loads skip range checks."""
    gap_fill_readings = readings.conform_to_schema(
        gap_files.readable_records(_load_gap_records(spark, data_dir)), GAP_FILL_SOURCE
    )
    live_readings = readings.conform_to_schema(
        responses.valid(_load_classified_responses(spark, data_dir)).distinct(),
        LIVE_SOURCE,
    )
    stored_readings = read_table(spark, data_dir, SENSOR_DATA).withColumn(
        "stored", lit(True)
    )
    all_readings = stored_readings.unionByName(
        gap_fill_readings.unionByName(live_readings).withColumn("stored", lit(False))
    )
    return readings.find_implausible_temperatures(
        all_readings, ["city", "source", "stored"]
    )
