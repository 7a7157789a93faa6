"""Daily aggregations of stored readings: time series, gaps, imputation and climate."""

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import cleaning, climate, network, readings, series
from sensorcast.plans import validation
from sensorcast.sources.schemas import EVENTS, SENSOR_DATA
from sensorcast.sources.snapshot import read_table


def daily_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input series: daily mean temperature per city, with missing days interpolated."""
    return series.daily_series(read_table(spark, data_dir, SENSOR_DATA))


def keyed_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of event values for each user and event type."""
    events = read_table(spark, data_dir, EVENTS)
    return series.daily_series(
        events, keys=["user_id", "event_type"], value="value", time="ts"
    )


def pooled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single gap-filled daily temperature series pooled across all cities."""
    return series.build_pooled_series(read_table(spark, data_dir, SENSOR_DATA))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series of at least 50 days into train (first 80%) and test sets, and report shorter series."""
    return validation.split_series(read_table(spark, data_dir, SENSOR_DATA)).rows


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each city's temperature history that gap-fill files need to cover."""
    return series.gaps(series.daily_means(read_table(spark, data_dir, SENSOR_DATA)))


def impute_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the history load's range check and imputation to all stored metrics, recording each value's method."""
    daily_means = series.compute_daily_metric_means(
        read_table(spark, data_dir, SENSOR_DATA)
    )
    return cleaning.unpivot_imputed_metrics(cleaning.clean_days(daily_means))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts, time range and completeness per city and source."""
    return readings.summarise_sources(read_table(spark, data_dir, SENSOR_DATA))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily means between each pair of sources on overlapping days."""
    return network.source_differences(read_table(spark, data_dir, SENSOR_DATA))


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly weather and air quality per city, with a year-over-year comparison."""
    return climate.monthly_summary(read_table(spark, data_dir, SENSOR_DATA))


def annual_season_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the annual temperature cycle and long-term trend for each city with at least a year of in-range days."""
    return climate.fit_annual_cycle(read_table(spark, data_dir, SENSOR_DATA))


def wet_dry_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's days into dry and wet regimes by humidity and report each regime's mean temperature."""
    return climate.cluster_humidity_regimes(read_table(spark, data_dir, SENSOR_DATA))
