"""Queries that roll forward, forecast with and evaluate registered models without refitting their coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorcast.operators import (
    accuracy,
    backtests,
    diagnostics,
    registry,
    rolling,
    series,
)
from sensorcast.plans import forecasting
from sensorcast.settings import MIN_DAYS
from sensorcast.sources.schemas import (
    DAILY_FORECASTS,
    MODEL_PROMOTIONS,
    MODEL_VERSIONS,
    SENSOR_DATA,
)
from sensorcast.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)

_MODEL_INPUTS = (SENSOR_DATA, MODEL_VERSIONS, MODEL_PROMOTIONS)


def _load_models_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = registry.get_production_models(
        *read_tables(spark, data_dir, MODEL_VERSIONS, MODEL_PROMOTIONS)
    )
    return models, read_table(spark, data_dir, SENSOR_DATA)


def catch_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily temperatures after each production model's last observed day."""
    new_days = rolling.get_catch_up_days(*_load_models_and_readings(spark, data_dir))
    return new_days.select("city", "day", "version_no", "temperature", "n_readings")


def roll_models_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each production model's state with new observations, without refitting, and save it."""
    result = forecasting.save_rolled_models(
        create_sandbox_warehouse(spark, data_dir, borrow=_MODEL_INPUTS)
    )
    return result.rows.select(
        "city", "version_no", "days_absorbed", "last_day", "last_values", "last_errors"
    )


def generate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll every production model forward, forecast three days ahead, then store and return the batch."""
    return forecasting.forecast(
        create_sandbox_warehouse(
            spark, data_dir, copy=[DAILY_FORECASTS], borrow=_MODEL_INPUTS
        )
    ).rows


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the forecast batches for missed daily runs, each as of its run date."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, copy=[DAILY_FORECASTS], borrow=_MODEL_INPUTS
    )
    return forecasting.backfill(warehouse).rows.drop("model_version")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current three-day forecast with 95% prediction intervals."""
    rolled_models = rolling.roll_forward(
        rolling.with_catch_up_days(*_load_models_and_readings(spark, data_dir))
    )
    predicted = col("predicted").alias("predicted_temperature")
    intervals = rolling.forecast_with_intervals(rolled_models)
    return intervals.select(
        "city",
        "horizon",
        "forecast_date",
        predicted,
        "std_error",
        "lower_bound",
        "upper_bound",
    )


def forecast_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three days ahead from each registered version's stored state and join the actuals."""
    versions, readings = read_tables(spark, data_dir, MODEL_VERSIONS, SENSOR_DATA)
    forecasts = rolling.forecast(versions).withColumnRenamed(
        "predicted", "predicted_temperature"
    )
    joined = accuracy.with_actuals(forecasts, series.daily_means(readings))
    return joined.select(
        "city",
        "version_no",
        "horizon",
        "forecast_date",
        "predicted_temperature",
        "actual",
    )


def multi_step_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered version's out-of-sample accuracy at the one-, two- and three-day horizons."""
    return backtests.frozen_accuracy(
        *read_tables(spark, data_dir, MODEL_VERSIONS, SENSOR_DATA)
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample coverage of each production model's 95% prediction intervals."""
    return backtests.interval_hits(*_load_models_and_readings(spark, data_dir))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each production model's one-step residuals for bias, excess variance and autocorrelation."""
    models, readings = _load_models_and_readings(spark, data_dir)
    return diagnostics.check_residuals(
        series.pack_series(series.daily_series(readings), min_days=MIN_DAYS), models
    )
