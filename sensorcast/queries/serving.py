"""Dashboard queries and accuracy metrics for served forecasts."""

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import accuracy, series, serving
from sensorcast.plans import dashboard
from sensorcast.runtime import materialize
from sensorcast.sources.schemas import DAILY_FORECASTS, MODEL_PROMOTIONS, SENSOR_DATA
from sensorcast.sources.snapshot import read_table, create_sandbox_warehouse


def _load_forecasts_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, DAILY_FORECASTS), series.daily_means(
        read_table(spark, data_dir, SENSOR_DATA)
    )


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's tables, and return each city's current temperature and next forecast."""
    inputs = read_table(spark, data_dir, SENSOR_DATA), read_table(
        spark, data_dir, DAILY_FORECASTS
    )
    return dashboard.publish(*inputs, create_sandbox_warehouse(spark, data_dir)).rows


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest 90 readings, with the latest 10 flagged for the preview."""
    return serving.get_latest_readings(read_table(spark, data_dir, SENSOR_DATA))


def latest_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most recently created forecast batch."""
    return serving.get_latest_forecast_batch(
        read_table(spark, data_dir, DAILY_FORECASTS)
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each city's recent readings and latest forecast into one time series for the chart."""
    return serving.build_chart_data(
        latest_readings(spark, data_dir), latest_forecast_batch(spark, data_dir)
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored forecast to the observed mean temperature for its forecast date."""
    forecasts, actuals = _load_forecasts_and_actuals(spark, data_dir)
    joined = accuracy.with_actuals(accuracy.with_horizon(forecasts), actuals)
    value_columns = "predicted_temperature", "actual", "n_readings", "error"
    return joined.select("id", "city", "forecast_date", "horizon", *value_columns)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each city's served forecasts at the one-, two- and three-day horizons."""
    return accuracy.accuracy_by_horizon(*_load_forecasts_and_actuals(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skill of served forecasts against a persistence baseline, per city and horizon."""
    forecasts, actuals = _load_forecasts_and_actuals(spark, data_dir)
    return accuracy.skill(forecasts, materialize(actuals))


def forecast_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a city's live next-day forecasts would have failed the quality gate."""
    return accuracy.alert_periods(*_load_forecasts_and_actuals(spark, data_dir))


def accuracy_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy over the forecasts made while it was in production."""
    return accuracy.accuracy_by_version(
        *_load_forecasts_and_actuals(spark, data_dir),
        read_table(spark, data_dir, MODEL_PROMOTIONS)
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical uncertainty bands as approximate quantiles of all forecast errors per month and horizon."""
    return accuracy.error_bands(*_load_forecasts_and_actuals(spark, data_dir))
