"""Build the dashboard datasets using only stored readings and forecasts.

Each is a top-N query per key with a small N. Spark applies the limit within each input partition before
the shuffle, so a city with most of the readings does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank, row_number

from sensorcast.functions.values import format_day, format_measurement
from sensorcast.settings import CITY_KEY, HISTORY_ROWS, PREVIEW_ROWS

# Chart legend labels.
HISTORY_TRACE = "Historical Data"
FORECAST_TRACE = "Forecast"


def get_latest_readings(
    readings: DataFrame, keys: Sequence[str] = CITY_KEY, n: int = HISTORY_ROWS
) -> DataFrame:
    """Return the latest ``n`` rows (not days) per key, ranked by ``recency``; ``in_preview`` flags the first few."""
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("ts")))
    ranked = readings.select(
        *keys, recency.alias("recency"), "ts", "temperature", "humidity"
    )
    return ranked.filter(col("recency") <= n).withColumn(
        "in_preview", col("recency") <= PREVIEW_ROWS
    )


def get_latest_forecast_batch(
    forecasts: DataFrame, keys: Sequence[str] = CITY_KEY, value: str = "temperature"
) -> DataFrame:
    """Return each key's forecasts with the latest ``created_at``, even if stale, numbered by date in ``ordinal``."""
    series_window = Window.partitionBy(*keys)
    latest_batch = forecasts.withColumn(
        "age", rank().over(series_window.orderBy(desc("created_at")))
    ).filter(col("age") == 1)
    ordinal = row_number().over(series_window.orderBy("forecast_date", "id"))
    return latest_batch.select(
        "id",
        *keys,
        ordinal.alias("ordinal"),
        "forecast_date",
        f"predicted_{value}",
        "created_at",
    )


def build_chart_data(
    history: DataFrame, forecast_batch: DataFrame, keys: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Union ``get_latest_readings`` and ``get_latest_forecast_batch`` rows on one time axis, labelled by ``trace``."""
    actuals = history.select(
        *keys, lit(HISTORY_TRACE).alias("trace"), "ts", "temperature"
    )
    predictions = forecast_batch.select(
        *keys,
        lit(FORECAST_TRACE).alias("trace"),
        col("forecast_date").cast("timestamp_ntz").alias("ts"),
        col("predicted_temperature").alias("temperature"),
        col("id").alias("forecast_id"),
    )
    return actuals.unionByName(predictions, allowMissingColumns=True)


def build_headline_metrics(
    history: DataFrame, forecast_batch: DataFrame, keys: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Return the current temperature and next forecast per key, with display labels. Either may be null."""
    current_reading = history.filter(col("recency") == 1).select(
        *keys,
        format_day("ts").alias("current_day"),
        col("temperature").alias("current_temperature"),
        format_measurement("temperature").alias("current_label"),
    )
    next_forecast = forecast_batch.filter(col("ordinal") == 1).select(
        *keys,
        col("forecast_date").alias("next_date"),
        col("predicted_temperature").alias("next_temperature"),
        format_measurement("predicted_temperature").alias("next_label"),
    )
    return current_reading.join(next_forecast, list(keys), "full")
