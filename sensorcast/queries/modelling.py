"""Queries that fit seasonal ARIMA models, from a single fixed-order fit to the full forecasting cycle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from sensorcast.operators import backtests, fitting, registry, series
from sensorcast.plans import cycle, training, validation
from sensorcast.queries.daily import daily_temperature_series
from sensorcast.runtime import scratch_path, run_concurrently
from sensorcast.settings import (
    CITY_HUMIDITY,
    MIN_DAYS,
    NETWORK_TEMPERATURE,
    SEASONAL_PERIOD,
)
from sensorcast.sources import restore, schemas
from sensorcast.sources.schemas import (
    DAILY_FORECASTS,
    MODEL_PROMOTIONS,
    MODEL_VERSIONS,
    SENSOR_DATA,
    TRACKING_RUNS,
)
from sensorcast.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)

_REGISTRY = (MODEL_VERSIONS, MODEL_PROMOTIONS)


def _load_holdout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hold_out_test_days(
        series.pack_series(daily_temperature_series(spark, data_dir), min_days=MIN_DAYS)
    )


def fit_sarima_models(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[int] = (1, 1, 1),
    seasonal_order: Sequence[int] = (1, 0, 0, SEASONAL_PERIOD),
) -> DataFrame:
    """Fit and store a model with the given orders per city, and return its leading coefficients and fit statistics."""
    table = create_sandbox_warehouse(spark, data_dir).table(schemas.FITTED_MODELS)
    fits = training.fit_and_store(
        read_table(spark, data_dir, SENSOR_DATA), table, order, seasonal_order
    ).rows
    p, _, q = order
    coef_slices = {
        "ar": (1, p),
        "ma": (p + 1, q),
        "seasonal_ar": (p + q + 1, seasonal_order[0]),
    }
    stats = {
        name: get(F.slice("coef", *coef_slice), 0)
        for name, coef_slice in coef_slices.items()
    }
    stats |= {name: col(name) for name in ("sigma2", "loglik", "aic")}
    fitted_stats = (
        when(col("fitted"), stat).alias(name) for name, stat in stats.items()
    )
    return fits.select("city", "n_days", "last_day", "fitted", *fitted_stats)


def search_sarima_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stepwise order search on each city's training set; return all candidates and mark the selected one."""
    return fitting.search_trace(
        fitting.search_orders(_load_holdout_series(spark, data_dir))
    )


def rank_order_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all 16 (p, 1, q) orders to each city's training set and rank them by AIC and BIC."""
    return fitting.rank_grid(_load_holdout_series(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's production orders on its training set, then run a walk-forward backtest on its test set."""
    models = registry.get_production_models(*read_tables(spark, data_dir, *_REGISTRY))
    orders = models.select(*registry.VERSION_KEY, "arima_order", "seasonal_order")
    predictions = backtests.walk_forward(
        _load_holdout_series(spark, data_dir).join(orders, "city")
    )
    return predictions.select(
        "city", "day", "version_no", "actual", "coef", "predicted"
    )


def forecast_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select orders, fit a seasonal model and generate forecasts for every metric of every city."""
    keys = ["city", "metric"]
    daily_means = series.compute_valid_daily_means(
        read_table(spark, data_dir, SENSOR_DATA)
    )
    daily_series = series.interpolate_missing_days(
        daily_means, keys, "value", counts=()
    )
    return fitting.search_and_forecast(
        series.pack_series(daily_series, keys, "value", MIN_DAYS), keys
    )


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest production against newly selected orders, apply the quality gate to each winner and log the runs."""
    return validation.validate(
        create_sandbox_warehouse(
            spark, data_dir, copy=[TRACKING_RUNS], borrow=[SENSOR_DATA, *_REGISTRY]
        )
    ).rows


def train_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each city's latest validated orders on its full history, then register and promote the model."""
    return training.train(
        create_sandbox_warehouse(
            spark, data_dir, copy=[TRACKING_RUNS, *_REGISTRY], borrow=[SENSOR_DATA]
        )
    ).rows


def run_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the network-wide temperature and per-city humidity models end to end, from validation to serving.

    They are registered in a copy of the city temperature model registry. Use ``sensorcast run-model`` for other models.
    """
    warehouse = create_sandbox_warehouse(
        spark, data_dir, copy=[TRACKING_RUNS, *_REGISTRY], borrow=[SENSOR_DATA]
    )
    return cycle.run_models(warehouse, [NETWORK_TEMPERATURE, CITY_HUMIDITY]).rows


def run_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the snapshot into a warehouse and feed directories, then run the full forecasting cycle."""
    feed_dirs = cycle.FeedFolders.under(scratch_path(spark, "feeds"))
    warehouse, *_ = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(
            spark,
            data_dir,
            copy=[SENSOR_DATA, DAILY_FORECASTS, TRACKING_RUNS, *_REGISTRY],
        ),
        lambda: restore.write_log_folder(
            read_table(spark, data_dir, schemas.SENSOR_LOG_LINES),
            feed_dirs.logs,
            "snappy",
        ),
        lambda: restore.write_gap_folder(
            read_table(spark, data_dir, schemas.GAP_FILL_FILES), feed_dirs.gap_fill
        ),
        lambda: restore.write_responses(
            read_table(spark, data_dir, schemas.API_RESPONSES), feed_dirs.responses
        ),
    )
    return cycle.run_cycle(warehouse, feed_dirs).rows
