"""Closed-form statistics and benchmarks for every temperature series that is long enough to model."""

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import backtests, diagnostics, series
from sensorcast.queries.daily import daily_temperature_series
from sensorcast.settings import MIN_DAYS


def _load_split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.split_chronologically(daily_temperature_series(spark, data_dir))


def _load_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pack_series(
        daily_temperature_series(spark, data_dir), min_days=MIN_DAYS
    )


def choose_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the differencing order for each city's training set using repeated KPSS tests at the 5% level."""
    return diagnostics.differencing_tests(
        series.hold_out_test_days(_load_packed_series(spark, data_dir))
    )


def choose_seasonal_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each city's training set needs weekly differencing using the OCSB test at the 5% level."""
    return diagnostics.seasonal_differencing_tests(
        series.hold_out_test_days(_load_packed_series(spark, data_dir))
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of each city's first-differenced series for lags up to 14 days."""
    return diagnostics.correlogram(_load_packed_series(spark, data_dir))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, weekly seasonality and remainder, and compute its seasonal strength."""
    return diagnostics.decompose_weekly(_load_split_series(spark, data_dir))


def baseline_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for the three differencing-only baselines that a fitted model should outperform."""
    return backtests.evaluate_baselines(_load_split_series(spark, data_dir))


def refit_versus_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of ARIMA(1, 1, 0) with frozen coefficients against daily refitting."""
    return backtests.compare_frozen_to_refitted(_load_split_series(spark, data_dir))


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one autoregressive model on all cities' training data and backtest it on each city."""
    return backtests.fit_pooled_autoregression(_load_split_series(spark, data_dir))
