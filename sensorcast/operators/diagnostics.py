"""Stationarity, autocorrelation, seasonality and residual diagnostics for daily series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    col,
    count,
    greatest,
    lit,
    posexplode,
    reverse,
    size,
    try_divide,
    var_pop,
    when,
)

from sensorcast.functions.arrays import changes, dot, drop, mean
from sensorcast.functions.sarima import state_length
from sensorcast.functions.statistics import (
    autocorrelations,
    kpss_differences,
    ljung_box,
    ocsb_critical,
    ocsb_differences,
    partial_autocorrelations,
)
from sensorcast.functions.values import with_pushdown_barrier, denoise
from sensorcast.operators.rolling import with_state_history
from sensorcast.operators.series import day_ordered_window
from sensorcast.runtime import repartition_for_parallelism
from sensorcast.settings import CITY_KEY, MIN_VARIANCE, SEASONAL_PERIOD

DEFAULT_MAX_LAG = 14


def differencing_tests(packed: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Return the order of differencing each series needs to be stationary according to the KPSS test."""
    kpss_test = with_pushdown_barrier(test=kpss_differences(col("values")))
    results = repartition_for_parallelism(packed, keys).select(
        *keys, size("values").alias("n_train"), kpss_test
    )
    return results.select(*keys, "n_train", "test.*")


def seasonal_differencing_tests(
    packed: DataFrame, keys: Sequence[str] = CITY_KEY, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Test whether each series needs seasonal differencing, i.e. its OCSB statistic exceeds the critical value."""
    ocsb_test = with_pushdown_barrier(test=ocsb_differences(col("values"), period))
    results = repartition_for_parallelism(packed, keys).select(
        *keys, size("values").alias("n_train"), ocsb_test
    )
    return results.select(
        *keys, "n_train", "test.*", lit(ocsb_critical(period)).alias("critical_value")
    )


def correlogram(
    packed: DataFrame, keys: Sequence[str] = CITY_KEY, max_lag: int = DEFAULT_MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation ``acf`` and partial autocorrelation ``pacf`` of the first differences, per lag."""
    acf = with_pushdown_barrier(acf=autocorrelations(col("changes"), max_lag))
    differenced = repartition_for_parallelism(packed, keys).select(
        *keys, "n_days", with_pushdown_barrier(changes=changes(col("values")))
    )
    correlations = differenced.select(*keys, "n_days", acf).withColumn(
        "pacf", partial_autocorrelations(col("acf"))
    )
    per_lag = correlations.select(
        *keys, "n_days", posexplode(arrays_zip("acf", "pacf")).alias("index", "at_lag")
    )
    lag = col("index") + 1
    return per_lag.select(
        *keys,
        lag.alias("lag_days"),
        (col("n_days") - 1 - lag).alias("n_pairs"),
        "at_lag.*"
    )


def decompose_weekly(
    series: DataFrame, keys: Sequence[str] = CITY_KEY, value_col: str = "temperature"
) -> DataFrame:
    """Decompose gap-free series into a seven-day ``trend``, a ``weekly`` seasonal component and a ``remainder``.

    ``strength`` is the fraction of the detrended variance explained by the seasonal component, from 0 to 1.
    """
    week_window = day_ordered_window(keys).rowsBetween(-3, 3)
    series_window = Window.partitionBy(*keys)
    with_trend = series.withColumn(
        "trend",
        when(count("*").over(week_window) == 7, avg(value_col).over(week_window)),
    )
    detrended = col(value_col) - col("trend")
    weekday = F.weekday("day")
    profile = array(
        *(avg(when(weekday == day, detrended)).over(series_window) for day in range(7))
    )
    profile_mean = sum(col("profile")[day] for day in range(7)) / 7
    decomposed = (
        with_trend.withColumn("profile", profile)
        .withColumn("weekly", col("profile")[weekday] - profile_mean)
        .withColumn("remainder", detrended - col("weekly"))
        .withColumns(
            {
                "left": var_pop("remainder").over(series_window),
                "before": var_pop(detrended).over(series_window),
            }
        )
    )
    strength = when(
        col("before") >= MIN_VARIANCE,
        greatest(lit(0.0), 1 - col("left") / col("before")),
    )
    components = (
        denoise(name).alias(name)
        for name in (value_col, "trend", "weekly", "remainder")
    )
    return decomposed.select(
        *keys, "day", *components, denoise(strength).alias("strength")
    )


def check_residuals(
    packed: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    max_lag: int = DEFAULT_MAX_LAG,
) -> DataFrame:
    """Apply each model to its full series and check the residuals for bias, variance and autocorrelation."""
    n_state_values = state_length()
    joined = packed.select(*keys, "values").join(models.drop("last_values"), list(keys))
    with_initial_state = repartition_for_parallelism(joined, keys).withColumns(
        {
            "last_values": reverse(F.slice("values", 1, n_state_values)),
            "last_errors": array_repeat(lit(0.0), size("last_errors")),
            "new_values": drop(col("values"), n_state_values),
        }
    )
    errors = col("errors")
    residuals = with_state_history(with_initial_state).withColumn(
        "errors", F.slice("history.errors", 1, size("new_values"))
    )
    variance_ratio = when(
        col("sigma2") > 0, try_divide(dot(errors, errors), size(errors)) / col("sigma2")
    )
    test_stats = {
        "bias": mean(errors),
        "variance_ratio": variance_ratio,
        "ljung_box": ljung_box(errors, max_lag),
    }
    results = residuals.select(
        *keys,
        "version_no",
        size(errors).alias("n_errors"),
        with_pushdown_barrier(**test_stats)
    )
    return results.withColumns({name: denoise(name) for name in test_stats})
