"""Out-of-sample backtests of fitted models and naive baselines."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from sensorcast.functions.text import format_order
from sensorcast.functions.values import denoise
from sensorcast.operators import fitting, rolling
from sensorcast.operators.series import day_ordered_window
from sensorcast.operators.trials import CHALLENGER, INCUMBENT, evaluate_quality_gate
from sensorcast.runtime import materialize
from sensorcast.settings import (
    CITY_KEY,
    FORECAST_HORIZON,
    MIN_VARIANCE,
    NOISE_TOLERANCE,
    RECENT_MAE_DAYS,
    SEASONAL_PERIOD,
)


def _is_test() -> Column:
    return col("split") == "test"


def walk_forward(holdout_df: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Fit each row's ARIMA orders once on its training days, then predict and update the state for each test day."""
    return rolling.replay(fitting.fit_models(holdout_df, keys))


def backtest_challenger_and_incumbent(
    holdout_df: DataFrame, incumbents: DataFrame, keys: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Run a walk-forward backtest per series for newly searched ARIMA orders and the incumbent's orders, if any.

    The incumbent is refitted from its orders, because its stored coefficients would leak the test data.
    """

    def build_candidate(name: str) -> Column:
        return struct(lit(name).alias("candidate"), "arima_order", "seasonal_order")

    with_incumbent = holdout_df.join(
        incumbents.select(*keys, build_candidate(INCUMBENT).alias("incumbent")),
        list(keys),
        "left",
    )
    exploded_candidates = inline(
        array_compact(array("incumbent", build_candidate(CHALLENGER)))
    )
    candidates = fitting.search_orders(with_incumbent, keys).select(
        *holdout_df.columns, exploded_candidates
    )
    models = fitting.fit_without_repartition(candidates).withColumns(
        {
            "order_text": format_order("arima_order"),
            "seasonal_text": format_order("seasonal_order"),
        }
    )
    predictions = rolling.replay(models).withColumnsRenamed(
        {"day": "test_day", "n_days": "series_days"}
    )
    candidate_cols = "candidate", "order_text", "seasonal_text"
    return predictions.select(
        *keys, "series_days", *candidate_cols, "test_day", "actual", "predicted"
    )


def _forecast_since_training(
    models: DataFrame, readings: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Return the forecasts that frozen models would have made for the observed days since they were trained."""
    forecasts = rolling.replay(
        rolling.with_catch_up_days(models, readings, keys, salted=True), steps
    )
    return forecasts.filter(~array_contains("filled_days", col("day")))


def frozen_accuracy(
    models: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    steps: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute ``mae`` and ``rmse`` per model and horizon over the days since training, excluding imputed days."""
    error = col("predicted") - col("actual")
    return (
        _forecast_since_training(models, readings, keys, steps)
        .groupBy(*keys, "version_no", "horizon")
        .agg(
            count("*").cast("int").alias("n_scored"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def interval_hits(
    models: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    steps: int = FORECAST_HORIZON,
) -> DataFrame:
    """Compute 95% prediction interval ``coverage`` and ``width`` per model and horizon over the days since training."""
    forecasts = _forecast_since_training(models, readings, keys, steps).withColumn(
        "margin", rolling.Z_95 * rolling.std_error()
    )
    is_covered = (
        F.abs(col("predicted") - col("actual")) <= col("margin") + NOISE_TOLERANCE
    )
    return forecasts.groupBy(*keys, "version_no", "horizon").agg(
        count("*").cast("int").alias("n_scored"),
        (count_if(is_covered) / count("*")).alias("coverage"),
        (2 * F.max("margin")).alias("width"),
    )


def evaluate_baselines(
    split_df: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    period: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Score the three differencing-only baselines (daily, weekly and both) and apply the quality gate."""
    previous_day, previous_week, previous_week_and_day = (
        F.lag(value, lag).over(day_ordered_window(keys))
        for lag in (1, period, period + 1)
    )
    baselines = {
        "previous_day": previous_day,
        "previous_week": previous_week,
        "day_and_week": previous_day + previous_week - previous_week_and_day,
    }
    is_recent = col("day_no") > col("n_days") - RECENT_MAE_DAYS

    def score_baseline(baseline: str) -> Column:
        abs_error = denoise(F.abs(col(value) - col(baseline)))
        error_metrics = avg(abs_error).alias("mae"), avg(
            when(is_recent, abs_error)
        ).alias("recent_mae")
        return struct(
            lit(baseline).alias("baseline"),
            count("*").cast("int").alias("n_test"),
            *error_metrics,
        )

    scored = (
        split_df.withColumns(baselines)
        .filter(_is_test())
        .groupBy(*keys)
        .agg(array(*map(score_baseline, baselines)).alias("scores"))
    )
    return scored.select(*keys, inline("scores")).withColumn(
        "quality_check", evaluate_quality_gate(F.round("recent_mae", 9))
    )


def _with_lagged_differences(
    split_df: DataFrame, keys: Sequence[str], value: str, lags: int
) -> DataFrame:
    """Add ``z0`` to ``z<lags>``: the first differences of ``value`` at lags 0 through ``lags``."""
    levels = [
        col(value),
        *(
            F.lag(value, lag).over(day_ordered_window(keys))
            for lag in range(1, lags + 2)
        ),
    ]
    lagged = split_df.select(
        *keys,
        "day",
        "split",
        *(level.alias(f"y{lag}") for lag, level in enumerate(levels)),
    )
    differences = (
        (col(f"y{lag}") - col(f"y{lag + 1}")).alias(f"z{lag}")
        for lag in range(lags + 1)
    )
    return lagged.select(*keys, "day", "split", *differences)


def compare_frozen_to_refitted(
    split_df: DataFrame, keys: Sequence[str] = CITY_KEY, value: str = "temperature"
) -> DataFrame:
    """Backtest an ARIMA(1, 1, 0) model fitted once against the same model refitted every day.

    The least-squares coefficient is a ratio of two sums, so cumulative sums give all the refits in one pass.
    """
    diff, lagged_diff = col("z0"), col("z1")
    history_window = day_ordered_window(keys).rowsBetween(Window.unboundedPreceding, -1)

    def estimate_coef(sum_fn) -> Column:
        sum_squares = sum_fn(lagged_diff * lagged_diff)
        return when(
            sum_squares >= MIN_VARIANCE, sum_fn(diff * lagged_diff) / sum_squares
        ).otherwise(0.0)

    def compute_test_mae(coef_col: str) -> Column:
        return avg(when(_is_test(), F.abs(diff - col(coef_col) * lagged_diff)))

    fitted = _with_lagged_differences(split_df, keys, value, lags=1).withColumns(
        {
            "frozen": estimate_coef(
                lambda term: F.sum(when(~_is_test(), term)).over(history_window)
            ),
            "refit": estimate_coef(lambda term: F.sum(term).over(history_window)),
        }
    )
    return fitted.groupBy(*keys).agg(
        count_if(_is_test()).cast("int").alias("n_test"),
        max_by("frozen", "day").alias("frozen_coef"),
        compute_test_mae("frozen").alias("frozen_mae"),
        compute_test_mae("refit").alias("refit_mae"),
        estimate_coef(F.sum).alias("final_coef"),
    )


def fit_pooled_autoregression(
    split_df: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    lags: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Fit one autoregression on the first differences of all series' training days, and score it per series.

    Executors sum the cross-products; only that ``lags`` by ``lags + 1`` matrix is collected and solved on the driver.
    """
    differenced = materialize(
        _with_lagged_differences(split_df, keys, value, lags).filter(
            col(f"z{lags}").isNotNull()
        )
    )
    diffs = [col(f"z{lag}") for lag in range(lags + 1)]
    cross_products = (
        differenced.filter(~_is_test())
        .agg(*(F.sum(left * right) for left in diffs[1:] for right in diffs))
        .first()
    )
    moments = np.array([total or 0.0 for total in cross_products]).reshape(
        lags, lags + 1
    )
    coef = np.linalg.lstsq(moments[:, 1:], moments[:, 0], rcond=MIN_VARIANCE)[
        0
    ].tolist()
    predicted_diff = sum(weight * diff for weight, diff in zip(coef, diffs[1:]))
    return (
        differenced.filter(_is_test())
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_test"),
            lit(coef).alias("coef"),
            avg(F.abs(diffs[0] - predicted_diff)).alias("pooled_mae"),
            avg(F.abs(diffs[0])).alias("naive_mae"),
        )
    )
