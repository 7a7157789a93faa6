"""Update fitted models with new observations, without refitting, and forecast from the updated state.

A model is a row with ``arima_order, seasonal_order, coef`` and the state ``last_day, last_values,
last_errors``. Daily values not yet applied are stored in its ``new_values`` array column, oldest first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    weekday,
    when,
)

from sensorcast.functions.arrays import dot
from sensorcast.functions.sarima import (
    update_errors,
    rolling_origin_forecasts,
    forecast_path,
    impulse_response,
    lag_weights,
)
from sensorcast.functions.values import with_pushdown_barrier, denoise
from sensorcast.operators.series import (
    interpolate_from_previous,
    collect_ordered_by_day,
    observed,
    with_previous_observation,
)
from sensorcast.runtime import repartition_for_parallelism
from sensorcast.settings import CITY_KEY, FORECAST_HORIZON

# Half-width of a 95% prediction interval, in standard errors.
Z_95 = 1.96


def get_catch_up_days(
    models: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    salted: bool = False,
) -> DataFrame:
    """Return ``keys, version_no, day, value, n_readings`` for the days of data after each model's ``last_day``.

    Gaps are linearly interpolated. A gap right after ``last_day`` is anchored on that day's readings after
    midnight, falling back to the latest value in the model state. Readings are aggregated by day before the
    join, and those older than every model are filtered at the scan. Set ``salted`` to salt the join key by
    weekday, which reduces skew when a series has a large number of models.
    """
    model_states = models.select(
        *keys, "version_no", "last_day", col("last_values")[0].alias("remembered")
    )
    cutoff_ts = model_states.agg(F.min("last_day").cast("timestamp_ntz")).scalar()
    is_after_midnight = col("ts") > col("day").cast("timestamp_ntz")
    daily = (
        observed(readings.filter(col("ts") > cutoff_ts), value)
        .groupBy(*keys, "day")
        .agg(
            avg(value).alias("whole_day"),
            avg(when(is_after_midnight, col(value))).alias("rest_of_day"),
            count("*").alias("n_readings"),
        )
    )
    is_new = col("day") > col("last_day")
    daily_value = when(is_new, col("whole_day")).when(
        col("day") == col("last_day"), col("rest_of_day")
    )
    if salted:
        salted_states = model_states.withColumn(
            "weekday", explode(sequence(lit(0), lit(6)))
        )
        joined = daily.withColumn("weekday", weekday("day")).join(
            salted_states, [*keys, "weekday"]
        )
    else:
        joined = daily.join(model_states, list(keys))
    observations = joined.withColumn(value, daily_value).filter(col(value).isNotNull())
    lagged = (
        with_previous_observation(observations, [*keys, "version_no"], value)
        .withColumn("previous_day", coalesce("previous_day", "last_day"))
        .withColumn("previous_value", coalesce("previous_value", "remembered"))
    )
    return interpolate_from_previous(lagged.filter(is_new), value).select(
        *keys, "version_no", "day", value, "n_readings"
    )


def with_catch_up_days(
    models: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    salted: bool = False,
) -> DataFrame:
    """Add each model's ``new_values`` and ``filled_days``, the dates interpolated because they had no readings."""
    model_key = [*keys, "version_no"]
    array_exprs = {
        "new_values": collect_ordered_by_day(value),
        "filled_days": collect_list(when(col("n_readings") == 0, col("day"))),
    }
    by_model = get_catch_up_days(models, readings, keys, value, salted).groupBy(
        model_key
    )
    packed = models.join(
        by_model.agg(*(expr.alias(name) for name, expr in array_exprs.items())),
        model_key,
        "left",
    )
    return repartition_for_parallelism(packed, model_key).withColumns(
        {name: coalesce(name, array()) for name in array_exprs}
    )


def with_lag_weights(models: DataFrame) -> DataFrame:
    """Add the ``weights`` of the expanded lag polynomials, unless the column already exists."""
    return (
        models
        if "weights" in models.columns
        else models.select("*", with_pushdown_barrier(weights=lag_weights()))
    )


def with_state_history(models: DataFrame, all_errors: bool = True) -> DataFrame:
    """Apply ``new_values`` and add a ``history`` struct of new and stored ``values`` and ``errors``, newest first."""
    values = concat(reverse("new_values"), "last_values")
    errors = update_errors(
        col("weights"), values, col("last_errors"), size("new_values"), all_errors
    )
    history = struct(values.alias("values"), errors.alias("errors"))
    return with_lag_weights(models).select("*", with_pushdown_barrier(history=history))


def _state_after(n_days: Column) -> dict[str, Column]:
    """Return the state columns after the first ``n_days`` new values. Requires ``with_state_history``."""
    start_index = size("new_values") - n_days + 1
    errors = F.slice("history.errors", start_index, size("last_errors"))
    return {
        "days_absorbed": n_days,
        "last_day": date_add("last_day", n_days),
        "last_values": F.slice("history.values", start_index, size("last_values")),
        "last_errors": when(n_days > 0, transform(errors, denoise)).otherwise(errors),
    }


def roll_forward(models: DataFrame) -> DataFrame:
    """Update each model's state with all of its ``new_values`` and record their count in ``days_absorbed``."""
    updated_models = with_state_history(models, all_errors=False).withColumns(
        _state_after(size("new_values"))
    )
    return updated_models.drop("history", "new_values", "filled_days")


def roll_forward_to_run_days(models: DataFrame) -> DataFrame:
    """Return one row per ``run_day`` in each model's ``run_days``, with the model state as of that day.

    The state stops at the last observed day on or before ``run_day``, so trailing gaps are not interpolated.
    """

    def get_state_as_of(run_day: Column) -> Column:
        last_offset = array_max(
            F.filter("measured", lambda offset: offset <= datediff(run_day, "last_day"))
        )
        state_cols = (
            expr.alias(name) for name, expr in _state_after(last_offset).items()
        )
        return struct(run_day.alias("run_day"), *state_cols)

    imputed_offsets = transform("filled_days", lambda day: datediff(day, "last_day"))
    observed_offsets = array_except(
        sequence(lit(0), size("new_values")), imputed_offsets
    )
    replaced_cols = {
        "run_days",
        "new_values",
        "filled_days",
        "last_day",
        "last_values",
        "last_errors",
    }
    passthrough_cols = [
        name for name in with_lag_weights(models).columns if name not in replaced_cols
    ]
    models_with_history = with_state_history(models).select(
        "*", with_pushdown_barrier(measured=observed_offsets)
    )
    return models_with_history.select(
        *passthrough_cols, inline(transform("run_days", get_state_as_of))
    )


def forecast(models: DataFrame, steps: int = FORECAST_HORIZON) -> DataFrame:
    """Return one row per model and ``horizon``, with ``predicted`` and a ``forecast_date`` relative to ``last_day``."""
    predictions = forecast_path(
        col("weights"), col("last_values"), col("last_errors"), steps
    )
    return (
        with_lag_weights(models)
        .select(
            "*",
            posexplode(coalesce(predictions, lit([None] * steps))).alias(
                "horizon", "predicted"
            ),
        )
        .withColumn("horizon", col("horizon") + 1)
        .withColumn("forecast_date", date_add("last_day", "horizon"))
    )


def std_error() -> Column:
    """Compute the forecast standard error from the ``sigma2``, ``horizon`` and impulse ``response`` columns."""
    return sqrt(
        col("sigma2") * dot(F.slice("response", 1, col("horizon")), col("response"))
    )


def forecast_with_intervals(
    models: DataFrame, steps: int = FORECAST_HORIZON, z: float = Z_95
) -> DataFrame:
    """Run ``forecast`` and add ``std_error``, plus ``lower_bound`` and ``upper_bound`` at ``z`` standard errors."""
    models_with_response = with_lag_weights(models).withColumn(
        "response", impulse_response(col("weights"), steps)
    )
    margin = z * col("std_error")
    bounds = {
        "lower_bound": col("predicted") - margin,
        "upper_bound": col("predicted") + margin,
    }
    return (
        forecast(models_with_response, steps)
        .withColumn("std_error", std_error())
        .withColumns(bounds)
        .drop("response")
    )


def replay(models: DataFrame, steps: int = 1) -> DataFrame:
    """Run a rolling-origin backtest over ``new_values``, forecasting before each value is applied.

    Returns one row per new ``day`` and forecast ``horizon``, with the ``actual`` and ``predicted`` values.
    ``predicted`` is null for a model without coefficients. Each row includes its model's impulse ``response``.
    """

    def build_origin_rows(predictions: Column, origin_offset: Column) -> Column:
        def build_row(actual: Column, index: Column) -> Column:
            return struct(
                date_add("last_day", origin_offset + index + 1).alias("day"),
                actual.alias("actual"),
                (index + 1).alias("horizon"),
                predictions[index].alias("predicted"),
            )

        return transform(F.slice("new_values", origin_offset + 1, steps), build_row)

    history = col("history.values"), col("history.errors")
    forecast_paths = rolling_origin_forecasts(
        col("weights"), *history, size("new_values"), steps
    )
    return (
        with_state_history(models)
        .withColumn("response", impulse_response(col("weights"), steps))
        .select("*", inline(flatten(transform(forecast_paths, build_origin_rows))))
        .drop("history", "new_values", "last_values", "last_errors")
    )
