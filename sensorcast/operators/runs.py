"""Build and query the run log, which passes validated model orders to the training job."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    inline,
    lit,
    map_entries,
    map_filter,
    max_by,
    md5,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from sensorcast.functions.text import format_order, parse_order
from sensorcast.functions.values import finite_or_null, timestamp_ntz_literal
from sensorcast.operators.trials import FAILED, PASSED, WON_BY_GAIN
from sensorcast.settings import CITY_TEMPERATURE, Model

# Experiment names and their run names.
VALIDATION = "validation"
VALIDATION_RUN = "Current_vs_New"
PRODUCTION = "production"
PRODUCTION_RUN = "Production_Build"


def run_id(experiment: str, run_key: Column, model: Model = CITY_TEMPERATURE) -> Column:
    """Hash the arguments and the row's city into a 32-digit hex id that is stable across reruns."""
    scope = experiment if model.is_default else f"{model.name}/{experiment}"
    return md5(concat_ws("|", lit(scope), run_key.cast("string"), "city"))


def filter_by_run_timestamp(
    df: DataFrame, experiment: str, run_ts: datetime, model: Model = CITY_TEMPERATURE
) -> DataFrame:
    """Return the runs or versions written by the job with timestamp ``run_ts``."""
    return df.filter(
        col("run_id") == run_id(experiment, timestamp_ntz_literal(run_ts), model)
    )


def param(name: str) -> Column:
    return try_element_at("params", lit(name))


def _build_non_null_map(**entries: Column) -> Column:
    map_args = (arg for name, value in entries.items() for arg in (lit(name), value))
    return map_filter(create_map(*map_args), lambda _, value: value.isNotNull())


def _build_runs(
    df: DataFrame,
    experiment: str,
    run_name: str,
    start_time: datetime,
    is_finished: Column,
    **map_cols: Column,
) -> DataFrame:
    return df.select(
        "run_id",
        "city",
        lit(experiment).alias("experiment"),
        lit(run_name).alias("run_name"),
        timestamp_ntz_literal(start_time).alias("start_time"),
        when(is_finished, "FINISHED").otherwise("FAILED").alias("run_status"),
        *(expr.alias(name) for name, expr in map_cols.items()),
    )


def build_validation_runs(decisions: DataFrame, start_time: datetime) -> DataFrame:
    """Build a run per trial decision with a ``run_id``. Only passing runs log orders, so only those can be trained."""
    passed = col("quality_check") == PASSED
    params = _build_non_null_map(
        quality_check=when(
            col("quality_check").isin(PASSED, FAILED), col("quality_check")
        ),
        winner=when(passed, col("winner")),
        best_order=col("best_order"),
        best_seasonal_order=col("best_seasonal_order"),
    )
    metrics = _build_non_null_map(
        check_mae=col("check_mae"), val_mae=when(passed, col("val_mae"))
    )
    return _build_runs(
        decisions,
        VALIDATION,
        VALIDATION_RUN,
        start_time,
        passed,
        params=params,
        metrics=metrics,
    )


def build_production_runs(fitted_models: DataFrame, start_time: datetime) -> DataFrame:
    """Build a run per fitted model with a ``run_id``."""
    params = _build_non_null_map(
        order=format_order("arima_order"), seasonal_order=format_order("seasonal_order")
    )
    metrics = _build_non_null_map(aic=col("aic"))
    return _build_runs(
        fitted_models,
        PRODUCTION,
        PRODUCTION_RUN,
        start_time,
        lit(True),
        params=params,
        metrics=metrics,
    )


def explode_run_entries(runs: DataFrame) -> DataFrame:
    """Explode params and metrics into one row per ``entry``, with its ``param_value`` or ``metric_value``."""

    def build_entries(map_col: str, is_param: bool) -> Column:
        def build_entry(pair):
            return struct(
                pair.key.alias("entry"),
                (pair.value if is_param else lit(None).cast("string")).alias(
                    "param_value"
                ),
                (lit(None).cast("double") if is_param else pair.value).alias(
                    "metric_value"
                ),
            )

        return transform(map_entries(map_col), build_entry)

    entries = concat(
        build_entries("params", is_param=True), build_entries("metrics", is_param=False)
    )
    return runs.select("*", inline(entries)).drop("params", "metrics")


def validations(runs: DataFrame) -> DataFrame:
    """Return validation runs with a ``position`` sort key: start time, then run id as a tiebreaker."""
    return runs.filter(col("experiment") == VALIDATION).withColumn(
        "position", struct("start_time", "run_id")
    )


def with_validated_orders(cities: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` and orders of each city's latest validation, and an ``outcome`` (ok, no_orders or no_run).

    There is no fallback to older runs: a failed quality gate must block training rather than reuse stale orders.
    """
    run_struct = struct(
        "run_id",
        param("best_order").alias("order"),
        param("best_seasonal_order").alias("seasonal"),
    )
    latest_runs = (
        validations(runs)
        .groupBy("city")
        .agg(max_by(run_struct, "position").alias("run"))
    )
    order = parse_order("run.order", 3)
    seasonal_order = parse_order("run.seasonal", 4)
    has_orders = order.isNotNull() & seasonal_order.isNotNull()
    return cities.join(latest_runs, "city", "left").select(
        *cities.columns,
        when(has_orders, "ok")
        .when(col("run").isNull(), "no_run")
        .otherwise("no_orders")
        .alias("outcome"),
        "run.run_id",
        when(has_orders, order).alias("arima_order"),
        when(has_orders, seasonal_order).alias("seasonal_order"),
    )


def summarise_validations(runs: DataFrame) -> DataFrame:
    """Summarise each city's validation outcomes, model order changes and runs since the last pass.

    The last passing run is joined back on both city and day to avoid skew when one city has most of the runs.
    """
    validation_runs = validations(runs).select(
        "city",
        "position",
        to_date("start_time").alias("day"),
        (param("quality_check") == PASSED).alias("passed"),
        (param("quality_check") == FAILED).alias("failed"),
        (param("winner") == WON_BY_GAIN).alias("replaced"),
        finite_or_null(try_element_at("metrics", lit("val_mae"))).alias("val_mae"),
    )
    passed = col("passed")
    position = col("position")
    last_pass = col("last_pass")
    daily_last_passes = validation_runs.groupBy("city", "day").agg(
        F.max(when(passed, position)).alias("last_pass")
    )
    last_passes = daily_last_passes.withColumn(
        "last_pass", F.max(last_pass).over(Window.partitionBy("city"))
    )
    return (
        validation_runs.join(last_passes, ["city", "day"])
        .groupBy("city")
        .agg(
            count("*").alias("n_runs"),
            count_if(passed).alias("n_passed"),
            count_if("failed").alias("n_failed"),
            (count("*") - count_if(passed) - count_if("failed")).alias("n_unfinished"),
            count_if(passed & col("replaced")).alias("n_replaced"),
            count_if(last_pass.isNull() | (position > last_pass)).alias(
                "runs_since_pass"
            ),
            F.max(last_pass.start_time).alias("last_passed_at"),
            F.max(when(position == last_pass, col("val_mae"))).alias("last_val_mae"),
            F.min(when(passed, col("val_mae"))).alias("best_val_mae"),
        )
    )
