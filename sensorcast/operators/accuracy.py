"""Accuracy metrics for served forecasts. Actuals are daily means of observed readings, never imputed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    date_sub,
    datediff,
    lead,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from sensorcast.functions.values import finite_or_null, is_finite
from sensorcast.operators.ordering import asof_join_max
from sensorcast.settings import MAX_RECENT_MAE, NOISE_TOLERANCE, RECENT_MAE_DAYS

# Quantiles of the error bands. This sketch accuracy bounds their relative rank error at 0.1%.
BANDS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
BAND_ACCURACY = 1000


def with_horizon(forecasts: DataFrame) -> DataFrame:
    """Add ``horizon``, starting at 1 on the earliest date of each batch (rows sharing a city and ``created_at``).

    A batch holds only the few days forecast by one run, so window partitions stay small regardless of batch count.
    """
    first_date = F.min("forecast_date").over(Window.partitionBy("city", "created_at"))
    return forecasts.withColumn("horizon", datediff("forecast_date", first_date) + 1)


def get_latest_forecasts(
    forecasts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest forecast per city, date and ``extra_keys``, even if its prediction is invalid."""
    latest = F.max(struct("created_at", "id", "predicted_temperature")).alias("newest")
    group_keys = ["city", "forecast_date", *extra_keys]
    return forecasts.groupBy(group_keys).agg(latest).select(*group_keys, "newest.*")


def with_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``actual`` and ``n_readings`` from daily means, and ``error`` where prediction and actual are finite."""
    renames = {"day": "forecast_date", "temperature": "actual"}
    actuals = daily.select("city", *renames, "n_readings").withColumnsRenamed(renames)
    return forecasts.join(actuals, ["city", "forecast_date"], "left").withColumns(
        {
            "n_readings": zeroifnull("n_readings"),
            "error": finite_or_null("predicted_temperature") - finite_or_null("actual"),
        }
    )


def _score_forecasts(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    return with_actuals(forecasts, daily).filter(
        is_finite("predicted_temperature") & col("actual").isNotNull()
    )


def accuracy_by_horizon(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute ``bias``, ``mae`` and ``rmse`` per city and horizon, using the latest forecast for each date."""
    error = col("error")
    return (
        _score_forecasts(
            get_latest_forecasts(with_horizon(forecasts), ["horizon"]), daily
        )
        .groupBy("city", "horizon")
        .agg(
            count("*").alias("n_scored"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def skill(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare served forecasts per city and horizon to a persistence baseline that repeats the origin day's value.

    ``skill`` is the relative reduction in MAE; a negative value means the model is worse than the baseline.
    """
    origins = daily.select(
        "city", col("day").alias("origin"), col("temperature").alias("persisted")
    )
    scored = _score_forecasts(
        get_latest_forecasts(with_horizon(forecasts), ["horizon"]), daily
    )
    mae = avg(F.abs("error"))
    persistence_mae = avg(F.abs(col("persisted") - col("actual")))
    return (
        scored.withColumn("origin", date_sub("forecast_date", "horizon"))
        .join(origins, ["city", "origin"])
        .groupBy("city", "horizon")
        .agg(
            count("*").alias("n_scored"),
            mae.alias("mae"),
            persistence_mae.alias("persistence_mae"),
            when(persistence_mae > NOISE_TOLERANCE, 1 - mae / persistence_mae).alias(
                "skill"
            ),
        )
    )


def accuracy_by_version(
    forecasts: DataFrame, daily: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute each model version's accuracy over batches created while it was in production (0 means no version)."""
    batches = (
        with_actuals(forecasts, daily)
        .groupBy("city", col("created_at").alias("at"))
        .agg(
            count("*").alias("n_forecasts"),
            count("error").alias("n_scored"),
            F.sum(F.abs("error")).alias("absolute"),
            F.sum("error").alias("signed"),
        )
    )
    serving_version = struct("promotion_id", "version_no").alias("serving")
    promotion_log = promotions.select(
        "city", col("promoted_at").alias("at"), serving_version
    )
    return (
        asof_join_max(batches, promotion_log, ["city"], "at", "serving")
        .groupBy("city", zeroifnull("serving.version_no").alias("version_no"))
        .agg(
            count("*").alias("n_batches"),
            F.sum("n_forecasts").alias("n_forecasts"),
            F.sum("n_scored").alias("n_scored"),
            try_divide(F.sum("absolute"), F.sum("n_scored")).alias("mae"),
            try_divide(F.sum("signed"), F.sum("n_scored")).alias("bias"),
        )
    )


def alert_periods(
    forecasts: DataFrame,
    daily: DataFrame,
    max_mae: float = MAX_RECENT_MAE,
    recent_days: int = RECENT_MAE_DAYS,
) -> DataFrame:
    """Return the periods of consecutive scored dates on which a city's rolling next-day MAE fails the quality gate."""
    next_day_forecasts = get_latest_forecasts(
        with_horizon(forecasts).filter(col("horizon") == 1)
    )
    date_window = Window.partitionBy("city").orderBy("forecast_date")
    scored = _score_forecasts(next_day_forecasts, daily).withColumns(
        {
            "position": row_number().over(date_window),
            "recent_mae": avg(F.abs("error")).over(
                date_window.rowsBetween(1 - recent_days, 0)
            ),
            "is_last": lead("forecast_date").over(date_window).isNull(),
        }
    )
    failing = scored.filter(
        (col("position") >= recent_days) & (col("recent_mae") > max_mae)
    )
    periods = failing.withColumn(
        "period", col("position") - row_number().over(date_window)
    ).groupBy("city", "period")
    return periods.agg(
        F.min("forecast_date").alias("first_day"),
        F.max("forecast_date").alias("last_day"),
        count("*").cast("int").alias("n_days"),
        F.max("recent_mae").alias("worst_mae"),
        bool_or("is_last").alias("ongoing"),
    ).drop("period")


def error_bands(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute approximate error quantiles per month and horizon across all cities, using mergeable sketches."""
    month = trunc("forecast_date", "month").alias("month_start")
    groups = _score_forecasts(with_horizon(forecasts), daily).groupBy(month, "horizon")
    quantiles = percentile_approx("error", list(BANDS.values()), BAND_ACCURACY)
    return groups.agg(
        count("*").alias("n_errors"),
        *(quantiles[i].alias(name) for i, name in enumerate(BANDS))
    )


def daily_forecast_errors(
    daily: DataFrame, forecasts: DataFrame, max_error: float = MAX_RECENT_MAE
) -> DataFrame:
    """Return the ``abs_error`` of each day's latest forecast, with ``alert`` set if it exceeds ``max_error``."""
    abs_error = F.abs("error")
    return _score_forecasts(get_latest_forecasts(forecasts), daily).select(
        "city",
        col("forecast_date").alias("day"),
        col("id").alias("forecast_id"),
        "predicted_temperature",
        "actual",
        "n_readings",
        abs_error.alias("abs_error"),
        (abs_error > max_error).alias("alert"),
    )
