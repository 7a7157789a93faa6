"""Roll production models forward to the latest readings and forecast, without refitting or modifying them."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, to_date

from sensorcast.functions.values import timestamp_ntz_literal
from sensorcast.operators import registry, rolling, series
from sensorcast.operators.ordering import with_surrogate_ids
from sensorcast.operators.registry import VERSION_KEY
from sensorcast.plans.results import JobResult, finish
from sensorcast.runtime import materialize
from sensorcast.settings import FORECAST_LABEL, FORECAST_HORIZON
from sensorcast.sources.schemas import ROLLED_MODELS
from sensorcast.sources.warehouse import Warehouse


def _get_known_series(warehouse: Warehouse) -> DataFrame:
    """Return each series that has readings or a production model, with its model, if any, and ``newest_day`` of data."""
    model = warehouse.model
    last_days = series.with_series_name(
        warehouse.readings.last_days(model.keys), model.keys
    )
    latest_day_by_series = last_days.groupBy("city").agg(
        F.max(model.value).alias("newest_day")
    )
    models = registry.get_production_models(
        warehouse.versions.read(), warehouse.promotions.read()
    )
    return materialize(models.join(latest_day_by_series, "city", "full"))


def _load_catch_up_days(
    models: DataFrame, warehouse: Warehouse, salted: bool = False
) -> DataFrame:
    """Attach catch-up days, reading from the earliest stale ``last_day`` so inactive series do not widen the scan."""
    stale_models = models.filter(col("newest_day") > col("last_day"))
    readings = warehouse.readings.read(
        first_day=stale_models.agg(F.min("last_day")).first()[0] or date.max
    )
    series_readings = series.with_series_name(readings, warehouse.model.keys)
    return rolling.with_catch_up_days(
        models, series_readings, value=warehouse.model.value, salted=salted
    )


def _catch_up_models(known_series: DataFrame, warehouse: Warehouse) -> DataFrame:
    return rolling.roll_forward(
        _load_catch_up_days(known_series.dropna(subset=["version_no"]), warehouse)
    )


def _append_forecast_batches(
    models: DataFrame,
    batch_key: list[str],
    created_at: Column,
    warehouse: Warehouse,
    steps: int,
) -> DataFrame:
    """Forecast from each row of ``models``, identified by ``batch_key``, and append each batch atomically."""
    forecasts = rolling.forecast(models, steps).select(
        *batch_key,
        "horizon",
        "version_no",
        "days_absorbed",
        "forecast_date",
        col("predicted").alias(f"predicted_{warehouse.model.value}"),
        lit(FORECAST_LABEL).alias("model_version"),
        created_at.alias("created_at"),
    )
    forecasts_with_ids = with_surrogate_ids(
        forecasts, "id", warehouse.forecasts.read(), batch_key, ["horizon"]
    )
    rows = materialize(forecasts_with_ids.select("id", *forecasts.columns))
    warehouse.forecasts.append(rows, unit=batch_key)
    return rows


def forecast(
    warehouse: Warehouse, now: datetime | None = None, steps: int = FORECAST_HORIZON
) -> JobResult:
    """Append one forecast batch per city with timestamp ``now``, and return the appended rows.

    Each city's batch is written atomically, and a rerun with the same ``now`` appends only the missing batches.
    """
    now = now or datetime.now()
    known_series = _get_known_series(warehouse)
    existing_forecasts = warehouse.forecasts.read(now.date(), now.date()).filter(
        col("created_at") == timestamp_ntz_literal(now)
    )
    pending_models = _catch_up_models(known_series, warehouse).join(
        existing_forecasts, "city", "left_anti"
    )
    batch = _append_forecast_batches(
        pending_models, ["city"], timestamp_ntz_literal(now), warehouse, steps
    )
    cities_without_model = known_series.filter(col("version_no").isNull()).select(
        "city"
    )
    return finish(
        "forecast",
        batch,
        {"cities_without_model": cities_without_model},
        forecasts=batch,
    )


def backfill(warehouse: Warehouse, steps: int = FORECAST_HORIZON) -> JobResult:
    """Backfill the forecast batch for each missed daily run, and return the appended rows.

    A day between a city's first promotion and last reading is missed if no batch was created on it. Its batch uses
    that day's production version and readings through the end of the day, and is timestamped 23:59:59. The day is
    skipped if that version is missing or was trained on later data. Each version is rolled forward in a single pass.
    """
    model = warehouse.model
    observations = series.observed(
        series.with_series_name(warehouse.readings.read(), model.keys), model.value
    )
    end_days = observations.groupBy("city").agg(F.max("day").alias("end_day"))
    completed_runs = (
        warehouse.forecasts.read()
        .select("city", to_date("created_at").alias("run_day"))
        .distinct()
    )
    versions = warehouse.versions.read()
    missed_runs = materialize(
        registry.get_production_versions_by_day(warehouse.promotions.read(), end_days)
        .join(completed_runs, ["city", "run_day"], "left_anti")
        .join(versions.select(*VERSION_KEY, "last_day"), VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            "run_day",
            expr("(last_day <= run_day) IS TRUE").alias("has_model"),
        )
    )
    run_day_aggs = collect_list("run_day").alias("run_days"), F.max("run_day").alias(
        "newest_day"
    )
    models = versions.join(
        missed_runs.filter("has_model").groupBy(VERSION_KEY).agg(*run_day_aggs),
        VERSION_KEY,
    )
    end_of_day = expr(
        "CAST(run_day AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND"
    )
    model_snapshots = rolling.roll_forward_to_run_days(
        _load_catch_up_days(materialize(models), warehouse, salted=True)
    )
    batches = _append_forecast_batches(
        model_snapshots, ["city", "run_day"], end_of_day, warehouse, steps
    )
    skipped_runs = missed_runs.filter("NOT has_model").drop("has_model")
    return finish(
        "backfill forecasts",
        batches,
        {"days_without_model": skipped_runs},
        forecasts=batches,
    )


def save_rolled_models(warehouse: Warehouse) -> JobResult:
    """Save the production models' current states to a separate table, for forecasting or rolling forward later."""
    table = warehouse.table(ROLLED_MODELS)
    table.replace(_catch_up_models(_get_known_series(warehouse), warehouse))
    rolled_models = table.read()
    return finish(
        "roll models forward",
        rolled_models,
        models_advanced=rolled_models.filter(col("days_absorbed") > 0),
    )
