"""End-to-end pipeline for all cities: load the feeds, validate, train, forecast and refresh the dashboard.

A cycle is identified by its timestamp, which determines its run ids and forecast batch. Each step is
idempotent for that timestamp and writes a completion marker to the warehouse's ``_cycles`` folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from sensorcast.functions.values import timestamp_ntz_literal
from sensorcast.operators import registry, runs, series, serving, trials
from sensorcast.operators.registry import VERSION_KEY
from sensorcast.plans import dashboard, forecasting, loading, training, validation
from sensorcast.plans.results import JobResult, log
from sensorcast.runtime import materialize, run_concurrently
from sensorcast.settings import Model
from sensorcast.sources import files
from sensorcast.sources.warehouse import Warehouse

SKIPPED = "SKIPPED"
_RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"
_LAST_STEP = "dashboard"


@dataclass(frozen=True)
class FeedFolders:
    """Input folders for the feeds, using the layout described in ``sensorcast.sources.feeds``."""

    logs: str
    gap_fill: str
    responses: str

    @classmethod
    def under(cls, root: str) -> "FeedFolders":
        return cls(f"{root}/logs", f"{root}/gap_fill", f"{root}/responses")


def _find_interrupted_run(
    spark: SparkSession, runs_folder: str, last_step: str
) -> datetime | None:
    """Return the timestamp of the latest run in ``runs_folder`` if it has no ``last_step`` marker, else None."""
    for latest_run in files.list_folder(spark, runs_folder)[-1:]:
        if not files.exists(spark, f"{runs_folder}/{latest_run}/{last_step}"):
            return datetime.strptime(latest_run, _RUN_TIMESTAMP_FORMAT)
    return None


def _read_validation_runs(warehouse: Warehouse, now: datetime) -> DataFrame:
    return runs.filter_by_run_timestamp(
        warehouse.runs.read(), runs.VALIDATION, now, warehouse.model
    )


def run_cycle(
    warehouse: Warehouse, folders: FeedFolders, now: datetime | None = None
) -> JobResult:
    """Run the cycle for timestamp ``now``. By default, resume the last cycle if interrupted, or start a new one.

    Only cities that pass this cycle's validation are trained; the others keep their current model.
    """
    spark, table = warehouse.spark, warehouse.readings
    now = (
        now
        or _find_interrupted_run(spark, f"{warehouse.root}/_cycles", _LAST_STEP)
        or datetime.now()
    )

    @cache
    def get_packed_series() -> DataFrame:
        return validation.load_packed_series(warehouse)

    steps = {
        "history": lambda: loading.load_history(folders.logs, table),
        "gap_fill": lambda: loading.load_gap_fill(folders.gap_fill, table),
        "observations": lambda: loading.load_observations(
            folders.responses, table, warehouse.quarantine
        ),
        "validation": lambda: validation.validate(
            warehouse, now, packed=get_packed_series()
        ),
        "training": lambda: training.train(
            warehouse, now, _read_validation_runs(warehouse, now), get_packed_series()
        ),
        "forecast": lambda: forecasting.forecast(warehouse, now),
        _LAST_STEP: lambda: dashboard.refresh(warehouse),
    }
    marker_folder = f"{warehouse.root}/_cycles/{now:{_RUN_TIMESTAMP_FORMAT}}"
    completed_steps = files.list_folder(spark, marker_folder)
    for name, step in steps.items():
        if name in completed_steps:
            log.info("cycle %s: %s was done already", now, name)
        else:
            step()
            files.make_folder(spark, f"{marker_folder}/{name}")
    summary = materialize(_summarise_cycle(warehouse, get_packed_series(), now))
    return validation.build_trial_result("cycle", summary, summary)


def _summarise_cycle(
    warehouse: Warehouse, packed: DataFrame, now: datetime
) -> DataFrame:
    """Summarise the decisions and forecasts of the latest cycle, run at ``now``, per city with temperature data."""
    versions = warehouse.versions.read()
    promotions = warehouse.promotions.read()
    quality_check = coalesce(runs.param("quality_check"), lit(trials.ERROR))
    batch = warehouse.forecasts.read(now.date(), now.date()).filter(
        col("created_at") == timestamp_ntz_literal(now)
    )
    daily_forecasts = batch.withColumnRenamed("forecast_date", "day")

    def get_production_versions(promotion_log: DataFrame, alias: str) -> DataFrame:
        return registry.get_production_models(versions, promotion_log).select(
            "city", col("version_no").alias(alias)
        )

    summary_parts = [
        _read_validation_runs(warehouse, now).select(
            "city", quality_check.alias("quality_check")
        ),
        get_production_versions(
            validation.get_prior_promotions(warehouse, now), "old_version"
        ),
        get_production_versions(promotions, "serving_version"),
        daily_forecasts.groupBy("city").agg(
            series.collect_ordered_by_day(f"predicted_{warehouse.model.value}").alias(
                "forecasts"
            )
        ),
    ]
    return _build_series_summary(packed, summary_parts)


def _build_series_summary(
    packed: DataFrame, summary_parts: Sequence[DataFrame]
) -> DataFrame:
    summary = packed.select("city", "n_days", "last_day")
    for part in summary_parts:
        summary = summary.join(part, "city", "left")
    return summary.fillna({"quality_check": SKIPPED})


def _run_model(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Validate, train and forecast the warehouse's model; per series, what was decided and what is served."""
    model = warehouse.model
    packed = validation.load_packed_series(warehouse)
    decisions = validation.validate(warehouse, now, packed=packed).rows
    training.train(warehouse, now, _read_validation_runs(warehouse, now), packed)
    forecasting.forecast(warehouse, now)

    def get_winning_order(suffix: str) -> Column:
        is_retained = col("winner") == trials.RETAINED
        return when(is_retained, col(f"current_{suffix}")).otherwise(
            col(f"new_{suffix}")
        )

    order_columns = get_winning_order("order").alias("arima_order"), get_winning_order(
        "seasonal"
    ).alias("seasonal_order")
    production_models = registry.get_production_models(
        warehouse.versions.read(), warehouse.promotions.read()
    )
    latest_batch = serving.get_latest_forecast_batch(
        warehouse.forecasts.read(now.date()), value=model.value
    )
    forecasts_by_city = latest_batch.withColumnRenamed("forecast_date", "day").groupBy(
        "city"
    )
    summary_parts = [
        decisions.select(
            "city", *order_columns, "val_mae", "check_mae", "quality_check"
        ),
        production_models.select(*VERSION_KEY, "coef", "last_values", "last_errors"),
        forecasts_by_city.agg(
            series.collect_ordered_by_day(f"predicted_{model.value}").alias("forecasts")
        ),
    ]
    summary = _build_series_summary(packed, summary_parts).withColumnRenamed(
        "city", "series"
    )
    return summary.select(lit(model.name).alias("model_name"), "*")


def run_models(
    warehouse: Warehouse, models: Sequence[Model], now: datetime | None = None
) -> JobResult:
    """Run validation, training and forecasting for each model. A failed quality gate or fit affects only its series.

    If ``now`` is omitted and the last run was interrupted, that run is retried and writes only its missing output.
    """
    if not models or len({model.name for model in models}) < len(models):
        raise ValueError("Name at least one model, and each only once.")
    spark = warehouse.spark
    runs_folder = f"{warehouse.root}/_model_runs"
    now = now or _find_interrupted_run(spark, runs_folder, "served") or datetime.now()
    files.make_folder(
        spark, marker_folder := f"{runs_folder}/{now:{_RUN_TIMESTAMP_FORMAT}}"
    )
    summaries = run_concurrently(
        spark,
        *(partial(_run_model, warehouse.for_model(model), now) for model in models),
    )
    summary = materialize(reduce(DataFrame.unionByName, summaries))
    files.make_folder(spark, f"{marker_folder}/served")
    return validation.build_trial_result("run models", summary, summary)
