"""Refit models on all data using the validated orders, then register them and promote them to production."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sensorcast.functions.values import timestamp_ntz_literal
from sensorcast.operators import fitting, registry, runs, series
from sensorcast.operators.ordering import with_surrogate_ids
from sensorcast.operators.registry import VERSION_KEY
from sensorcast.plans.results import JobResult, finish
from sensorcast.plans.validation import load_packed_series
from sensorcast.runtime import materialize
from sensorcast.settings import MIN_DAYS
from sensorcast.sources.warehouse import StoredTable, Warehouse


def promote(
    versions: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Promote each ``city, version_no`` to production, which archives the city's previous production model.

    A promotion is a single appended row, so a city never has two production models or loses its only one.
    """
    timestamped_versions = versions.select(
        *VERSION_KEY, timestamp_ntz_literal(now or datetime.now()).alias("promoted_at")
    )
    promotion_log = warehouse.promotions.read()
    promotions = materialize(
        with_surrogate_ids(
            timestamped_versions,
            "promotion_id",
            promotion_log,
            ["city"],
            ["version_no"],
        )
    )
    warehouse.promotions.append(promotions)
    return promotions


def roll_back_to_version(
    warehouse: Warehouse, city: str, version_no: int, now: datetime | None = None
) -> JobResult:
    """Manually roll back a city's production model to a registered version."""
    version = warehouse.versions.read().filter(
        (col("city") == city) & (col("version_no") == version_no)
    )
    if version.isEmpty():
        raise LookupError(f"{city!r} has no version {version_no}.")
    promotions = promote(version, warehouse, now)
    return finish("return to version", promotions, models_promoted=promotions)


def train(
    warehouse: Warehouse,
    now: datetime | None = None,
    validation_runs: DataFrame | None = None,
    packed: DataFrame | None = None,
) -> JobResult:
    """Fit each city's full series using its latest validated orders, then log, register and promote the model.

    A city with no validated orders or a failed fit keeps its model. Rerunning with the same ``now`` completes an
    interrupted run. ``validation_runs`` restricts the runs considered, and ``packed`` avoids rebuilding the series.
    """
    now = now or datetime.now()
    versions = warehouse.versions.read()
    promotions = warehouse.promotions.read()
    packed = load_packed_series(warehouse) if packed is None else packed
    run_log = warehouse.runs.read() if validation_runs is None else validation_runs
    fits = fitting.fit_models(runs.with_validated_orders(packed, run_log))

    fit_succeeded = col("loglik").isNotNull()
    outcome = (
        when(fit_succeeded, "promoted")
        .when(col("outcome") == "ok", "fit_failed")
        .otherwise(col("outcome"))
    )
    fit_columns = ["version_no", "coef", "sigma2", "loglik", "aic"]
    results = materialize(
        fits.withColumn(
            "run_id",
            runs.run_id(runs.PRODUCTION, timestamp_ntz_literal(now), warehouse.model),
        )
        .join(versions.select(*VERSION_KEY, "run_id"), ["city", "run_id"], "left")
        .join(registry.get_next_version_numbers(versions, promotions), "city", "left")
        .withColumn("version_no", coalesce("version_no", "next_version", lit(1)))
        .withColumns(
            {
                "outcome": outcome,
                **{name: when(fit_succeeded, col(name)) for name in fit_columns},
            }
        )
    )

    trained_models = results.filter(fit_succeeded)
    warehouse.runs.append_absent(runs.build_production_runs(trained_models, now))
    warehouse.versions.append_absent(
        trained_models.withColumn("registered_at", timestamp_ntz_literal(now))
    )
    promote(trained_models.join(promotions, VERSION_KEY, "left_anti"), warehouse, now)
    summary = results.select(
        "city",
        "n_days",
        "last_day",
        "outcome",
        "arima_order",
        "seasonal_order",
        *fit_columns,
    )
    return finish(
        "train",
        summary,
        {"cities_not_trained": summary.filter(~fit_succeeded)},
        models_promoted=summary.filter(fit_succeeded),
    )


def resume_promotions(warehouse: Warehouse, now: datetime | None = None) -> JobResult:
    """Promote versions that an interrupted training run registered but never promoted; rollbacks are preserved."""
    promotion_statuses = materialize(
        registry.get_pending_promotions(
            warehouse.versions.read(), warehouse.promotions.read()
        )
    )
    new_promotions = promote(
        promotion_statuses.filter("promoted").withColumnRenamed(
            "newest_version", "version_no"
        ),
        warehouse,
        now,
    )
    summary = promotion_statuses.join(
        new_promotions.select("city", "promotion_id"), "city", "left"
    )
    return finish("resume promotions", summary, models_promoted=new_promotions)


def fit_and_store(
    readings: DataFrame,
    table: StoredTable,
    order: Sequence[int],
    seasonal_order: Sequence[int],
    min_days: int = MIN_DAYS,
) -> JobResult:
    """Fit a model per city with the given orders and store successful fits for forecasting, bypassing the registry."""
    packed = series.pack_series(series.daily_series(readings), min_days=min_days)
    fits = fitting.fit_models(fitting.with_orders(packed, order, seasonal_order))
    fits = materialize(fits.withColumn("fitted", col("loglik").isNotNull()))
    table.replace(fits.filter("fitted"))
    failed_fits = fits.filter(~col("fitted")).select("city", "n_days")
    return finish(
        "fit models",
        fits,
        {"failed_fits": failed_fits},
        models_stored=fits.filter("fitted"),
    )
