"""Publish the small tables that a dashboard reads, so that it never waits for the warehouse or a model."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from sensorcast.operators import serving
from sensorcast.operators.readings import READING_KEY
from sensorcast.plans.results import JobResult, finish
from sensorcast.runtime import materialize, run_concurrently
from sensorcast.sources import files, schemas
from sensorcast.sources.warehouse import StoredTable, Warehouse


def publish(
    readings: DataFrame, forecasts: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Overwrite the dashboard tables with each city's latest readings, preview, forecast batch and headline metrics."""

    def publish_table(layout: schemas.Layout, df: DataFrame) -> DataFrame:
        table = warehouse.table(layout)
        table.replace(df)
        return table.read()

    latest_readings, latest_batch = run_concurrently(
        warehouse.spark,
        lambda: publish_table(
            schemas.DASHBOARD_READINGS, serving.get_latest_readings(readings)
        ),
        lambda: publish_table(
            schemas.DASHBOARD_FORECASTS, serving.get_latest_forecast_batch(forecasts)
        ),
    )
    headline_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_table(
            schemas.DASHBOARD_HEADLINES,
            serving.build_headline_metrics(latest_readings, latest_batch),
        ),
        lambda: publish_table(
            schemas.DASHBOARD_PREVIEW, latest_readings.filter("in_preview")
        ),
    )
    return finish("refresh dashboard", headline_metrics, cities_served=headline_metrics)


def _processed_files_table(warehouse: Warehouse) -> StoredTable:
    """Return the checkpoint table that lists the readings files processed as of the last refresh."""
    layout = schemas.Layout("dashboard_inputs", "uri string", key=("uri",))
    return StoredTable(warehouse.spark, f"{warehouse.root}/_{layout.name}", layout)


def _read_candidate_readings(stored: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return candidates for the latest readings: previously published rows plus rows from unprocessed files.

    Late-arriving rows and corrections also land in new files. Falls back to all of ``stored`` after a table rewrite.
    """
    processed_files = _processed_files_table(warehouse).read()
    current_files = files.list_input_files(stored)
    if (
        processed_files.isEmpty()
        or not processed_files.join(current_files, "uri", "left_anti").isEmpty()
    ):
        return stored
    published = (
        warehouse.table(schemas.DASHBOARD_READINGS).read().drop("recency", "in_preview")
    )
    new_files = [
        unquote(uri)
        for (uri,) in current_files.join(processed_files, "uri", "left_anti").collect()
    ]
    if not new_files:
        return published
    new_readings = (
        warehouse.spark.read.schema(stored.schema)
        .parquet(*new_files)
        .dropDuplicates(READING_KEY)
    )
    current_readings = warehouse.readings.matching(
        keys := materialize(
            serving.get_latest_readings(new_readings).select(READING_KEY)
        )
    )
    return published.join(keys, READING_KEY, "left_anti").unionByName(
        current_readings.select(published.columns)
    )


def refresh(warehouse: Warehouse) -> JobResult:
    """``publish`` from the warehouse's own readings and forecasts. Readings that were ranked before are not read.

    The files that were taken in are noted last, so a refresh that was stopped takes them in again.
    """
    stored = warehouse.readings.read()
    result = publish(
        _read_candidate_readings(stored, warehouse),
        warehouse.forecasts.read(),
        warehouse,
    )
    _processed_files_table(warehouse).replace(
        files.list_input_files(stored).coalesce(1)
    )
    return result
