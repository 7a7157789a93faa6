"""Tests for the dashboard's headline metrics and published tables."""

import math

import pytest

from sensorcast.operators.serving import get_latest_readings
from sensorcast.plans import dashboard
from sensorcast.queries import serving, serving_sql
from sensorcast.sources import schemas
from sensorcast.sources.warehouse import Warehouse
from tests.support import (
    at,
    day,
    run_duckdb_query,
    make_df,
    make_reading,
    collect_dicts,
    collect_sorted_tuples,
)


def label_matches_value(label, value) -> bool:
    if value is None or not math.isfinite(value):
        return label is None
    return label in {f"{value + epsilon:.1f}°C" for epsilon in (-1e-9, 1e-9)}


def test_headlines_use_latest_reading_and_forecast_batch(spark, data_dir):
    latest_readings = {
        row["city"]: row
        for row in run_duckdb_query(serving_sql.LATEST_READINGS, data_dir)
        if row["recency"] == 1
    }
    batches = run_duckdb_query(serving_sql.LATEST_FORECAST_BATCH, data_dir)
    next_forecasts = {row["city"]: row for row in batches if row["ordinal"] == 1}
    rows = collect_dicts(serving.serve_dashboard(spark, data_dir))
    assert sorted(row["city"] for row in rows) == sorted(
        latest_readings.keys() | next_forecasts.keys()
    )
    for row in rows:
        reading = latest_readings.get(row["city"], {})
        forecast = next_forecasts.get(row["city"], {})
        assert row["current_day"] == (str(reading["ts"].date()) if reading else None)
        assert row["next_date"] == forecast.get("forecast_date")
        for prefix, value in (
            ("current", reading.get("temperature")),
            ("next", forecast.get("predicted_temperature")),
        ):
            assert repr(row[f"{prefix}_temperature"]) == repr(value)
            assert label_matches_value(row[f"{prefix}_label"], value)


def test_refresh_overwrites_published_tables(spark, warehouse):
    warehouse.readings.append(
        make_df(
            spark,
            [make_reading("A", at(1, n), n) for n in range(100)],
            schemas.SENSOR_DATA,
        )
    )
    for created_at, ids in ((at(5), [1, 2, 3, 4, 5, 6]), (at(6), [7, 8, 9])):
        batch = [(i, "A", day(6 + i % 3), 20, "x", created_at) for i in ids]
        warehouse.forecasts.append(make_df(spark, batch, schemas.DAILY_FORECASTS))
        dashboard.refresh(warehouse)
        assert collect_sorted_tuples(
            warehouse.table(schemas.DASHBOARD_FORECASTS).read(), "id"
        ) == [(i,) for i in ids]
    for layout, n_rows in (
        (schemas.DASHBOARD_READINGS, 90),
        (schemas.DASHBOARD_PREVIEW, 10),
    ):
        assert collect_sorted_tuples(warehouse.table(layout).read(), "temperature") == [
            (n,) for n in range(100 - n_rows, 100)
        ]


def test_refresh_merges_new_late_and_updated_readings_without_scanning_old_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sensorcast.sources.warehouse.SMALL_TABLE_BYTES", 0)
    warehouse = Warehouse(spark, tmp_path / "the warehouse")
    table = warehouse.readings
    publish_inputs = []
    original_publish = dashboard.publish
    monkeypatch.setattr(
        dashboard,
        "publish",
        lambda df, *args: publish_inputs.append(df) or original_publish(df, *args),
    )

    def make_readings_df(*rows):
        return make_df(spark, rows, schemas.SENSOR_DATA)

    def assert_refresh_matches_full_recompute():
        dashboard.refresh(warehouse)
        assert collect_sorted_tuples(
            warehouse.table(schemas.DASHBOARD_READINGS).read()
        ) == collect_sorted_tuples(get_latest_readings(table.read()))

    table.append(
        make_readings_df(
            make_reading("Ended", at(1), 5),
            *(make_reading("A", at(70, 2 * n), n) for n in range(100)),
        )
    )
    dashboard.refresh(warehouse)
    table.append(
        make_readings_df(
            make_reading("A", at(80), -1),
            make_reading("A", at(70, 101), -2),
            make_reading("New", at(71), -3),
        )
    )
    for value in (-4, -5):
        table.upsert(
            make_readings_df(
                *(make_reading("A", at(70, 2 * n), value) for n in range(40, 100))
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "finish", lambda *_, **__: 1 / 0)
        dashboard.refresh(warehouse)
    assert_refresh_matches_full_recompute()
    assert not any("month=2024-03" in uri for uri in publish_inputs[-1].inputFiles())
    assert_refresh_matches_full_recompute()
    assert not any("/sensor_data/" in uri for uri in publish_inputs[-1].inputFiles())
    table.replace(table.read().filter("city != 'Ended'"))
    assert_refresh_matches_full_recompute()


def test_empty_warehouse_publishes_nothing(warehouse):
    assert dashboard.refresh(warehouse).counts == {"cities_served": 0}
