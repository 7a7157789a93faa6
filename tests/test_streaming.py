"""Streaming tests for late data, restarts and replayed batches. All feed data is synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from sensorcast.sources import feeds, schemas
from sensorcast.sources.warehouse import StoredTable
from sensorcast.streaming import daily, forecasts, observations, sinks
from tests.support import (
    at,
    day,
    make_response_json,
    make_df,
    put,
    make_reading,
    collect_sorted_tuples,
)


def run_with_crash_and_restart(start_query, monkeypatch, write_method: str):
    """Fail a streaming query between its first write and the checkpoint commit, then restart it."""
    original_write = getattr(StoredTable, write_method)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, write_method, write_then_fail)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def arrive(spark, warehouse):
    return lambda *rows: warehouse.readings.append(
        make_df(spark, rows, schemas.SENSOR_DATA)
    )


def arrivals(warehouse):
    return feeds.read_change_stream(warehouse.readings)


def test_deduplicates_keys_regardless_of_lateness(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_query():
        responses_df = feeds.read_response_stream(spark, f"{tmp_path}/landing")
        return observations.append_readings(
            responses_df,
            warehouse.readings,
            warehouse.quarantine,
            f"{tmp_path}/progress",
        )

    put(
        tmp_path / "landing/1.json",
        f"{make_response_json(1, 'A', at(1), 20)}\n{make_response_json(2, 'A', at(400), 21)}\ngarbage",
    )
    run_with_crash_and_restart(start_query, monkeypatch, "append")
    late_responses = f"{make_response_json(3, 'A', at(1), 99)}\n{make_response_json(4, 'A', at(2), 22)}\ngarbage"
    backdated_file = put(tmp_path / "landing/2.json", late_responses)
    os.utime(backdated_file, (1e9, 1e9))
    start_query().awaitTermination()
    assert collect_sorted_tuples(warehouse.readings.read(), "ts", "temperature") == [
        (at(1), 20),
        (at(2), 22),
        (at(400), 21),
    ]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "body", "reason") == [
        ("garbage", "bad_envelope")
    ]


def test_older_response_does_not_overwrite_current_reading(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 2)
    table = warehouse.table(schemas.CURRENT_READINGS)
    for n, line in enumerate(
        [
            make_response_json(7, "A", at(5), 25),
            make_response_json(6, "A", at(5), None),
            make_response_json(1, "A", at(4), 9),
        ]
    ):
        os.utime(put(tmp_path / f"landing/{n}.json", line), (1e9 + n, 1e9 + n))
    responses_df = feeds.read_response_stream(spark, f"{tmp_path}/landing", max_files=1)
    observations.track_current_readings(
        responses_df, table, f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_sorted_tuples(table.read()) == [("A", 6, at(5), None, 40)]
    assert table.folder != table.path


def test_late_reading_updates_daily_mean(warehouse, arrive, tmp_path, monkeypatch):
    table = warehouse.table(schemas.DAILY_MEANS)

    def start_query():
        return daily.track_daily_means(
            arrivals(warehouse), table, f"{tmp_path}/progress"
        )

    arrive(make_reading("A", at(1, 12), 20), make_reading("A", at(400), 25))
    start_query().awaitTermination()
    arrive(make_reading("A", at(1, 6), 30), make_reading("A", at(1, 18), float("nan")))
    run_with_crash_and_restart(start_query, monkeypatch, "upsert")
    assert collect_sorted_tuples(table.read()) == [
        ("A", day(1), 25, 2, at(1, 12)),
        ("A", day(400), 25, 1, at(400)),
    ]


def test_late_reading_clears_alert(spark, warehouse, arrive, tmp_path):
    table = warehouse.table(schemas.FORECAST_ERRORS)
    forecasts_df = make_df(
        spark, [(1, "A", day(1), 24, "x", at(0))], schemas.DAILY_FORECASTS
    )
    for temperature, expected in ((20, (20, 4, True)), (24, (22, 2, False))):
        arrive(make_reading("A", at(1, temperature / 2), temperature))
        daily.track_forecast_errors(
            arrivals(warehouse), forecasts_df, table, f"{tmp_path}/progress"
        ).awaitTermination()
        assert collect_sorted_tuples(table.read(), "actual", "abs_error", "alert") == [
            expected
        ]


def test_upserted_correction_clears_alert(spark, warehouse, arrive, tmp_path):
    table = warehouse.table(schemas.FORECAST_ERRORS)
    readings_table = warehouse.readings
    forecasts_df = make_df(
        spark,
        [(n, "A", day(n), 24, "x", at(0)) for n in (1, 2)],
        schemas.DAILY_FORECASTS,
    )

    def run_and_collect_alerts():
        readings_df = feeds.read_change_stream(readings_table, with_upserts=True)
        daily.track_forecast_errors(
            readings_df,
            forecasts_df,
            table,
            f"{tmp_path}/progress",
            stored=readings_table,
        ).awaitTermination()
        return collect_sorted_tuples(table.read(), "day", "alert")

    arrive(make_reading("A", at(1), 297), make_reading("A", at(2), 297))
    assert run_and_collect_alerts() == [(day(1), True), (day(2), True)]
    readings_table.upsert(
        make_df(
            spark,
            [make_reading("A", at(1), 24), make_reading("A", at(2), None)],
            schemas.SENSOR_DATA,
        )
    )
    assert run_and_collect_alerts() == [(day(1), False), (day(2), None)]


def test_timestamp_split_across_files_counts_once_in_daily_mean(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.table(schemas.LOG_DAYS)

    def start_query():
        logs_df = feeds.read_log_stream(spark, f"{tmp_path}/logs")
        return daily.track_daily_log_means(
            logs_df,
            warehouse.table(schemas.LOG_INSTANTS),
            table,
            f"{tmp_path}/progress",
        )

    def write_log_file(path, *measurements):
        lines = (
            f"1;x;x;0;0;{at(1, hour).isoformat()};temperature;{value}"
            for hour, value in measurements
        )
        put(tmp_path / "logs" / path, "\n".join(lines))

    write_log_file("city=A/1.csv", (6, 20), (12, 90))
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        table.read(), "city", "temperature", "n_measurements"
    ) == [("A", None, 2)]
    write_log_file("city=A/2.csv", (12, 0), (12, 30))
    write_log_file("city=B/1.csv", (12, 30))
    run_with_crash_and_restart(start_query, monkeypatch, "append")
    assert collect_sorted_tuples(
        table.read(), "city", "temperature", "n_measurements"
    ) == [("A", 30, 4), ("B", 30, 1)]


def test_forecasts_are_issued_once_per_closed_day(
    spark, warehouse, arrive, tmp_path, monkeypatch
):
    table = warehouse.table(schemas.LIVE_FORECASTS)
    model_row = (
        "A",
        1,
        "r",
        at(1),
        [1, 1, 0],
        [0, 0, 0, 7],
        [0.5],
        1.0,
        day(10),
        [20.0, 20.0],
        [],
    )

    def start_query():
        models_df = make_df(spark, [model_row], schemas.MODEL_VERSIONS)
        return forecasts.start_forecast_stream(
            arrivals(warehouse), models_df, table, f"{tmp_path}/progress", steps=1
        )

    arrive(
        make_reading("A", at(10), 10),
        make_reading("A", at(10, 18), 24),
        make_reading("A", at(12, 6), 29),
        make_reading("B", at(1), 1),
    )
    start_query().awaitTermination()
    assert collect_sorted_tuples(table.read()) == []
    arrive(make_reading("A", at(12, 18), 31), make_reading("A", at(13), 32))
    run_with_crash_and_restart(start_query, monkeypatch, "append")
    arrive(make_reading("A", at(14), 0))
    start_query().awaitTermination()
    assert collect_sorted_tuples(table.read()) == [
        ("A", day(12), 1, 1, day(13), 31.5),
        ("A", day(13), 1, 1, day(14), 33),
    ]


def test_forecasts_match_fresh_stream_after_model_promotion_and_late_data(
    spark, warehouse, arrive, tmp_path
):
    def make_model_row(city, version_no):
        return (
            city,
            version_no,
            "r",
            at(1),
            [0, 1, 1],
            [0, 0, 0, 7],
            [0.25 * version_no],
            1.0,
            day(10),
            [20.0],
            [0.0],
        )

    def run_and_collect_forecasts(table_name, *model_rows):
        table = StoredTable(spark, tmp_path / table_name, schemas.LIVE_FORECASTS)
        production_models_df = make_df(spark, model_rows, schemas.MODEL_VERSIONS)
        forecasts.start_forecast_stream(
            arrivals(warehouse), production_models_df, table, f"{table.path}-saved"
        ).awaitTermination()
        return collect_sorted_tuples(table.read())

    arrive(
        *(
            make_reading(city, at(n, 6), value)
            for city in "AB"
            for n, value in ((11, 30), (12, 14), (14, 27))
        )
    )
    before_promotion = run_and_collect_forecasts("live", make_model_row("A", 1))
    arrive(
        *(
            make_reading(city, at(n, 12), value)
            for city in "AB"
            for n, value in ((14, 21), (15, 19))
        )
    )
    after_promotion = run_and_collect_forecasts(
        "live", make_model_row("A", 2), make_model_row("B", 1)
    )
    fresh_forecasts = run_and_collect_forecasts(
        "fresh", make_model_row("A", 2), make_model_row("B", 1)
    )
    assert (
        len(before_promotion) == 6
        and after_promotion == before_promotion + fresh_forecasts[6:]
    )
    arrive(make_reading("A", at(12, 12), 40), make_reading("A", at(16), 22))
    last_day_forecasts = [
        row
        for row in run_and_collect_forecasts("live", make_model_row("A", 2))
        if row[1] == day(15)
    ]
    assert last_day_forecasts and last_day_forecasts == [
        row
        for row in run_and_collect_forecasts("again", make_model_row("A", 2))
        if row[1] == day(15)
    ]


@pytest.mark.parametrize(
    "with_upserts, first_day", [(False, (25, 2, at(1, 12))), (True, (20, 2, at(1, 12)))]
)
def test_streams_resume_after_compaction(
    spark, warehouse, arrive, tmp_path, with_upserts, first_day
):
    table = warehouse.table(schemas.DAILY_MEANS)
    readings_table = warehouse.readings

    def run_query():
        readings_df = feeds.read_change_stream(
            readings_table, with_upserts=with_upserts
        )
        options = {"stored": readings_table} if with_upserts else {}
        daily.track_daily_means(
            readings_df, table, f"{tmp_path}/progress", **options
        ).awaitTermination()

    arrive(make_reading("A", at(1), 20), make_reading("A", at(2), 5))
    run_query()
    readings_table.upsert(
        make_df(
            spark,
            [make_reading("A", at(1), 10), make_reading("A", at(2), None)],
            schemas.SENSOR_DATA,
        )
    )
    readings_table.compact()
    arrive(make_reading("A", at(1, 12), 30))
    run_query()
    second_day = (None, 0, None) if with_upserts else (5, 1, at(2))
    assert collect_sorted_tuples(table.read()) == [
        ("A", day(1), *first_day),
        ("A", day(2), *second_day),
    ]
