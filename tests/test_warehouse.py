"""Tests for stored table write guarantees and recovery from interrupted writes."""

import uuid
from pathlib import Path

import pytest

from sensorcast import runtime
from sensorcast.plans import loading, setup
from sensorcast.sources import warehouse as storage
from sensorcast.sources.schemas import (
    DAILY_FORECASTS,
    DAILY_MEANS,
    QUARANTINE,
    SENSOR_DATA,
)
from sensorcast.sources.snapshot import open_read_only_table
from tests.support import at, day, make_df, make_reading, collect_sorted_tuples


def readings(spark, *rows):
    return make_df(spark, rows, SENSOR_DATA)


def test_read_returns_snapshot_unaffected_by_later_writes(spark, warehouse):
    table = warehouse.readings
    empty_df = table.read()
    table.append(readings(spark, make_reading("A", at(1), 20)))
    snapshot_df = table.read()
    table.append(readings(spark, make_reading("A", at(2), 21)))
    table.upsert(readings(spark, make_reading("A", at(1), 30)))
    assert (collect_sorted_tuples(empty_df), empty_df.dtypes) == (
        [],
        snapshot_df.dtypes,
    )
    assert collect_sorted_tuples(snapshot_df) == [make_reading("A", at(1), 20)]
    assert collect_sorted_tuples(table.read()) == [
        make_reading("A", at(1), 30),
        make_reading("A", at(2), 21),
    ]


def test_compaction_preserves_upserts_and_existing_files(spark, warehouse):
    table = warehouse.readings
    table.append(
        readings(spark, make_reading("A", at(1), 1), make_reading("A", at(2), 2))
    )
    table.upsert(
        readings(spark, make_reading("A", at(2), 3), make_reading("B", at(2), 4))
    )
    table.upsert(readings(spark, make_reading("A", at(2), None)))
    rows_before = collect_sorted_tuples(table.read())
    files_before = set(Path(table.path).rglob("*.parquet"))
    table.compact()
    assert table.folder != table.path
    assert (
        collect_sorted_tuples(table.read())
        == rows_before
        == [
            make_reading("A", at(1), 1),
            make_reading("A", at(2), None),
            make_reading("B", at(2), 4),
        ]
    )
    table.append(readings(spark, make_reading("C", at(3), 5)))
    assert collect_sorted_tuples(table.read(day(2), day(3)), "city") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert files_before < set(Path(table.path).rglob("*.parquet"))


def test_merge_upserts_rewrites_table_only_when_upsert_ratio_is_high(spark, warehouse):
    def make_daily_means(n_cities: int, temperature_expr: str):
        columns = [
            "md5(string(id)) AS city",
            "date'2024-03-01' AS day",
            "1 AS n_readings",
            "NULL AS last_ts",
        ]
        return spark.range(n_cities, numPartitions=1).selectExpr(
            *columns, f"{temperature_expr} AS temperature"
        )

    table = warehouse.table(DAILY_MEANS)
    table.append(make_daily_means(20_000, "id"))
    for n_cities in (5, 4, 3, 2, 1):
        table.upsert(make_daily_means(n_cities, f"-{n_cities}"))
        table.merge_upserts(3)
    assert table.folder == table.path
    assert (
        len(
            {
                Path(uri).parent
                for uri in table.read().inputFiles()
                if "/_changes/" in uri
            }
        )
        == 1
    )
    assert collect_sorted_tuples(
        table.read().filter("temperature <= 0"), "temperature"
    ) == [(-5,), (-4,), (-3,), (-2,), (-1,)]
    table.upsert(make_daily_means(10_000, "-9"))
    table.merge_upserts(2)
    assert table.folder != table.path
    assert collect_sorted_tuples(
        table.read().selectExpr("count(*)", "count_if(temperature = -9)")
    ) == [(20_000, 10_000)]


@pytest.mark.parametrize("kind", ["_changes", "_versions"])
def test_uncommitted_upsert_or_overwrite_is_ignored(spark, warehouse, kind):
    table = warehouse.readings
    table.append(readings(spark, make_reading("A", at(1), 1)))
    uncommitted_dir = Path(table.path, kind, "000000001")
    uncommitted_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file with deliberately corrupt content.
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert collect_sorted_tuples(table.read()) == [make_reading("A", at(1), 1)]
    table.upsert(readings(spark, make_reading("A", at(1), 2)))
    table.compact()
    assert collect_sorted_tuples(table.read()) == [make_reading("A", at(1), 2)]


def test_retry_does_not_commit_task_output_from_killed_append(spark, warehouse):
    table = warehouse.readings
    batch_df = readings(spark, make_reading("A", at(1), 1))
    batch_df.write.parquet(f"{table.path}/_temporary/0/task_202403010000_0001_m_000000")
    assert collect_sorted_tuples(table.read()) == []
    table.append_absent(batch_df)
    assert collect_sorted_tuples(table.read()) == [make_reading("A", at(1), 1)]


def test_rows_with_same_unit_key_are_written_to_one_file(spark, warehouse):
    rows = [make_reading(city, at(n), 20) for n in range(50) for city in "ABCDEFG"]
    warehouse.readings.append(readings(spark, *rows).repartition(8), unit=["city"])
    city_files_df = (
        spark.read.parquet(warehouse.readings.path)
        .select("city", "_metadata.file_name")
        .distinct()
    )
    assert city_files_df.count() == 7


@pytest.mark.parametrize(
    ("layout", "good", "bad", "message"),
    [
        (
            SENSOR_DATA,
            make_reading("é" * 50, at(1), 1),
            make_reading("x" * 50 + " ", at(1), 1),
            "city exceeds 50",
        ),
        (
            SENSOR_DATA,
            make_reading("A", at(1), 1, "s" * 20),
            make_reading("A", at(2), 1, "s" * 21),
            "source exceeds 20",
        ),
        (
            SENSOR_DATA,
            make_reading("A", at(1), 1),
            make_reading("A", None, 1),
            "ts must not be null",
        ),
        (
            DAILY_FORECASTS,
            (1, "A", day(1), 1, "v" * 50, at(1)),
            (2, "A", day(1), 1, "v" * 51, at(1)),
            "exceeds 50",
        ),
    ],
)
def test_single_invalid_row_fails_entire_write(
    spark, warehouse, layout, good, bad, message
):
    table = warehouse.table(layout)
    with pytest.raises(Exception, match=message):
        table.append(make_df(spark, [good, bad], layout))
    assert collect_sorted_tuples(table.read()) == []
    table.append(make_df(spark, [good], layout))
    assert collect_sorted_tuples(table.read()) == [good]


@pytest.mark.parametrize("broadcast_bytes", [0, runtime.MAX_BROADCAST_BYTES])
def test_large_table_lookup_with_and_without_broadcast(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table = warehouse.readings
    table.append(
        readings(
            spark,
            *(make_reading(city, at(n, 12), n) for n in range(1, 9) for city in "AB"),
        )
    )
    readings(spark, make_reading("A", at(3, 13), 99)).write.mode("append").parquet(
        table.path
    )
    batch_df = readings(
        spark,
        make_reading("A", at(3, 13), 0),
        make_reading("B", at(5, 12), 0),
        make_reading("C", at(4, 12), 0),
    )
    assert collect_sorted_tuples(table.matching(batch_df), "temperature") == [
        (5,),
        (99,),
    ]
    city_days_df = batch_df.selectExpr("city", "date(ts) AS day")
    assert collect_sorted_tuples(
        table.matching(city_days_df, ["city", "day"]), "temperature"
    ) == [(3,), (5,), (99,)]
    assert collect_sorted_tuples(table.matching(batch_df.limit(0))) == []


def get_scanned_month_partitions(df) -> set[str]:
    return {Path(uri).parent.name for uri in df.inputFiles()}


def test_range_reads_and_lookups_prune_month_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", 0)
    table = warehouse.readings
    table.append(
        readings(spark, *(make_reading("A", at(n), n) for n in (1, 40, 70, 100)))
    )
    table.append(
        readings(
            spark,
            make_reading("B", at(1), 1),
            make_reading("B", at(70), 2),
            make_reading("C", at(1), 3),
        ),
        ["city"],
    )
    assert get_scanned_month_partitions(table.read(day(100))) == {"month=2024-06"}
    matched_df = table.matching(readings(spark, make_reading("A", at(40), 0)))
    assert get_scanned_month_partitions(matched_df) == {
        "month=2024-04",
        "month=until-2024-05",
    }
    assert collect_sorted_tuples(matched_df, "temperature") == [(40,)]
    assert collect_sorted_tuples(table.read(day(1), day(2)), "city") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_lookup_with_late_row_skips_intermediate_month_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", 0)
    table = warehouse.readings
    table.append(
        readings(spark, *(make_reading("A", at(n), n) for n in (1, 40, 70, 100)))
    )
    batch_df = readings(
        spark, make_reading("A", at(1), 0), make_reading("A", at(100), 0)
    ).selectExpr("*", "date(ts) AS day")
    for join_keys in (None, ["city", "day"]):
        matched_df = table.matching(batch_df, join_keys)
        assert get_scanned_month_partitions(matched_df) == {
            "month=2024-03",
            "month=2024-06",
        }
        assert collect_sorted_tuples(matched_df, "temperature") == [(1,), (100,)]
    table.upsert(
        readings(spark, make_reading("A", at(1), 2), make_reading("A", at(40), 41))
    )
    assert collect_sorted_tuples(table.matching(batch_df), "temperature") == [
        (2,),
        (100,),
    ]


def test_quarantine_lookup_prunes_partitions_by_received_time(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", 0)
    rows = [
        (str(n), n, "A", n and at(n), None, 500, None, "http_error")
        for n in (1, 40, None)
    ]
    warehouse.quarantine.append(make_df(spark, rows, QUARANTINE))
    matched_df = warehouse.quarantine.matching(make_df(spark, rows[1:], QUARANTINE))
    assert (get_scanned_month_partitions(matched_df), matched_df.count()) == (
        {"month=2024-04", "month=none"},
        2,
    )
    assert get_scanned_month_partitions(
        warehouse.quarantine.matching(make_df(spark, rows[2:], QUARANTINE))
    ) == {"month=none"}


def test_last_days_does_not_scan_month_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "_MAX_SUMMARY_FILES", 2)
    table = warehouse.readings
    table.append(
        readings(
            spark,
            make_reading("A", at(1), 1),
            make_reading("A", at(50), None),
            make_reading("B", at(2), 1),
        )
    )
    table.upsert(readings(spark, make_reading("B", at(60), 1)))
    table.append(readings(spark, make_reading("C", at(3), None)))
    readings(spark, make_reading("D", at(4), 1)).write.mode("append").parquet(
        table.path
    )
    last_days_df = table.last_days(["city"])
    assert collect_sorted_tuples(last_days_df, "city", "temperature") == [
        ("A", day(1)),
        ("B", day(60)),
        ("C", None),
        ("D", day(4)),
    ]
    assert not any(
        name.startswith("month=") for name in get_scanned_month_partitions(last_days_df)
    )


def test_key_conflict_rejects_batch_unless_replayed(spark, warehouse):
    table = warehouse.readings
    existing_row = make_reading("A", at(1), 1)
    new_row = make_reading("A", at(2), 2)
    loading.append_batch(readings(spark, existing_row), table)
    for batch in ([existing_row, new_row], [new_row, new_row]):
        with pytest.raises(loading.KeyConflict):
            loading.append_batch(readings(spark, *batch), table)
    with pytest.raises(loading.KeyConflict):
        loading.append_batch(
            readings(spark, new_row, make_reading("A", at(2), 3)), table, "ignore"
        )
    result = loading.append_batch(
        readings(spark, make_reading("A", at(1), 9), new_row, new_row), table, "ignore"
    )
    assert result.counts == {"rows_loaded": 1, "keys_skipped": 1}
    assert collect_sorted_tuples(table.read()) == [existing_row, new_row]


def test_snapshot_tables_are_read_only(spark, awkward_dir):
    with pytest.raises(PermissionError):
        open_read_only_table(spark, awkward_dir, SENSOR_DATA).append(
            readings(spark, make_reading("A", at(1), 1))
        )


def test_set_up_drops_only_legacy_table_and_preserves_data(spark, warehouse):
    database = f"test_{uuid.uuid4().hex}"
    table = warehouse.readings
    spark.sql(f"CREATE DATABASE {database}")
    for table_name in ("temperature", "notes"):
        spark.sql(f"CREATE TABLE {database}.{table_name} (text string) USING parquet")
    setup.set_up(warehouse, database)
    table.append(readings(spark, make_reading("A", at(1), 20)))
    readings(spark, make_reading("B", at(1), None)).write.insertInto(
        f"{database}.sensor_data"
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        readings(spark, make_reading("B" * 51, at(1), None)).write.insertInto(
            f"{database}.sensor_data"
        )
    setup.set_up(warehouse, database)

    column_metadata = collect_sorted_tuples(setup.describe_columns(spark, database))
    assert {row[0] for row in column_metadata} == {
        "sensor_data",
        "daily_forecasts",
        "notes",
    }
    assert ("sensor_data", "city", 2, "string", 2, 2) in column_metadata
    assert ("sensor_data", "temperature", 3, "double", 2, 1) in column_metadata

    table.upsert(readings(spark, make_reading("B", at(1), 22)))
    table.compact()
    setup.set_up(warehouse, database)
    assert collect_sorted_tuples(spark.table(f"{database}.sensor_data")) == [
        make_reading("A", at(1), 20),
        make_reading("B", at(1), 22),
    ]
