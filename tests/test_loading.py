"""Tests for the loading jobs using files on disk. All logs, CSVs and responses, including corrupt ones, are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from sensorcast.operators import claims, gap_files, series
from sensorcast.plans import loading
from sensorcast.queries import loads_sql
from sensorcast.sources import feeds, restore
from sensorcast.sources.schemas import (
    API_RESPONSES,
    DAILY_SERIES,
    GAP_FILL_FILES,
    SENSOR_DATA,
    SENSOR_LOG_LINES,
)
from sensorcast.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)
from sensorcast.streaming import sinks
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    make_response_json,
    make_df,
    put,
    make_reading,
    collect_dicts,
    stop_before_writing,
    collect_sorted_tuples,
)

SENSOR_LOG_CSV = """a;b;c;d;e;timestamp;value_type;value
1;x;x;x;x;2024-03-01T06:00:00;temperature;20
2;x;x;x;x;2024-03-01T06:00:00;temperature;22
1;x;x;x;x;2024-03-01T12:00:00;temperature;59
1;x;x;x;x;2024-03-01T12:00:00;pressure;950
1;x;x;x;x;2024-03-02T06:00:00;temperature;70
1;x;x;x;x;2024-03-02T06:00:00;humidity;100
1;x;x;x;x;2024-03-02T06:00:00;P2;-4
1;x;x;x;x;2024-03-03T06:00:00;temperature;30
1;x;x;x;x;2024-03-03T06:00:00;P2;12
1;x;x;x;x;2024-03-04T06:00:00;temperature;oops
1;x;x;x;x;not-a-time;temperature;25
short;line
"""


def make_history_rows(city):
    return [
        (at(n), city, temperature, 100, 12, None, "csv_history")
        for n, temperature in ((1, 40), (2, 35), (3, 30))
    ]


def test_load_history_is_idempotent_and_rejects_conflicting_cities(
    spark, warehouse, tmp_path
):
    log_dir = tmp_path / "logs"
    table = warehouse.readings
    existing_row = make_reading("Taken", at(2), 1)
    put(log_dir / "city=007" / "march.csv", SENSOR_LOG_CSV.replace("\n", "\r\n"))
    put(log_dir / "city=007" / "error.csv", "<html>gone</html>")
    put(log_dir / "city=007" / "notes.txt", "1;x;x;x;x;2024-03-09;temperature;20")
    put(log_dir / "city=Taken" / "march.csv", SENSOR_LOG_CSV)
    (log_dir / "city=Empty").mkdir()
    table.append(make_df(spark, [existing_row], SENSOR_DATA))

    result = loading.load_history(str(log_dir), table)
    assert result.counts == {
        "files_found": 3,
        "rows_loaded": 3,
        "corrupt_files": 1,
        "refused_cities": 1,
    }
    assert collect_sorted_tuples(result.reports["corrupt_files"]) == [
        ("007", "error.csv")
    ]
    assert collect_sorted_tuples(result.reports["refused_cities"]) == [("Taken", 1)]
    assert loading.load_history(str(log_dir), table).counts["rows_loaded"] == 0
    assert collect_sorted_tuples(table.read()) == sorted(
        [*make_history_rows("007"), existing_row]
    )


def test_folder_names_may_be_plain_or_percent_encoded(spark, tmp_path):
    for name in ("S%C3%A3o%20A", "São B", "Rọyã"):
        put(tmp_path / f"city={name}" / "a.csv", "x")
    assert collect_sorted_tuples(
        feeds.read_log_folder(spark, str(tmp_path)), "city"
    ) == [("Rọyã",), ("São A",), ("São B",)]


def test_load_history_reads_single_city_from_unpartitioned_folder(warehouse, tmp_path):
    put(tmp_path / "logs" / "march.csv", SENSOR_LOG_CSV)
    put(tmp_path / "logs" / "old" / "april.csv", SENSOR_LOG_CSV.replace("-03-", "-04-"))
    loading.load_history(str(tmp_path / "logs"), warehouse.readings, city="Alder")
    assert collect_sorted_tuples(warehouse.readings.read()) == make_history_rows(
        "Alder"
    )


@pytest.mark.parametrize(
    "read", [feeds.read_log_folder, feeds.read_gap_folder, feeds.read_responses]
)
def test_missing_and_empty_folders_return_no_rows(spark, tmp_path, read):
    assert (
        read(spark, str(tmp_path)).collect()
        == read(spark, str(tmp_path / "absent")).collect()
        == []
    )


def test_feeds_round_trip_through_files(spark, awkward_dir, tmp_path):
    lines_df, gap_files_df, responses_df = read_tables(
        spark, awkward_dir, SENSOR_LOG_LINES, GAP_FILL_FILES, API_RESPONSES
    )
    restore.write_log_folder(lines_df, f"{tmp_path}/my logs")
    restore.write_gap_folder(gap_files_df, f"{tmp_path}/gaps")
    restore.write_responses(responses_df, f"{tmp_path}/landed")
    csv_lines_df = lines_df.filter("file_name LIKE '%.csv'").drop("line_no")
    csv_texts = {
        (row.file_id, row.city): row.csv_text.removeprefix("\N{BYTE ORDER MARK}")
        for row in gap_files_df.collect()
    }
    restored_lines = {file_key: [] for file_key in csv_texts}
    for row in (
        feeds.read_gap_folder(spark, f"{tmp_path}/gaps")
        .dropna()
        .orderBy("block_start", "line_id")
        .collect()
    ):
        restored_lines[row.file_id, row.city].append(row.line)
    assert collect_sorted_tuples(
        feeds.read_log_folder(spark, f"{tmp_path}/my logs")
    ) == collect_sorted_tuples(csv_lines_df)
    assert restored_lines == {
        file_key: re.split(r"\r\n|\r|\n", f"{text}\n")[:-1]
        for file_key, text in csv_texts.items()
    }
    assert collect_sorted_tuples(
        feeds.read_responses(spark, f"{tmp_path}/landed")
    ) == collect_sorted_tuples(responses_df)


def test_log_split_across_part_files_preserves_name_and_lines(
    spark, warehouse, tmp_path
):
    lines_by_file = {
        "x.csv": [*SENSOR_LOG_CSV.splitlines()[1:5], "1;cut"],
        "part1-x.csv": SENSOR_LOG_CSV.splitlines()[5:7],
    }
    rows = [
        ("A/é%20", name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, start=1)
    ]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        restore.write_log_folder(
            make_df(spark, rows, SENSOR_LOG_LINES), f"{tmp_path}/logs"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(list(tmp_path.rglob("part-*.txt"))) == 7
    assert collect_sorted_tuples(
        feeds.read_log_folder(spark, f"{tmp_path}/logs")
    ) == sorted((*row[:2], row[3]) for row in rows)
    counts = loading.load_history(f"{tmp_path}/logs", warehouse.readings).counts
    assert (counts["files_found"], counts["corrupt_files"]) == (2, 0)


def test_restore_compacts_logs_and_gap_files_into_few_part_files(spark, tmp_path):
    cities_df = spark.range(120, numPartitions=2).selectExpr(
        "id", "concat('City ', id) AS city"
    )
    lines_df = cities_df.selectExpr(
        "city", "concat(id, '.csv') AS file_name", "concat('line ', id) AS line"
    )
    gap_files_df = cities_df.selectExpr(
        "id AS file_id", "city", "concat('text ', id) AS csv_text"
    )
    restore.write_log_folder(lines_df, f"{tmp_path}/logs")
    restore.write_gap_folder(gap_files_df, f"{tmp_path}/gaps")
    assert len(list(tmp_path.rglob("part-*"))) <= 2 + max(
        spark.sparkContext.defaultParallelism, 8
    )
    assert collect_sorted_tuples(
        feeds.read_log_folder(spark, f"{tmp_path}/logs")
    ) == collect_sorted_tuples(lines_df)
    assert collect_sorted_tuples(
        feeds.read_gap_folder(spark, f"{tmp_path}/gaps"), "file_id", "city", "line"
    ) == collect_sorted_tuples(gap_files_df)


def test_bundled_logs_preserve_special_characters_and_load_with_standalone_logs(
    spark, tmp_path
):
    # The malformed names and lines are synthetic test data.
    city = "\N{BYTE ORDER MARK}A\t+%09\r\n"
    file_name = "a\tb %.csv"
    rows = [
        (city, file_name, 1, "x\ty%09\r\nz"),
        (None, "b.csv", 1, None),
        ("B", "notes.txt", 1, "see b.csv"),
    ]
    restore.write_log_folder(
        make_df(spark, rows, SENSOR_LOG_LINES), f"{tmp_path}/logs", "snappy"
    )
    put(tmp_path / "logs/city=C/c.csv", "single")
    put(tmp_path / "logs/city=C%2FD/file_name=d.csv/part-0.txt", "in parts")
    bundled_rows = [
        (city, file_name, "x\ty%09"),
        (city, file_name, "z"),
        ("", "b.csv", ""),
    ]
    expected = sorted(
        [*bundled_rows, ("C", "c.csv", "single"), ("C/D", "d.csv", "in parts")]
    )
    assert (
        sorted(collect_sorted_tuples(feeds.read_log_folder(spark, f"{tmp_path}/logs")))
        == expected
    )
    streamed_rows = []
    stream_df = feeds.read_log_stream(spark, f"{tmp_path}/logs")
    sinks.start(
        stream_df,
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df)),
        f"{tmp_path}/progress",
        None,
    ).awaitTermination()
    assert sorted(streamed_rows) == expected


def test_nested_folders_are_ignored(spark, tmp_path):
    for path in (
        "city=A",
        "city=A/old",
        "city=A/year=2024",
        "city=A/city=B",
        "backup/city=A",
        ".",
    ):
        put(tmp_path / "logs" / path / "a.csv", path)
    assert collect_sorted_tuples(feeds.read_log_folder(spark, f"{tmp_path}/logs")) == [
        ("A", "a.csv", "city=A")
    ]
    streamed_rows = []
    stream_df = feeds.read_log_stream(spark, f"{tmp_path}/logs")
    sinks.start(
        stream_df,
        lambda batch_df, _: streamed_rows.extend(collect_sorted_tuples(batch_df)),
        f"{tmp_path}/progress",
        None,
    ).awaitTermination()
    assert streamed_rows == [("A", "a.csv", "city=A")]


def test_zero_byte_log_is_reported_as_corrupt(warehouse, tmp_path):
    put(tmp_path / "logs/city=São A/empty one.csv", "")
    put(
        tmp_path / "logs/city=São A/good é.csv",
        "1;DHT22;1;0;0;2024-03-01T10:00:00;temperature;20",
    )
    put(tmp_path / "logs/city=São A/old/empty.csv", "")
    put(tmp_path / "logs/city=São A/notes.txt", "")
    result = loading.load_history(f"{tmp_path}/logs", warehouse.readings)
    assert (result.counts["files_found"], result.counts["rows_loaded"]) == (2, 1)
    assert collect_sorted_tuples(result.reports["corrupt_files"]) == [
        ("São A", "empty one.csv")
    ]


def test_empty_gap_file_in_folder_is_reported_as_rejected(warehouse, tmp_path):
    put(tmp_path / "gaps/city=São A/file_id=1/empty one.csv", "")
    put(
        tmp_path / "gaps/city=São A/file_id=2/gap é.csv",
        "datetime,temp,humidity\n2024-03-01,20,40",
    )
    put(
        tmp_path / "gaps/city=São A/file_id=2/old/gap.csv",
        "datetime,temp,humidity\n2024-03-02,20,40",
    )
    result = loading.load_gap_fill(f"{tmp_path}/gaps", warehouse.readings)
    assert result.counts == {"files_found": 2, "rows_loaded": 1, "refused_files": 1}
    assert collect_sorted_tuples(
        result.reports["refused_files"], "file_name", "verdict"
    ) == [("empty one.csv", "missing_column")]


def test_gap_files_are_fully_loaded_or_rejected_with_reason(warehouse, tmp_path):
    csv_texts = [
        "humidity,note,datetime,temp\n42.0,x,2024-03-01,28.3\n37.0,y,2024-03-02,99",
        "datetime,temp,humidity\n2024-03-02,1,1\n2024-03-03,1,1",
        "datetime,temp,humidity\n2024-03-03,,5",
        "datetime,temp,humidity\n2024-03-08,1,1\nsoon,1,1",
        "",
    ]
    paths = [put(tmp_path / f"{i}.csv", text) for i, text in enumerate(csv_texts)] + [
        str(tmp_path / "absent.csv")
    ]
    result = loading.load_gap_fill(paths, warehouse.readings, "Alder")
    expected_rejections = [
        (2, "earlier_file"),
        (4, "bad_time"),
        (5, "missing_column"),
        (6, "missing_file"),
    ]
    assert (
        collect_sorted_tuples(result.reports["refused_files"], "file_id", "verdict")
        == expected_rejections
    )
    assert (
        loading.load_gap_fill(paths, warehouse.readings, "Alder").counts["rows_loaded"]
        == 0
    )
    assert collect_sorted_tuples(warehouse.readings.read()) == [
        (at(n), "Alder", temperature, humidity, None, None, "visual_crossing")
        for n, temperature, humidity in ((1, 28.3, 42), (2, 99, 37), (3, None, 5))
    ]


def test_parsing_gap_files_from_disk_matches_parsing_csv_text(
    spark, data_dir, tmp_path
):
    gap_files_df = read_table(spark, data_dir, GAP_FILL_FILES)
    restore.write_gap_folder(gap_files_df, f"{tmp_path}/gaps")
    parsed_df = gap_files.parse_lines(feeds.read_gap_folder(spark, f"{tmp_path}/gaps"))
    compare_cols = "file_id", "city", "ts", "temperature", "humidity", "flaw"
    assert collect_sorted_tuples(parsed_df, *compare_cols) == collect_sorted_tuples(
        gap_files.parse_records(gap_files_df), *compare_cols
    )


def test_large_gap_files_are_read_in_splits_with_single_scan(spark, tmp_path):
    body = "".join(f"{n},{at(n).isoformat()},50\r\n" for n in range(1, 301))
    text = "\N{BYTE ORDER MARK}" + "\r\n" * 900 + "temp,datetime,humidity\r\n" + body
    long_path = put(tmp_path / "long é 1%.csv", text)
    short_path = put(tmp_path / "short.csv", "datetime,temp,humidity")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines_df = feeds.read_gap_files(spark, [long_path, short_path, long_path], "A")
        assert (
            lines_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
            == 1
        )
        assert lines_df.select("block_start").distinct().count() > 8
        parsed_rows = collect_sorted_tuples(
            gap_files.parse_lines(lines_df), "file_id", "ts", "temperature", "flaw"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first_file_rows, third_file_rows = (
        [(file_id, at(n), n, None) for n in range(1, 301)] for file_id in (1, 3)
    )
    assert parsed_rows == [*first_file_rows, (2, None, None, None), *third_file_rows]


def test_gap_file_ids_are_scoped_per_city(spark, warehouse, tmp_path):
    csv_bodies = {
        ("A", 1): "2024-03-01",
        ("A", 2): "2024-03-01",
        ("B", 1): "2024-03-01\nsoon",
        ("B", 2): "2024-03-01",
    }
    for (city, file_id), body in csv_bodies.items():
        put(
            tmp_path / f"gaps/city={city}/file_id={file_id}/gap.csv",
            f"datetime,temp,humidity\n{body}",
        )
    result = loading.load_gap_fill(f"{tmp_path}/gaps", warehouse.readings)
    assert collect_sorted_tuples(result.rows, "city", "file_id") == [("A", 1), ("B", 2)]


def test_long_overlap_chain_is_resolved_from_deduplicated_conflict_sets(spark):
    file_keys_df = spark.range(300 * 4000).selectExpr(
        "id DIV 4000 AS file_id", "'A' AS city", "id - file_id * 2000 AS ts"
    )
    assert (
        claims.find_conflict_sets(
            file_keys_df, ["city", "ts"], "file_id", lit(False), ["city"]
        ).count()
        == 299
    )
    assert collect_sorted_tuples(gap_files.find_overlapping_files(file_keys_df)) == [
        (file_id, "A") for file_id in range(1, 300, 2)
    ]


def test_overlaps_are_resolved_in_file_id_order(spark):
    rng = random.Random(1)
    files = [("Chain", {n, n + 1}) for n in range(7)] + [("Copies", {1, 2, 3})] * 15
    files += [("Tangle", set(rng.sample(range(30), 3))) for _ in range(25)]
    accepted_keys, expected = set(), []
    for file_id, (city, days) in enumerate(files):
        keys = {(city, n) for n in days}
        if keys & accepted_keys:
            expected.append((file_id, city))
        else:
            accepted_keys |= keys
    rows = [
        (file_id, city, at(n))
        for file_id, (city, days) in enumerate(files)
        for n in days
    ]
    file_keys_df = make_df(spark, rows, "file_id bigint, city string, ts timestamp_ntz")
    assert (
        collect_sorted_tuples(gap_files.find_overlapping_files(file_keys_df))
        == expected
    )


def test_load_observations_is_idempotent_and_quarantines_invalid_responses(
    warehouse, tmp_path
):
    lines = [
        make_response_json(5, "A", at(1), 99),
        make_response_json(6, "A", at(1), 20),
        make_response_json(7, "A", at(2), None),
        make_response_json(8, "A", at(3), 20, status=401),
        make_response_json(9, "A" * 51, at(3), 20),
        "not even JSON",
    ]
    put(tmp_path / "landing" / "poll.json", "\n".join(lines))
    args = str(tmp_path / "landing"), warehouse.readings, warehouse.quarantine
    first_run = loading.load_observations(*args)
    second_run = loading.load_observations(*args)
    assert first_run.counts == {
        "rows_loaded": 2,
        "invalid_responses": 3,
        "refused_responses": 1,
    }
    assert second_run.counts == {
        "rows_loaded": 0,
        "invalid_responses": 3,
        "refused_responses": 3,
    }
    assert collect_sorted_tuples(warehouse.readings.read(), "ts", "temperature") == [
        (at(1), 99),
        (at(2), None),
    ]
    quarantined_rows = collect_sorted_tuples(
        warehouse.quarantine.read(), "response_id", "reason", "body"
    )
    assert [row[:2] for row in quarantined_rows] == [
        (None, "bad_envelope"),
        (8, "http_error"),
        (9, "bad_envelope"),
    ]
    assert quarantined_rows[0][2] == "not even JSON"


def test_merge_feeds_is_idempotent(spark, awkward_dir):
    table = create_sandbox_warehouse(spark, awkward_dir, copy=[SENSOR_DATA]).readings
    initial_count = table.read().count()
    feed_dfs = read_tables(
        spark, awkward_dir, SENSOR_LOG_LINES, GAP_FILL_FILES, API_RESPONSES
    )
    first_run = loading.merge_feeds(*feed_dfs, table)
    second_run = loading.merge_feeds(*feed_dfs, table)
    assert_same_rows(
        collect_dicts(second_run.rows),
        run_duckdb_query(loads_sql.MERGE_SOURCES, awkward_dir),
    )
    assert (
        sum(n for name, n in first_run.counts.items() if name.endswith("added"))
        == first_run.rows.count() - initial_count
    )
    assert sum(
        n for name, n in second_run.counts.items() if name.endswith("skipped")
    ) == sum(first_run.counts.values())


def test_interrupted_upsert_completes_on_rerun(spark, awkward_dir):
    table = create_sandbox_warehouse(spark, awkward_dir, copy=[SENSOR_DATA]).readings
    responses_df = read_table(spark, awkward_dir, API_RESPONSES)
    with stop_before_writing("sensor_data", "upsert"):
        loading.upsert_responses(responses_df, table)
    assert loading.upsert_responses(responses_df, table).counts["rows_inserted"] == 0
    assert loading.upsert_responses(responses_df, table).counts == {
        "rows_inserted": 0,
        "rows_updated": 0,
    }
    expected = run_duckdb_query(
        f"SELECT * EXCLUDE (change) FROM ({loads_sql.UPSERT_OBSERVATIONS})", awkward_dir
    )
    assert_same_rows(collect_dicts(table.read()), expected)


def test_incremental_series_refresh_matches_full_rebuild_after_interruption(
    spark, awkward_dir
):
    warehouse = create_sandbox_warehouse(spark, awkward_dir, copy=[SENSOR_DATA])
    readings_table = warehouse.readings
    series_table = warehouse.table(DAILY_SERIES)
    responses_df = read_table(spark, awkward_dir, API_RESPONSES)
    loading.build_series(readings_table, series_table)
    with stop_before_writing("sensor_data"):
        loading.refresh_series(responses_df, readings_table, series_table)
    days_rewritten = loading.refresh_series(
        responses_df, readings_table, series_table
    ).counts["days_rewritten"]
    assert 0 < days_rewritten < series_table.read().count()
    assert_same_rows(
        collect_dicts(series_table.read()),
        collect_dicts(series.daily_series(readings_table.read())),
    )
