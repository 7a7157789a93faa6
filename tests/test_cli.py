"""End-to-end tests for the CLI commands. All feed data is synthetic."""

import uuid
from pathlib import Path

import pytest

from sensorcast import cli
from sensorcast.queries.catalog import QUERIES
from sensorcast.sources import schemas
from tests.brute_force import simulate_series
from tests.support import (
    at,
    day,
    make_response_json,
    make_df,
    put,
    collect_sorted_tuples,
)


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(name, "--help")
    assert name in capsys.readouterr().out


def test_single_city_pipeline_end_to_end(warehouse, tmp_path):
    temperatures = 25 + 0.3 * simulate_series(
        [1, 0, 0], [0, 0, 0, 7], [0.8], 60, seed=1
    )
    lines = (
        f"1;x;x;0;0;{day(n)};temperature;{value}"
        for n, value in enumerate(temperatures, start=1)
    )
    put(tmp_path / "logs/a.csv", "\n".join(lines))
    put(tmp_path / "gap.csv", f"datetime,temp,humidity\n{day(61)},25.2,40")
    put(tmp_path / "landing/a.json", make_response_json(1, "Alder", at(62, 12), 25.04))
    root = warehouse.root
    table_path = warehouse.readings.path

    assert run("set-up", root, "--database", f"test_{uuid.uuid4().hex}") == 0
    assert run("load-history", tmp_path / "logs", table_path, "--city", "Alder") == 0
    assert (
        run("load-gap-fill", tmp_path / "gap.csv", table_path, "--city", "Alder") == 0
    )
    assert run("load-observations", tmp_path / "landing", table_path) == 0
    assert (
        run("validate", root, "--max-mae", 0, "--output", tmp_path / "reports")
        == cli.EXIT_GATE_FAILED
    )
    assert collect_sorted_tuples(
        warehouse.spark.read.parquet(f"{tmp_path}/reports/failed_gates"), "city"
    ) == [("Alder",)]
    for command in ("validate", "train", "forecast", "refresh-dashboard"):
        assert run(command, root) == 0
    assert run("stream-daily-means", root, tmp_path / "progress") == 0

    headlines_df = warehouse.table(schemas.DASHBOARD_HEADLINES).read()
    assert collect_sorted_tuples(
        headlines_df, "city", "current_label", "next_date"
    ) == [("Alder", "25.0°C", day(63))]
    assert warehouse.table(schemas.DAILY_MEANS).read().count() == 62


@pytest.mark.parametrize(
    "words",
    [
        "merge-feeds {folder} {root}/sensor_data",
        "upsert-observations {folder} {root}/sensor_data",
        "build-series {root}",
        "refresh-series {folder} {root}",
        "log-trials {folder} {root}",
        "resume-promotions {root}",
        "fit-models {root} --order 0 1 1",
        "roll-forward {root}",
        "import-readings {folder} {root}/sensor_data --no-replay",
        "backfill-forecasts {root}",
        "run-model {root} --model dust --keys --value pm10 --max-mae 9",
        "show-registry {root}",
        "compact sensor_data {root}",
        "show-table sensor_data {root} --city Alder",
        "stream-observations {folder} {root} {root}/progress",
        "stream-current-readings {folder} {root} {root}/progress",
        "stream-sensor-logs {folder} {root} {root}/progress",
        "stream-forecast-errors {root} {root}/progress",
        "stream-forecasts {root} {root}/progress",
    ],
)
def test_commands_succeed_on_empty_input(warehouse, tmp_path, words):
    for folder in (tmp_path / "feed", Path(warehouse.readings.path)):
        folder.mkdir(parents=True)
    assert (
        run(
            *(
                arg.format(folder=tmp_path / "feed", root=warehouse.root)
                for arg in words.split()
            )
        )
        == 0
    )


def test_promote_requires_registered_version(spark, warehouse):
    model_fields = "r", at(1), [0, 1, 0], [0, 0, 0, 7], [], 1.0, day(1), [25.0], []
    warehouse.versions.append(
        make_df(
            spark,
            [("A", 1, *model_fields), ("A", 2, *model_fields)],
            schemas.MODEL_VERSIONS,
        )
    )
    assert (
        run("promote", warehouse.root, "A", 2)
        == run("promote", warehouse.root, "A", 1)
        == 0
    )
    with pytest.raises(LookupError):
        run("promote", warehouse.root, "A", 3)
    assert [
        row[1]
        for row in collect_sorted_tuples(
            warehouse.promotions.read(), "promotion_id", "version_no"
        )
    ] == [2, 1]


def test_merge_feeds_keeps_first_record_per_key_across_file_splits(
    spark, warehouse, tmp_path
):
    body = "".join(f"{day(1 + n % 3)},{n},40\n" for n in range(300))
    put(
        tmp_path / "feeds/gap_fill/city=Alder/file_id=1/a.csv",
        f"datetime,temp,humidity\n{body}",
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        assert run("merge-feeds", tmp_path / "feeds", warehouse.readings.path) == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        row.temperature for row in warehouse.readings.read().orderBy("ts").collect()
    ] == [0, 1, 2]


def test_reimporting_export_does_not_duplicate_rows(warehouse, tmp_path):
    header = "timestamp,temperature,humidity,pm2_5,pm10,source"
    export_path = put(
        tmp_path / "export.csv", f"{header}\n2024-03-01 06:00:00,20,,,,api"
    )
    args = (
        "import-table",
        "sensor_data",
        export_path,
        warehouse.root,
        "--source-format",
        "csv",
        "--city",
        "Alder",
    )
    args += "--option", "header=true", "--rename", "timestamp=ts"
    assert run(*args) == 0
    assert run(*args) == cli.EXIT_KEY_CONFLICT
    assert run(*args, "--on-conflict", "ignore") == 0
    assert collect_sorted_tuples(warehouse.readings.read()) == [
        (at(1, 6), "Alder", 20, None, None, None, "api")
    ]


def test_named_queries_are_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert run("list-queries") == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    assert (
        run("run-query", "calendar_gaps", awkward_dir, "--output", tmp_path / "gaps")
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/gaps").count()
        == QUERIES["calendar_gaps"](spark, awkward_dir).count()
    )
