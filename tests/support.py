"""Shared test helpers for building small tables and comparing results regardless of row order."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sensorcast.sources import schemas
from sensorcast.sources.warehouse import StoredTable

SNAPSHOT_TABLES = (
    schemas.SENSOR_LOG_LINES,
    schemas.GAP_FILL_FILES,
    schemas.API_RESPONSES,
    schemas.SENSOR_DATA,
    schemas.DAILY_FORECASTS,
    schemas.TRACKING_RUNS,
    schemas.MODEL_VERSIONS,
    schemas.MODEL_PROMOTIONS,
    schemas.BACKTEST_POINTS,
    schemas.READING_EXPORTS,
    schemas.EVENTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "map<string,double>": pa.map_(pa.string(), pa.float64()),
}


def day(n: int) -> date:
    """Return the date of test day ``n``, where day 1 is 2024-03-01."""
    return date(2024, 3, 1) + timedelta(days=n - 1)


def at(n: int, hour: float = 0) -> datetime:
    return datetime.combine(day(n), datetime.min.time()) + timedelta(hours=hour)


def make_reading(
    city: str, ts: datetime, temperature: float | None, source: str = "api"
) -> tuple:
    return ts, city, temperature, None, None, None, source


def make_response_json(
    response_id: int,
    city: str,
    received_at: datetime,
    temp: float | None,
    status: int = 200,
) -> str:
    """Build a synthetic raw API response as a JSON line."""
    timestamp = received_at.isoformat()
    body = json.dumps({"main": {"temp": temp, "humidity": 40}})
    return json.dumps(
        dict(
            zip(
                schemas.API_RESPONSES.columns,
                (response_id, city, timestamp, timestamp, status, body),
            )
        )
    )


def put(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    return str(path)


@contextmanager
def stop_before_writing(name: str, write: str = "append"):
    """Inject a failure just before the write to table ``name`` and assert that it interrupts the enclosed job."""
    original_write = getattr(StoredTable, write)

    def write_or_fail(table, *args, **kwargs):
        if table.layout.name == name:
            raise InterruptedError
        original_write(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, write, write_or_fail)
        yield


@contextmanager
def shuffle_sizes(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage of the enclosed jobs."""
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    record_counts = []
    jvm_context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield record_counts
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    record_counts += [
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    columns = (column.split(" ") for column in schema.split(", "))
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str | schemas.Layout) -> DataFrame:
    schema = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_snapshot(folder: Path, **tables) -> str:
    """Write a Parquet snapshot with the given rows per table. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for layout in SNAPSHOT_TABLES:
        pq.write_table(
            make_arrow_table(tables.get(layout.name, []), layout.schema),
            folder / f"{layout.name}.parquet",
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_order,
    )


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for layout in SNAPSHOT_TABLES:
            connection.read_parquet(f"{data_dir}/{layout.name}.parquet").create_view(
                layout.name
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _order(values) -> list:
    """Return a sort key that orders nulls and NaNs first."""
    return [(0,) if value is None or value != value else (1, value) for value in values]


def is_close(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sort_columns = sorted(
        actual[0],
        key=lambda name: any(isinstance(row[name], (float, list)) for row in actual),
    )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _order(row[name] for name in sort_columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def assert_rows(
    result_df: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Run ``assert_same_rows`` against a non-empty list of tuples given in the DataFrame's column order."""
    assert expected
    assert_same_rows(
        collect_dicts(result_df),
        [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        tolerance,
    )
