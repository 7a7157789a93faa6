"""Tests for importing exported readings with primary key enforcement."""

from collections import defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorcast import runtime
from sensorcast.plans import loading
from sensorcast.queries import loads
from sensorcast.sources.schemas import READING_EXPORTS, SENSOR_DATA
from sensorcast.sources.warehouse import StoredTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_dicts,
    shuffle_sizes,
    collect_sorted_tuples,
)


def make_exports(spark, *batches):
    """Build an exports DataFrame from one ``(replay, *reading_days)`` tuple per export."""
    rows = [
        (
            export_id,
            row_no,
            replay,
            *make_reading("A", n and at(n), 10 * export_id + row_no),
        )
        for export_id, (replay, *days) in enumerate(batches, start=1)
        for row_no, n in enumerate(days, start=1)
    ]
    return make_df(spark, rows, READING_EXPORTS)


@contextmanager
def stop_amid_the_commit():
    """Simulate a partial commit by failing the import after writing only the day 1 readings."""
    original_append = StoredTable.append

    def append_partial_and_fail(table, df, *args):
        if table.layout != SENSOR_DATA:
            return original_append(table, df, *args)
        original_append(table, df.filter("day(ts) = 1"))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_partial_and_fail)
        yield


def test_bulk_import_matches_sequential_import(spark, data_dir):
    existing_keys = {
        (row["ts"], row["city"]) for row in brute_force.table(data_dir, "sensor_data")
    }
    batches, expected = defaultdict(list), []
    for row in sorted(
        brute_force.table(data_dir, "reading_exports"),
        key=lambda r: (r["export_id"], r["row_no"]),
    ):
        batches[row["export_id"], row.pop("replay")].append(
            {k: v if v == v else None for k, v in row.items()}
        )
    for (_, replay), rows in batches.items():
        first_by_key = {(row["ts"], row["city"]): row for row in reversed(rows)}
        if all(None not in key for key in first_by_key) and (
            replay or len(first_by_key.keys() - existing_keys) == len(rows)
        ):
            expected += [
                row for key, row in first_by_key.items() if key not in existing_keys
            ]
            existing_keys |= first_by_key.keys()
    assert_same_rows(collect_dicts(loads.import_readings(spark, data_dir)), expected)


def test_import_reports_rejection_reasons_and_is_idempotent(spark, warehouse):
    table = warehouse.readings
    table.append(make_df(spark, [make_reading("A", at(9), 0)], SENSOR_DATA))
    strict_batches = [(False, 1, 2), (False, 2, 3), (False, 4, 4), (False, 5, 9)]
    exports_df = make_exports(spark, *strict_batches, (True, 6, None), (True, 2, 3, 3))
    result = loading.import_readings(exports_df, table)
    expected_rejections = [
        (2, "earlier_export"),
        (3, "repeated_key"),
        (4, "stored_key"),
        (5, "null_key"),
    ]
    assert (
        collect_sorted_tuples(result.reports["refused_exports"]) == expected_rejections
    )
    assert result.counts == {
        "rows_loaded": 3,
        "rows_skipped": 2,
        "rows_resumed": 0,
        "refused_exports": 4,
    }
    assert loading.import_readings(exports_df, table).counts["rows_loaded"] == 0
    assert collect_sorted_tuples(table.read(), "ts", "temperature") == [
        (at(1), 11),
        (at(2), 12),
        (at(3), 62),
        (at(9), 0),
    ]
    assert collect_sorted_tuples(
        loading.import_readings(exports_df, table, replay=True).rows, "ts"
    ) == [(at(4),), (at(5),)]


def test_import_shuffles_once_by_key_and_once_by_month(spark, warehouse):
    warehouse.readings.append(
        make_df(spark, [make_reading("B", at(1), 0)], SENSOR_DATA)
    )
    exports_df = make_df(
        spark,
        [(n % 3, n, False, *make_reading("A", at(1, n / 10), 20)) for n in range(2000)],
        READING_EXPORTS,
    )
    with shuffle_sizes(spark) as sizes:
        assert (
            loading.import_readings(exports_df, warehouse.readings).counts[
                "rows_loaded"
            ]
            == 2000
        )
    assert [size for size in sizes if size > 1000] == [2000, 2000]


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_does_not_cause_partition_skew(spark, hot):
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        f"if(id % 5 = 0, {hot}, id) AS key"
    )
    partitioned_df = runtime.partition_unless_skewed(skewed_df, ["key"])
    assert max(
        collect_sorted_tuples(
            partitioned_df.groupBy(spark_partition_id()).count(), "count"
        )
    ) == (1000,)


def test_import_handles_edge_case_exports(spark, warehouse):
    rows = [
        *[(1, 1, False, *make_reading("A", at(1), 11))] * 2,
        *[(2, 1, True, *make_reading("A", at(1), float("nan")))] * 2,
        *(
            (3, row_no, True, *make_reading("A", at(2), row_no))
            for row_no in range(500, 0, -1)
        ),
        (4, 1, True, *make_reading(None, at(3), 41)),
        (4, 2, True, *make_reading("A", at(3), 42)),
        (5, 1, False, *make_reading(None, None, 51)),
        (6, 1, False, *make_reading("A" * 51, at(3), 61)),
        (7, 1, False, *make_reading("a ", at(1), 71)),
    ]
    assert not any(
        loading.import_readings(
            make_df(spark, [], READING_EXPORTS), warehouse.readings
        ).counts.values()
    )
    result = loading.import_readings(
        make_df(spark, rows, READING_EXPORTS), warehouse.readings
    )
    assert collect_sorted_tuples(result.rows, "export_id", "row_no", "temperature") == [
        (2, 1, None),
        (3, 1, 1),
        (7, 1, 71),
    ]
    expected_rejections = [
        (1, "repeated_key"),
        (4, "null_key"),
        (5, "null_key"),
        (6, "overlong_text"),
    ]
    assert (
        collect_sorted_tuples(result.reports["refused_exports"]) == expected_rejections
    )
    assert result.counts["rows_skipped"] == 499


def test_rerun_completes_interrupted_import(spark, warehouse):
    exports_df = make_exports(spark, (False, 1, 2, 3), (False, 3, 4))
    with stop_amid_the_commit():
        loading.import_readings(exports_df, warehouse.readings)
    assert (
        loading.import_readings(exports_df, warehouse.readings).counts["rows_resumed"]
        == 3
    )
    assert collect_sorted_tuples(warehouse.readings.read(), "temperature") == [
        (11,),
        (12,),
        (13,),
    ]


def test_rerun_completes_interrupted_batch_append(spark, warehouse):
    batch_df = make_df(
        spark, [make_reading("A", at(n), n) for n in (1, 2, 3)], SENSOR_DATA
    )
    with stop_amid_the_commit():
        loading.append_batch(batch_df, warehouse.readings)
    assert loading.append_batch(batch_df, warehouse.readings).counts["rows_loaded"] == 3
    assert collect_sorted_tuples(warehouse.readings.read()) == collect_sorted_tuples(
        batch_df
    )
    with pytest.raises(loading.KeyConflict):
        loading.append_batch(batch_df, warehouse.readings)
