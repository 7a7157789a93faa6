"""Tests for detecting days with out-of-range raw values. All log lines are synthetic."""

from sensorcast.operators import logs
from sensorcast.settings import LOG_VALUE_TYPE_TO_METRIC, METRICS
from sensorcast.sources.schemas import SENSOR_LOG_LINES
from tests.support import at, day, make_df, shuffle_sizes, collect_sorted_tuples


def line(city, ts, value_type, value):
    return city, "a.csv", 1, f"1;x;x;0;0;{ts.isoformat()};{value_type};{value}"


def find_spike_days(spark, lines, partitions=1):
    return logs.find_days_with_spikes(
        logs.extract_measurements(
            make_df(spark, lines, SENSOR_LOG_LINES).coalesce(partitions)
        )
    )


def load_measurements_from_single_file(spark, lines, base_dir):
    """Write the log lines to a single Parquet file and extract measurements from it.

    Spark plans no shuffle after ``coalesce(1)``, but it does after scanning a single file.
    """
    make_df(spark, lines, SENSOR_LOG_LINES).coalesce(1).write.parquet(
        f"{base_dir}/lines"
    )
    return logs.extract_measurements(spark.read.parquet(f"{base_dir}/lines"))


def test_metrics_are_shuffled_as_one_row_per_timestamp_and_per_day(spark, tmp_path):
    lines = [
        line("A", at(n), value_type, -1)
        for n in range(1, 11)
        for value_type in LOG_VALUE_TYPE_TO_METRIC
    ]
    measurements_df = load_measurements_from_single_file(spark, lines * 3, tmp_path)
    with shuffle_sizes(spark) as sizes:
        assert len(
            collect_sorted_tuples(logs.find_days_with_spikes(measurements_df))
        ) == 10 * len(METRICS)
    assert [size for size in sizes if size] == [10, 10]


def test_partial_aggregation_counts_out_of_range_rather_than_in_range_values(
    spark, tmp_path, capsys
):
    logs.find_days_with_spikes(
        load_measurements_from_single_file(
            spark, [line("A", at(1), "P1", -4)], tmp_path
        )
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert all(f"partial_sum(n_outside_{metric}#" in plan for metric in METRICS)
    assert "n_inside" not in plan


def test_extreme_spike_causes_no_precision_loss_in_valid_values_at_same_timestamp(
    spark,
):
    lines = [
        line(city, at(1), "temperature", value)
        for city in ("A", None)
        for value in (20.5, 20.5, 20.5, 2**70)
    ]
    expected = [
        (city, "temperature", day(1), 4, 1, 2.0**68, True, 20.5) for city in (None, "A")
    ]
    assert collect_sorted_tuples(find_spike_days(spark, lines)) == expected


def test_spike_detection_handles_edge_cases(spark):
    lines = [
        *[line("A", at(1, 6), "temperature", 10)] * 2,
        line("A", at(1, 6), "temperature", 100),
        line("A", at(1, 6), "humidity", 100),
        line("A", at(1, 9), "P1", -4),
        line("A", at(1, 12), "temperature", 50),
        line("A", at(1, 12), "pressure", -1),
        line("A", at(2), "temperature", "nan"),
        line(None, at(1), "P2", -2),
        line(None, at(1), "P2", 2),
        ("A", "a.csv", 1, None),
        ("A", "a.csv", 1, ""),
        ("A", None, 1, line("A", at(3), "temperature", 99)[-1]),
    ]
    assert collect_sorted_tuples(find_spike_days(spark, lines, partitions=4)) == [
        (None, "pm2_5", day(1), 2, 1, 0, False, 2),
        ("A", "pm10", day(1), 1, 1, -4, True, None),
        ("A", "temperature", day(1), 4, 1, 45, False, 30),
    ]
    assert collect_sorted_tuples(find_spike_days(spark, [])) == []
