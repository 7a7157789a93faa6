"""Test gap filling against hand-computed examples and a pandas reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast.operators import cleaning, series
from tests.support import at, day, make_df, collect_sorted_tuples

DAILY_SCHEMA = "city string, day date, y double"
VALUES_WITH_GAPS = [None, 20, None, None, None, None, None, 32, None, None, None, None]


def days(spark, *values_by_city):
    rows = [
        (f"{i:02}", day(n), y)
        for i, values in enumerate(values_by_city)
        for n, y in enumerate(values)
    ]
    return make_df(spark, rows, DAILY_SCHEMA)


def collect_values(df):
    return [y for _, _, y in collect_sorted_tuples(df, "city", "day", "y")]


def test_gap_fill_steps_match_hand_computed_values(spark):
    gaps_df = days(spark, VALUES_WITH_GAPS)
    interpolated_df = cleaning.interpolate_time(gaps_df, values=["y"], limit=3)
    forward_filled_df = cleaning.forward_fill(interpolated_df, values=["y"])
    assert collect_values(cleaning.interpolate_time(gaps_df, values=["y"])) == [
        None,
        20,
        22,
        24,
        26,
        28,
        30,
        *[32] * 5,
    ]
    assert collect_values(interpolated_df) == [
        None,
        20,
        22,
        24,
        26,
        None,
        None,
        32,
        32,
        32,
        32,
        None,
    ]
    assert collect_values(forward_filled_df) == [
        None,
        20,
        22,
        24,
        26,
        26,
        26,
        *[32] * 5,
    ]
    assert collect_values(cleaning.backward_fill(forward_filled_df, values=["y"])) == [
        20,
        20,
        22,
        24,
        26,
        26,
        26,
        *[32] * 5,
    ]


def test_impute_records_fill_method_for_each_value(spark):
    methods = [
        method
        for *_, method in collect_sorted_tuples(
            cleaning.impute(days(spark, VALUES_WITH_GAPS[:9], [None]), values=["y"])
        )
    ]
    gap_methods = ["interpolated"] * 3 + ["carried_forward"] * 2
    assert methods == [
        "carried_back",
        "observed",
        *gap_methods,
        "observed",
        "carried_forward",
        "missing",
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.none() | st.floats(-50, 50), min_size=1, max_size=25),
        min_size=1,
        max_size=12,
    )
)
def test_impute_matches_pandas(spark, values_by_city):
    expected = [
        pd.Series(values, dtype=float).interpolate(limit=3).ffill().bfill()
        for values in values_by_city
    ]
    imputed = np.array(
        collect_values(cleaning.impute(days(spark, *values_by_city), values=["y"])),
        dtype=float,
    )
    assert imputed == pytest.approx(np.concatenate(expected), nan_ok=True, abs=1e-9)


def test_valid_range_bounds_are_inclusive(spark):
    schema = "temperature double, humidity double, pm2_5 double, pm10 double"
    valid_rows = [(10, 0, 0, 1e9), (50, 100, 1e9, 0)]
    invalid_rows = [(9.99, -0.01, -0.01, -1), (50.01, 100.01, -4, -4)]
    assert (
        collect_sorted_tuples(
            cleaning.mask_out_of_range(
                make_df(spark, valid_rows + invalid_rows, schema)
            )
        )
        == [(None,) * 4] * 2 + valid_rows
    )


def test_daily_series_without_keys_aggregates_all_readings(spark):
    rows = [("A", at(1, 6), 10), ("B", at(1, 7), 20), ("B", at(3), 25)]
    readings_df = make_df(spark, rows, "place string, seen timestamp_ntz, level double")
    daily_df = series.daily_series(readings_df, keys=[], value="level", time="seen")
    assert collect_sorted_tuples(daily_df) == [
        (day(1), 15, 2, False),
        (day(2), 20, 0, True),
        (day(3), 25, 1, False),
    ]


def test_split_requires_fifty_days_and_rounds_train_size_down(spark):
    split_df = series.split_chronologically(days(spark, [1] * 49, [1] * 50, [1] * 54))
    expected_counts = [
        ("01", "test", 10),
        ("01", "train", 40),
        ("02", "test", 11),
        ("02", "train", 43),
    ]
    assert (
        collect_sorted_tuples(split_df.groupBy("city", "split").count())
        == expected_counts
    )
