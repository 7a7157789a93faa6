"""Check stored model state updates and forecasts against a reference model updated one day at a time."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorcast.operators import rolling
from sensorcast.queries import stored_models, streams
from sensorcast.sources.schemas import MODEL_VERSIONS, SENSOR_DATA
from sensorcast.sources.snapshot import read_table
from tests import brute_force
from tests.brute_force import (
    ReferenceModel,
    load_finite_readings,
    new_days,
    load_production_models,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    day,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


def iter_updated_models(data_dir):
    readings = load_finite_readings(data_dir)
    for row in load_production_models(data_dir).values():
        model = ReferenceModel(row)
        days = new_days(row, readings)
        for _, value, _ in days:
            model.absorb(value)
        yield row, model, len(days)


def compute_backtest_errors(model_row, readings) -> dict[int, np.ndarray]:
    model = ReferenceModel(model_row)
    days = new_days(model_row, readings)
    errors_by_horizon = {1: [], 2: [], 3: []}
    for i, (_, value, _) in enumerate(days):
        for h, (predicted, (_, actual, is_observed)) in enumerate(
            zip(model.forecast(), days[i:]), start=1
        ):
            if is_observed:
                errors_by_horizon[h].append(predicted - actual)
        model.absorb(value)
    return {h: np.array(errors) for h, errors in errors_by_horizon.items() if errors}


def test_forecast_matches_known_values_across_leap_day(spark):
    row = (
        "A",
        1,
        "r",
        at(1),
        [1, 1, 0],
        [0, 0, 0, 7],
        [0.5],
        1.0,
        date(2024, 2, 27),
        [22.0, 20.0],
        [],
    )
    assert collect_sorted_tuples(
        rolling.forecast(make_df(spark, [row], MODEL_VERSIONS)),
        "forecast_date",
        "predicted",
    ) == [
        (date(2024, 2, 28), 23.0),
        (date(2024, 2, 29), 23.5),
        (date(2024, 3, 1), 23.75),
    ]


@pytest.mark.parametrize(("evening", "filled"), [(24.0, 27.0), (None, 25.0)])
def test_gap_after_training_is_interpolated_from_evening_reading_or_model_state(
    spark, evening, filled
):
    model_row = (
        "A",
        1,
        "r",
        at(1),
        [0, 1, 0],
        [0, 0, 0, 7],
        [],
        1.0,
        day(10),
        [20.0],
        [],
    )
    temperatures = {at(10): 10.0, at(10, 18): evening, at(12, 9): 30.0}
    readings_df = make_df(
        spark,
        [
            (ts, "A", value, None, None, None, "api")
            for ts, value in temperatures.items()
        ],
        SENSOR_DATA,
    )
    days_df = rolling.get_catch_up_days(
        make_df(spark, [model_row], MODEL_VERSIONS), readings_df
    )
    assert collect_sorted_tuples(days_df, "day", "temperature", "n_readings") == [
        (day(11), filled, 0),
        (day(12), 30.0, 1),
    ]


def test_salting_does_not_change_catch_up_days(spark, awkward_dir):
    input_dfs = [
        read_table(spark, awkward_dir, table_spec)
        for table_spec in (MODEL_VERSIONS, SENSOR_DATA)
    ]
    unsalted_rows, salted_rows = (
        collect_dicts(rolling.get_catch_up_days(*input_dfs, salted=salted))
        for salted in (False, True)
    )
    assert unsalted_rows
    assert_same_rows(salted_rows, unsalted_rows)


def test_incremental_roll_forward_matches_single_batch(spark, awkward_dir):
    def apply_observations(states_df, values):
        return rolling.roll_forward(
            states_df.withColumn("new_values", lit(values).cast("array<double>"))
        )

    models_df = read_table(spark, awkward_dir, MODEL_VERSIONS)
    incremental_df = apply_observations(
        apply_observations(models_df, [21, 25, 19]), [22, 30]
    )
    single_batch_df = apply_observations(models_df, [21, 25, 19, 22, 30])
    state_cols = "city", "version_no", "last_day", "last_values", "last_errors"
    assert collect_sorted_tuples(incremental_df, *state_cols) == collect_sorted_tuples(
        single_batch_df, *state_cols
    )


def test_roll_models_forward(spark, data_dir):
    expected = [
        (
            row["city"],
            row["version_no"],
            n_days,
            row["last_day"] + timedelta(n_days),
            model.values[: len(row["last_values"])],
            model.errors[: len(row["last_errors"])],
        )
        for row, model, n_days in iter_updated_models(data_dir)
    ]
    assert_rows(stored_models.roll_models_forward(spark, data_dir), expected)


def test_generate_forecasts(spark, data_dir):
    forecasts_df = stored_models.generate_forecasts(spark, data_dir)
    expected = [
        (
            row["city"],
            h,
            row["version_no"],
            n_days,
            row["last_day"] + timedelta(n_days + h),
            value,
            "production_rolled",
        )
        for row, model, n_days in iter_updated_models(data_dir)
        for h, value in enumerate(model.forecast(), start=1)
    ]
    assert_rows(forecasts_df.drop("id", "created_at"), expected)
    ids = [row[0] for row in collect_sorted_tuples(forecasts_df, "id")]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(
        row["id"] for row in brute_force.table(data_dir, "daily_forecasts")
    )
    assert [
        horizon
        for *_, horizon in collect_sorted_tuples(forecasts_df, "city", "id", "horizon")
    ] == [1, 2, 3] * (len(ids) // 3)
    assert len(set(collect_sorted_tuples(forecasts_df, "created_at"))) == 1


def test_forecast_intervals(spark, data_dir):
    expected = []
    for row, model, n_days in iter_updated_models(data_dir):
        for h, (value, std_error) in enumerate(
            zip(model.forecast(), model.std_errors()), start=1
        ):
            forecast_date = row["last_day"] + timedelta(n_days + h)
            expected.append(
                (
                    row["city"],
                    h,
                    forecast_date,
                    value,
                    std_error,
                    value - 1.96 * std_error,
                    value + 1.96 * std_error,
                )
            )
    assert_rows(stored_models.forecast_intervals(spark, data_dir), expected)


def test_forecast_stored_models(spark, data_dir):
    actuals = {
        (city, reading_date): mean
        for city, readings in load_finite_readings(data_dir).items()
        for reading_date, mean in readings.groupby(readings.index.date).mean().items()
    }
    expected = []
    for row in brute_force.table(data_dir, "model_versions"):
        for h, value in enumerate(ReferenceModel(row).forecast(), start=1):
            forecast_date = row["last_day"] + timedelta(h)
            expected.append(
                (
                    row["city"],
                    row["version_no"],
                    h,
                    forecast_date,
                    value,
                    actuals.get((row["city"], forecast_date)),
                )
            )
    assert_rows(stored_models.forecast_stored_models(spark, data_dir), expected)


def test_multi_step_backtest(spark, data_dir):
    readings = load_finite_readings(data_dir)
    expected = [
        (
            row["city"],
            row["version_no"],
            h,
            len(errors),
            np.abs(errors).mean(),
            np.sqrt((errors**2).mean()),
        )
        for row in brute_force.table(data_dir, "model_versions")
        for h, errors in compute_backtest_errors(row, readings).items()
    ]
    assert_rows(stored_models.multi_step_backtest(spark, data_dir), expected)


def test_interval_coverage(spark, data_dir):
    readings = load_finite_readings(data_dir)
    expected = []
    for city, row in load_production_models(data_dir).items():
        for h, errors in compute_backtest_errors(row, readings).items():
            margin = 1.96 * ReferenceModel(row).std_errors()[h - 1]
            coverage = (np.abs(errors) <= margin + 1e-9).mean()
            expected.append(
                (city, row["version_no"], h, len(errors), coverage, 2 * margin)
            )
    assert_rows(stored_models.interval_coverage(spark, data_dir), expected)


def test_residual_diagnostics(spark, data_dir):
    series_by_city = brute_force.daily_series(data_dir, 50)
    expected = []
    for city, row in load_production_models(data_dir).items():
        if city in series_by_city:
            values = series_by_city[city].tolist()
            n_lags = len(row["last_values"])
            model = ReferenceModel(
                {
                    **row,
                    "last_values": values[:n_lags][::-1],
                    "last_errors": [0.0] * len(row["last_errors"]),
                }
            )
            for value in values[n_lags:]:
                model.absorb(value)
            n = len(values) - n_lags
            residuals = np.array(model.errors[:n])
            centered = residuals - residuals.mean()
            ljung_box_terms = (
                [
                    (centered[lag:] @ centered[:-lag] / (centered @ centered)) ** 2
                    / (n - lag)
                    for lag in range(1, 15)
                ]
                if centered @ centered >= 1e-12
                else None
            )
            variance_ratio = (
                (residuals**2).mean() / row["sigma2"] if row["sigma2"] > 0 else None
            )
            expected.append(
                (
                    city,
                    row["version_no"],
                    n,
                    residuals.mean(),
                    variance_ratio,
                    ljung_box_terms and n * (n + 2) * sum(ljung_box_terms),
                )
            )
    assert_rows(stored_models.residual_diagnostics(spark, data_dir), expected)


def test_stream_forecasts(spark, data_dir):
    readings = load_finite_readings(data_dir)
    expected = []
    for city, row in load_production_models(data_dir).items():
        model = ReferenceModel(row)
        for origin, value, is_observed in new_days(row, readings)[:-1]:
            model.absorb(value)
            for h, predicted in enumerate(
                model.forecast() if is_observed else [], start=1
            ):
                expected.append(
                    (
                        city,
                        origin,
                        h,
                        row["version_no"],
                        origin + timedelta(h),
                        predicted,
                    )
                )
    assert_rows(streams.stream_forecasts(spark, data_dir), expected)
