"""Tests for model fitting, order search and backtesting across multiple series."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from sensorcast.operators import backtests, fitting, rolling, series
from sensorcast.queries import exploration, modelling
from sensorcast.settings import VALID_RANGES
from tests import brute_force
from tests.brute_force import (
    ReferenceModel,
    exact_loglik,
    build_lag_polynomials,
    simulate_series,
)
from tests.support import day, make_df, collect_dicts, collect_sorted_tuples

PACKED_SERIES_SCHEMA = "city string, n_days int, last_day date, values array<double>"


def make_packed_series_df(spark, **values_by_city):
    rows = [
        (city, len(values), day(len(values)), list(values))
        for city, values in values_by_city.items()
    ]
    return make_df(spark, rows, PACKED_SERIES_SCHEMA)


def group_by_city(df, sort_column):
    rows_by_city = defaultdict(list)
    for row in sorted(collect_dicts(df), key=lambda row: row[sort_column]):
        rows_by_city[row["city"]].append(row)
    return rows_by_city


def test_walk_forward_matches_hand_computed_example(spark):
    split_df = series.hold_out_test_days(
        make_packed_series_df(spark, A=[18, 19, 17, 20, 21, 23, 22, 25]),
        train_fraction=0.5,
    )
    backtest_df = backtests.walk_forward(
        fitting.with_orders(split_df, (0, 1, 0), (0, 0, 0, 7))
    )
    expected = [(day(5), 21, 20), (day(6), 23, 21), (day(7), 22, 23), (day(8), 25, 22)]
    assert collect_sorted_tuples(backtest_df, "day", "actual", "predicted") == expected


def test_walk_forward_has_no_lookahead_leakage(spark):
    values = 25 + simulate_series([1, 0, 1], [0, 0, 0, 7], [0.7, 0.3], 100, seed=1)
    split_df = series.hold_out_test_days(
        make_packed_series_df(spark, A=values, B=np.append(values[:90], [3.4e38] * 10))
    )
    rows_by_city = group_by_city(
        backtests.walk_forward(fitting.with_orders(split_df, (1, 1, 1), (0, 0, 1, 7))),
        "day",
    )
    original, altered = (
        [row["predicted"] for row in rows_by_city[city]] for city in "AB"
    )
    assert altered[:11] == original[:11]
    assert altered[11] != pytest.approx(original[11])


def test_random_walk_forecast_equals_last_observed_value(spark):
    split_df = series.hold_out_test_days(
        make_packed_series_df(spark, A=[18, 19, 17, 21.21, 1e12, 0.1, 3.4e38, 5]),
        train_fraction=0.5,
    )
    models_df = fitting.fit_models(
        fitting.with_orders(split_df, (0, 1, 0), (0, 0, 0, 7))
    )
    observed = {4: 21.21, 5: 1e12, 6: 0.1, 7: 3.4e38}
    expected = [
        (day(n + horizon), horizon, value)
        for n, value in observed.items()
        for horizon in (1, 2, 3)
        if n + horizon <= 8
    ]
    assert collect_sorted_tuples(
        rolling.replay(models_df, steps=3), "day", "horizon", "predicted"
    ) == sorted(expected)


def test_order_search_is_independent_per_series_and_handles_degenerate_series(spark):
    values = 25 + simulate_series(
        [1, 1, 1], [1, 0, 0, 7], [0.5, -0.2, 0.6], 200, seed=2
    )
    isolated_traces = group_by_city(
        fitting.search_trace(
            fitting.search_orders(make_packed_series_df(spark, A=values))
        ),
        "step",
    )
    mixed_df = make_packed_series_df(
        spark, Flat=[20.0] * 60, A=values, Wild=[1e300, -1e300] * 30, Short=[1.0, 2.0]
    )
    mixed_traces = group_by_city(
        fitting.search_trace(fitting.search_orders(mixed_df)), "step"
    )
    assert mixed_traces["A"] == isolated_traces["A"]
    assert (
        next(row["seasonal_order"] for row in isolated_traces["A"] if row["chosen"])[0]
        >= 1
    )
    for city in ("Flat", "Wild", "Short"):
        assert {(row["aic"], row["chosen"]) for row in mixed_traces[city]} == {
            (None, False)
        }


def test_order_search_reaches_local_optimum_within_bounds(spark, data_dir):
    differencing_orders = {
        row["city"]: row["d"]
        for row in collect_dicts(exploration.choose_differencing(spark, data_dir))
    }
    traces = group_by_city(modelling.search_sarima_orders(spark, data_dir), "step")
    assert traces.keys() == differencing_orders.keys()
    for city, daily_values in brute_force.daily_series(data_dir, 50).items():
        trace = traces[city]
        visited_orders = [
            (*row["arima_order"][::2], *row["seasonal_order"][::2]) for row in trace
        ]
        assert [row["step"] for row in trace] == list(
            range(1, len(set(visited_orders)) + 1)
        )
        assert visited_orders[0] == (0, 0, 1, 1)
        ((d, seasonal_d),) = {
            (row["arima_order"][1], row["seasonal_order"][1]) for row in trace
        }
        assert seasonal_d == 1 or d == differencing_orders[city]
        if np.diff(daily_values[: len(daily_values) * 4 // 5]).var() < 1e-12:
            continue
        best = min(
            (row for row in trace if row["aic"] is not None), key=lambda row: row["aic"]
        )
        assert [row for row in trace if row["chosen"]] == [best]
        grid = set(product(range(4), range(4), range(3), range(3)))
        neighbours = {
            order
            for order in grid
            if np.abs(np.subtract(order, visited_orders[best["step"] - 1])).sum() == 1
        }
        assert neighbours <= set(visited_orders) <= grid


def test_fits_approximately_maximise_exact_likelihood(spark, small_sample_dir):
    fits = {
        row["city"]: row
        for row in collect_dicts(modelling.fit_sarima_models(spark, small_sample_dir))
    }
    expected = brute_force.daily_series(small_sample_dir, 50)
    assert fits.keys() == expected.keys()
    n_near_optimal = 0
    for city, daily_values in expected.items():
        fit, diffs = fits[city], np.diff(daily_values)
        assert (fit["n_days"], fit["last_day"]) == (
            len(daily_values),
            daily_values.index[-1].date(),
        )
        if not fit["fitted"]:
            assert {
                fit[name]
                for name in ("ar", "ma", "seasonal_ar", "sigma2", "loglik", "aic")
            } == {None}
            continue
        assert fit["aic"] == pytest.approx(8 - 2 * fit["loglik"])
        candidate_coefs = product(
            [-0.5, 0, 0.4, 0.7], [-0.95, -0.6, 0, 0.5], [0, fit["seasonal_ar"]]
        )
        fitted_loglik, *candidate_logliks = (
            exact_loglik(diffs, *build_lag_polynomials([1, 0, 1], [1, 0, 0, 7], coef))
            for coef in [(fit["ar"], fit["ma"], fit["seasonal_ar"]), *candidate_coefs]
        )
        n_near_optimal += fitted_loglik >= max(candidate_logliks) - 0.02 * len(
            daily_values
        )
    assert n_near_optimal >= 0.75 * len(fits)


def test_order_grid_is_scored_on_same_window_and_ranked(spark, data_dir):
    grids = group_by_city(modelling.rank_order_grid(spark, data_dir), "p")
    expected = brute_force.daily_series(data_dir, 50)
    assert grids.keys() == expected.keys()
    for city, daily_values in expected.items():
        diffs = np.diff(daily_values[: len(daily_values) * 4 // 5])[4:]
        n, grid = len(diffs), {(row["p"], row["q"]): row for row in grids[city]}
        assert len(grids[city]) == len(grid) == 16
        assert {row["n_scored"] for row in grid.values()} == {n}
        if np.mean(diffs**2) < 1e-12:
            assert {
                row[name]
                for row in grid.values()
                for name in ("loglik", "bic", "aic_rank")
            } == {None}
            continue
        assert grid[0, 0]["loglik"] == pytest.approx(
            -n * (math.log(math.tau * np.mean(diffs**2)) + 1) / 2, rel=1e-9
        )
        fitted = [row for row in grid.values() if row["loglik"] is not None]
        assert min(row["loglik"] for row in fitted) >= grid[0, 0]["loglik"] - 1e-6
        for reduced, full in product(fitted, repeat=2):
            if reduced["p"] <= full["p"] and reduced["q"] <= full["q"]:
                assert full["loglik"] >= reduced["loglik"] - 1e-6
        for criterion, penalty in (("aic", 2), ("bic", math.log(n))):
            for rank, row in enumerate(
                sorted(fitted, key=lambda row: (row[criterion], row["p"], row["q"])),
                start=1,
            ):
                assert row[criterion] == pytest.approx(
                    (row["p"] + row["q"] + 1) * penalty - 2 * row["loglik"]
                )
                assert row[f"{criterion}_rank"] == rank


def test_walk_forward_matches_reference_model_and_is_competitive_with_naive_baseline(
    spark, sample_dir
):
    models = brute_force.load_production_models(sample_dir)
    expected = brute_force.daily_series(sample_dir, 50)
    rows_by_city = group_by_city(
        modelling.walk_forward_backtest(spark, sample_dir), "day"
    )
    assert rows_by_city.keys() == models.keys() & expected.keys()
    n_within_tolerance = 0
    for city, rows in rows_by_city.items():
        values = expected[city].tolist()
        coef = rows[0]["coef"]
        n_train = len(values) * 4 // 5
        assert [row["actual"] for row in rows] == pytest.approx(values[n_train:])
        assert [row["day"] for row in rows] == list(expected[city].index.date[n_train:])
        errors = [row["actual"] - row["predicted"] for row in rows]
        if len(rows) > len(models[city]["last_errors"]):
            reference_model = ReferenceModel(
                {
                    **models[city],
                    "coef": coef,
                    "last_values": values[-2::-1],
                    "last_errors": errors[-2::-1],
                }
            )
            assert rows[-1]["predicted"] == pytest.approx(reference_model.predict())
        ar_poly, _ = build_lag_polynomials(
            models[city]["arima_order"],
            models[city]["seasonal_order"],
            np.zeros(len(coef)),
        )
        baseline_errors = np.convolve(values, ar_poly, "valid")[-len(rows) :]
        n_within_tolerance += (
            np.abs(errors).mean() <= 1.1 * np.abs(baseline_errors).mean() + 1e-9
        )
    assert n_within_tolerance >= 0.8 * len(rows_by_city)


def test_forecasts_cover_all_metrics_and_mostly_stay_in_recent_range(
    spark, small_sample_dir
):
    expected = {}
    for metric, bounds in VALID_RANGES.items():
        for city, readings in brute_force.load_finite_readings(
            small_sample_dir, metric
        ).items():
            means = readings.resample("D").mean()
            daily_values = means[means.between(*bounds)].asfreq("D").interpolate()
            if len(daily_values) >= 50:
                expected[city, metric] = daily_values
    rows = collect_dicts(modelling.forecast_all_metrics(spark, small_sample_dir))
    assert sorted((row["city"], row["metric"], row["horizon"]) for row in rows) == [
        (*key, horizon) for key in sorted(expected) for horizon in (1, 2, 3)
    ]
    n_in_range = 0
    for row in rows:
        daily_values = expected[row["city"], row["metric"]]
        assert (row["n_days"], row["forecast_date"]) == (
            len(daily_values),
            daily_values.index[-1].date() + timedelta(row["horizon"]),
        )
        assert (
            (row["predicted"] is None)
            == (row["arima_order"] is None)
            == (row["seasonal_order"] is None)
        )
        n_in_range += (
            row["predicted"] is not None
            and daily_values[-60:].min() <= row["predicted"] <= daily_values[-60:].max()
        )
    assert n_in_range >= 0.8 * len(rows)
