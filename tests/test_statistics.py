"""Check regressions, unit-root tests and approximate aggregates against NumPy and exact results."""

import math
from datetime import datetime

import numpy as np
import pytest

from sensorcast.functions.statistics import ocsb_critical
from sensorcast.operators import diagnostics
from sensorcast.queries import daily, exploration, feeds, serving
from sensorcast.queries.common_sql import LOG_LINES
from sensorcast.queries.serving_sql import FORECAST_VS_ACTUAL
from tests import brute_force
from tests.brute_force import simulate_series
from tests.support import (
    assert_rows,
    run_duckdb_query,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


def compute_ocsb_statistic(y: np.ndarray) -> float | None:
    t = np.arange(11, len(y))

    def double_difference(indices):
        return y[indices] - y[indices - 1] - y[indices - 7] + y[indices - 8]

    if np.abs(double_difference(t)).max() < 1e-9:
        return None
    design = np.column_stack(
        [
            double_difference(t - 1),
            double_difference(t - 2),
            double_difference(t - 3),
            y[t - 1] - y[t - 8],
            y[t - 7] - y[t - 8],
        ]
    )
    coef, (rss,), *_ = np.linalg.lstsq(design, double_difference(t))
    return coef[-1] / math.sqrt(
        rss / (len(t) - 5) * np.linalg.inv(design.T @ design)[-1, -1]
    )


def assert_quantile(
    estimate: float, sorted_values: list[float], q: float, relative_error: float
):
    n = len(sorted_values)
    ranks = np.flatnonzero(np.abs(np.array(sorted_values) - estimate) < 1e-9) + 1
    assert np.abs(ranks - q * n).min() <= relative_error * n + 1


def test_seasonal_differencing_statistic(spark, data_dir):
    expected = []
    for city, series in brute_force.daily_series(data_dir, 50).items():
        train = series.to_numpy()[: len(series) * 4 // 5]
        statistic = compute_ocsb_statistic(train)
        needs_differencing = statistic is not None and statistic > ocsb_critical(7)
        expected.append(
            (city, len(train), int(needs_differencing), statistic, ocsb_critical(7))
        )
    assert_rows(exploration.choose_seasonal_differencing(spark, data_dir), expected)


def test_ocsb_distinguishes_seasonal_random_walks_from_stationary_seasonality(spark):
    random_walks = [
        ("walk", simulate_series([0, 1, 0], [0, 1, 0, 7], [], 300, seed).tolist())
        for seed in range(40)
    ]
    seasonal_ar_series = [
        ("stable", simulate_series([0, 1, 0], [1, 0, 0, 7], [0.5], 300, seed).tolist())
        for seed in range(40)
    ]
    results_df = diagnostics.seasonal_differencing_tests(
        make_df(
            spark,
            random_walks + seasonal_ar_series,
            "city string, values array<double>",
        )
    )
    differenced_counts = dict(
        collect_sorted_tuples(results_df.groupBy("city").sum("seasonal_d"))
    )
    assert differenced_counts["stable"] == 0
    assert differenced_counts["walk"] >= 34


def test_autocorrelations_solve_the_yule_walker_equations(spark, data_dir):
    expected = []
    for city, series in brute_force.daily_series(data_dir, 50).items():
        centered = np.diff(series) - np.diff(series).mean()
        lag_products = np.correlate(centered, centered, "full")[len(centered) - 1 :]
        for lag in range(1, 15):
            acf = pacf = None
            if lag_products[0] >= 1e-12:
                toeplitz = lag_products[
                    np.abs(np.subtract.outer(np.arange(lag), np.arange(lag)))
                ]
                acf = lag_products[lag] / lag_products[0]
                pacf = np.linalg.solve(toeplitz, lag_products[1 : lag + 1])[-1]
            expected.append((city, lag, len(centered) - lag, acf, pacf))
    assert_rows(exploration.series_autocorrelation(spark, data_dir), expected)


def test_annual_cycle_matches_least_squares_fit(spark, data_dir):
    expected = []
    for city, readings in brute_force.load_finite_readings(data_dir).items():
        daily_means = readings.resample("D").mean()
        daily_means = daily_means[daily_means.between(10, 50)]
        if len(daily_means) >= 365:
            years = (daily_means.index - datetime(2024, 1, 1)).days.to_numpy() / 365.25
            design = np.column_stack(
                [
                    np.ones(len(years)),
                    years,
                    np.cos(math.tau * years),
                    np.sin(math.tau * years),
                ]
            )
            coef, (rss,), *_ = np.linalg.lstsq(design, daily_means.to_numpy())
            expected.append(
                (
                    city,
                    len(years),
                    *coef,
                    math.hypot(*coef[2:]),
                    math.sqrt(rss / len(years)),
                )
            )
    assert_rows(daily.annual_season_model(spark, data_dir), expected)


def test_pooled_autoregression_matches_least_squares_fit(spark, data_dir):
    train, test_by_city = [], {}
    for city, series in brute_force.daily_series(data_dir, 50).items():
        lagged = np.lib.stride_tricks.sliding_window_view(np.diff(series), 8)[:, ::-1]
        city_train, test_by_city[city] = np.split(lagged, [len(series) * 4 // 5 - 8])
        train.extend(city_train)
    coef = np.linalg.lstsq(np.array(train)[:, 1:], np.array(train)[:, 0])[0]
    expected = [
        (
            city,
            len(test),
            coef.tolist(),
            np.abs(test[:, 0] - test[:, 1:] @ coef).mean(),
            np.abs(test[:, 0]).mean(),
        )
        for city, test in test_by_city.items()
    ]
    assert_rows(exploration.pooled_autoregression(spark, data_dir), expected)


def test_approx_metric_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"WITH {LOG_LINES} SELECT city, metric, list(value ORDER BY value) AS sorted FROM measurements GROUP BY ALL"
    exact = {
        (row["city"], row["metric"]): row["sorted"]
        for row in run_duckdb_query(sql, data_dir)
    }
    rows = collect_dicts(feeds.approx_metric_quantiles(spark, data_dir))
    assert len(rows) == len(exact) > 0
    for row in rows:
        values = exact[row["city"], row["metric"]]
        assert (row["n_measurements"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_quantile(row[name], values, q, 0.002)


def test_approx_error_bands_are_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT date_trunc('month', forecast_date)::DATE AS month, horizon, list(error ORDER BY error) AS sorted
              FROM ({FORECAST_VS_ACTUAL}) WHERE error IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["month"], row["horizon"]): row["sorted"]
        for row in run_duckdb_query(sql, data_dir)
    }
    rows = collect_dicts(serving.approx_error_bands(spark, data_dir))
    assert len(rows) == len(exact) > 0
    for row in rows:
        errors = exact[row["month_start"], row["horizon"]]
        assert row["n_errors"] == len(errors)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_quantile(row[name], errors, q, 0.005)


def test_approx_active_sensor_counts_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {LOG_LINES}
              SELECT grain, date_trunc(grain, ts)::DATE AS start, count(*) AS n, count(DISTINCT city) AS n_cities,
                  count(DISTINCT (city, sensor_id)) FILTER (sensor_id <> '') AS n_sensors
              FROM (SELECT *, unnest(['day', 'month']) AS grain FROM measurements) GROUP BY ALL"""
    exact = {
        (row["grain"], row["start"]): row for row in run_duckdb_query(sql, data_dir)
    }
    rows = collect_dicts(feeds.approx_active_sensors(spark, data_dir))
    assert len(rows) == len(exact) > 0
    for row in rows:
        expected = exact[row["grain"], row["period_start"]]
        assert row["n_measurements"] == expected["n"]
        for name in ("n_sensors", "n_cities"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
