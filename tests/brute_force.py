"""Brute-force reference implementations of the time series and model calculations, used to verify the Spark jobs."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_finite_readings(
    data_dir: str, metric: str = "temperature"
) -> dict[str, pd.Series]:
    readings = pd.read_parquet(f"{data_dir}/sensor_data.parquet")
    readings = readings[np.isfinite(readings[metric])]
    return {
        city: rows.set_index("ts")[metric].sort_index()
        for city, rows in readings.groupby("city")
    }


def daily_series(data_dir: str, min_days: int = 1) -> dict[str, pd.Series]:
    series = {
        city: readings.resample("D").mean().interpolate()
        for city, readings in load_finite_readings(data_dir).items()
    }
    return {
        city: daily_means
        for city, daily_means in series.items()
        if len(daily_means) >= min_days
    }


def load_production_models(data_dir: str) -> dict[str, dict]:
    promotions = sorted(
        table(data_dir, "model_promotions"), key=lambda row: row["promotion_id"]
    )
    current_versions = {row["city"]: row["version_no"] for row in promotions}
    versions = table(data_dir, "model_versions")
    return {
        row["city"]: row
        for row in versions
        if current_versions.get(row["city"]) == row["version_no"]
    }


def build_lag_polynomials(order, seasonal_order, coef) -> tuple[np.ndarray, np.ndarray]:
    """Return the AR (including differencing) and MA lag polynomials."""
    ar, ma, seasonal_ar, seasonal_ma = np.split(
        np.array(coef, float), np.cumsum([order[0], order[2], seasonal_order[0]])
    )

    def build_factor(coefficients, step):
        terms = np.zeros(len(coefficients) * step + 1)
        terms[0], terms[step::step] = 1, coefficients
        return terms

    ar_poly = np.convolve(build_factor(-ar, 1), build_factor(-seasonal_ar, 7))
    for step in [1] * order[1] + [7] * seasonal_order[1]:
        ar_poly = np.convolve(ar_poly, build_factor([-1], step))
    return ar_poly, np.convolve(build_factor(ma, 1), build_factor(seasonal_ma, 7))


class ReferenceModel:
    """Reference SARIMA model, initialized from a model row and updated one day at a time."""

    def __init__(self, row: dict):
        self.row = row
        self.left, self.right = build_lag_polynomials(
            row["arima_order"], row["seasonal_order"], row["coef"]
        )
        self.values = list(row["last_values"])
        self.errors = list(row["last_errors"])

    def predict(self) -> float:
        ma_term = self.right[1:] @ self.errors[: len(self.right) - 1]
        return float(ma_term - self.left[1:] @ self.values[: len(self.left) - 1])

    def absorb(self, value: float) -> None:
        self.errors.insert(0, float(value) - self.predict())
        self.values.insert(0, float(value))

    def forecast(self, first_error: float = 0.0) -> list[float]:
        model_copy = ReferenceModel(
            {**self.row, "last_values": self.values, "last_errors": self.errors}
        )
        for error in (first_error, 0, 0):
            model_copy.absorb(model_copy.predict() + error)
        return model_copy.values[2::-1]

    def std_errors(self) -> list[float]:
        impulse_response = np.subtract(self.forecast(first_error=1), self.forecast())
        return np.sqrt(self.row["sigma2"] * np.cumsum(impulse_response**2)).tolist()


def simulate_series(order, seasonal_order, coef, n_days: int, seed: int) -> np.ndarray:
    """Simulate a SARIMA series from a zero initial state with standard normal errors."""
    initial_state = {"last_values": [0.0] * 30, "last_errors": [0.0] * 30}
    model = ReferenceModel(
        {
            "arima_order": order,
            "seasonal_order": seasonal_order,
            "coef": coef,
            **initial_state,
        }
    )
    for error in np.random.default_rng(seed).normal(size=n_days):
        model.absorb(model.predict() + error)
    return np.array(model.values[:n_days][::-1])


def new_days(row: dict, readings: dict[str, pd.Series]) -> list[tuple]:
    """Return ``(day, value, has_readings)`` for each day after the model row's ``last_day``."""
    start = pd.Timestamp(row["last_day"])
    city_readings = readings.get(row["city"])
    if city_readings is None or not (city_readings.index > start).any():
        return []
    means = city_readings[city_readings.index > start].resample("D").mean()
    means = means.reindex(pd.date_range(start, means.index[-1]))
    observed = means.notna()
    if not observed.iloc[0]:
        means.iloc[0] = row["last_values"][0]
    filled = means.interpolate()
    return [
        (row["last_day"] + timedelta(n), float(filled.iloc[n]), observed.iloc[n])
        for n in range(1, len(means))
    ]


def exact_loglik(values: np.ndarray, ar_poly: np.ndarray, ma_poly: np.ndarray) -> float:
    """Compute the Gaussian log-likelihood of a stationary ARMA process from its autocovariances.

    Uses the maximum-likelihood variance. Each value is predicted from all previous values by the Durbin-Levinson
    recursion.
    """
    if len(ar_poly) > 1 and np.abs(np.roots(ar_poly)).max() >= 1:
        return -np.inf
    n, n_fft = len(values), 1 << 15
    autocovariance = np.fft.irfft(
        np.abs(np.fft.rfft(ma_poly, n_fft) / np.fft.rfft(ar_poly, n_fft)) ** 2
    )
    weights = np.empty(0)
    variance = autocovariance[0]
    sum_squares = 0.0
    log_det = 0.0
    for t in range(n):
        sum_squares += (values[t] - weights @ values[:t]) ** 2 / variance
        log_det += np.log(variance)
        pacf = (autocovariance[t + 1] - weights @ autocovariance[1 : t + 1]) / variance
        weights = np.append(pacf, weights - pacf * weights[::-1])
        variance = variance * (1 - pacf**2)
    return -(n * (np.log(2 * np.pi * sum_squares / n) + 1) + log_det) / 2
