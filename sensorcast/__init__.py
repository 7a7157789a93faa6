"""Load weather-sensor feeds, validate and promote seasonal ARIMA models, and forecast many cities on Spark."""

__version__ = "0.1.0"
