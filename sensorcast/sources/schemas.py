"""Explicit schemas and keys for every table. Schemas are never inferred from data."""

import re
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Layout:
    """A table definition: name, DDL schema, primary key and optional time column.

    ``key_fixes_time`` means the key uniquely determines the time column even though it does not include it.
    ``series`` lists the grouping columns for which the table tracks the latest dates with data.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    time: str | None = None
    key_fixes_time: bool = False
    series: tuple[str, ...] = ()

    def predicting(self, value: str) -> "Layout":
        """Return a copy with ``predicted_temperature`` renamed to ``predicted_<value>``."""
        return replace(
            self, ddl=self.ddl.replace("predicted_temperature", f"predicted_{value}")
        )

    @property
    def schema(self) -> str:
        """The DDL schema with ``varchar(n)`` replaced by ``string``, as used in DataFrames."""
        return re.sub(r"varchar\(\d+\)", "string", self.ddl)

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ") for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def measures(self) -> list[str]:
        return [name for name, sql_type in self.types.items() if sql_type == "double"]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            name: int(length)
            for name, length in re.findall(r"(\w+) varchar\((\d+)\)", self.ddl)
        }


# Raw feeds for ingestion.
SENSOR_LOG_LINES = Layout(
    "sensor_log_lines",
    "city string, file_name string, line_no bigint, line string",
    key=("city", "file_name", "line_no"),
)
GAP_FILL_FILES = Layout(
    "gap_fill_files",
    "file_id bigint, city string, file_name string, delivered_at timestamp_ntz, csv_text string",
    key=("file_id",),
)
API_RESPONSES = Layout(
    "api_responses",
    "response_id bigint, city string, received_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string",
    key=("response_id",),
)
BACKTEST_POINTS = Layout(
    "backtest_points",
    "trial_id bigint, city string, candidate string, order_text string, seasonal_text string, test_day date, "
    "actual double, predicted double",
    key=("trial_id", "candidate", "test_day"),
)
READING_EXPORTS = Layout(
    "reading_exports",
    "export_id bigint, row_no bigint, replay boolean, ts timestamp_ntz, city string, temperature double, "
    "humidity double, pm2_5 double, pm10 double, source string",
    key=("export_id", "row_no"),
)
EVENTS = Layout(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    key=(),
)

# Readings and forecasts.
SENSOR_DATA = Layout(
    "sensor_data",
    "ts timestamp_ntz, city varchar(50), temperature double, humidity double, pm2_5 double, pm10 double, "
    "source varchar(20)",
    key=("city", "ts"),
    time="ts",
    series=("city",),
)
DAILY_FORECASTS = Layout(
    "daily_forecasts",
    "id bigint, city varchar(50), forecast_date date, predicted_temperature double, model_version varchar(50), "
    "created_at timestamp_ntz",
    key=("id",),
    time="created_at",
)
DAILY_SERIES = Layout(
    "daily_series",
    "city string, day date, temperature double, n_readings bigint, is_imputed boolean",
    key=("city", "day"),
    time="day",
)
QUARANTINE = Layout(
    "quarantine",
    f"fingerprint string, {API_RESPONSES.ddl}, reason string",
    key=("fingerprint",),
    time="received_at",
    key_fixes_time=True,
)

# Experiment tracking and the model registry.
_MODEL = (
    "arima_order array<int>, seasonal_order array<int>, coef array<double>, sigma2 double, last_day date, "
    "last_values array<double>, last_errors array<double>"
)
TRACKING_RUNS = Layout(
    "tracking_runs",
    "run_id string, city string, experiment string, run_name string, start_time timestamp_ntz, run_status string, "
    "params map<string,string>, metrics map<string,double>",
    key=("run_id",),
)
KEPT_BACKTESTS = Layout(
    "kept_backtests",
    "run_id string, trial_id bigint, test_day date, city string, candidate string, actual double, predicted double, "
    "error double",
    key=("run_id", "test_day"),
)
MODEL_VERSIONS = Layout(
    "model_versions",
    f"city string, version_no bigint, run_id string, registered_at timestamp_ntz, {_MODEL}",
    key=("city", "version_no"),
)
MODEL_PROMOTIONS = Layout(
    "model_promotions",
    "promotion_id bigint, city string, version_no bigint, promoted_at timestamp_ntz",
    key=("promotion_id",),
)
ROLLED_MODELS = Layout(
    "rolled_models",
    f"city string, version_no bigint, days_absorbed int, {_MODEL}",
    key=("city",),
)
FITTED_MODELS = Layout(
    "fitted_models",
    f"city string, n_days int, {_MODEL}, loglik double, aic double",
    key=("city",),
)

# Dashboard serving tables.
DASHBOARD_READINGS = Layout(
    "dashboard_readings",
    "city string, recency int, ts timestamp_ntz, temperature double, humidity double, in_preview boolean",
    key=("city", "recency"),
)
DASHBOARD_PREVIEW = Layout(
    "dashboard_preview",
    "city string, recency int, ts timestamp_ntz, temperature double, humidity double",
    key=("city", "recency"),
)
DASHBOARD_FORECASTS = Layout(
    "dashboard_forecasts",
    "id bigint, city string, ordinal int, forecast_date date, predicted_temperature double, created_at timestamp_ntz",
    key=("id",),
)
DASHBOARD_HEADLINES = Layout(
    "dashboard_headlines",
    "city string, current_day string, current_temperature double, current_label string, next_date date, "
    "next_temperature double, next_label string",
    key=("city",),
)

# Tables maintained by streaming jobs.
CURRENT_READINGS = Layout(
    "current_readings",
    "city string, response_id bigint, ts timestamp_ntz, temperature double, humidity double",
    key=("city",),
)
DAILY_MEANS = Layout(
    "daily_means",
    "city string, day date, temperature double, n_readings bigint, last_ts timestamp_ntz",
    key=("city", "day"),
)
LIVE_FORECASTS = Layout(
    "live_forecasts",
    "city string, origin_day date, horizon int, version_no bigint, forecast_date date, predicted_temperature double",
    key=("city", "origin_day", "horizon"),
    time="origin_day",
)
FORECAST_ERRORS = Layout(
    "forecast_errors",
    "city string, day date, forecast_id bigint, predicted_temperature double, actual double, n_readings bigint, "
    "abs_error double, alert boolean",
    key=("city", "day"),
)
LOG_INSTANTS = Layout(
    "log_instants",
    "batch_id bigint, city string, ts timestamp_ntz, temperature double, humidity double, pm2_5 double, pm10 double, "
    "n_temperature bigint, n_humidity bigint, n_pm2_5 bigint, n_pm10 bigint",
    key=("batch_id", "city", "ts"),
    time="ts",
)
LOG_DAYS = Layout(
    "log_days",
    "city string, day date, temperature double, humidity double, pm2_5 double, pm10 double, n_measurements bigint",
    key=("city", "day"),
)

# Tables stored separately for each named model.
PER_MODEL = (
    DAILY_FORECASTS,
    TRACKING_RUNS,
    KEPT_BACKTESTS,
    MODEL_VERSIONS,
    MODEL_PROMOTIONS,
    ROLLED_MODELS,
)

LAYOUTS = {
    value.name: value for value in list(globals().values()) if isinstance(value, Layout)
}
