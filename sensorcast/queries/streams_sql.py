"""DuckDB batch equivalents of the final tables produced by ``sensorcast.queries.streams``."""

from sensorcast.queries.common_sql import (
    LOG_LINES,
    MEANS,
    RESPONSES,
    pivot_by_metric,
    in_valid_range,
)

STREAM_OBSERVATIONS = f"WITH {RESPONSES} SELECT * FROM first_live"

STREAM_CURRENT_READINGS = f"""
WITH {RESPONSES}
SELECT city, response_id, ts, temperature, humidity FROM live
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, response_id) = 1
"""

STREAM_DAILY_MEANS = f"WITH {MEANS} SELECT city, day, y AS temperature, n AS n_readings, last_ts FROM means"

STREAM_FORECAST_ERRORS = f"""
WITH {MEANS},
served AS (
    SELECT city, forecast_date AS day, id, predicted_temperature FROM daily_forecasts
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date ORDER BY created_at DESC, id DESC) = 1)
SELECT city, day, id AS forecast_id, predicted_temperature, y AS actual, n AS n_readings,
    abs(predicted_temperature - y) AS abs_error, abs_error > 2 AS alert
FROM served JOIN means USING (city, day) WHERE isfinite(predicted_temperature)
"""

STREAM_SENSOR_LOGS = f"""
WITH {LOG_LINES}
SELECT city, day, {pivot_by_metric("max(checked)")}, sum(n)::BIGINT AS n_measurements
FROM (SELECT *, CASE WHEN {in_valid_range("y")} THEN y END AS checked FROM log_days) GROUP BY city, day
"""
