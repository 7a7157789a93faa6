"""DuckDB SQL equivalents of the queries in ``sensorcast.queries.serving``."""

from sensorcast.queries.common_sql import LATEST_BATCH, MEANS

_FORECASTS_WITH_ACTUALS = f"""{MEANS},
paired AS (
    SELECT f.*, (forecast_date - min(forecast_date) OVER (PARTITION BY f.city, created_at) + 1)::INT AS horizon,
        y AS actual, coalesce(n, 0) AS n_readings,
        CASE WHEN isfinite(predicted_temperature) THEN predicted_temperature - y END AS error
    FROM daily_forecasts f LEFT JOIN means ON means.city = f.city AND day = forecast_date),
scored AS (
    SELECT * FROM paired
    QUALIFY row_number() OVER (PARTITION BY city, forecast_date, horizon ORDER BY created_at DESC, id DESC) = 1
        AND error IS NOT NULL)"""

LATEST_READINGS = """
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY ts DESC))::INT AS recency, ts, temperature, humidity,
    recency <= 10 AS in_preview
FROM sensor_data QUALIFY recency <= 90
"""

LATEST_FORECAST_BATCH = f"""
WITH {LATEST_BATCH}
SELECT id, city, (row_number() OVER (PARTITION BY city ORDER BY forecast_date, id))::INT AS ordinal,
    forecast_date, predicted_temperature, created_at
FROM latest_batch
"""

HISTORY_WITH_FORECAST = f"""
SELECT city, 'Historical Data' AS trace, ts, temperature, NULL::BIGINT AS forecast_id FROM ({LATEST_READINGS})
UNION ALL SELECT city, 'Forecast', forecast_date::TIMESTAMP, predicted_temperature, id FROM ({LATEST_FORECAST_BATCH})
"""

FORECAST_VS_ACTUAL = f"""
WITH {_FORECASTS_WITH_ACTUALS} SELECT id, city, forecast_date, horizon, predicted_temperature, actual, n_readings, error FROM paired
"""

FORECAST_ACCURACY_BY_HORIZON = f"""
WITH {_FORECASTS_WITH_ACTUALS}
SELECT city, horizon, count(*) AS n_scored, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY ALL
"""

FORECAST_SKILL = f"""
WITH {_FORECASTS_WITH_ACTUALS}
SELECT scored.city, horizon, count(*) AS n_scored, avg(abs(error)) AS mae, avg(abs(y - actual)) AS persistence_mae,
    CASE WHEN persistence_mae > 1e-9 THEN 1 - mae / persistence_mae END AS skill
FROM scored JOIN means ON means.city = scored.city AND day = forecast_date - horizon GROUP BY scored.city, horizon
"""

FORECAST_ERROR_ALERTS = f"""
WITH {_FORECASTS_WITH_ACTUALS},
recent AS (
    SELECT city, forecast_date, (abs(error) + abs(lag(error) OVER w) + abs(lag(error, 2) OVER w)) / 3 AS mae,
        forecast_date = max(forecast_date) OVER (PARTITION BY city) AS is_last
    FROM scored WHERE horizon = 1 WINDOW w AS (PARTITION BY city ORDER BY forecast_date)),
periods AS (SELECT *, count(*) FILTER (mae <= 2) OVER (PARTITION BY city ORDER BY forecast_date) AS passes FROM recent)
SELECT city, min(forecast_date) AS first_day, max(forecast_date) AS last_day, count(*)::INT AS n_days,
    max(mae) AS worst_mae, bool_or(is_last) AS ongoing
FROM periods WHERE mae > 2 GROUP BY city, passes
"""

ACCURACY_BY_MODEL_VERSION = f"""
WITH {_FORECASTS_WITH_ACTUALS},
attributed AS (
    SELECT *, coalesce((SELECT arg_max(version_no, promotion_id) FROM model_promotions p
                        WHERE p.city = paired.city AND promoted_at <= created_at), 0) AS version_no
    FROM paired)
SELECT city, version_no, count(DISTINCT created_at) AS n_batches, count(*) AS n_forecasts, count(error) AS n_scored,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM attributed GROUP BY ALL
"""
