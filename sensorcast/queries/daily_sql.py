"""DuckDB reference SQL for ``sensorcast.queries.daily``."""

from sensorcast.queries.common_sql import (
    MEANS,
    METRIC_VALUES,
    SERIES,
    SPLIT,
    zero_if_negligible,
    filled,
    select_imputed,
    in_valid_range,
)

DAILY_TEMPERATURE_SERIES = f"""
WITH {SERIES} SELECT city, day, y AS temperature, n AS n_readings, n = 0 AS is_imputed FROM series
"""

KEYED_DAILY_SERIES = f"""
WITH means AS (
    SELECT user_id, event_type, ts::DATE AS day, avg(value) AS y, count(*) AS n,
        dense_rank() OVER (ORDER BY user_id, event_type) AS series_no
    FROM events WHERE ts IS NOT NULL AND isfinite(value) GROUP BY user_id, event_type, day)
SELECT user_id, event_type, day, y AS value, n AS n_readings, n = 0 AS is_imputed
FROM ({filled("means", "series_no")}) JOIN (SELECT DISTINCT series_no, user_id, event_type FROM means) USING (series_no)
"""

POOLED_DAILY_SERIES = f"""
WITH means AS (
    SELECT 1 AS network, ts::DATE AS day, avg(temperature) AS y, count(*) AS n, count(DISTINCT city) AS cities
    FROM sensor_data WHERE isfinite(temperature) GROUP BY day)
SELECT day, s.y AS temperature, s.n AS n_readings, coalesce(cities, 0) AS n_cities, s.n = 0 AS is_imputed
FROM ({filled("means", "network")}) s LEFT JOIN means USING (day)
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {SPLIT}
SELECT city, day, day_no::INT AS day_no, y AS temperature, n = 0 AS is_imputed,
    CASE WHEN is_test THEN 'test' ELSE 'train' END AS split
FROM split
"""

CALENDAR_GAPS = f"""
WITH {MEANS}
SELECT a.city, a.day + 1 AS first_missing, b.day - 1 AS last_missing, (b.day - a.day - 1)::INT AS n_days,
    a.y AS temperature_before, b.y AS temperature_after
FROM means a ASOF JOIN means b ON a.city = b.city AND a.day < b.day WHERE b.day - a.day > 1
"""

IMPUTE_DAILY_METRICS = (
    f"WITH {METRIC_VALUES} SELECT * FROM ({select_imputed('metric_means')})"
)

WAREHOUSE_SUMMARY = """
SELECT city, source, count(*) AS n_rows, count(DISTINCT ts::DATE)::INT AS n_days,
    min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (isfinite(temperature)) AS n_temperature, count(*) FILTER (isfinite(humidity)) AS n_humidity,
    count(*) FILTER (isfinite(pm2_5)) AS n_pm2_5, count(*) FILTER (isfinite(pm10)) AS n_pm10
FROM sensor_data GROUP BY ALL
"""

SOURCE_AGREEMENT = f"""
WITH {METRIC_VALUES},
by_source AS (SELECT city, metric, source, day, avg(value) AS y FROM metric_values GROUP BY ALL)
SELECT city, metric, a.source AS source_a, b.source AS source_b, count(*)::INT AS n_days,
    {zero_if_negligible("avg(a.y - b.y)")} AS mean_difference, {zero_if_negligible("avg(abs(a.y - b.y))")} AS mean_abs_difference,
    {zero_if_negligible("max(abs(a.y - b.y))")} AS max_abs_difference
FROM by_source a JOIN by_source b USING (city, metric, day)
WHERE a.source < b.source AND metric IN ('temperature', 'humidity') GROUP BY ALL
"""

MONTHLY_CLIMATE = f"""
WITH {METRIC_VALUES},
months AS (
    SELECT city, metric, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS n_days,
        avg(y) AS mean_value, min(y) AS min_value, max(y) AS max_value
    FROM metric_means WHERE {in_valid_range("y")} GROUP BY ALL)
SELECT a.*, b.mean_value AS year_before
FROM months a LEFT JOIN months b
ON a.city = b.city AND a.metric = b.metric AND a.month_start = b.month_start + INTERVAL 1 YEAR
"""

WET_DRY_REGIMES = """
WITH RECURSIVE days AS MATERIALIZED (
    SELECT city, avg(humidity) FILTER (isfinite(humidity)) AS h, avg(temperature) FILTER (isfinite(temperature)) AS t
    FROM sensor_data GROUP BY city, ts::DATE HAVING h BETWEEN 0 AND 100),
centres AS (
    SELECT city, 0 AS step, min(h) AS dry, max(h) AS wet, -1::BIGINT AS n_wet
    FROM days GROUP BY city HAVING count(*) >= 50
    UNION ALL
    SELECT city, step + 1, avg(h) FILTER (h <= (dry + wet) / 2 + 1e-9),
        coalesce(avg(h) FILTER (h > (dry + wet) / 2 + 1e-9), wet),
        count(*) FILTER (h > (dry + wet) / 2 + 1e-9) AS now_wet
    FROM centres JOIN days USING (city) GROUP BY city, step, wet, n_wet HAVING now_wet <> n_wet)
SELECT city, CASE WHEN h > midpoint + 1e-9 THEN 'wet' ELSE 'dry' END AS regime, count(*)::INT AS n_days,
    avg(h) AS humidity, avg(t) AS temperature
FROM days JOIN (SELECT city, arg_max((dry + wet) / 2, step) AS midpoint FROM centres GROUP BY city) USING (city)
GROUP BY ALL
"""
