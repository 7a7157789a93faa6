"""DuckDB reference SQL for ``sensorcast.queries.feeds``."""

from sensorcast.queries.common_sql import (
    GAP_FILES,
    HISTORY,
    LOG_LINES,
    RESPONSES,
    pivot_by_metric,
    in_valid_range,
)
from sensorcast.queries.daily_sql import CALENDAR_GAPS

PARSE_SENSOR_LOGS = f"""
WITH {LOG_LINES}
SELECT city, file_name, line_no, ts, value_type, value FROM log_lines WHERE file_name LIKE '%.csv'
QUALIFY max(n_fields) OVER (PARTITION BY city, file_name) >= 8 AND ts IS NOT NULL
"""

LOG_FILE_AUDIT = f"""
WITH {LOG_LINES},
judged AS (
    SELECT *, CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
                   WHEN max(n_fields) OVER (PARTITION BY city, file_name) < 8 THEN 'corrupt' ELSE 'read' END AS outcome,
        CASE WHEN outcome <> 'read' THEN 'unread' WHEN ts IS NULL THEN 'time' WHEN metric IS NULL THEN 'metric'
             WHEN value IS NULL THEN 'value' ELSE 'kept' END AS fate
    FROM log_lines)
SELECT city, file_name, outcome, count(*) AS n_lines, count(*) FILTER (fate = 'time') AS n_bad_time,
    count(*) FILTER (fate = 'metric') AS n_other_metric, count(*) FILTER (fate = 'value') AS n_bad_value,
    count(*) FILTER (fate = 'kept') AS n_measurements,
    min(ts) FILTER (fate = 'kept') AS first_ts, max(ts) FILTER (fate = 'kept') AS last_ts
FROM judged GROUP BY ALL
"""

COPIED_LOG_FILES = f"""
WITH {LOG_LINES},
traced AS (
    SELECT city, file_name,
        (SELECT min(file_name) FROM measurements o
         WHERE o.city = m.city AND o.sensor_id = m.sensor_id AND o.ts = m.ts AND o.metric = m.metric
           AND o.value = m.value AND o.file_name < m.file_name) AS earlier
    FROM measurements m)
SELECT city, file_name, min(earlier) AS original, count(*) AS n_measurements, count(earlier) AS n_copied
FROM traced GROUP BY ALL HAVING n_copied > 0
"""

PIVOT_SENSOR_METRICS = f"""
WITH {LOG_LINES}
SELECT city, ts, {pivot_by_metric("avg(value)")}, count(*) AS n_measurements FROM measurements GROUP BY ALL
"""

DAILY_RANGE_CHECK = f"""
WITH {LOG_LINES},
instants AS (
    SELECT city, metric, ts, count(*) AS n, count(*) FILTER (NOT {in_valid_range("value")}) AS outside,
        avg(value) AS mean, avg(value) FILTER ({in_valid_range("value")}) AS inside
    FROM measurements GROUP BY ALL)
SELECT city, metric, ts::DATE AS day, sum(n)::BIGINT AS n_measurements, sum(outside)::BIGINT AS n_outside,
    avg(mean) AS daily_mean, NOT {in_valid_range("avg(mean)")} AS masked, avg(inside) AS inside_mean
FROM instants GROUP BY city, metric, day HAVING n_outside > 0
"""

SENSOR_HEALTH = f"""
WITH {LOG_LINES},
days AS (
    SELECT city, sensor_id, metric, ts::DATE AS day, count(*) AS n,
        count(*) FILTER (NOT {in_valid_range("value")}) AS outside,
        count(DISTINCT ts) >= 3 AND count(DISTINCT value) = 1 AS stuck
    FROM measurements GROUP BY ALL)
SELECT city, sensor_id, metric, sum(n)::BIGINT AS n_measurements, sum(outside)::BIGINT AS n_outside,
    count(*)::INT AS n_days, min(day) AS first_day, max(day) AS last_day,
    (count(*) FILTER (stuck))::INT AS n_stuck_days, coalesce(max(silence), 0)::INT AS longest_silence
FROM (SELECT *, day - lag(day) OVER (PARTITION BY city, sensor_id, metric ORDER BY day) - 1 AS silence FROM days)
GROUP BY ALL
"""

GAP_FILE_AUDIT = f"""
WITH {GAP_FILES}
SELECT file_id, city, verdict, n_records,
    CASE WHEN readable THEN first_ts END AS first_ts, CASE WHEN readable THEN last_ts END AS last_ts
FROM gap_verdicts
"""

FEED_HEALTH = f"""
WITH {RESPONSES}
SELECT city, received_at::DATE AS day, count(*) AS n_responses, sum(deliveries - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (reason IS NULL) AS n_valid,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
    n_responses - n_valid - n_failed AS n_unusable,
    max(epoch_us(landed_at) - epoch_us(received_at)) / 1e6 AS max_delay_seconds
FROM responses GROUP BY city, day
"""

READING_KEY_CONFLICTS = f"""
WITH {HISTORY}, {GAP_FILES}, {RESPONSES},
claims AS (
    SELECT city, ts, 'stored' AS feed FROM sensor_data UNION ALL SELECT city, ts, 'history' FROM history
    UNION ALL SELECT city, ts, 'gap' FROM readable_records UNION ALL SELECT city, ts, 'live' FROM live)
SELECT city, ts, count(*) FILTER (feed = 'stored') AS n_stored, count(*) FILTER (feed = 'history') AS n_history,
    count(*) FILTER (feed = 'gap') AS n_gap, count(*) FILTER (feed = 'live') AS n_live
FROM claims GROUP BY city, ts HAVING count(*) > 1
"""

GAP_FILL_COVERAGE = f"""
WITH {GAP_FILES},
days AS (
    SELECT *, EXISTS (SELECT 1 FROM readable_records r
                      WHERE r.city = g.city AND r.ts::DATE = g.day AND r.temperature IS NOT NULL) AS covered
    FROM (SELECT *, first_missing + unnest(range(n_days))::INT AS day FROM ({CALENDAR_GAPS})) g)
SELECT city, first_missing, last_missing, n_days, count(*) FILTER (covered) AS n_covered,
    min(day) FILTER (NOT covered) AS first_open, max(day) FILTER (NOT covered) AS last_open
FROM days GROUP BY ALL
"""

SUSPECT_UNITS = f"""
WITH {GAP_FILES}, {RESPONSES},
temperatures AS (
    SELECT city, source, true AS stored, ts, temperature FROM sensor_data
    UNION ALL SELECT city, 'visual_crossing', false, ts, temperature FROM readable_records
    UNION ALL SELECT city, source, false, ts, temperature FROM live)
SELECT city, source, stored,
    CASE WHEN temperature BETWEEN 50 AND 122 THEN 'fahrenheit' WHEN temperature BETWEEN 283.15 AND 323.15 THEN 'kelvin'
         ELSE 'unknown' END AS likely_unit,
    count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
    min(temperature) AS min_value, max(temperature) AS max_value
FROM temperatures WHERE isfinite(temperature) AND temperature NOT BETWEEN 10 AND 50 GROUP BY ALL
"""
