"""DuckDB SQL equivalents of the queries in ``sensorcast.queries.loads``."""

from sensorcast.queries.common_sql import GAP_FILES, HISTORY, RESPONSES, SERIES, filled

_GAP_READING_COLUMNS = """
    ts, city, temperature, humidity, NULL::DOUBLE AS pm2_5, NULL::DOUBLE AS pm10, 'visual_crossing' AS source"""

LOAD_HISTORY = f"""
WITH {HISTORY}
SELECT *, city NOT IN (SELECT city FROM history JOIN sensor_data USING (city, ts)) AS loaded FROM history
"""

LOAD_GAP_FILL = f"""
WITH RECURSIVE {GAP_FILES},
queue AS MATERIALIZED (
    SELECT city, file_id, list(ts) AS times, row_number() OVER (PARTITION BY city ORDER BY file_id) AS turn
    FROM gap_records WHERE file_id IN (SELECT file_id FROM gap_verdicts WHERE verdict = 'ok') GROUP BY city, file_id),
walk AS (
    SELECT city, turn, file_id, true AS loaded, times AS taken FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.city, q.turn, q.file_id, NOT list_has_any(taken, times),
        CASE WHEN list_has_any(taken, times) THEN taken ELSE taken || times END
    FROM walk JOIN queue q ON q.city = walk.city AND q.turn = walk.turn + 1)
SELECT file_id, {_GAP_READING_COLUMNS} FROM gap_records WHERE file_id IN (SELECT file_id FROM walk WHERE loaded)
"""

LOAD_OBSERVATIONS = (
    f"WITH {RESPONSES} SELECT * FROM first_live ANTI JOIN sensor_data USING (city, ts)"
)

REJECTED_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, city, received_at, http_status, reason FROM responses WHERE reason IS NOT NULL
"""

MERGE_SOURCES = f"""
WITH {HISTORY}, {GAP_FILES}, {RESPONSES},
offers AS (
    SELECT *, [0]::BIGINT[] AS place FROM sensor_data UNION ALL SELECT *, [1] FROM history
    UNION ALL SELECT {_GAP_READING_COLUMNS}, [2, file_id, record_no] FROM readable_records
    UNION ALL SELECT * EXCLUDE (response_id), [3, response_id] FROM live)
SELECT * EXCLUDE (place) FROM offers QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY place) = 1
"""

UPSERT_OBSERVATIONS = f"""
WITH {RESPONSES},
newest AS (SELECT * FROM live QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY response_id DESC) = 1)
SELECT ts, city, n.temperature, n.humidity, s.pm2_5, s.pm10, coalesce(s.source, 'api') AS source,
    CASE WHEN s.source IS NULL THEN 'inserted'
         WHEN n.temperature IS DISTINCT FROM s.temperature OR n.humidity IS DISTINCT FROM s.humidity THEN 'updated'
         ELSE 'unchanged' END AS change
FROM newest n LEFT JOIN sensor_data s USING (city, ts)
UNION ALL SELECT *, 'unchanged' FROM sensor_data ANTI JOIN newest USING (city, ts)
"""

REFRESH_DAILY_SERIES = f"""
WITH {RESPONSES}, {SERIES},
readings AS (
    SELECT *, false AS arrived FROM sensor_data
    UNION ALL SELECT *, true FROM first_live ANTI JOIN sensor_data USING (city, ts)),
new_means AS (
    SELECT city, ts::DATE AS day, avg(temperature) AS y, count(*) AS n, bool_or(arrived) AS touched
    FROM readings WHERE isfinite(temperature) GROUP BY ALL),
rebuilt AS ({filled("new_means")})
SELECT r.city, r.day, r.y AS temperature, r.n = 0 AS is_imputed, series.y AS old_temperature,
    CASE WHEN series.y IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM rebuilt r LEFT JOIN series USING (city, day)
WHERE EXISTS (SELECT 1 FROM new_means m WHERE m.touched AND m.city = r.city AND m.day IN (r.day_before, r.day_after))
"""
