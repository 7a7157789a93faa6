"""Common table expressions shared by the DuckDB reference queries."""


def _parse_timestamp(expr: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{time_pattern}(Z|[+-]\d\d:\d\d)?)?"
    without_offset = rf"regexp_replace(trim({expr}, ' '), '(Z|[+-]\d\d:\d\d)$', '')"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN try_cast({without_offset} AS TIMESTAMP) END"


def _parse_number(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({value}) THEN {value} END"


def in_valid_range(value: str) -> str:
    """Build a SQL predicate checking that ``value`` is in the valid range for the row's ``metric``."""
    return f"""CASE metric WHEN 'temperature' THEN {value} BETWEEN 10 AND 50
        WHEN 'humidity' THEN {value} BETWEEN 0 AND 100 ELSE {value} >= 0 END"""


def zero_if_negligible(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def pivot_by_metric(aggregate: str) -> str:
    """Build a select list with one column per metric, applying ``aggregate`` to that metric's rows."""
    metrics = ("temperature", "humidity", "pm2_5", "pm10")
    return ", ".join(
        f"{aggregate} FILTER (metric = '{metric}') AS {metric}" for metric in metrics
    )


def filled(means_table: str, key: str = "city") -> str:
    """Build a query that linearly interpolates missing days in a table with columns ``key, day, y, n``."""
    return f"""
    SELECT c.{key}, c.day, CASE WHEN a.day = c.day THEN a.n ELSE 0 END AS n, a.day AS day_before, b.day AS day_after,
        CASE WHEN a.day = c.day THEN a.y ELSE a.y + (b.y - a.y) * (c.day - a.day) / (b.day - a.day) END AS y
    FROM (SELECT {key}, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM {means_table} GROUP BY {key}) c
    ASOF JOIN {means_table} a ON a.{key} = c.{key} AND a.day <= c.day
    ASOF JOIN {means_table} b ON b.{key} = c.{key} AND b.day >= c.day"""


def select_imputed(means_table: str) -> str:
    """Build a query that imputes daily means ``city, metric, day, y`` into ``city, metric, day, value, method``."""
    return f"""
    WITH kept AS (SELECT * FROM {means_table} WHERE {in_valid_range("y")}),
    calendar AS (SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
                 FROM {means_table} GROUP BY city)
    SELECT c.city, c.metric, c.day,
        CASE WHEN a.day < b.day THEN a.y + (b.y - a.y) * least(c.day - a.day, 3) / (b.day - a.day)
             ELSE coalesce(a.y, b.y) END AS value,
        CASE WHEN a.day = c.day THEN 'observed' WHEN a.day < b.day AND c.day - a.day <= 3 THEN 'interpolated'
             WHEN a.day IS NOT NULL THEN 'carried_forward' WHEN b.day IS NOT NULL THEN 'carried_back'
             ELSE 'missing' END AS method
    FROM (SELECT *, unnest(['temperature', 'humidity', 'pm2_5', 'pm10']) AS metric FROM calendar) c
    ASOF LEFT JOIN kept a ON a.city = c.city AND a.metric = c.metric AND a.day <= c.day
    ASOF LEFT JOIN kept b ON b.city = c.city AND b.metric = c.metric AND b.day >= c.day"""


LOG_LINES = f"""
log_lines AS (
    SELECT city, file_name, line_no, len(f) AS n_fields, f[1] AS sensor_id, {_parse_timestamp("f[6]")} AS ts,
        f[7] AS value_type, {_parse_number("f[8]")} AS value,
        CASE WHEN f[7] IN ('temperature', 'humidity') THEN f[7] WHEN f[7] = 'P2' THEN 'pm2_5'
             WHEN f[7] = 'P1' THEN 'pm10' END AS metric
    FROM (SELECT *, string_split(line, ';') AS f FROM sensor_log_lines)),
measurements AS (
    SELECT city, file_name, sensor_id, ts, metric, value FROM log_lines
    WHERE file_name LIKE '%.csv' AND ts IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL),
log_days AS (
    SELECT city, metric, ts::DATE AS day, avg(mean) AS y, sum(n)::BIGINT AS n
    FROM (SELECT city, metric, ts, avg(value) AS mean, count(*) AS n FROM measurements GROUP BY ALL) GROUP BY ALL)"""

HISTORY = f"""{LOG_LINES},
history AS (
    SELECT day::TIMESTAMP AS ts, city, {pivot_by_metric("max(value)")}, 'csv_history' AS source
    FROM ({select_imputed("log_days")}) GROUP BY city, day)"""

GAP_FILES = f"""
gap_lines AS (
    SELECT file_id, city, row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS record_no,
        [replace(regexp_replace(field, '^"(.*)"$', '\\1'), '""', '"')
         FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (SELECT file_id, city, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS lines FROM gap_fill_files))
    WHERE trim(line, ' ') <> ''),
gap_headers AS (SELECT file_id, fields AS names FROM gap_lines WHERE record_no = 0),
gap_records AS (
    SELECT file_id, city, record_no, {_parse_timestamp("t")} AS ts, {_parse_number("x")} AS temperature, {_parse_number("h")} AS humidity,
        (trim(x, ' ') <> '' AND temperature IS NULL) OR (trim(h, ' ') <> '' AND humidity IS NULL) AS bad_number
    FROM (SELECT *, fields[list_position(names, 'datetime')] AS t, fields[list_position(names, 'temp')] AS x,
              fields[list_position(names, 'humidity')] AS h
          FROM gap_lines JOIN gap_headers USING (file_id) WHERE record_no > 0)),
gap_verdicts AS (
    SELECT f.file_id, f.city, count(r.record_no) AS n_records, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
        CASE WHEN NOT coalesce(list_has_all(any_value(names), ['datetime', 'temp', 'humidity']), false)
                 THEN 'missing_column'
             WHEN count(r.ts) < count(r.record_no) THEN 'bad_time' WHEN bool_or(bad_number) THEN 'bad_number'
             WHEN count(DISTINCT r.ts) < count(r.ts) THEN 'repeated_key'
             WHEN count(s.ts) > 0 THEN 'stored_key' ELSE 'ok' END AS verdict,
        verdict IN ('repeated_key', 'stored_key', 'ok') AS readable
    FROM gap_fill_files f LEFT JOIN gap_headers USING (file_id) LEFT JOIN gap_records r USING (file_id)
    LEFT JOIN sensor_data s ON s.city = r.city AND s.ts = r.ts
    GROUP BY f.file_id, f.city),
readable_records AS (SELECT * FROM gap_records WHERE file_id IN (SELECT file_id FROM gap_verdicts WHERE readable))"""

RESPONSES = """
responses AS (
    SELECT response_id, city, received_at, landed_at, http_status, deliveries,
        try_cast(doc ->> '$.main.temp' AS DOUBLE) AS temperature,
        try_cast(doc ->> '$.main.humidity' AS DOUBLE) AS humidity,
        [json_type(doc, '$.main.temp'), json_type(doc, '$.main.humidity')] AS kinds,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
             WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN json_type(doc, '$.main') IS DISTINCT FROM 'OBJECT' THEN 'no_main'
             WHEN list_count(kinds) < 2 THEN 'missing_field'
             WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], kinds) THEN 'bad_value' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc, count(*) AS deliveries
          FROM api_responses GROUP BY ALL)),
live AS (
    SELECT response_id, received_at AS ts, city, temperature, humidity, NULL::DOUBLE AS pm2_5, NULL::DOUBLE AS pm10,
        'api' AS source
    FROM responses WHERE reason IS NULL),
first_live AS (
    SELECT * EXCLUDE (response_id) FROM live
    QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY response_id) = 1)"""

MEANS = """
means AS (
    SELECT city, ts::DATE AS day, avg(temperature) AS y, count(*) AS n, max(ts) AS last_ts
    FROM sensor_data WHERE isfinite(temperature) GROUP BY ALL)"""

SERIES = f"{MEANS}, series AS ({filled('means')})"

SPLIT = f"""{SERIES},
split AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS n_days, row_number() OVER in_order AS day_no,
        day_no > n_days * 4 // 5 AS is_test, y - lag(y) OVER in_order AS z
    FROM series WINDOW in_order AS (PARTITION BY city ORDER BY day) QUALIFY n_days >= 50)"""

METRIC_VALUES = """
metric_values AS (
    SELECT city, source, ts::DATE AS day, metric, value
    FROM (UNPIVOT sensor_data ON temperature, humidity, pm2_5, pm10 INTO NAME metric VALUE value)
    WHERE isfinite(value)),
metric_means AS (SELECT city, metric, day, avg(value) AS y FROM metric_values GROUP BY ALL)"""

PRODUCTION = """
production AS (
    SELECT * FROM model_versions
    JOIN (SELECT city, arg_max(version_no, promotion_id) AS version_no FROM model_promotions GROUP BY city)
    USING (city, version_no))"""

LATEST_BATCH = """
latest_batch AS (SELECT * FROM daily_forecasts QUALIFY created_at = max(created_at) OVER (PARTITION BY city))"""
