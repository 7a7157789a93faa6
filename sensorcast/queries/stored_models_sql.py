"""DuckDB SQL equivalents of the queries in ``sensorcast.queries.stored_models``."""

from sensorcast.queries.common_sql import PRODUCTION, filled

CATCH_UP_DAYS = f"""
WITH {PRODUCTION},
recent AS (
    SELECT city, ts::DATE AS day, avg(temperature) AS y, count(*) AS n
    FROM sensor_data JOIN production USING (city) WHERE isfinite(temperature) AND ts > last_day GROUP BY ALL),
anchored AS (
    SELECT * FROM recent UNION ALL
    SELECT city, last_day, last_values[1], 0 FROM production p ANTI JOIN recent r ON r.city = p.city AND day = last_day)
SELECT city, day, version_no, y AS temperature, n AS n_readings
FROM ({filled("anchored")}) JOIN production USING (city) WHERE day > last_day
"""
