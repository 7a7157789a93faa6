"""DuckDB reference SQL for ``sensorcast.queries.exploration``."""

from sensorcast.queries.common_sql import SPLIT, zero_if_negligible

CHOOSE_DIFFERENCING = f"""
WITH {SPLIT},
levels AS (
    SELECT city, day_no, n_train, unnest([0, 1, 2]) AS d, unnest([y, z, zz]) AS v
    FROM (SELECT *, z - lag(z) OVER (PARTITION BY city ORDER BY day) AS zz, count(*) OVER (PARTITION BY city) AS n_train
          FROM split WHERE NOT is_test)),
deviations AS (SELECT *, v - avg(v) OVER (PARTITION BY city, d) AS e FROM levels WHERE v IS NOT NULL),
totals AS (
    SELECT city, d, n_train, count(*) AS k, sum(running * running) AS drift, avg(e * e) AS g0,
        floor(4 * (k / 100) ^ 0.25)::INT AS width
    FROM (SELECT *, sum(e) OVER (PARTITION BY city, d ORDER BY day_no) AS running FROM deviations)
    GROUP BY city, d, n_train),
tests AS (
    SELECT t.city, t.n_train::INT AS n_train, t.d,
        CASE WHEN g0 < 1e-12 THEN 0
             ELSE drift / (k * k * (g0 + 2 * sum((1 - j / (width + 1)) * a.e * b.e) / k)) END AS statistic
    FROM (SELECT *, unnest(generate_series(1, width)) AS j FROM totals) t JOIN deviations a USING (city, d)
    JOIN deviations b ON b.city = a.city AND b.d = a.d AND b.day_no = a.day_no - j
    GROUP BY t.city, t.n_train, t.d, g0, drift, k)
SELECT * FROM tests WHERE statistic <= 0.463 OR d = 2 QUALIFY d = min(d) OVER (PARTITION BY city)
"""

WEEKLY_DECOMPOSITION = f"""
WITH {SPLIT},
trended AS (
    SELECT city, day, y, dayofweek(day) AS weekday, CASE WHEN day_no BETWEEN 4 AND n_days - 3
        THEN avg(y) OVER (PARTITION BY city ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend
    FROM split),
pattern AS (
    SELECT city, weekday, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY city) AS w
    FROM trended GROUP BY city, weekday),
parts AS (
    SELECT *, y - trend - w AS r, var_pop(y - trend - w) OVER (PARTITION BY city) AS unexplained,
        var_pop(y - trend) OVER (PARTITION BY city) AS detrended
    FROM trended JOIN pattern USING (city, weekday))
SELECT city, day, y AS temperature, trend, {zero_if_negligible("w")} AS weekly, {zero_if_negligible("r")} AS remainder,
    CASE WHEN detrended >= 1e-12 THEN greatest(0, 1 - unexplained / detrended) END AS strength
FROM parts
"""

BASELINE_BACKTESTS = f"""
WITH {SPLIT},
lagged AS (
    SELECT *, lag(y, 1) OVER w AS y1, lag(y, 7) OVER w AS y7, lag(y, 8) OVER w AS y8
    FROM split WINDOW w AS (PARTITION BY city ORDER BY day)),
errors AS (
    SELECT city, day_no > n_days - 3 AS recent, unnest(['previous_day', 'previous_week', 'day_and_week']) AS baseline,
        abs(y - unnest([y1, y7, y1 + y7 - y8])) AS miss
    FROM lagged WHERE is_test)
SELECT city, baseline, count(*)::INT AS n_test, avg({zero_if_negligible("miss")}) AS mae,
    avg({zero_if_negligible("miss")}) FILTER (recent) AS recent_mae,
    CASE WHEN round(recent_mae, 9) > 2 THEN 'FAILED' ELSE 'PASSED' END AS quality_check
FROM errors GROUP BY city, baseline
"""

REFIT_VERSUS_FROZEN = f"""
WITH {SPLIT},
lagged AS (SELECT *, lag(z) OVER (PARTITION BY city ORDER BY day) AS z1 FROM split),
fits AS (
    SELECT *, CASE WHEN sum(z1 * z1) OVER w >= 1e-12 THEN sum(z * z1) OVER w / sum(z1 * z1) OVER w ELSE 0 END AS coef
    FROM lagged WINDOW w AS (PARTITION BY city ORDER BY day)),
spans AS (
    SELECT city, arg_max(coef, day) FILTER (NOT is_test) AS frozen_coef, arg_max(coef, day) AS final_coef
    FROM fits GROUP BY city)
SELECT a.city, count(*)::INT AS n_test, frozen_coef, avg(abs(a.z - frozen_coef * a.z1)) AS frozen_mae,
    avg(abs(a.z - b.coef * a.z1)) AS refit_mae, final_coef
FROM fits a JOIN spans USING (city) JOIN fits b ON b.city = a.city AND b.day = a.day - 1 WHERE a.is_test GROUP BY ALL
"""
