"""DuckDB SQL equivalents of the queries in ``sensorcast.queries.governance``."""

from sensorcast.queries.common_sql import LATEST_BATCH, MEANS, PRODUCTION

_SCORES = """
points AS (
    SELECT *, row_number() OVER (PARTITION BY trial_id, candidate ORDER BY test_day DESC) AS age,
        CASE WHEN isfinite(predicted) THEN abs(actual - predicted) END AS miss
    FROM (SELECT DISTINCT * FROM backtest_points)),
scores AS (
    SELECT trial_id, candidate, city, order_text, seasonal_text, count(*)::INT AS n_days,
        min(test_day) AS first_day, max(test_day) AS last_day, (count(*) - count(miss))::INT AS n_broken,
        CASE WHEN count(*) = count(miss) THEN avg(miss) END AS mae,
        CASE WHEN count(*) = count(miss) THEN avg(miss) FILTER (age <= 3) END AS recent_mae
    FROM points GROUP BY ALL)"""

_DECISIONS = f"""{_SCORES},
contests AS (
    SELECT trial_id, city, max(mae) FILTER (candidate = 'Current') AS current_mae,
        max(mae) FILTER (candidate = 'New') AS new_mae,
        CASE WHEN new_mae IS NULL THEN NULL WHEN current_mae IS NULL THEN 'New (Default)'
             WHEN new_mae < current_mae - 0.05 THEN 'New (New Params)' ELSE 'Current (Retain Old)' END AS winner
    FROM scores GROUP BY trial_id, city),
decisions AS (
    SELECT c.*, candidate, recent_mae AS check_mae,
        CASE WHEN winner IS NULL THEN 'ERROR' WHEN recent_mae > 2 THEN 'FAILED' ELSE 'PASSED' END AS quality_check,
        CASE WHEN recent_mae <= 2 THEN order_text END AS best_order,
        CASE WHEN recent_mae <= 2 THEN seasonal_text END AS best_seasonal_order
    FROM contests c LEFT JOIN scores s ON s.trial_id = c.trial_id AND s.candidate = split_part(winner, ' ', 1))"""

_VALIDATIONS = """
validations AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY start_time DESC, run_id DESC) AS age,
        params['quality_check'] AS quality_check, params['best_order'] AS best_order,
        params['best_seasonal_order'] AS best_seasonal,
        CASE WHEN isfinite(metrics['val_mae']) THEN metrics['val_mae'] END AS val_mae
    FROM tracking_runs WHERE experiment = 'validation')"""

BACKTEST_SCORES = (
    f"WITH {_SCORES} SELECT * EXCLUDE (order_text, seasonal_text) FROM scores"
)

SELECT_AND_GATE = f"""
WITH {_DECISIONS}
SELECT trial_id, city, current_mae, new_mae, quality_check, winner, check_mae, best_order, best_seasonal_order
FROM decisions
"""

WINNER_BACKTEST_SERIES = f"""
WITH {_DECISIONS}
SELECT trial_id, test_day, points.city, candidate, actual, predicted, predicted - actual AS error
FROM points JOIN decisions USING (trial_id, candidate) WHERE quality_check = 'PASSED'
"""

LATEST_VALIDATED_ORDERS = rf"""
WITH {_VALIDATIONS}
SELECT city,
    CASE WHEN run_id IS NULL THEN 'no_run'
         WHEN regexp_full_match(best_order, ' *\( *\d+ *(, *\d+ *){{2}}\) *')
          AND regexp_full_match(best_seasonal, ' *\( *\d+ *(, *\d+ *){{3}}\) *') THEN 'ok'
         ELSE 'no_orders' END AS outcome,
    run_id,
    CASE WHEN outcome = 'ok' THEN regexp_extract_all(best_order, '\d+')::INT[] END AS arima_order,
    CASE WHEN outcome = 'ok' THEN regexp_extract_all(best_seasonal, '\d+')::INT[] END AS seasonal_order
FROM (SELECT city FROM tracking_runs UNION SELECT city FROM sensor_data)
LEFT JOIN (SELECT * FROM validations WHERE age = 1) USING (city)
"""

VALIDATION_HISTORY = f"""
WITH {_VALIDATIONS}
SELECT city, count(*) AS n_runs, count(*) FILTER (quality_check = 'PASSED') AS n_passed,
    count(*) FILTER (quality_check = 'FAILED') AS n_failed, n_runs - n_passed - n_failed AS n_unfinished,
    count(*) FILTER (quality_check = 'PASSED' AND params['winner'] = 'New (New Params)') AS n_replaced,
    coalesce(min(age) FILTER (quality_check = 'PASSED') - 1, n_runs) AS runs_since_pass,
    max(start_time) FILTER (quality_check = 'PASSED') AS last_passed_at,
    first(val_mae ORDER BY age) FILTER (quality_check = 'PASSED') AS last_val_mae,
    min(val_mae) FILTER (quality_check = 'PASSED') AS best_val_mae
FROM validations GROUP BY city
"""

MODEL_STAGES = """
WITH log AS (
    SELECT *, lead(promoted_at) OVER (PARTITION BY city ORDER BY promotion_id) AS archived_at,
        count(*) OVER (PARTITION BY city, version_no) AS n
    FROM model_promotions QUALIFY promotion_id = max(promotion_id) OVER (PARTITION BY city, version_no))
SELECT city, version_no,
    CASE WHEN n IS NULL THEN 'None' WHEN archived_at IS NULL THEN 'Production' ELSE 'Archived' END AS stage,
    coalesce(n, 0) AS n_promotions, promoted_at, archived_at
FROM model_versions LEFT JOIN log USING (city, version_no)
"""

PROMOTION_GATE_AUDIT = f"""
WITH {_VALIDATIONS}
SELECT promotion_id, p.city, p.version_no, r.run_id AS validation_run_id,
    CASE WHEN v.run_id IS NULL THEN 'unregistered' WHEN r.run_id IS NULL THEN 'no_validation'
         WHEN quality_check IS DISTINCT FROM 'PASSED' THEN 'not_passed'
         WHEN replace(best_order, ' ', '') = '(' || array_to_string(arima_order, ',') || ')'
          AND replace(best_seasonal, ' ', '') = '(' || array_to_string(seasonal_order, ',') || ')' THEN 'ok'
         ELSE 'other_orders' END AS verdict
FROM model_promotions p LEFT JOIN model_versions v USING (city, version_no)
LEFT JOIN validations r ON r.city = p.city AND r.start_time <= v.registered_at
QUALIFY row_number() OVER (PARTITION BY promotion_id ORDER BY age) = 1
"""

MODEL_FRESHNESS = f"""
WITH {MEANS}, {PRODUCTION}, {LATEST_BATCH}
SELECT city, data_day, (max(data_day) OVER () - data_day)::INT AS days_silent, version_no, last_day AS model_day,
    (data_day - last_day)::INT AS days_behind, forecast_day, (forecast_day - data_day)::INT AS days_ahead
FROM (SELECT city, max(day) AS data_day FROM means GROUP BY city) LEFT JOIN production USING (city)
LEFT JOIN (SELECT city, max(forecast_date) AS forecast_day FROM latest_batch GROUP BY city) USING (city)
"""
