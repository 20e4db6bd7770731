"""DuckDB reference queries for the jobs in :mod:`staycast.plans.evaluation`."""

from staycast.plans.readings_sql import FIRST_ADMISSIONS, HOURS_LEFT, STAY_HOURS

ERROR_METRICS = "avg(abs(error_hours)) AS mae, sqrt(avg(error_hours * error_hours)) AS rmse, avg(error_hours) AS bias"

COMPARISON = f"""
SELECT *, {HOURS_LEFT} AS actual_hours, pred_norm * y_std + y_mean AS predicted_hours,
       predicted_hours - actual_hours AS error_hours, (actual_hours - y_mean) / coalesce(nullif(y_std, 0), 1) AS label
FROM (SELECT DISTINCT forecast_id, model_id, hadm_id, charttime, pred_norm FROM forecasts)
JOIN released_models USING (model_id) JOIN ({FIRST_ADMISSIONS}) USING (hadm_id)
WHERE actual_hours IS NOT NULL AND isfinite(predicted_hours)
"""

PREDICTION_COMPARISON = f"""
SELECT forecast_id, model_id, hadm_id, charttime, actual_hours, predicted_hours, error_hours FROM ({COMPARISON})
"""

EVALUATE_DETAILED = f"""
SELECT model_id, count(*) AS n, avg(abs(error_hours)) AS mae, avg(error_hours * error_hours) AS mse, sqrt(mse) AS rmse,
       CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT actual_hours) = 1 THEN CAST(mse = 0 AS DOUBLE)
            ELSE 1 - mse / var_pop(actual_hours) END AS r2
FROM ({COMPARISON}) GROUP BY model_id
"""

HUBER_EVALUATE = f"""
SELECT model_id, count(*) AS n, avg(CASE WHEN e <= 1 THEN e * e / 2 ELSE e - 0.5 END) AS huber_loss, avg(e) AS mae_norm
FROM (SELECT model_id, abs(pred_norm - label) AS e FROM ({COMPARISON})) GROUP BY model_id
"""

PREDICTION_BOUNDS = f"""
SELECT model_id, min(actual_hours) AS actual_min, max(actual_hours) AS actual_max,
       least(actual_min, min(predicted_hours), 0) AS axis_min, greatest(actual_max, max(predicted_hours)) AS axis_max
FROM ({COMPARISON}) GROUP BY model_id
"""

PREVIEW_PREDICTIONS = f"""
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY forecast_id) AS INTEGER) AS place,
       forecast_id, actual_hours, predicted_hours
FROM ({COMPARISON}) QUALIFY place <= 5
"""

ACTUAL_VS_PREDICTED_GRID = f"""
SELECT *, n / sum(n) OVER (PARTITION BY model_id, actual_day) AS share
FROM (
    SELECT model_id, CAST(floor(actual_hours / 24) AS BIGINT) AS actual_day,
           CAST(floor(predicted_hours / 24) AS BIGINT) AS predicted_day, count(*) AS n
    FROM ({COMPARISON}) GROUP BY ALL
)
"""

ERROR_BY_STAY_LENGTH = f"""
SELECT model_id, CASE WHEN stay_hours IS NULL OR stay_hours < 0 THEN 'unknown' WHEN stay_hours < 168 THEN 'short'
                      WHEN stay_hours < 1500 THEN 'medium' ELSE 'long' END AS length_band,
       count(*) AS n, count(DISTINCT hadm_id) AS n_stays, {ERROR_METRICS}
FROM (SELECT *, {STAY_HOURS} AS stay_hours FROM ({COMPARISON})) GROUP BY ALL
"""

ERROR_BY_PATIENT_GROUP = f"""
SELECT model_id, dimension, coalesce(known_group, 'unknown') AS group_name, count(*) AS n, {ERROR_METRICS}
FROM (
    SELECT model_id, error_hours, unnest(['gender', 'age', 'outcome']) AS dimension, unnest([
        CASE WHEN trim(gender, ' ') IN ('F', 'f', 'M', 'm') THEN upper(trim(gender, ' ')) END,
        CASE WHEN year(charttime) >= year(dob)
             THEN CAST(least((year(charttime) - year(dob)) // 10 * 10, 90) AS TEXT) END,
        CASE hospital_expire_flag WHEN 1 THEN 'died' WHEN 0 THEN 'survived' END]) AS known_group
    FROM ({COMPARISON})
    LEFT JOIN (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1)
    USING (subject_id)
) GROUP BY ALL
"""

WORST_PREDICTED_STAYS = f"""
SELECT model_id,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY round(mae, 6) DESC, hadm_id) AS INTEGER) AS place,
       * EXCLUDE (model_id)
FROM (
    SELECT model_id, hadm_id, count(*) AS n, avg(abs(error_hours)) AS mae, max(abs(error_hours)) AS max_abs_error,
           avg(error_hours) AS bias
    FROM ({COMPARISON}) GROUP BY ALL
) QUALIFY place <= 20
"""

COMPARE_MODELS = f"""
WITH latest AS (
    SELECT model_id, hadm_id, charttime, arg_max(abs(error_hours), forecast_id) AS e FROM ({COMPARISON}) GROUP BY ALL
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_shared, avg(a.e) AS mae_a, avg(b.e) AS mae_b,
       count(*) FILTER (b.e - a.e > 1e-6) AS wins_a, count(*) FILTER (a.e - b.e > 1e-6) AS wins_b,
       n_shared - wins_a - wins_b AS n_ties
FROM latest a JOIN latest b USING (hadm_id, charttime) WHERE a.model_id < b.model_id GROUP BY model_a, model_b
"""

BACKTEST_DAILY_DISCHARGES = f"""
WITH census AS (
    SELECT model_id, census_date, dischtime <= census_date + INTERVAL 24 HOURS AS is_actual,
           epoch_us(charttime) - epoch_us(census_date) + predicted_hours * 3600e6 <= 24 * 3600e6 AS is_expected
    FROM ({COMPARISON}) JOIN (SELECT DISTINCT forecast_id, scored_at FROM forecasts) USING (forecast_id)
    JOIN (SELECT DISTINCT CAST(scored_at AS DATE) AS census_date FROM forecasts)
      ON admittime <= census_date AND census_date < dischtime AND charttime <= census_date AND scored_at <= census_date
    QUALIFY row_number() OVER (PARTITION BY model_id, hadm_id, census_date
                               ORDER BY charttime DESC, forecast_id DESC) = 1
)
SELECT model_id, census_date, count(*) AS n_stays, count(*) FILTER (is_expected) AS n_expected,
       count(*) FILTER (is_actual) AS n_actual, count(*) FILTER (is_expected AND is_actual) AS n_both
FROM census GROUP BY model_id, census_date
"""
