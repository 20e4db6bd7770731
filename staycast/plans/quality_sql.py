"""DuckDB reference queries for the jobs in :mod:`staycast.plans.quality`."""

from staycast.plans.datasets_sql import LABELLED_ROWS
from staycast.plans.readings_sql import (
    FIRST_ADMISSIONS,
    FIRST_READINGS,
    READINGS,
    USABLE_READINGS,
)
from staycast.plans.series_sql import ROW_KEY, TIMELINE_EXPORT, WITH_FULL_GRID

STAGE_COUNTS = f"""
SELECT *, stage IN ('series_rows', 'samples') AND n = 0 AS fatal FROM (
    SELECT 'chart_rows' AS stage, count(*) AS n FROM chartevents
    UNION ALL SELECT 'lab_rows', count(*) FROM labevents
    UNION ALL SELECT 'cohort_admissions', count(DISTINCT hadm_id) FROM admissions SEMI JOIN chartevents USING (hadm_id)
    UNION ALL SELECT 'numeric_readings', count(value_num) FROM ({READINGS})
    UNION ALL SELECT 'first_readings', count(*) FROM ({FIRST_READINGS})
    UNION ALL SELECT 'features', count(DISTINCT itemid) FROM ({FIRST_READINGS})
    UNION ALL SELECT 'series_rows', count(*) FROM ({TIMELINE_EXPORT})
    UNION ALL SELECT 'samples', count(*) FROM ({LABELLED_ROWS}) WHERE step >= 10
)
"""

READING_OUTCOMES = f"""
SELECT feed, row_id, hadm_id, CASE
    WHEN subject_id IS NULL OR hadm_id IS NULL OR charttime IS NULL OR itemid IS NULL THEN 'missing_key'
    WHEN NOT EXISTS (FROM admissions a WHERE a.hadm_id = r.hadm_id) THEN 'no_admission'
    WHEN NOT EXISTS (FROM admissions a WHERE a.hadm_id = r.hadm_id AND a.subject_id = r.subject_id) THEN 'wrong_patient'
    WHEN NOT EXISTS (FROM chartevents c WHERE c.hadm_id = r.hadm_id) THEN 'no_bedside_data'
    WHEN value_num IS NULL THEN 'not_numeric'
    WHEN NOT EXISTS (FROM admissions a WHERE a.hadm_id = r.hadm_id AND a.subject_id = r.subject_id
                     AND a.hospital_expire_flag IS NOT NULL) THEN 'no_flag'
    WHEN won IS NULL THEN 'superseded'
    ELSE 'used' END AS outcome
FROM ({READINGS}) r LEFT JOIN (SELECT DISTINCT feed, row_id, true AS won FROM ({FIRST_READINGS})) USING (feed, row_id)
"""

READING_LOSS_AUDIT = f"""
SELECT feed, outcome, count(*) AS n_rows, count(DISTINCT hadm_id) AS n_admissions FROM ({READING_OUTCOMES}) GROUP BY ALL
"""

CONFLICTING_READINGS = f"""
SELECT subject_id, hadm_id, charttime, itemid, count(*) FILTER (feed = 'chart') AS n_chart,
       count(*) FILTER (feed = 'lab') AS n_lab, count(DISTINCT value_num) AS n_values, min(value_num) AS min_value,
       max(value_num) AS max_value, first(value_num ORDER BY feed, row_id) AS chosen_value
FROM ({USABLE_READINGS}) GROUP BY ALL HAVING n_values > 1
"""

ADMISSION_CHECKS = f"""
SELECT hadm_id, issue, first_row_id FROM (
    UNPIVOT (
        SELECT conflicts.*, row_id AS first_row_id, dischtime IS NULL AS no_end,
               hospital_expire_flag IS NULL AS no_flag, dischtime < admittime AS ends_before_start,
               NOT EXISTS (FROM patients p WHERE p.subject_id = a.subject_id) AS no_patient,
               NOT EXISTS (FROM chartevents c WHERE c.hadm_id = a.hadm_id) AS no_bedside_data,
               EXISTS (FROM ({READINGS}) r WHERE r.hadm_id = a.hadm_id AND r.charttime > a.dischtime)
                   AS readings_after_end
        FROM ({FIRST_ADMISSIONS}) a JOIN (
            SELECT hadm_id, count(*) > 1 AS repeated, count(DISTINCT subject_id) > 1 AS patient_conflict,
                   count(DISTINCT dischtime) > 1 AS end_conflict,
                   count(DISTINCT hospital_expire_flag) > 1 AS flag_conflict
            FROM admissions GROUP BY hadm_id
        ) conflicts ON a.hadm_id = conflicts.hadm_id
    ) ON COLUMNS(* EXCLUDE (hadm_id, first_row_id)) INTO NAME issue VALUE applies
) WHERE applies
"""

FILL_SOURCE_REPORT = f"""
{WITH_FULL_GRID}
SELECT itemid, count(value_num) AS n_measured,
       count(*) FILTER (value_num IS NULL AND origin = [subject_id, hadm_id]) AS n_same_stay,
       count(*) FILTER (origin[1] = subject_id AND origin[2] <> hadm_id) AS n_other_stay,
       count(*) FILTER (origin[1] <> subject_id) AS n_other_patient, count(*) FILTER (origin IS NULL) AS n_backward
FROM (
    SELECT *, last_value(CASE WHEN value_num IS NOT NULL THEN [subject_id, hadm_id] END IGNORE NULLS)
              OVER (PARTITION BY itemid ORDER BY {ROW_KEY}) AS origin
    FROM grid
) GROUP BY itemid
"""
