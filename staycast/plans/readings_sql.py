"""DuckDB reference queries for the jobs in :mod:`staycast.plans.readings`."""

READINGS = r"""
SELECT *, CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(bare AS DOUBLE)) THEN CAST(bare AS DOUBLE) END AS value_num
FROM (
    SELECT *, regexp_replace(translate(value, '%,', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM (SELECT 'chart' AS feed, * FROM chartevents UNION ALL BY NAME SELECT 'lab' AS feed, * FROM labevents)
)
"""

USABLE_READINGS = f"""
SELECT * FROM ({READINGS})
WHERE value_num IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  AND charttime IS NOT NULL AND itemid IS NOT NULL
"""

FIRST_ADMISSIONS = """
SELECT * FROM admissions WHERE hadm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id) = 1
"""

HOURS_LEFT = "(epoch_us(dischtime) - epoch_us(charttime)) / 3.6e9"
STAY_HOURS = "(epoch_us(dischtime) - epoch_us(admittime)) / 3.6e9"

CLEAN_NUMERIC_VALUES = f"SELECT feed, row_id, value_num FROM ({READINGS})"

STAY_COHORT = """
SELECT a.row_id AS admission_row_id, p.row_id AS patient_row_id, a.subject_id, hadm_id,
       admittime, dischtime, hospital_expire_flag, gender, dob
FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
WHERE hadm_id IN (SELECT hadm_id FROM chartevents)
"""

COHORT_READINGS = f"""
SELECT feed, r.row_id, a.row_id AS admission_row_id, subject_id, hadm_id, charttime,
       hospital_expire_flag, itemid, value_num
FROM ({READINGS}) r JOIN admissions a USING (subject_id, hadm_id)
WHERE value_num IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM chartevents)
"""

FIRST_READINGS = f"""
SELECT subject_id, hadm_id, charttime, hospital_expire_flag, itemid, value_num, feed, row_id
FROM ({COHORT_READINGS})
WHERE charttime IS NOT NULL AND itemid IS NOT NULL AND hospital_expire_flag IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id, hadm_id, charttime, hospital_expire_flag, itemid ORDER BY feed, row_id) = 1
"""

FEATURE_RANGES = f"""
SELECT itemid, CAST(row_number() OVER (ORDER BY itemid) - 1 AS INTEGER) AS feature_no, count(*) AS n_values,
       min(value_num) AS range_min, max(value_num) AS range_max, range_min = range_max AS is_constant
FROM ({FIRST_READINGS}) GROUP BY itemid
"""

SCALED_READINGS = f"""
SELECT * EXCLUDE (feed, row_id),
       coalesce((value_num - min(value_num) OVER item)
                / nullif(max(value_num) OVER item - min(value_num) OVER item, 0), 0) AS scaled
FROM ({FIRST_READINGS}) WINDOW item AS (PARTITION BY itemid)
"""

HOURS_TO_DISCHARGE = f"""
SELECT DISTINCT hadm_id, charttime, dischtime, {HOURS_LEFT} AS hours_left
FROM ({READINGS}) JOIN ({FIRST_ADMISSIONS}) USING (hadm_id)
WHERE charttime IS NOT NULL
"""
