"""DuckDB reference queries for the jobs in :mod:`staycast.plans.profiles`."""

from staycast.plans.readings_sql import FIRST_ADMISSIONS, READINGS, STAY_HOURS

VALUE_QUALITY_REPORT = f"""
SELECT feed, itemid, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(value) FILTER (value_num IS NULL) AS n_rejected, count(value_num) FILTER (value <> bare) AS n_cleaned,
       count(value_num) FILTER (value = bare) AS n_plain, min(value_num) AS min_value, max(value_num) AS max_value
FROM ({READINGS}) GROUP BY ALL
"""

FREQUENT_REJECTED_VALUES = f"""
SELECT feed, value, count(*) AS approx_count, CAST(sum(count(*)) OVER (PARTITION BY feed) AS BIGINT) AS n_rejected
FROM ({READINGS}) WHERE value IS NOT NULL AND value_num IS NULL
GROUP BY feed, value QUALIFY 100 * approx_count >= n_rejected
"""

SAVED_RANGE_CHECK = f"""
SELECT itemid,
       CASE WHEN range_min IS NULL THEN 'new' WHEN count(value_num) = 0 THEN 'absent' ELSE 'known' END AS status,
       count(value_num) AS n_values,
       CASE WHEN range_min IS NOT NULL THEN count(*) FILTER (value_num < range_min) END AS n_below,
       CASE WHEN range_min IS NOT NULL THEN count(*) FILTER (value_num > range_max) END AS n_above,
       (min(value_num) - range_min) / coalesce(nullif(range_max - range_min, 0), 1) AS scaled_min,
       (max(value_num) - range_min) / coalesce(nullif(range_max - range_min, 0), 1) AS scaled_max
FROM (SELECT * FROM ({READINGS}) WHERE value_num IS NOT NULL AND itemid IS NOT NULL)
FULL JOIN checkpoint_features USING (itemid)
GROUP BY itemid, range_min, range_max
"""

STAY_LENGTH_SUMMARY = f"""
SELECT admission_type, hospital_expire_flag, count(*) AS n_stays, count(length) AS n_usable,
       count(*) FILTER (length >= 1500) AS n_long, avg(length) AS mean_hours, median(length) AS median_hours,
       max(length) AS max_hours
FROM (
    SELECT *, CASE WHEN dischtime >= admittime THEN {STAY_HOURS} END AS length
    FROM ({FIRST_ADMISSIONS}) SEMI JOIN chartevents USING (hadm_id)
) GROUP BY ALL
"""
