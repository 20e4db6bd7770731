"""DuckDB queries for the final results of the streams in :mod:`staycast.streaming.readings`."""

from staycast.plans.readings_sql import READINGS, USABLE_READINGS

STREAM_FIRST_READINGS = f"""
SELECT subject_id, hadm_id, charttime, itemid, value_num, feed, row_id, count(*) OVER cell AS n_readings
FROM ({USABLE_READINGS}) WINDOW cell AS (PARTITION BY subject_id, hadm_id, charttime, itemid)
QUALIFY row_number() OVER (cell ORDER BY feed, row_id) = 1
"""

STREAM_FEATURE_RANGES = f"""
SELECT itemid, count(*) AS n_rows, count(value_num) AS n_numeric, min(value_num) AS range_min,
       max(value_num) AS range_max, max(charttime) AS last_charttime
FROM ({READINGS}) WHERE itemid IS NOT NULL GROUP BY itemid
"""

STREAM_LATEST_FEATURES = f"""
SELECT subject_id, hadm_id, itemid, charttime, value_num,
       (epoch_us(max(charttime) OVER (PARTITION BY subject_id, hadm_id)) - epoch_us(charttime)) / 3.6e9 AS age_hours
FROM ({USABLE_READINGS})
QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, itemid ORDER BY charttime DESC, feed, row_id) = 1
"""
