"""DuckDB reference queries for the jobs in :mod:`staycast.plans.datasets`."""

from staycast.plans.extracts_sql import INGEST_EXTRACTS
from staycast.plans.readings_sql import FIRST_ADMISSIONS, FIRST_READINGS, HOURS_LEFT
from staycast.plans.series_sql import (
    FILL_ACROSS_STAYS,
    FILL_BOTH_WAYS_IN_STAY,
    FILL_FORWARD_IN_STAY,
    GRID,
    ROW_KEY,
    TIMELINE_EXPORT,
)

CHECKPOINT_ITEM_READINGS = f"SELECT * FROM ({FIRST_READINGS}) WHERE itemid IN (SELECT itemid FROM checkpoint_features)"

_ITEM_RANGES = "SELECT itemid, min(value_num) AS range_min, max(value_num) AS range_max FROM chosen"

SCALED_VALUE = (
    "coalesce((filled - range_min) / coalesce(nullif(range_max - range_min, 0), 1), 0)"
)

# Requires a ``cells`` CTE: the grid with the final ``feature`` value for each cell.
WINDOWS = f"""
SELECT subject_id, hadm_id, step, charttime, x, {HOURS_LEFT} AS y_hours
FROM (
    SELECT *, row_number() OVER stay - 1 AS step,
           list(features) OVER (stay ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
    FROM (SELECT {ROW_KEY}, list(feature ORDER BY itemid) AS features FROM cells GROUP BY ALL)
    WINDOW stay AS (PARTITION BY subject_id, hadm_id ORDER BY charttime, hospital_expire_flag)
) JOIN (SELECT hadm_id, dischtime FROM ({FIRST_ADMISSIONS})) USING (hadm_id)
WHERE step >= 10
"""

_STANDARDISED_WINDOWS = f"""
SELECT *, (y_hours - avg(y_hours) OVER ()) / coalesce(nullif(stddev_pop(y_hours) OVER (), 0), 1) AS y_norm
FROM ({WINDOWS}) WHERE y_hours IS NOT NULL
"""

BUILD_DATASET = f"""
WITH chosen AS ({FIRST_READINGS}), items AS ({_ITEM_RANGES} GROUP BY itemid),
cells AS (SELECT *, {FILL_ACROSS_STAYS} AS filled, {SCALED_VALUE} AS feature FROM ({GRID}) JOIN items USING (itemid))
{_STANDARDISED_WINDOWS}
"""

BUILD_DATASET_FROM_FILES = f"""
WITH delivered AS (SELECT *, row_number() OVER (ORDER BY folder, record_no) AS row_id FROM ({INGEST_EXTRACTS})),
chartevents AS (SELECT * EXCLUDE (hospital_expire_flag) FROM delivered WHERE file_name = 'CHARTEVENTS.csv'),
labevents AS (SELECT * EXCLUDE (hospital_expire_flag) FROM delivered WHERE file_name = 'LABEVENTS.csv'),
admissions AS (SELECT * EXCLUDE (charttime, itemid, value) FROM delivered WHERE file_name = 'ADMISSIONS.csv')
SELECT * FROM ({BUILD_DATASET})
"""

BUILD_DATASET_PER_STAY = f"""
WITH chosen AS (
    SELECT * FROM ({CHECKPOINT_ITEM_READINGS})
    QUALIFY count(DISTINCT itemid) OVER (PARTITION BY subject_id, hadm_id) = count(DISTINCT itemid) OVER ()
), items AS ({_ITEM_RANGES} GROUP BY itemid),
cells AS (SELECT *, {FILL_BOTH_WAYS_IN_STAY} AS filled, {SCALED_VALUE} AS feature FROM ({GRID}) JOIN items USING (itemid))
{_STANDARDISED_WINDOWS}
"""

BUILD_DATASET_SPLIT_FIRST = f"""
WITH chosen AS ({FIRST_READINGS}), sides AS (
    SELECT subject_id, CASE WHEN row_number() OVER (ORDER BY min(charttime) DESC, subject_id DESC)
                                 <= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS split
    FROM chosen GROUP BY subject_id
), items AS ({_ITEM_RANGES} JOIN sides USING (subject_id) WHERE split = 'train' GROUP BY itemid),
cells AS (SELECT *, {FILL_FORWARD_IN_STAY} AS filled, {SCALED_VALUE} AS feature FROM ({GRID}) JOIN items USING (itemid))
SELECT * EXCLUDE (split),
       (y_hours - avg(y_hours) FILTER (split = 'train') OVER ())
       / coalesce(nullif(stddev_pop(y_hours) FILTER (split = 'train') OVER (), 0), 1) AS y_norm, split
FROM ({WINDOWS}) JOIN sides USING (subject_id) WHERE y_hours IS NOT NULL
"""

LABELLED_ROWS = f"""
SELECT t.subject_id, hadm_id, step, {HOURS_LEFT} AS y_hours
FROM ({TIMELINE_EXPORT}) t JOIN ({FIRST_ADMISSIONS}) USING (hadm_id) WHERE dischtime IS NOT NULL
"""

TARGET_STATISTICS = f"""
SELECT count(*) AS n_samples, count(*) FILTER (y_hours < 0) AS n_negative, avg(y_hours) AS y_mean,
       stddev_pop(y_hours) AS y_std, min(y_hours) AS y_min, max(y_hours) AS y_max
FROM ({LABELLED_ROWS}) WHERE step >= 10
"""

WINDOW_LENGTH_SWEEP = f"""
SELECT window_length, count(DISTINCT (subject_id, hadm_id)) FILTER (step IS NOT NULL) AS n_stays,
       count(step) AS n_samples,
       count(step) * window_length * (SELECT count(DISTINCT itemid) FROM ({FIRST_READINGS})) AS n_values,
       avg(y_hours) AS y_mean, stddev_pop(y_hours) AS y_std
FROM (SELECT unnest([2, 5, 10, 20, 50]) AS window_length) LEFT JOIN ({LABELLED_ROWS}) ON step >= window_length
GROUP BY window_length
"""
