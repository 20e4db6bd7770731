"""DuckDB reference queries for the input windows and linear model scores in :mod:`staycast.plans.scoring`."""

from staycast.plans.datasets_sql import CHECKPOINT_ITEM_READINGS, SCALED_VALUE, WINDOWS
from staycast.plans.readings_sql import FIRST_ADMISSIONS, USABLE_READINGS
from staycast.plans.series_sql import FILL_ACROSS_STAYS, FILL_FORWARD_IN_STAY, GRID

CHECKPOINT_WINDOWS = f"""
WITH chosen AS ({CHECKPOINT_ITEM_READINGS}), items AS (SELECT * FROM checkpoint_features),
cells AS (SELECT *, {FILL_ACROSS_STAYS} AS filled, {SCALED_VALUE} AS feature FROM ({GRID}) JOIN items USING (itemid))
{WINDOWS}
"""

LINEAR_SCORE = f"""
WITH tensors AS (SELECT tensor_name AS name, CAST(weights AS DOUBLE[]) AS weights FROM checkpoint_tensors)
SELECT *, pred_norm * (SELECT weights[1] FROM tensors WHERE name = 'target/std')
          + (SELECT weights[1] FROM tensors WHERE name = 'target/mean') AS predicted_hours
FROM (
    SELECT subject_id, hadm_id, step, charttime,
           list_dot_product(flatten(x), (SELECT weights FROM tensors WHERE name = 'linear/kernel'))
           + (SELECT weights[1] FROM tensors WHERE name = 'linear/bias') AS pred_norm
    FROM ({CHECKPOINT_WINDOWS})
)
"""

LATEST_WINDOWS = f"""
WITH chosen AS (
    SELECT *, 0 AS hospital_expire_flag FROM ({USABLE_READINGS})
    WHERE itemid IN (SELECT itemid FROM checkpoint_features)
    QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, charttime, itemid ORDER BY feed, row_id) = 1
), items AS (SELECT * FROM checkpoint_features),
cells AS (SELECT *, {FILL_FORWARD_IN_STAY} AS filled, {SCALED_VALUE} AS feature FROM ({GRID}) JOIN items USING (itemid))
SELECT subject_id, hadm_id, count(*) AS n_rows, list(charttime ORDER BY charttime)[-10] AS window_start,
       max(charttime) AS window_end, CASE WHEN count(*) >= 10 THEN list(features ORDER BY charttime)[-10:] END AS x
FROM (SELECT subject_id, hadm_id, charttime, list(feature ORDER BY itemid) AS features FROM cells GROUP BY ALL)
GROUP BY ALL
"""

OPEN_STAY_WINDOWS = f"""
SELECT subject_id, hadm_id, coalesce(n_rows, 0) AS n_rows, window_end AS last_charttime, x
FROM ({FIRST_ADMISSIONS}) LEFT JOIN ({LATEST_WINDOWS}) USING (subject_id, hadm_id)
WHERE subject_id IS NOT NULL AND dischtime IS NULL
"""
