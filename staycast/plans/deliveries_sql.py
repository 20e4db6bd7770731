"""DuckDB reference queries for the jobs in :mod:`staycast.plans.deliveries`."""

from staycast.plans.datasets_sql import CHECKPOINT_ITEM_READINGS, WINDOWS
from staycast.plans.readings_sql import FIRST_READINGS, READINGS
from staycast.plans.series_sql import FILL_FORWARD_IN_STAY, GRID

UPSERT_FIRST_READINGS = f"""
WITH delivered AS (
    SELECT *, CASE WHEN storetime < '2131-07-01' THEN 1 WHEN storetime < '2131-12-01' THEN 2 ELSE 3 END AS batch
    FROM ({READINGS})
), entered AS (
    SELECT *, greatest(batch, min(batch) FILTER (feed = 'chart') OVER (PARTITION BY hadm_id)) AS updated_batch
    FROM delivered
), batches AS (
    SELECT feed, row_id,
           min(updated_batch) OVER (PARTITION BY subject_id, hadm_id, charttime, itemid) AS inserted_batch,
           updated_batch
    FROM entered WHERE value_num IS NOT NULL
)
SELECT * FROM ({FIRST_READINGS}) JOIN batches USING (feed, row_id)
"""

REFRESH_STAY_WINDOWS = f"""
WITH chosen AS ({CHECKPOINT_ITEM_READINGS}), items AS (SELECT * FROM checkpoint_features),
cells AS (SELECT *, {FILL_FORWARD_IN_STAY} AS feature FROM ({GRID}))
SELECT *, CASE WHEN hadm_id IN (SELECT hadm_id FROM ({READINGS}) WHERE storetime >= '2131-12-01') THEN 2 ELSE 1 END
          AS load_no
FROM ({WINDOWS}) WHERE y_hours IS NOT NULL
"""
