"""DuckDB reference queries for the jobs in :mod:`staycast.plans.series`.

The queries represent the series as a dense grid of rows and items, which is simple and suits small datasets.
"""

from staycast.plans.readings_sql import FIRST_READINGS

ROW_KEY = "subject_id, hadm_id, charttime, hospital_expire_flag"

# Requires the ``chosen`` and ``items`` tables to be in scope.
GRID = f"""
SELECT {ROW_KEY}, itemid, value_num
FROM (SELECT *, unnest((SELECT list(itemid) FROM items)) AS itemid FROM (SELECT DISTINCT {ROW_KEY} FROM chosen))
LEFT JOIN chosen USING ({ROW_KEY}, itemid)
"""

WITH_FULL_GRID = f"WITH chosen AS ({FIRST_READINGS}), items AS (SELECT DISTINCT itemid FROM chosen), grid AS ({GRID})"

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_ITEM_WINDOW = f"PARTITION BY itemid ORDER BY {ROW_KEY}"
_ITEM_STAY_WINDOW = f"PARTITION BY itemid, subject_id, hadm_id ORDER BY {ROW_KEY}"

FILL_FORWARD_IN_STAY = f"last_value(value_num IGNORE NULLS) OVER ({_ITEM_STAY_WINDOW})"
FILL_BOTH_WAYS_IN_STAY = f"""
coalesce({FILL_FORWARD_IN_STAY}, first_value(value_num IGNORE NULLS) OVER ({_ITEM_STAY_WINDOW} {_UNBOUNDED_FRAME}))
"""
FILL_ACROSS_STAYS = f"""
coalesce(last_value(value_num IGNORE NULLS) OVER ({_ITEM_WINDOW}),
         first_value(value_num IGNORE NULLS) OVER ({_ITEM_WINDOW} {_UNBOUNDED_FRAME}))
"""

WIDE_SERIES = f"{WITH_FULL_GRID} SELECT {ROW_KEY}, list(value_num ORDER BY itemid) AS features FROM grid GROUP BY ALL"

FILLED_SERIES = f"""
{WITH_FULL_GRID}
SELECT {ROW_KEY}, list(filled ORDER BY itemid) AS features
FROM (SELECT *, {FILL_ACROSS_STAYS} AS filled FROM grid) GROUP BY ALL
"""

FORWARD_FILL_PER_STAY = f"""
{WITH_FULL_GRID}
SELECT {ROW_KEY}, list(filled ORDER BY itemid) AS features, CAST(count(*) - count(filled) AS INTEGER) AS n_missing
FROM (SELECT *, {FILL_FORWARD_IN_STAY} AS filled FROM grid) GROUP BY ALL
"""

TIMELINE_EXPORT = f"""
SELECT {ROW_KEY}, row_number() OVER (ORDER BY {ROW_KEY}) - 1 AS timeline_no,
       row_number() OVER (PARTITION BY subject_id, hadm_id ORDER BY {ROW_KEY}) - 1 AS step,
       CAST(count(*) AS INTEGER) AS n_measured
FROM ({FIRST_READINGS}) GROUP BY {ROW_KEY}
"""

ELIGIBLE_STAYS = f"""
SELECT subject_id, hadm_id, count(*) AS n_rows, count(*) - 10 AS n_windows,
       min(charttime) AS first_charttime, max(charttime) AS last_charttime
FROM ({TIMELINE_EXPORT}) GROUP BY ALL HAVING count(*) > 10
"""
