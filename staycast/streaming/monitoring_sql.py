"""DuckDB queries for the final results of the streams in :mod:`staycast.streaming.monitoring`."""

from staycast.plans.evaluation_sql import COMPARISON, ERROR_METRICS
from staycast.plans.run_logs_sql import EARLY_STOPPING

STREAM_FORECAST_ERRORS = f"""
SELECT model_id, CAST(dischtime AS DATE) AS discharge_date, count(*) AS n, {ERROR_METRICS}
FROM ({COMPARISON}) GROUP BY ALL
"""

STREAM_EARLY_STOPPING = f"SELECT * EXCLUDE (epochs_spared) FROM ({EARLY_STOPPING})"
