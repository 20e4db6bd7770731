"""DuckDB reference queries for the jobs in :mod:`staycast.plans.run_logs`."""

_LATEST_ENTRIES = "SELECT * FROM epoch_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY log_id DESC) = 1"

_WITH_STOPS = f"""
WITH validated AS (SELECT * FROM ({_LATEST_ENTRIES}) WHERE val_loss IS NOT NULL),
marked AS (
    SELECT *, isfinite(val_loss) AND NOT EXISTS (
        SELECT 1 FROM validated e
        WHERE e.run_id = v.run_id AND e.epoch < v.epoch AND isfinite(e.val_loss) AND e.val_loss <= v.val_loss
    ) AS improves
    FROM validated v
), counted AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS stops
    FROM marked
), walked AS (
    SELECT *, coalesce(min(epoch) FILTER (stops) OVER run, max(epoch) OVER run) AS stop_epoch
    FROM counted WINDOW run AS (PARTITION BY run_id)
)
"""

EARLY_STOPPING = f"""
{_WITH_STOPS}
SELECT run_id, bool_or(stops) AS stopped, stop_epoch,
       max(epoch) FILTER (improves AND epoch <= stop_epoch) AS best_epoch,
       arg_max(val_loss, epoch) FILTER (improves AND epoch <= stop_epoch) AS best_val_loss,
       count(*) FILTER (epoch > stop_epoch) AS epochs_spared
FROM walked GROUP BY run_id, stop_epoch
"""

CHECKPOINT_SAVES = f"""
{_WITH_STOPS}
SELECT run_id, epoch, CAST(row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS INTEGER) AS save_no,
       val_loss, val_mae, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_kept,
       row_number() OVER (ORDER BY val_loss, run_id) = 1 AS is_overall_best
FROM walked WHERE improves AND epoch <= stop_epoch
"""

LEARNING_CURVES = f"""
SELECT lstm_units, epoch, count(*) AS n_runs, count(*) FILTER (usable) AS n_usable,
       avg(loss) FILTER (usable) AS mean_loss, avg(mae) FILTER (usable) AS mean_mae,
       avg(val_loss) FILTER (usable) AS mean_val_loss, avg(val_mae) FILTER (usable) AS mean_val_mae,
       stddev_pop(val_loss) FILTER (usable) AS std_val_loss
FROM (
    SELECT *, isfinite(loss) AND isfinite(mae) AND isfinite(val_loss) AND isfinite(val_mae) AS usable FROM ({_LATEST_ENTRIES})
) GROUP BY lstm_units, epoch
"""
