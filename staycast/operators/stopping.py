"""Apply the early-stopping rule to the logs of many training runs at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    row_number,
    when,
)

from staycast.functions.numbers import is_finite
from staycast.schema import PATIENCE

_EPOCH_KEY = ("run_id", "epoch")


def latest_entries(epoch_log: DataFrame) -> DataFrame:
    """Return the entry with the highest ``log_id`` for each run and epoch.

    This removes duplicates caused by restarted runs or redelivered logs.
    """
    value_cols = [name for name in epoch_log.columns if name not in _EPOCH_KEY]
    return epoch_log.groupBy(*_EPOCH_KEY).agg(
        *(max_by(name, "log_id").alias(name) for name in value_cols)
    )


def flag_early_stopping_epochs(
    entries: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Return the epochs that have a validation loss, flagged with ``improves``, ``stops`` and ``reaches``.

    An epoch improves if its loss is finite and strictly below all earlier finite losses. A run stops after
    ``patience`` consecutive epochs without improvement, and ``reaches`` is false for all later epochs.
    """
    run_window = Window.partitionBy("run_id").orderBy("epoch")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    finite_loss = when(is_finite(col("val_loss")), col("val_loss"))
    prev_best = coalesce(F.min(finite_loss).over(preceding_window), lit(float("inf")))
    last_improvement = F.max(when(col("improves"), col("place")).otherwise(0)).over(
        run_window
    )
    return (
        entries.filter(col("val_loss").isNotNull())
        .withColumns(
            {
                "place": row_number().over(run_window),
                "improves": (finite_loss < prev_best).eqNullSafe(True),
            }
        )
        .withColumn("stops", col("place") - last_improvement >= patience)
        .withColumn("reaches", count_if("stops").over(preceding_window) == 0)
        .drop("place")
    )


def summarize_runs(entries: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Return whether and when each run stops early, its best epoch up to then, and the number of epochs skipped."""
    is_reached = col("reaches")
    is_new_best = is_reached & col("improves")
    return (
        flag_early_stopping_epochs(entries, patience)
        .groupBy("run_id")
        .agg(
            bool_or("stops").alias("stopped"),
            F.max(when(is_reached, col("epoch"))).alias("stop_epoch"),
            F.max(when(is_new_best, col("epoch"))).alias("best_epoch"),
            F.min(when(is_new_best, col("val_loss"))).alias("best_val_loss"),
            count_if(~is_reached).alias("epochs_spared"),
        )
    )
