"""Jobs that analyze the logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    forall,
    lead,
    lit,
    row_number,
    when,
)

from staycast.functions.metrics import population_stddev
from staycast.functions.numbers import is_finite
from staycast.io.scratch import materialize
from staycast.operators.joins import lookup
from staycast.operators.stopping import (
    latest_entries,
    summarize_runs,
    flag_early_stopping_epochs,
)
from staycast.schema import PATIENCE
from staycast.sources.tables import read_table

_FIGURES = ("loss", "mae", "val_loss", "val_mae")


def _load_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_entries(read_table(spark, data_dir, "epoch_log"))


def early_stopping(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Find where each logged run would stop after ``patience`` epochs without improvement."""
    return summarize_runs(_load_epoch_log(spark, data_dir), patience)


def checkpoint_saves(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """List the epochs at which each run would save its best checkpoint, and flag the best across all runs."""
    run_window = Window.partitionBy("run_id").orderBy("epoch")
    saves = flag_early_stopping_epochs(
        _load_epoch_log(spark, data_dir), patience
    ).filter(col("improves") & col("reaches"))
    saves = materialize(saves.select("run_id", "epoch", "val_loss", "val_mae"), "saves")
    best_save = (
        saves.orderBy("val_loss", "run_id")
        .limit(1)
        .select("run_id", "epoch", lit(True).alias("is_overall_best"))
    )
    numbered_saves = saves.select(
        "run_id",
        "epoch",
        row_number().over(run_window).alias("save_no"),
        "val_loss",
        "val_mae",
        lead("epoch").over(run_window).isNull().alias("is_kept"),
    )
    return lookup(
        numbered_saves, best_save, ["run_id", "epoch"], "left", max_rows=1
    ).fillna({"is_overall_best": False})


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the learning curves of past runs by number of LSTM units, to show overfitting and instability.

    An entry is usable only when all four metrics are finite, so that the curves cover the same runs.
    """
    epoch_log = _load_epoch_log(spark, data_dir)
    is_usable = forall(array(*_FIGURES), is_finite)
    return (
        epoch_log.withColumn("usable", is_usable)
        .groupBy("lstm_units", "epoch")
        .agg(
            count("*").alias("n_runs"),
            count_if("usable").alias("n_usable"),
            *(
                avg(when(col("usable"), col(name))).alias(f"mean_{name}")
                for name in _FIGURES
            ),
            population_stddev(when(col("usable"), col("val_loss"))).alias(
                "std_val_loss"
            ),
        )
    )
