"""Streaming jobs that monitor live forecast errors and the logs of active training runs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from staycast.io.scratch import materialize, scratch_scope
from staycast.operators.cohort import admission_ids, first_admissions
from staycast.operators.forecasts import (
    FORECAST_COLUMNS,
    compare_with_discharges,
    distinct_forecasts,
)
from staycast.operators.keyed_table import KeyedTable
from staycast.operators.scaling import LabelScale
from staycast.operators.stopping import latest_entries, summarize_runs
from staycast.schema import PATIENCE
from staycast.session import run_concurrently
from staycast.sources.tables import released_models
from staycast.streaming.job import StreamJob, replay

_FORECAST = "forecast_id bigint, model_id bigint, hadm_id bigint, charttime timestamp_ntz, pred_norm double"
_DISCHARGE = "hadm_id bigint, row_id bigint, dischtime timestamp_ntz"
_ERROR_SUMS = "hadm_id bigint, model_id bigint, discharge_date date, n bigint, sizes double, squares double, errors double"
_DAILY = "model_id bigint, discharge_date date, n bigint, mae double, rmse double, bias double"


def _discharge_date() -> Column:
    return col("dischtime").cast("date").alias("discharge_date")


class ForecastErrorsStream(StreamJob):
    """Maintains each model's error metrics by discharge date, whether the forecast or the discharge arrives first.

    A stream-stream join cannot retract a match when an admission's first record arrives out of order.
    Both sides are therefore stored, and each micro-batch recomputes the error sums of the affected
    admissions and the daily metrics for their current and previously recorded discharge dates.
    """

    tables = ("forecasts", "admissions")
    rereads_batches = True

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        models: Mapping[int, LabelScale],
    ):
        super().__init__(spark, landing_dir, state_dir)
        self.models = models
        self.forecasts = KeyedTable(
            spark, f"{state_dir}/forecasts", _FORECAST, ["hadm_id"], distinct_forecasts
        )
        self.discharges = KeyedTable(
            spark,
            f"{state_dir}/discharges",
            _DISCHARGE,
            ["hadm_id"],
            self._first_records,
        )
        self.stay_errors = KeyedTable(
            spark,
            f"{state_dir}/stay_errors",
            _ERROR_SUMS,
            ["discharge_date", "hadm_id"],
        )
        self.daily = KeyedTable(spark, f"{state_dir}/daily", _DAILY, ["discharge_date"])

    def stream(self) -> DataFrame:
        discharges = self.landed("admissions").select("hadm_id", "row_id", "dischtime")
        return (
            self.landed("forecasts")
            .select(*FORECAST_COLUMNS)
            .unionByName(discharges, allowMissingColumns=True)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        if not self.daily.has(batch_id):
            with scratch_scope(self.spark):
                self._update(rows, batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()

    def _update(self, rows: DataFrame, batch_id: int) -> None:
        affected_ids = materialize(admission_ids(rows), "touched")

        def upsert_and_read(table: KeyedTable, updates: DataFrame) -> DataFrame:
            table.write(batch_id, table.combine(updates))
            return table.read(matching=affected_ids)

        forecasts, discharges, previous_discharges = run_concurrently(
            self.spark,
            lambda: upsert_and_read(
                self.forecasts, rows.filter(col("forecast_id").isNotNull())
            ),
            lambda: upsert_and_read(
                self.discharges, rows.filter(col("row_id").isNotNull())
            ),
            lambda: self.discharges.read(before=batch_id, matching=affected_ids),
        )
        affected_keys = discharges.unionByName(previous_discharges).select(
            _discharge_date(), "hadm_id"
        )
        affected_keys = materialize(affected_keys.dropna().distinct(), "ends")
        self.stay_errors.write(
            batch_id, self._error_sums(forecasts, discharges), cleared=affected_keys
        )
        dates = affected_keys.select("discharge_date").distinct()
        self.daily.write(
            batch_id,
            self._daily_figures(self.stay_errors.read(matching=dates)),
            cleared=dates,
        )

    @staticmethod
    def _first_records(admissions: DataFrame) -> DataFrame:
        return first_admissions(admissions, "row_id", "dischtime")

    def _error_sums(self, forecasts: DataFrame, discharges: DataFrame) -> DataFrame:
        error = col("error_hours")
        date = _discharge_date()
        return (
            compare_with_discharges(forecasts, self.models, discharges)
            .groupBy("hadm_id", "model_id", date)
            .agg(
                count("*").alias("n"),
                F.sum(F.abs(error)).alias("sizes"),
                F.sum(error * error).alias("squares"),
                F.sum(error).alias("errors"),
            )
        )

    @staticmethod
    def _daily_figures(sums: DataFrame) -> DataFrame:
        n = F.sum("n")
        return sums.groupBy("model_id", "discharge_date").agg(
            n.alias("n"),
            (F.sum("sizes") / n).alias("mae"),
            sqrt(F.sum("squares") / n).alias("rmse"),
            (F.sum("errors") / n).alias("bias"),
        )


class EarlyStoppingStream(StreamJob):
    """Maintains each training run's early stopping status and best epoch.

    A re-logged epoch can move or retract a stop, so each affected run is re-evaluated over all its epochs.
    """

    tables = ("epoch_log",)

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        patience: int = PATIENCE,
    ):
        super().__init__(spark, landing_dir, state_dir)
        self.patience = patience
        entry_schema = "run_id bigint, epoch int, log_id bigint, val_loss double"
        status_schema = "run_id bigint, stopped boolean, stop_epoch int, best_epoch int, best_val_loss double"
        self.entries = KeyedTable(
            spark,
            f"{state_dir}/entries",
            entry_schema,
            ["run_id", "epoch"],
            latest_entries,
        )
        self.status = KeyedTable(
            spark, f"{state_dir}/status", status_schema, ["run_id"]
        )

    def stream(self) -> DataFrame:
        return self.landed("epoch_log").select("run_id", "epoch", "log_id", "val_loss")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        affected_runs = (
            self.entries.write(batch_id, latest_entries(rows))
            .select("run_id")
            .distinct()
        )
        run_summaries = summarize_runs(
            self.entries.read(matching=affected_runs), self.patience
        )
        self.status.write(
            batch_id, run_summaries.drop("epochs_spared"), cleared=affected_runs
        )

    def result(self) -> DataFrame:
        return self.status.read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay forecasts and admissions as streams and return each model's error metrics by discharge date."""
    return replay(
        partial(ForecastErrorsStream, models=released_models(spark, data_dir)),
        spark,
        data_dir,
        out_dir,
    )


def stream_early_stopping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the training logs as a stream and return each run's early stopping status and best epoch."""
    return replay(EarlyStoppingStream, spark, data_dir, out_dir)
