"""Evaluate logged forecasts against actual discharge times."""

from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from staycast.functions.constants import constant_map
from staycast.functions.metrics import mae, mse, r_squared, rmse
from staycast.functions.numbers import is_finite, safe_divisor
from staycast.functions.times import hours_between
from staycast.operators.joins import lookup
from staycast.operators.scaling import LabelScale

FORECAST_COLUMNS = ("forecast_id", "model_id", "hadm_id", "charttime", "pred_norm")


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts with nulls or non-finite predictions and deduplicate. Redelivered rows are exact duplicates."""
    return (
        forecasts.select(*FORECAST_COLUMNS)
        .dropna()
        .filter(is_finite(col("pred_norm")))
        .distinct()
    )


def compare_with_discharges(
    forecasts: DataFrame,
    models: Mapping[int, LabelScale],
    discharges: DataFrame,
    max_discharges: int | None = None,
) -> DataFrame:
    """Add ``actual_hours``, ``predicted_hours`` and ``error_hours`` to deduplicated forecasts.

    ``discharges`` has one row per ``hadm_id`` with its ``dischtime``; its other columns are passed
    through. Forecasts without a known model, a discharge or a finite prediction are dropped.
    """
    discharged = discharges.filter(col("dischtime").isNotNull())
    scales = constant_map(
        {model_id: astuple(scale) for model_id, scale in models.items()},
        "bigint",
        "array<double>",
    )
    scale = scales[col("model_id")]
    joined = lookup(forecasts, discharged, ["hadm_id"], max_rows=max_discharges)
    joined = joined.withColumns({"y_mean": scale[0], "y_std": scale[1]})
    hour_columns = {
        "actual_hours": hours_between("charttime", "dischtime"),
        "predicted_hours": col("pred_norm") * col("y_std") + col("y_mean"),
    }
    compared = joined.withColumns(hour_columns).filter(
        is_finite(col("predicted_hours"))
    )
    return compared.withColumn("error_hours", error_hours())


def error_hours() -> Column:
    """Return predicted minus actual hours, which is positive when the patient left earlier than forecast."""
    return col("predicted_hours") - col("actual_hours")


def standardised_actual() -> Column:
    """Standardise the actual hours with the label scale of the forecast's model."""
    return (col("actual_hours") - col("y_mean")) / safe_divisor(col("y_std"))


def regression_metrics() -> list[Column]:
    """Return the aggregates ``n``, ``mae``, ``mse``, ``rmse`` and ``r2`` for predicted versus actual hours."""
    error = error_hours()
    return [
        count("*").alias("n"),
        mae(error).alias("mae"),
        mse(error).alias("mse"),
        rmse(error).alias("rmse"),
        r_squared(error, col("actual_hours")).alias("r2"),
    ]
