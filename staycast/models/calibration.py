"""Fit an intercept and slope per model under Huber loss, using only SQL aggregates.

Each pass over the forecasts evaluates a few candidate lines for all models at once and returns one
row of means per candidate. The next candidates are multiples of the Newton step, which is exact once the
outliers are correctly identified, and of the reweighted least-squares step, which is always a descent step.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, greatest, lit, posexplode

from staycast.errors import ConvergenceError
from staycast.functions.constants import constant_map
from staycast.functions.metrics import huber_loss
from staycast.io.small_tables import create_local_dataframe

_UNCHANGED, _FLAT = [0.0, 1.0], [0.0, 0.0]
_NEWTON_STEP_SIZES = (1, 0.5, 0.1)
_REWEIGHTED_STEP_SIZES = (1, 4, 32)
_TOLERANCE = 1e-8
_MAX_PASSES = 100


def calibrate(
    predictions: DataFrame, model_ids: Sequence[int], min_rows: int
) -> DataFrame:
    """Fit a Huber regression of ``label`` on ``pred_norm`` for each model with at least ``min_rows`` rows."""
    results = _evaluate(predictions, dict.fromkeys(model_ids, [_UNCHANGED, _FLAT]))
    baseline = {
        row.model_id: row for row in results if row.candidate == 0 and row.n >= min_rows
    }
    best, improved = dict(baseline), set(baseline)
    for _ in range(_MAX_PASSES):
        for row in results:
            if row.model_id in best and row.loss < best[row.model_id].loss * (
                1 - _TOLERANCE / 100
            ):
                best[row.model_id] = row
                improved.add(row.model_id)
        candidates = {
            model: lines
            for model in improved
            if (lines := _next_candidates(best[model]))
        }
        if not candidates:
            break
        results, improved = _evaluate(predictions, candidates), set()
    else:
        raise ConvergenceError(
            f"The lines of models {sorted(candidates)} still improve after {_MAX_PASSES} passes"
        )
    return create_local_dataframe(
        predictions.sparkSession,
        [
            (model, row.n, row.intercept, row.slope, baseline[model].loss, row.loss)
            for model, row in best.items()
        ],
        "model_id bigint, n bigint, intercept double, slope double, loss_before double, loss_after double",
    )


def _evaluate(
    predictions: DataFrame, candidates: Mapping[int, list[list[float]]]
) -> list[Row]:
    """Compute the loss, gradient, and exact and reweighted Hessian terms for each candidate line."""
    lines = constant_map(candidates, "bigint", "array<array<double>>")[col("model_id")]
    x = col("pred_norm")
    error = col("error")
    coefficients = col("line")

    def weighted_moments(weight: Column, n_moments: int) -> Column:
        return array(
            *(avg(term) for term in (weight, weight * x, weight * x * x)[:n_moments])
        )

    weight = 1 / greatest(F.abs(error), lit(1.0))
    return (
        predictions.select("*", posexplode(lines).alias("candidate", "line"))
        .withColumn("error", coefficients[0] + coefficients[1] * x - col("label"))
        .groupBy(
            "model_id",
            "candidate",
            coefficients[0].alias("intercept"),
            coefficients[1].alias("slope"),
        )
        .agg(
            count("*").alias("n"),
            avg(huber_loss(error)).alias("loss"),
            weighted_moments(weight * error, 2).alias("gradient"),
            weighted_moments((F.abs(error) <= 1).cast("double"), 3).alias("curvature"),
            weighted_moments(weight, 3).alias("reweighted_curvature"),
        )
        .collect()
    )


def _next_candidates(current: Row) -> list[list[float]]:
    """Return the next [intercept, slope] candidates, or an empty list if neither step is expected to reduce loss."""
    coefficients = np.array([current.intercept, current.slope])
    gradient = np.array(current.gradient)
    newton = _solve(current.curvature, gradient)
    reweighted = _solve(current.reweighted_curvature, gradient)
    with np.errstate(over="ignore"):
        if max(gradient @ newton, gradient @ reweighted) <= _TOLERANCE * current.loss:
            return []
    steps = [size * newton for size in _NEWTON_STEP_SIZES] + [
        size * reweighted for size in _REWEIGHTED_STEP_SIZES
    ]
    return [(coefficients - step).tolist() for step in steps if np.isfinite(step).all()]


def _solve(moments: Sequence[float], gradient: np.ndarray) -> np.ndarray:
    """Solve the 2x2 normal equations, handling predictions that are constant or of extreme magnitude."""
    hessian = np.array([moments[:2], moments[1:]])
    if not np.isfinite(hessian).all():
        return np.array([gradient[0], 0.0])
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    return (
        np.linalg.pinv(hessian / np.outer(scale, scale), 1e-13)
        @ (gradient / scale)
        / scale
    )
