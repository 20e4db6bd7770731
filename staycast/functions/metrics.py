"""Loss functions and aggregate metrics for prediction errors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    percentile_approx,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)


def huber_loss(error: Column) -> Column:
    """Compute the Huber loss with delta 1: quadratic for small errors, linear for outliers."""
    return when(F.abs(error) <= 1, error * error / 2).otherwise(F.abs(error) - 0.5)


def mae(error: Column) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return avg(F.abs(error))


def mse(error: Column) -> Column:
    """Return the mean squared error as an aggregate expression."""
    return avg(error * error)


def rmse(error: Column) -> Column:
    """Return the root mean squared error as an aggregate expression."""
    return sqrt(mse(error))


def r_squared(error: Column, actual: Column) -> Column:
    """Return the coefficient of determination (R-squared) as an aggregate expression.

    The result is null for a single row. When all actuals are equal, it is 1 for a perfect fit and 0 otherwise.
    """
    return (
        when(count(actual) < 2, None)
        .when(F.min(actual) == F.max(actual), (mse(error) == 0).cast("double"))
        .otherwise(1 - mse(error) / var_pop(actual))
    )


def population_stddev(value: Column) -> Column:
    """Return the population standard deviation as an aggregate expression, exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``bias`` aggregates used in every error breakdown."""
    return [
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        avg(error).alias("bias"),
    ]


def quantile_columns(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentiles (``p01``, ``p50``, etc.) from one sketch with a relative rank error of 1/4,000."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], 4_000
    )
    return [
        quantiles[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
