"""Scaling parameters fitted on training data: item order, feature ranges and label statistics."""

from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from staycast.functions.metrics import population_stddev
from staycast.io.small_tables import collect_at_most, write_small_table
from staycast.operators.fill import FillScope, FillSpec, Scale

# Cap the feature count because feature vectors are dense and every task holds the item list.
MAX_FEATURES = 20_000


def compute_item_ranges(values: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``range_min`` and ``range_max`` of ``value_num`` for each ``itemid``."""
    bounds = F.min("value_num").alias("range_min"), F.max("value_num").alias(
        "range_max"
    )
    return values.groupBy("itemid").agg(*bounds, *aggregates)


def collect_items(items_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per item, in feature order (ascending ``itemid``)."""
    return sorted(
        collect_at_most(items_df, MAX_FEATURES, "items to use as features"),
        key=lambda row: row.itemid,
    )


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum value of each item, in feature order."""

    bounds: Mapping[int, tuple[float, float]]

    @classmethod
    def of_rows(cls, rows: Iterable[Row]) -> "FeatureRanges":
        """Build ranges from rows in feature order with ``itemid``, ``range_min`` and ``range_max``."""
        return cls({row.itemid: (row.range_min, row.range_max) for row in rows})

    @classmethod
    def of_table(cls, ranges_df: DataFrame) -> "FeatureRanges":
        """Build ranges from a DataFrame with ``itemid``, ``range_min`` and ``range_max``."""
        return cls.of_rows(collect_items(ranges_df))

    @property
    def items(self) -> list[int]:
        """The item IDs in feature order."""
        return list(self.bounds)

    def scaled_fill(
        self, fill_scope: FillScope, defaults: Mapping[int, float] | None = None
    ) -> FillSpec:
        """Return a fill spec that min-max scales each item to [0, 1] without clipping.

        A zero-width range uses a divisor of 1. Missing values without a default become 0.
        """
        minimums = {item: low for item, (low, _) in self.bounds.items()}
        scales = {item: Scale.to_unit(*bounds) for item, bounds in self.bounds.items()}
        return FillSpec(
            self.items, fill_scope, {**minimums, **(defaults or {})}, scales
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranges as a Parquet table that can be loaded with :meth:`of_table`."""
        rows = [
            (item, feature_no, *bounds)
            for feature_no, (item, bounds) in enumerate(self.bounds.items())
        ]
        write_small_table(
            spark,
            rows,
            "itemid bigint, feature_no int, range_min double, range_max double",
            path,
        )


def compute_label_statistics(samples: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for the ``y_hours`` label."""
    hours = col("y_hours")
    return samples.agg(
        count(hours).alias("n_samples"),
        count_if(hours < 0).alias("n_negative"),
        avg(hours).alias("y_mean"),
        population_stddev(hours).alias("y_std"),
        F.min(hours).alias("y_min"),
        F.max(hours).alias("y_max"),
    )


@dataclass(frozen=True)
class LabelScale:
    """The mean and population standard deviation used to convert labels between hours and z-scores."""

    y_mean: float
    y_std: float

    def standardise(self, hours: Column) -> Column:
        """Convert hours to z-scores, dividing by 1 if the standard deviation is zero."""
        return (hours - self.y_mean) / (self.y_std or 1.0)

    def to_hours(self, z_score: Column) -> Column:
        """Convert z-scores back to hours."""
        return z_score * self.y_std + self.y_mean

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the mean and standard deviation as a single-row Parquet table."""
        write_small_table(spark, [astuple(self)], "y_mean double, y_std double", path)
