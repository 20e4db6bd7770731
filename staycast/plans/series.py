"""Jobs on wide-format data: one row per stay and timestamp, with one feature per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from staycast.io.scratch import materialize, releases_scratch, write_table
from staycast.io.versions import VersionStore, publish
from staycast.operators.datasets import summarise_items
from staycast.operators.fill import (
    FillScope,
    FillSpec,
    count_nulls,
    feature_vector,
    filled_rows,
)
from staycast.operators.scaling import FeatureRanges, compute_item_ranges
from staycast.operators.timeline import Timeline, explode_measurements
from staycast.schema import SERIES_KEY, STAY_KEY, WINDOW_LENGTH
from staycast.sources.hospital import open_hospital


def _load_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return Timeline.of(open_hospital(spark, data_dir).series())


@releases_scratch
def wide_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the deduplicated readings by exact timestamp into ``series``, and write the item order to ``features``."""
    series = materialize(
        open_hospital(spark, data_dir).series().drop("dischtime"), "instants"
    )
    ranges = FeatureRanges.of_table(compute_item_ranges(explode_measurements(series)))
    with VersionStore(spark, out_dir).create() as path:
        ranges.save(spark, f"{path}/features")
        return write_table(
            series.select(*SERIES_KEY, feature_vector(ranges.items).alias("features")),
            f"{path}/series",
        )


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, all missing values across the whole sorted table.

    Values leak across stays and patients. :func:`forward_fill_per_stay` avoids that.
    """
    timeline = _load_timeline(spark, data_dir)
    ranges, first_values = summarise_items(timeline)
    return filled_rows(
        timeline, FillSpec(ranges.items, FillScope.ACROSS_STAYS, first_values)
    ).select(*SERIES_KEY, "features")


def forward_fill_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values within each stay, with no leakage from other stays or future readings."""
    timeline = _load_timeline(spark, data_dir)
    filled = filled_rows(
        timeline,
        FillSpec(summarise_items(timeline)[0].items, FillScope.FORWARD_IN_STAY),
    )
    return filled.select(
        *SERIES_KEY, "features", count_nulls(col("features")).alias("n_missing")
    )


@releases_scratch
def timeline_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the series sorted by patient, stay and time, with global and per-stay row indexes.

    The stored ``timeline`` also includes the ``measured`` values. Reading its files in name order preserves the sort.
    """
    series = _load_timeline(spark, data_dir).with_steps()
    export = series.select(
        *SERIES_KEY,
        "timeline_no",
        "step",
        size("measured").alias("n_measured"),
        "measured",
    )
    return publish(export, out_dir, "timeline").drop("measured")


def eligible_stays(
    spark: SparkSession, data_dir: str, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return the stays with more than ``window_length`` rows and the number of sliding windows each yields."""
    stays = (
        open_hospital(spark, data_dir)
        .instants()
        .groupBy(*STAY_KEY)
        .agg(
            count("*").alias("n_rows"),
            (count("*") - window_length).alias("n_windows"),
            F.min("charttime").alias("first_charttime"),
            F.max("charttime").alias("last_charttime"),
        )
    )
    return stays.filter(col("n_windows") > 0)
