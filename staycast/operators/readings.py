"""Clean and deduplicate the chart and lab feeds. These functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from staycast.functions.numbers import is_number, parse_number
from staycast.schema import READING_KEY

CHART, LAB = "chart", "lab"

# Storage schema for usable readings.
USABLE_READING_SCHEMA = (
    "subject_id bigint, hadm_id bigint, charttime timestamp_ntz, itemid bigint, "
    "value_num double, feed string, row_id bigint"
)


def is_chart() -> Column:
    """Return a predicate matching readings from the chart (bedside) feed."""
    return col("feed") == CHART


def union_feeds(chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """Union chart and lab events, tagging each row with its source ``feed``."""
    return chartevents.withColumn("feed", lit(CHART)).unionByName(
        labevents.withColumn("feed", lit(LAB))
    )


def numeric_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a numeric ``value``, and replace that column with the parsed ``value_num``."""
    raw_value = col("value")
    return (
        readings.filter(is_number(raw_value))
        .withColumn("value_num", parse_number(raw_value))
        .drop("value")
    )


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep and parse numeric readings with no null key columns. Already cleaned input is returned unchanged."""
    if "value_num" in readings.columns:
        return readings
    return numeric_readings(
        readings.filter(" AND ".join(f"{name} IS NOT NULL" for name in READING_KEY))
    )


def first_per_key(
    readings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate to one ``value_num``, ``feed`` and ``row_id`` per key, preferring chart over lab, then file order.

    Ordering by a struct would force a sort. Ordering by numeric columns allows a hash aggregate that
    partially deduplicates before the shuffle.
    """
    chart_row_id = when(is_chart(), col("row_id"))
    return readings.groupBy(*keys).agg(
        coalesce(
            min_by("value_num", chart_row_id), min_by("value_num", "row_id")
        ).alias("value_num"),
        when(F.min(chart_row_id).isNull(), LAB).otherwise(CHART).alias("feed"),
        coalesce(F.min(chart_row_id), F.min("row_id")).alias("row_id"),
        *aggregates,
    )


def filter_by_items(readings: DataFrame, item_ids: Sequence[int]) -> DataFrame:
    """Keep the readings for the given items. The filter is pushed down to the scan."""
    return readings.filter(
        f"itemid IN ({', '.join(f'{item:d}L' for item in item_ids) or 'NULL'})"
    )
