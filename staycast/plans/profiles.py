"""Data profiling jobs for raw values, items and stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from staycast.functions.metrics import quantile_columns
from staycast.functions.numbers import is_number, to_number, min_max_scale
from staycast.functions.times import hours_between
from staycast.models.store import checkpoint_folder
from staycast.operators.cohort import first_admissions, filter_with_bedside_data
from staycast.operators.joins import lookup
from staycast.operators.ordering import flag_median_rows
from staycast.operators.readings import numeric_readings, filter_usable_readings
from staycast.schema import EXPIRE_FLAG, LONG_STAY_HOURS, STAY_KEY
from staycast.sources.hospital import open_hospital
from staycast.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error under 1%.
_DISTINCT_SKETCH_BITS = 14


def _load_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = open_hospital(spark, data_dir).readings
    return numeric_readings(readings.filter(col("itemid").isNotNull()))


def value_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plain numeric, cleaned and rejected non-numeric values for each feed and item."""
    raw_value = col("value")
    parsed_value = col("value_num")
    readings = open_hospital(spark, data_dir).readings.withColumn(
        "value_num", to_number(raw_value)
    )
    n_cleaned = count_if(parsed_value.isNotNull() & raw_value.rlike(r"[%,\s]"))
    return readings.groupBy("feed", "itemid").agg(
        count("*").alias("n_rows"),
        count_if(raw_value.isNull()).alias("n_null"),
        (count(raw_value) - count(parsed_value)).alias("n_rejected"),
        n_cleaned.alias("n_cleaned"),
        (count(parsed_value) - n_cleaned).alias("n_plain"),
        F.min(parsed_value).alias("min_value"),
        F.max(parsed_value).alias("max_value"),
    )


def frequent_rejected_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the non-numeric strings that account for at least ``min_share`` of a feed's rejected values.

    Partial aggregation combines duplicates before the shuffle, so exact counts are as cheap as a sketch.
    """
    rejected = open_hospital(spark, data_dir).readings.filter(~is_number(col("value")))
    value_counts = rejected.groupBy("feed", "value").agg(
        count("*").alias("approx_count")
    )
    totals = value_counts.groupBy("feed").agg(F.sum("approx_count").alias("n_rejected"))
    # There are only two feeds, so the totals are two rows and safe to broadcast.
    return value_counts.join(broadcast(totals), "feed").filter(
        col("approx_count") / col("n_rejected") >= min_share
    )


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per item to show where outliers inflate its scaling range."""
    value = col("value_num")
    return (
        _load_item_values(spark, data_dir)
        .groupBy("itemid")
        .agg(
            count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *quantile_columns(value, (1, 25, 50, 75, 99)),
        )
    )


def approx_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients, stays and stay timestamps per item, to size the wide series before building it."""
    distinct_keys = {
        "approx_patients": ["subject_id"],
        "approx_stays": STAY_KEY,
        "approx_instants": [*STAY_KEY, "charttime"],
    }
    estimates = [
        hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*keys), _DISTINCT_SKETCH_BITS)
        ).alias(name)
        for name, keys in distinct_keys.items()
    ]
    readings = filter_usable_readings(open_hospital(spark, data_dir).readings)
    return readings.groupBy("itemid").agg(count("*").alias("n_readings"), *estimates)


def saved_range_check(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Check new readings against a checkpoint's items and ranges before scoring with it."""
    saved_ranges = read_table(
        spark, checkpoint_folder(spark, model_dir or data_dir), "checkpoint_features"
    )
    value = col("value_num")
    range_min = col("range_min")
    range_max = col("range_max")
    readings = lookup(
        _load_item_values(spark, data_dir), saved_ranges, ["itemid"], "left"
    )
    # Union in the saved ranges with null values so that items with no readings are still reported.
    return (
        readings.unionByName(saved_ranges, allowMissingColumns=True)
        .groupBy("itemid")
        .agg(
            when(count(range_min) == 0, "new")
            .when(count(value) == 0, "absent")
            .otherwise("known")
            .alias("status"),
            count(value).alias("n_values"),
            when(count(range_min) > 0, count_if(value < range_min)).alias("n_below"),
            when(count(range_min) > 0, count_if(value > range_max)).alias("n_above"),
            F.min(min_max_scale(value, range_min, range_max)).alias("scaled_min"),
            F.max(min_max_scale(value, range_min, range_max)).alias("scaled_max"),
        )
    )


def stay_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cohort's length of stay by admission type and outcome, with an exact median."""
    hospital = open_hospital(spark, data_dir)
    group_cols = ["admission_type", EXPIRE_FLAG]
    admissions = first_admissions(
        hospital.admissions, "admittime", "dischtime", *group_cols
    )
    stays = filter_with_bedside_data(admissions, hospital.chartevents)
    length = hours_between("admittime", "dischtime")
    hours = col("hours")
    lengths = flag_median_rows(
        stays.select(*group_cols, "hadm_id", when(length >= 0, length).alias("hours")),
        group_cols,
        "hours",
    )
    return lengths.groupBy(*group_cols).agg(
        count("*").alias("n_stays"),
        count(hours).alias("n_usable"),
        count_if(hours >= LONG_STAY_HOURS).alias("n_long"),
        avg(hours).alias("mean_hours"),
        avg(when(col("is_middle"), hours)).alias("median_hours"),
        F.max(hours).alias("max_hours"),
    )
