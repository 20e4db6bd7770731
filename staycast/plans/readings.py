"""Jobs on long-format data: value cleaning, cohort selection, deduplication and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from staycast.functions.numbers import to_number, min_max_scale
from staycast.functions.times import hours_between
from staycast.io.scratch import materialize, releases_scratch
from staycast.io.versions import publish
from staycast.operators.cohort import cohort_admissions, first_admissions
from staycast.operators.joins import lookup
from staycast.operators.ordering import add_row_index
from staycast.operators.readings import numeric_readings
from staycast.operators.scaling import compute_item_ranges
from staycast.schema import EXPIRE_FLAG, SERIES_KEY, STAY_KEY
from staycast.sources.hospital import open_hospital


def clean_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's raw text as a number, returning null for non-numeric values."""
    readings = open_hospital(spark, data_dir).readings
    return readings.select("feed", "row_id", to_number(col("value")).alias("value_num"))


def stay_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions that have bedside data, left-joined to their patient records."""
    hospital = open_hospital(spark, data_dir)
    admissions = cohort_admissions(
        hospital.admissions, hospital.chartevents, hospital.admissions.count()
    )
    patients = hospital.patients.withColumnRenamed("row_id", "patient_row_id")
    cohort = lookup(
        admissions.withColumnRenamed("row_id", "admission_row_id"),
        patients,
        ["subject_id"],
        "left",
    )
    return cohort.select(
        "admission_row_id",
        "patient_row_id",
        *STAY_KEY,
        "admittime",
        "dischtime",
        EXPIRE_FLAG,
        "gender",
        "dob"
    )


def cohort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's numeric bedside and lab readings, one row per reading and matching admission record."""
    hospital = open_hospital(spark, data_dir)
    admissions = hospital.admissions.select(
        col("row_id").alias("admission_row_id"), *STAY_KEY, EXPIRE_FLAG
    )
    max_rows = admissions.count()
    cohort = cohort_admissions(admissions, hospital.chartevents, max_rows)
    matched = lookup(
        numeric_readings(hospital.readings), cohort, STAY_KEY, max_rows=max_rows
    )
    return matched.select(
        "feed",
        "row_id",
        "admission_row_id",
        *STAY_KEY,
        "charttime",
        EXPIRE_FLAG,
        "itemid",
        "value_num"
    )


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by stay, timestamp and item, preferring bedside over lab, then the first in file order."""
    return (
        open_hospital(spark, data_dir)
        .first_readings()
        .select(*SERIES_KEY, "itemid", "value_num", "feed", "row_id")
    )


@releases_scratch
def feature_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each item's feature index and scaling range, and write them to ``features``."""
    item_ranges = compute_item_ranges(
        open_hospital(spark, data_dir).first_readings(), count("*").alias("n_values")
    )
    indexed_ranges = add_row_index(item_ranges, ["itemid"], "place")[0].select(
        "itemid",
        col("place").cast("int").alias("feature_no"),
        "n_values",
        "range_min",
        "range_max",
        (col("range_min") == col("range_max")).alias("is_constant"),
    )
    return publish(indexed_ranges, out_dir, "features")


def scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the deduplicated readings to [0, 1] per item. A constant item scales to 0."""
    readings = materialize(
        first_readings(spark, data_dir).drop("feed", "row_id"), "first-readings"
    )
    scaled = min_max_scale(col("value_num"), col("range_min"), col("range_max"))
    return lookup(readings, compute_item_ranges(readings), ["itemid"]).select(
        *readings.columns, scaled.alias("scaled")
    )


def hours_to_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading timestamp of an admission with the hours until discharge (negative after discharge)."""
    hospital = open_hospital(spark, data_dir)
    timestamps = hospital.readings.select("hadm_id", "charttime").dropna().distinct()
    discharge_times = first_admissions(hospital.admissions, "dischtime")
    joined = lookup(
        timestamps, discharge_times, ["hadm_id"], max_rows=hospital.admissions.count()
    )
    return joined.withColumn("hours_left", hours_between("charttime", "dischtime"))
