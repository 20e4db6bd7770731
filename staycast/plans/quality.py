"""Data quality jobs that report what preprocessing drops, duplicates or imputes, and why."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    posexplode_outer,
    when,
)

from staycast.functions.numbers import is_number
from staycast.io.scratch import materialize
from staycast.io.versions import publish
from staycast.operators.cohort import Cohort, admission_ids, filter_with_bedside_data
from staycast.operators.joins import lookup
from staycast.operators.readings import first_per_key, is_chart, filter_usable_readings
from staycast.operators.timeline import Timeline
from staycast.schema import EXPIRE_FLAG, READING_KEY, STAY_KEY, WINDOW_LENGTH
from staycast.sources.hospital import Hospital, open_hospital


def stage_counts(
    spark: SparkSession, data_dir: str, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Count the output of each preprocessing stage and flag empty stages that would fail a build.

    The readings are scanned once and aggregated to one row per stay and item; every count uses that aggregate.
    """
    hospital = open_hospital(spark, data_dir)
    item_counts = materialize(_count_by_stay_and_item(hospital.readings), "tallies")
    bedside = item_counts.filter(col("chart_rows") > 0)
    cohort = Cohort.of(hospital.admissions, bedside)
    matched = item_counts.filter(col("itemid").isNotNull()).join(
        cohort.stays, list(STAY_KEY)
    )
    stay_counts = matched.groupBy(*STAY_KEY, "dischtime").agg(
        *(F.sum(name).alias(name) for name in ("n_values", "n_rows"))
    )
    n_samples = when(
        col("dischtime").isNotNull(), greatest(col("n_rows") - window_length, lit(0))
    )
    stage_totals = [
        _aggregate_stage_counts(
            item_counts,
            **{
                stage: F.sum(stage)
                for stage in ("chart_rows", "lab_rows", "numeric_readings")
            },
        ),
        _aggregate_stage_counts(
            filter_with_bedside_data(admission_ids(hospital.admissions), bedside),
            cohort_admissions=F.count("*"),
        ),
        _aggregate_stage_counts(matched, features=count_distinct("itemid")),
        _aggregate_stage_counts(
            stay_counts,
            first_readings=F.sum("n_values"),
            series_rows=F.sum("n_rows"),
            samples=F.sum(n_samples),
        ),
    ]
    is_fatal = col("stage").isin("series_rows", "samples") & (col("n") == 0)
    return (
        reduce(DataFrame.unionByName, stage_totals)
        .fillna({"n": 0})
        .withColumn("fatal", is_fatal)
    )


def _count_by_stay_and_item(readings: DataFrame) -> DataFrame:
    """Count the timestamps with a numeric value for each stay and item.

    To avoid double counting, each timestamp's totals are assigned to one of its items, or to a null item if it has none.
    """
    is_numeric = col("is_numeric")
    conditions = {
        "chart_rows": is_chart(),
        "lab_rows": ~is_chart(),
        "numeric_readings": is_numeric,
    }
    by_timestamp = (
        readings.withColumn("is_numeric", is_number(col("value")))
        .groupBy("charttime", *STAY_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            lit(1).alias("n_rows"),
            collect_set(
                when(is_numeric & col("charttime").isNotNull(), col("itemid"))
            ).alias("items"),
        )
    )
    sum_exprs = [
        F.sum(when(col("place") > 0, 0).otherwise(col(name))).alias(name)
        for name in (*conditions, "n_rows")
    ]
    exploded = by_timestamp.select(
        "*", posexplode_outer("items").alias("place", "itemid")
    )
    return exploded.groupBy(*STAY_KEY, "itemid").agg(
        *sum_exprs, F.count("itemid").alias("n_values")
    )


def _aggregate_stage_counts(rows: DataFrame, **counts: Column) -> DataFrame:
    return rows.agg(*(count.alias(stage) for stage, count in counts.items())).unpivot(
        [], list(counts), "stage", "n"
    )


def reading_loss_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count raw readings by feed and outcome: used in the series, or dropped for the first applicable reason.

    Also writes each dropped reading and its reason to ``dropped_readings``.
    """
    flagged = materialize(
        _flag_invalid_readings(open_hospital(spark, data_dir)), "screened"
    )
    valid_readings = flagged.filter(col("fault").isNull()).withColumn(
        "value_num", lit(None).cast("double")
    )
    duplicate_groups = first_per_key(
        valid_readings, READING_KEY, F.count("*").alias("n")
    ).filter(col("n") > 1)
    retained = duplicate_groups.select(
        *READING_KEY, is_chart().alias("chart_won"), col("row_id").alias("winner")
    )
    is_superseded = (is_chart() != col("chart_won")) | (col("row_id") != col("winner"))
    outcome = coalesce("fault", when(is_superseded, "superseded"), lit("used")).alias(
        "outcome"
    )
    classified = lookup(flagged, materialize(retained, "winners"), READING_KEY, "left")
    classified = classified.select("feed", "row_id", "hadm_id", outcome)
    dropped = classified.filter(col("outcome") != "used").select(
        "feed", "row_id", col("outcome").alias("reason")
    )
    publish(dropped, out_dir, "dropped_readings")
    return classified.groupBy("feed", "outcome").agg(
        F.count("*").alias("n_rows"), count_distinct("hadm_id").alias("n_admissions")
    )


def _flag_invalid_readings(hospital: Hospital) -> DataFrame:
    """Return each reading with its first failed check in ``fault``, or null if valid. Duplicates are not checked."""
    admissions = hospital.admissions
    max_rows = hospital.admissions.count()
    bedside = admission_ids(hospital.chartevents).withColumn("has_bedside", lit(True))
    by_admission = (
        admission_ids(admissions)
        .join(bedside, "hadm_id", "left")
        .fillna({"has_bedside": False})
    )
    by_stay = admissions.groupBy(*STAY_KEY).agg(
        (F.count(EXPIRE_FLAG) > 0).alias("has_flag")
    )
    readings = lookup(hospital.readings, by_admission, ["hadm_id"], "left", max_rows)
    readings = lookup(readings, by_stay, STAY_KEY, "left", max_rows)
    drop_reason = (
        when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in READING_KEY)),
            "missing_key",
        )
        .when(col("has_bedside").isNull(), "no_admission")
        .when(col("has_flag").isNull(), "wrong_patient")
        .when(~col("has_bedside"), "no_bedside_data")
        .when(~is_number(col("value")).eqNullSafe(True), "not_numeric")
        .when(~col("has_flag"), "no_flag")
    )
    return readings.select("feed", "row_id", *READING_KEY, drop_reason.alias("fault"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values for the same stay, timestamp and item, and the value that deduplication keeps."""
    agg_exprs = {
        "n_chart": count_if(is_chart()),
        "n_lab": count_if(~is_chart()),
        "n_values": count_distinct("value_num"),
        "min_value": F.min("value_num"),
        "max_value": F.max("value_num"),
    }
    readings = filter_usable_readings(open_hospital(spark, data_dir).readings)
    deduplicated = first_per_key(
        readings, READING_KEY, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduplicated.filter(col("n_values") > 1).select(
        *READING_KEY, *agg_exprs, col("value_num").alias("chosen_value")
    )


def admission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions that would cause dropped, duplicated or mislabeled samples, with one row per issue."""
    hospital = open_hospital(spark, data_dir)
    conflict_cols = {
        "patient_conflict": "subject_id",
        "end_conflict": "dischtime",
        "flag_conflict": EXPIRE_FLAG,
    }
    admissions = (
        hospital.admissions.filter(col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("n_records"),
            *(
                min_by(name, "row_id").alias(f"first_{name}")
                for name in ("subject_id", "admittime", "dischtime", EXPIRE_FLAG)
            ),
            *(
                (F.min(name) < F.max(name)).alias(issue)
                for issue, name in conflict_cols.items()
            ),
        )
    )
    reading_stats = hospital.readings.groupBy("hadm_id").agg(
        bool_or(is_chart()).alias("has_bedside"),
        F.max("charttime").alias("last_charttime"),
    )
    patients = hospital.patients.select(
        col("subject_id").alias("first_subject_id"), lit(True).alias("is_patient")
    )
    enriched = admissions.join(reading_stats, "hadm_id", "left")
    enriched = lookup(
        enriched,
        patients.distinct(),
        ["first_subject_id"],
        "left",
        hospital.patients.count(),
    )
    discharge_time = col("first_dischtime")
    checks = {
        "repeated": col("n_records") > 1,
        **{issue: col(issue) for issue in conflict_cols},
        "no_end": discharge_time.isNull(),
        "no_flag": col(f"first_{EXPIRE_FLAG}").isNull(),
        "ends_before_start": discharge_time < col("first_admittime"),
        "no_patient": col("is_patient").isNull(),
        "no_bedside_data": ~col("has_bedside").eqNullSafe(True),
        "readings_after_end": col("last_charttime") > discharge_time,
    }
    failed_checks = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return enriched.select(
        "hadm_id", explode(failed_checks).alias("issue"), "first_row_id"
    )


def fill_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's measured and imputed values in the filled series, by fill source.

    The fill itself is not run. From an item's first measurement in a stay to the stay's last row,
    every value comes from that stay; likewise for a patient and for the whole table. The counts are
    differences between the lengths of those row spans.
    """
    timeline = Timeline.of(open_hospital(spark, data_dir).series())

    def span_length(*partition_cols: str) -> Column:
        """Count the timeline rows from an item's first measurement to the end of its window partition.

        Each partition has only one row per item at this point, so it is small enough for a window function.
        """
        return (
            F.max("last_no").over(Window.partitionBy(*partition_cols))
            - col("first_no")
            + 1
        )

    def aggregate_spans(rows: DataFrame, keys: list[str], *sum_cols: str) -> DataFrame:
        bounds = F.min("first_no").alias("first_no"), F.max("last_no").alias("last_no")
        return rows.groupBy(*keys, "itemid").agg(
            *bounds, *(F.sum(name).alias(name) for name in sum_cols)
        )

    row_index = col("timeline_no")
    measurements = timeline.values().withColumns(
        {"first_no": row_index, "last_no": row_index, "n_measured": lit(1)}
    )
    by_stay = aggregate_spans(measurements, list(STAY_KEY), "n_measured").withColumn(
        "in_stay", span_length(*STAY_KEY)
    )
    by_patient = aggregate_spans(
        by_stay, ["subject_id"], "n_measured", "in_stay"
    ).withColumn("in_patient", span_length("subject_id"))
    return aggregate_spans(
        by_patient, [], "n_measured", "in_stay", "in_patient"
    ).select(
        "itemid",
        "n_measured",
        (col("in_stay") - col("n_measured")).alias("n_same_stay"),
        (col("in_patient") - col("in_stay")).alias("n_other_stay"),
        (timeline.n_rows - col("first_no") - col("in_patient")).alias(
            "n_other_patient"
        ),
        col("first_no").alias("n_backward"),
    )
