"""Jobs that build, profile and split training datasets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, explode

from staycast.functions.constants import constant_array
from staycast.functions.metrics import population_stddev
from staycast.io.scratch import materialize, releases_scratch
from staycast.io.small_tables import create_local_dataframe
from staycast.models.store import checkpoint_items
from staycast.operators.datasets import (
    per_stay_dataset,
    split_first_dataset,
    standard_dataset,
)
from staycast.operators.readings import filter_by_items
from staycast.operators.scaling import compute_label_statistics
from staycast.operators.splits import holdout_predicate, split_name
from staycast.operators.timeline import Timeline
from staycast.operators.windows import build_sample_labels
from staycast.schema import SAMPLE_KEY, SEED, TEST_SHARE, WINDOW_LENGTH
from staycast.session import run_concurrently
from staycast.sources.extracts import is_archive
from staycast.sources.hospital import (
    open_archived_hospital,
    open_checked_hospital,
    open_hospital,
)

SWEPT_LENGTHS = (2, 5, 10, 20, 50)


@releases_scratch
def build_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Build scaled sliding windows from raw readings, labelled with the remaining length of stay in hours.

    Missing values are filled across stay boundaries, and scaling is fitted on all rows. The job writes
    ``samples``, ``features`` (item order and ranges) and ``label_scale``. It fails if a table is missing a
    required column, or if there are no cleaned rows or no samples.
    """
    return standard_dataset(
        open_checked_hospital(spark, data_dir).series(), window_length
    ).publish(out_dir)


@releases_scratch
def build_dataset_from_files(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    window_length: int = WINDOW_LENGTH,
    out_dir: str | None = None,
    row_cap: int | None = None,
) -> DataFrame:
    """Run :func:`build_dataset` on CSV extracts, reading them only if they are not cached in ``cache_dir``.

    Rows are ordered by folder, then record number. ``row_cap`` limits each source to its first rows for a trial run.
    The job fails if a folder has no accepted file for one of the four sources.
    """
    loader = (
        open_archived_hospital if is_archive(spark, data_dir) else open_checked_hospital
    )
    hospital = loader(spark, data_dir, cache_dir)
    if row_cap is not None:
        hospital = hospital.capped(row_cap)
    return standard_dataset(hospital.series(), window_length).publish(out_dir)


@releases_scratch
def build_dataset_per_stay(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    window_length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Build a training dataset for a checkpoint's items, filling missing values only within each stay.

    Stays missing any of the items are dropped, and scaling ranges are refitted on the remaining stays.
    """
    hospital = open_hospital(spark, data_dir)
    readings = filter_by_items(
        hospital.readings, checkpoint_items(spark, model_dir or data_dir)
    )
    return per_stay_dataset(hospital.cohort, readings, window_length).publish(out_dir)


@releases_scratch
def build_dataset_split_first(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_length: int = WINDOW_LENGTH,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Hold out the most recent patients, then fit all scaling on the training split to avoid data leakage."""
    hospital = open_hospital(spark, data_dir)
    samples = split_first_dataset(
        hospital.cohort, hospital.readings, window_length, test_share
    ).publish(out_dir)
    return samples.select(*SAMPLE_KEY, "charttime", "x", "y_hours", "y_norm", "split")


def _load_labels(spark: SparkSession, data_dir: str, window_length: int) -> DataFrame:
    return build_sample_labels(
        Timeline.of(open_hospital(spark, data_dir).instants()), window_length
    )


def target_statistics(
    spark: SparkSession, data_dir: str, window_length: int = WINDOW_LENGTH
) -> DataFrame:
    """Compute the label statistics used to standardise the target, without building feature windows."""
    return compute_label_statistics(_load_labels(spark, data_dir, window_length))


def window_length_sweep(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = SWEPT_LENGTHS
) -> DataFrame:
    """Report the training dataset's size and label statistics for each window length."""
    hospital = open_hospital(spark, data_dir)
    items = hospital.cohort.readings(hospital.readings).select("itemid").distinct()
    timeline, n_features = run_concurrently(
        spark, lambda: Timeline.of(hospital.instants()), items.count
    )
    window_length = col("window_length")
    y_hours = col("y_hours")
    samples = (
        build_sample_labels(timeline, min(lengths))
        .select(
            "step",
            "y_hours",
            explode(constant_array(lengths, "int")).alias("window_length"),
        )
        .filter(col("step") >= window_length)
    )
    # Add a placeholder row per length so that lengths with no samples still appear in the report.
    placeholders = create_local_dataframe(
        spark, [(length,) for length in lengths], "window_length int"
    )
    return (
        samples.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(window_length)
        .agg(
            count_if(col("step") == window_length).alias("n_stays"),
            count(y_hours).alias("n_samples"),
            (count(y_hours) * window_length * n_features).alias("n_values"),
            avg(y_hours).alias("y_mean"),
            population_stddev(y_hours).alias("y_std"),
        )
    )


@releases_scratch
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Apply a seeded random split with an exact test fraction and write the samples with a ``split`` column.

    Overlapping windows from the same stay can appear in both splits. :func:`split_by_patient` avoids this leakage.
    """
    dataset = standard_dataset(open_hospital(spark, data_dir).series())
    samples = dataset.samples.select("*", split_name(dataset.is_test(test_share, seed)))
    return (
        replace(dataset, samples=samples)
        .publish(out_dir)
        .select(*SAMPLE_KEY, "y_hours", "split")
    )


def split_by_patient(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly assign an exact fraction of patients, with all their samples, to the test split."""
    labels = materialize(
        _load_labels(spark, data_dir, WINDOW_LENGTH).select(*SAMPLE_KEY, "y_hours"),
        "labels",
    )
    patients = labels.select("subject_id").distinct()
    return labels.select(
        "*",
        split_name(
            holdout_predicate(
                patients, ["subject_id"], patients.count(), test_share, seed
            )
        ),
    )
