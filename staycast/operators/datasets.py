"""Training datasets: scaled, labelled windows and their fitted preprocessing state."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, lit, min_by, when, xxhash64

from staycast.errors import EmptyDatasetError
from staycast.functions.metrics import population_stddev
from staycast.io.scratch import materialize, write_table
from staycast.io.versions import VersionStore
from staycast.operators.cohort import Cohort
from staycast.operators.fill import FillScope, FillSpec
from staycast.operators.ordering import among_first
from staycast.operators.scaling import (
    FeatureRanges,
    LabelScale,
    collect_items,
    compute_item_ranges,
)
from staycast.operators.splits import (
    TRAIN,
    holdout_predicate,
    split_patients_chronologically,
    random_order,
)
from staycast.operators.timeline import Timeline
from staycast.operators.windows import (
    has_label,
    build_packed_windows,
    build_sample_labels,
    build_sliding_windows,
)
from staycast.schema import (
    SAMPLE_KEY,
    SEED,
    SERIES_KEY,
    STAY_KEY,
    TEST_SHARE,
    WINDOW_LENGTH,
)
from staycast.session import run_concurrently

log = logging.getLogger(__name__)

_VALIDATION_SEED = SEED + 1
_NO_READINGS_MESSAGE = (
    "no numeric reading belongs to an admission with a flag and bedside data"
)


@dataclass(frozen=True)
class Dataset:
    """A labelled dataset. ``samples`` includes the window column ``x``; ``labels`` has the same rows without it.

    The windows are built from ``source`` after applying ``fill``. ``added`` records the columns added afterwards.
    """

    samples: DataFrame
    labels: DataFrame
    n_samples: int
    window_length: int
    ranges: FeatureRanges
    label_scale: LabelScale
    source: Timeline
    fill: FillSpec
    added: tuple[dict[str, Column], ...] = ()

    @property
    def n_features(self) -> int:
        """The number of features in each row of a window."""
        return len(self.ranges.items)

    def packed(
        self, dtype: type = np.float64, last_rows: int | None = None
    ) -> DataFrame:
        """Return the samples with windows packed by :func:`~staycast.operators.windows.build_packed_windows`."""
        samples = build_packed_windows(
            self.source, self.fill, self.window_length, dtype, last_rows
        ).filter(has_label())
        for columns in {
            "y_norm": self.label_scale.standardise(col("y_hours"))
        }, *self.added:
            samples = samples.withColumns(columns)
        return samples

    def digest(self) -> int:
        """Hash every key, value and label in the source data, independent of row order and partitioning."""
        return (
            self.source.values()
            .agg(bit_xor(xxhash64(*SERIES_KEY, "itemid", "value_num", "y_hours")))
            .first()[0]
        )

    def is_test(self, test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
        """Return a predicate that randomly holds out exactly the given fraction of individual samples."""
        keys = materialize(self.labels.select(*SAMPLE_KEY), "sample-keys")
        return holdout_predicate(keys, SAMPLE_KEY, self.n_samples, test_share, seed)

    def with_columns(self, **columns: Column) -> "Dataset":
        """Add columns to both the samples and the labels. The columns must not depend on the windows."""
        samples = self.samples.withColumns(columns)
        labels = self.labels.withColumns(columns)
        return replace(
            self, samples=samples, labels=labels, added=(*self.added, columns)
        )

    def with_split(self) -> "Dataset":
        """Add the boolean columns ``is_test`` and ``is_train`` for the default train/test split."""
        return self.with_columns(is_test=self.is_test()).with_columns(
            is_train=~col("is_test")
        )

    def with_validation(
        self, condition: Column, keys: Sequence[str] = SAMPLE_KEY
    ) -> "Dataset":
        """Split the samples matching ``condition`` into training (``fits``) and validation (``validates``) sets.

        Holds out 10% of their distinct ``keys``, rounded down, so that early stopping does not use the test set.
        """
        distinct_keys = materialize(
            self.labels.filter(condition).select(*keys).distinct(), "validation-keys"
        )
        n_keys = distinct_keys.count()
        is_validation = among_first(
            distinct_keys, n_keys, random_order(keys, _VALIDATION_SEED), n_keys // 10
        )
        return self.with_columns(
            fits=condition & ~is_validation, validates=condition & is_validation
        )

    def standardised_on(self, condition: Column) -> "Dataset":
        """Refit the label scale on the rows matching ``condition`` and standardise all labels with it."""
        _, scale = _fit_label_scale(self.labels, condition)
        return replace(self, label_scale=scale).with_columns(
            y_norm=scale.standardise(col("y_hours"))
        )

    def publish(self, out_dir: str | None) -> DataFrame:
        """Write ``samples``, ``features`` and ``label_scale`` as one version and return a scan of the samples."""
        spark = self.samples.sparkSession
        with VersionStore(spark, out_dir).create() as path:
            self.ranges.save(spark, f"{path}/features")
            self.label_scale.save(spark, f"{path}/label_scale")
            return write_table(self.samples, f"{path}/samples")


def summarise_items(timeline: Timeline) -> tuple[FeatureRanges, dict[int, float]]:
    """Return each item's range and its first value in the timeline, which is used to backward-fill earlier rows."""
    rows = collect_items(
        compute_item_ranges(
            timeline.values(), min_by("value_num", "timeline_no").alias("first_value")
        )
    )
    return FeatureRanges.of_rows(rows), {row.itemid: row.first_value for row in rows}


def standard_dataset(series: DataFrame, window_length: int = WINDOW_LENGTH) -> Dataset:
    """Fill forward and backward across the whole table, and fit ranges and label statistics on all rows."""
    timeline = Timeline.of(series)
    _require_rows(timeline, _NO_READINGS_MESSAGE)
    return _build_dataset(
        timeline, FillScope.ACROSS_STAYS, window_length, fit_on=lit(True)
    )


def per_stay_dataset(
    cohort: Cohort, readings: DataFrame, window_length: int = WINDOW_LENGTH
) -> Dataset:
    """Fill forward and backward within each stay, dropping stays that would still have missing values."""
    complete_cohort = cohort.narrowed_to(complete_stays(cohort.readings(readings)))
    timeline = Timeline.of(complete_cohort.series(readings))
    _require_rows(timeline, "no stay has a numeric reading of every feature")
    return _build_dataset(
        timeline, FillScope.BOTH_WAYS_IN_STAY, window_length, fit_on=lit(True)
    )


def split_first_dataset(
    cohort: Cohort,
    readings: DataFrame,
    window_length: int = WINDOW_LENGTH,
    test_share: float = TEST_SHARE,
) -> Dataset:
    """Hold out the most recent patients, then fit all preprocessing on the training patients.

    Values are forward-filled only within a stay and remaining missing values become 0, so no test
    patient's data leaks into a training sample.
    """
    patient_splits = split_patients_chronologically(
        cohort.readings(readings), test_share
    )
    timeline = Timeline.of(
        cohort.described_by(patient_splits, "subject_id").series(readings)
    )
    _require_rows(timeline, _NO_READINGS_MESSAGE)
    return _build_dataset(
        timeline, FillScope.FORWARD_IN_STAY, window_length, fit_on=col("split") == TRAIN
    )


def fill_with_fitted_ranges(timeline: Timeline, ranges: FeatureRanges) -> FillSpec:
    """Return the fill spec used by :func:`standard_dataset`, but scaled with previously fitted ranges."""
    _, first_values = summarise_items(timeline)
    return ranges.scaled_fill(FillScope.ACROSS_STAYS, first_values)


def windows_with_fitted_ranges(
    timeline: Timeline, ranges: FeatureRanges, window_length: int
) -> DataFrame:
    """Build all windows, labelled or not, using :func:`fill_with_fitted_ranges`."""
    return build_sliding_windows(
        timeline, fill_with_fitted_ranges(timeline, ranges), window_length
    )


def dataset_with_fitted_scale(
    series: DataFrame, ranges: FeatureRanges, scale: LabelScale, window_length: int
) -> Dataset:
    """Build a dataset of the labelled :func:`windows_with_fitted_ranges`, using a previously fitted label scale."""
    timeline = Timeline.of(series)
    _require_rows(timeline, _NO_READINGS_MESSAGE)
    labels = build_sample_labels(timeline, window_length)
    fill = fill_with_fitted_ranges(timeline, ranges)
    windows = build_sliding_windows(timeline, fill, window_length).filter(has_label())
    samples = windows.withColumn("y_norm", scale.standardise(col("y_hours")))
    return Dataset(
        samples,
        labels,
        _fit_label_scale(labels, lit(True))[0],
        window_length,
        ranges,
        scale,
        timeline,
        fill,
    )


def complete_stays(readings: DataFrame) -> DataFrame:
    """Return the stays that have every item in the readings. In other stays, every row has a null even after filling."""
    stay_items = materialize(
        readings.select(*STAY_KEY, "itemid").distinct(), "stay-items"
    )
    n_items = stay_items.select("itemid").distinct().count()
    return (
        stay_items.groupBy(*STAY_KEY)
        .count()
        .filter(col("count") == n_items)
        .select(*STAY_KEY)
    )


def _require_rows(timeline: Timeline, cause: str) -> None:
    if timeline.n_rows == 0:
        raise EmptyDatasetError(f"No complete row is left after cleaning: {cause}")


def _build_dataset(
    timeline: Timeline, fill_scope: FillScope, window_length: int, fit_on: Column
) -> Dataset:
    """Build scaled windows, fitting ranges and label statistics on the rows matching ``fit_on``."""
    labels = build_sample_labels(timeline, window_length)

    def build_scaled_windows() -> tuple[FeatureRanges, FillSpec, DataFrame]:
        ranges, first_values = summarise_items(
            replace(timeline, rows=timeline.rows.filter(fit_on))
        )
        fill = ranges.scaled_fill(
            fill_scope, first_values if fill_scope is FillScope.ACROSS_STAYS else None
        )
        return (
            ranges,
            fill,
            build_sliding_windows(timeline, fill, window_length).filter(has_label()),
        )

    (ranges, fill, windows), (n_samples, scale) = run_concurrently(
        labels.sparkSession,
        build_scaled_windows,
        lambda: _fit_label_scale(labels, fit_on),
    )
    samples = windows.withColumn("y_norm", scale.standardise(col("y_hours")))
    return Dataset(
        samples, labels, n_samples, window_length, ranges, scale, timeline, fill
    )


def _fit_label_scale(labels: DataFrame, fit_on: Column) -> tuple[int, LabelScale]:
    """Return the total label count and the label scale fitted on the rows matching ``fit_on``."""
    hours = when(fit_on, col("y_hours"))
    n_samples, y_mean, y_std = labels.agg(
        count("*"), avg(hours), population_stddev(hours)
    ).first()
    if y_mean is None:
        raise EmptyDatasetError(
            "No sample to train on: no stay with a known end has more rows than a window"
        )
    log.info(
        "%d samples; hours left have mean %.2f and deviation %.2f",
        n_samples,
        y_mean,
        y_std,
    )
    return n_samples, LabelScale(y_mean, y_std)
