"""Cohort selection: eligible stays, their discharge times and their readings."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, min_by, struct

from staycast.operators.joins import SALT, lookup, lookup_for_aggregation
from staycast.operators.readings import first_per_key, filter_usable_readings
from staycast.schema import EXPIRE_FLAG, STAY_KEY


def first_admissions(admissions: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first record per ``hadm_id``. Nulls are not filled from later records."""
    valid_admissions = admissions.filter(col("hadm_id").isNotNull())
    return valid_admissions.groupBy("hadm_id").agg(
        *(min_by(name, "row_id").alias(name) for name in columns)
    )


def admission_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``hadm_id`` values."""
    return df.select("hadm_id").filter(col("hadm_id").isNotNull()).distinct()


def stays_with_outcome_flags(admissions: DataFrame) -> DataFrame:
    """Return the distinct combinations of stay key and outcome flag, dropping any with nulls."""
    return admissions.select(*STAY_KEY, EXPIRE_FLAG).dropna().distinct()


def filter_with_bedside_data(
    per_admission: DataFrame, chartevents: DataFrame
) -> DataFrame:
    """Filter a table grouped by ``hadm_id`` to admissions with any bedside reading, numeric or not.

    Both sides are already partitioned by the join key, so a sort-merge join is cheaper than a broadcast.
    """
    return per_admission.join(
        admission_ids(chartevents).hint("merge"), "hadm_id", "semi"
    )


def cohort_admissions(
    admissions: DataFrame, chartevents: DataFrame, max_rows: int
) -> DataFrame:
    """Return all records, including duplicates, of the admissions that have bedside data."""
    return lookup(
        admissions,
        filter_with_bedside_data(admission_ids(admissions), chartevents),
        ["hadm_id"],
        "semi",
        max_rows,
    )


@dataclass(frozen=True)
class Cohort:
    """The stays whose readings are used to build time series.

    ``stays`` has one row per stay and outcome flag, with the ``dischtime`` used for labelling. Any other
    columns are propagated to the series and samples. ``max_rows`` is an upper bound on its row count.
    """

    stays: DataFrame
    max_rows: int

    @classmethod
    def of(cls, admissions: DataFrame, chartevents: DataFrame) -> "Cohort":
        """Build a cohort from the admissions that have both ids, an outcome flag and bedside data."""
        max_rows = admissions.count()
        discharges = filter_with_bedside_data(
            first_admissions(admissions, "dischtime"), chartevents
        )
        return cls(
            lookup(
                stays_with_outcome_flags(admissions),
                discharges,
                ["hadm_id"],
                max_rows=max_rows,
            ),
            max_rows,
        )

    def described_by(self, attributes: DataFrame, join_key: str) -> "Cohort":
        """Left-join columns from a table with at most one row per admitted ``subject_id`` or ``hadm_id``."""
        return replace(
            self,
            stays=lookup(self.stays, attributes, [join_key], "left", self.max_rows),
        )

    def narrowed_to(self, keys: DataFrame) -> "Cohort":
        """Keep the stays that match a table of distinct ``hadm_id`` values, optionally with ``subject_id``."""
        return replace(self, stays=self.stays.join(keys, keys.columns, "semi"))

    def readings(self, readings: DataFrame) -> DataFrame:
        """Return the cohort's usable readings, repeated for each outcome flag recorded for their stay."""
        return lookup(
            filter_usable_readings(readings),
            self.stays,
            STAY_KEY,
            max_rows=self.max_rows,
        )

    def first_readings(self, readings: DataFrame) -> DataFrame:
        """Deduplicate the readings, keeping the first per stay, flag, timestamp and item."""
        return self._chosen(self._matched(readings, "charttime", "itemid")).drop(SALT)

    def series(self, readings: DataFrame) -> DataFrame:
        """Return one row per stay, flag and timestamp, with a ``measured`` map of each item's deduplicated value.

        The join, deduplication and aggregation share a single shuffle of the readings.
        """
        deduplicated = self._chosen(
            self._matched(readings, "charttime", grouped_twice=True)
        )
        measured = map_from_entries(collect_list(struct("itemid", "value_num"))).alias(
            "measured"
        )
        # This sort-based aggregate is fastest when its leading key varies between rows, as charttime does in a long stay.
        return (
            deduplicated.groupBy("charttime", *self.stays.columns, SALT)
            .agg(measured)
            .drop(SALT)
        )

    def instants(self, readings: DataFrame) -> DataFrame:
        """Return the series rows without their values: one per distinct stay, flag and timestamp."""
        return (
            self._matched(readings, "charttime")
            .select(*self.stays.columns, "charttime", SALT)
            .distinct()
            .drop(SALT)
        )

    def _matched(
        self, readings: DataFrame, *group_columns: str, grouped_twice: bool = False
    ) -> DataFrame:
        usable = filter_usable_readings(readings)
        return lookup_for_aggregation(
            usable,
            self.stays,
            STAY_KEY,
            group_columns,
            readings,
            self.max_rows,
            grouped_twice,
        )

    def _chosen(self, joined: DataFrame) -> DataFrame:
        return first_per_key(joined, [*self.stays.columns, "charttime", "itemid", SALT])
