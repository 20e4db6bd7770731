"""Tables maintained incrementally from numbered batches of readings.

Updates are idempotent: replaying an interrupted batch completes it, and replaying a completed batch is a no-op.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from staycast.io.scratch import materialize, scratch_scope
from staycast.operators.cohort import Cohort, stays_with_outcome_flags
from staycast.operators.fill import FillScope, FillSpec
from staycast.operators.joins import lookup
from staycast.operators.keyed_table import KeyedTable
from staycast.operators.readings import (
    USABLE_READING_SCHEMA,
    first_per_key,
    is_chart,
    filter_by_items,
    filter_usable_readings,
)
from staycast.operators.timeline import Timeline
from staycast.operators.windows import has_label, build_sliding_windows
from staycast.schema import (
    EXPIRE_FLAG,
    READING_KEY,
    SERIES_KEY,
    STAY_KEY,
    WINDOW_LENGTH,
)
from staycast.session import run_concurrently

_CELL_KEY = (*SERIES_KEY, "itemid")
_CHOSEN_READING_COLUMNS = ("value_num", "feed", "row_id")
_STORED_READING_SCHEMA = (
    f"subject_id bigint, hadm_id bigint, charttime timestamp_ntz, {EXPIRE_FLAG} int, itemid bigint, "
    "value_num double, feed string, row_id bigint, inserted_batch int, updated_batch int"
)
_WINDOW_SCHEMA = (
    "subject_id bigint, hadm_id bigint, step bigint, charttime timestamp_ntz, "
    "x array<array<double>>, y_hours double, load_no int"
)


def _charted_admissions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of admissions that have received at least one chart reading."""
    return KeyedTable(
        spark, f"{folder}/bedside", "hadm_id bigint", ["hadm_id"], DataFrame.distinct
    )


def _get_affected_admissions(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``hadm_id`` values in a batch, and the subset that has a chart reading in it."""
    non_null_df = readings.filter(col("hadm_id").isNotNull())
    affected_df = materialize(
        non_null_df.groupBy("hadm_id").agg(bool_or(is_chart()).alias("at_bedside")),
        "touched",
    )
    return affected_df.select("hadm_id"), affected_df.filter("at_bedside").select(
        "hadm_id"
    )


class FirstReadingsTable:
    """The highest-priority reading for each stay, timestamp and item across all ingested batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._chosen = KeyedTable(
            spark,
            f"{folder}/chosen",
            _STORED_READING_SCHEMA,
            ["hadm_id"],
            _deduplicate_stored_readings,
        )
        self._held = KeyedTable(
            spark, f"{folder}/held", USABLE_READING_SCHEMA, ["hadm_id", "row_id"]
        )
        self._bedside = _charted_admissions_table(spark, folder)

    def read(self) -> DataFrame:
        """Return the current readings, with the batches in which each row was inserted and last updated."""
        return self._chosen.read()

    def held(self) -> DataFrame:
        """Return the pending lab readings, whose admission has no chart reading yet."""
        return self._held.read()

    def merge(self, batch_id: int, readings: DataFrame, admissions: DataFrame) -> None:
        """Upsert a batch of chart and lab readings. A reading replaces a stored one only if it has higher priority.

        The deduplicated readings are written last, so they change only after the supporting tables are committed.
        """
        if not self._chosen.has(batch_id):
            with scratch_scope(self.spark):
                self._merge(batch_id, readings, admissions)

    def _merge(self, batch_id: int, readings: DataFrame, admissions: DataFrame) -> None:
        affected_ids, batch_charted_ids = _get_affected_admissions(readings)
        self._bedside.write(batch_id, batch_charted_ids)
        charted_ids, pending_labs, stored = run_concurrently(
            self.spark,
            partial(self._bedside.read, matching=affected_ids),
            *(
                partial(table.read, batch_id, affected_ids)
                for table in (self._held, self._chosen)
            ),
        )
        n_charted, n_admissions = run_concurrently(
            self.spark, charted_ids.count, admissions.count
        )
        join_charted = partial(
            lookup, table=charted_ids, keys=["hadm_id"], max_rows=n_charted
        )

        usable_df = filter_usable_readings(readings).select(
            *READING_KEY, *_CHOSEN_READING_COLUMNS
        )
        labs = usable_df.filter(~is_chart())
        self._held.write(
            batch_id,
            join_charted(labs, how="anti"),
            cleared=join_charted(pending_labs, how="semi"),
        )

        eligible_df = usable_df.filter(is_chart()).unionByName(
            join_charted(labs.unionByName(pending_labs), how="semi")
        )
        candidates = first_per_key(
            lookup(
                eligible_df,
                stays_with_outcome_flags(admissions),
                STAY_KEY,
                max_rows=n_admissions,
            ),
            _CELL_KEY,
        )
        self._chosen.write(batch_id, _compute_upserts(candidates, stored, batch_id))


def _deduplicate_stored_readings(stored: DataFrame) -> DataFrame:
    """Keep each key's latest row. Deduplicating by priority works because updates outrank the rows they replace."""
    batch_aggregates = F.min("inserted_batch").alias("inserted_batch"), F.max(
        "updated_batch"
    ).alias("updated_batch")
    return first_per_key(stored, _CELL_KEY, *batch_aggregates)


def _compute_upserts(
    candidates: DataFrame, stored: DataFrame, batch_id: int
) -> DataFrame:
    """Return the candidates that are new or outrank the stored reading. Relies on 'chart' sorting before 'lab'."""
    rank = struct("feed", "row_id")
    stored_ranks = stored.select(
        *_CELL_KEY, rank.alias("stored_rank"), "inserted_batch"
    )
    joined = candidates.join(stored_ranks, list(_CELL_KEY), "left")
    return joined.filter(
        col("stored_rank").isNull() | (rank < col("stored_rank"))
    ).select(
        *_CELL_KEY,
        *_CHOSEN_READING_COLUMNS,
        coalesce("inserted_batch", lit(batch_id)).alias("inserted_batch"),
        lit(batch_id).alias("updated_batch"),
    )


class StayWindowsTable:
    """Labelled windows over a fixed set of items, unscaled and forward-filled within each stay.

    Windows do not depend on other stays, so a load rebuilds only the affected admissions.
    Their earlier readings are read from the table's own buckets, without rescanning the sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        items: Sequence[int],
        window_length: int = WINDOW_LENGTH,
    ):
        self.spark = spark
        self._fill = FillSpec(items, FillScope.FORWARD_IN_STAY)
        self._window_length = window_length
        self._windows = KeyedTable(
            spark, f"{folder}/windows", _WINDOW_SCHEMA, ["hadm_id"]
        )
        self._readings = KeyedTable(
            spark,
            f"{folder}/readings",
            USABLE_READING_SCHEMA,
            ["hadm_id"],
            partial(first_per_key, keys=READING_KEY),
        )
        self._bedside = _charted_admissions_table(spark, folder)

    def read(self) -> DataFrame:
        """Return the current windows, each with the ``load_no`` that built it."""
        return self._windows.read()

    def refresh(self, load_no: int, load_df: DataFrame, admissions: DataFrame) -> None:
        """Ingest a load of chart and lab readings, and rebuild all windows of the affected admissions."""
        if self._windows.has(load_no):
            return
        with scratch_scope(self.spark):
            affected_ids, batch_charted_ids = _get_affected_admissions(load_df)

            def upsert_and_read(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
                table.write(load_no, table.combine(incoming_df))
                return table.read(matching=affected_ids)

            charted_ids, readings = run_concurrently(
                self.spark,
                partial(upsert_and_read, self._bedside, batch_charted_ids),
                partial(
                    upsert_and_read,
                    self._readings,
                    filter_usable_readings(filter_by_items(load_df, self._fill.items)),
                ),
            )
            timeline = Timeline.of(Cohort.of(admissions, charted_ids).series(readings))
            windows = build_sliding_windows(
                timeline, self._fill, self._window_length
            ).filter(has_label())
            self._windows.write(
                load_no,
                windows.withColumn("load_no", lit(load_no)),
                cleared=affected_ids,
            )
