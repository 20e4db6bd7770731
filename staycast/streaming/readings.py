"""Streaming jobs for the bedside and lab feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct

from staycast.functions.numbers import to_number
from staycast.functions.times import hours_between
from staycast.models.model import Model
from staycast.models.store import open_checkpoint
from staycast.operators.keyed_table import KeyedTable
from staycast.operators.latest import build_latest_windows, recent_readings
from staycast.operators.readings import (
    USABLE_READING_SCHEMA,
    first_per_key,
    is_chart,
    filter_by_items,
    filter_usable_readings,
)
from staycast.schema import READING_KEY, STAY_KEY
from staycast.streaming.job import StreamJob, replay

_STAY = "subject_id bigint, hadm_id bigint"


class FirstReadingsStream(StreamJob):
    """Deduplicates readings by stay, timestamp and item, and counts the input readings per key.

    There are about as many keys as readings, too many for Spark's state store. Instead, each micro-batch
    is deduplicated independently, and the table merges the batches using the same rule.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        super().__init__(spark, landing_dir, state_dir)
        schema = f"{USABLE_READING_SCHEMA}, n_readings bigint"
        self.table = KeyedTable(
            spark, f"{state_dir}/first_readings", schema, READING_KEY, self._reduce
        )

    def stream(self) -> DataFrame:
        return filter_usable_readings(self.landed_readings()).withColumn(
            "n_readings", lit(1)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, self._reduce(rows))

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _reduce(readings: DataFrame) -> DataFrame:
        return first_per_key(
            readings, READING_KEY, F.sum("n_readings").alias("n_readings")
        )


class FeatureRangesStream(StreamJob):
    """Maintains each item's value range and counts in a streaming aggregation with one state row per item."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        super().__init__(spark, landing_dir, state_dir)
        schema = (
            "itemid bigint, n_rows bigint, n_numeric bigint, "
            "range_min double, range_max double, last_charttime timestamp_ntz"
        )
        self.table = KeyedTable(spark, f"{state_dir}/ranges", schema, ["itemid"])

    def stream(self) -> DataFrame:
        readings = self.landed_readings().filter(col("itemid").isNotNull())
        return (
            readings.withColumn("value_num", to_number(col("value")))
            .groupBy("itemid")
            .agg(
                count("*").alias("n_rows"),
                count("value_num").alias("n_numeric"),
                F.min("value_num").alias("range_min"),
                F.max("value_num").alias("range_max"),
                F.max("charttime").alias("last_charttime"),
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        _store_aggregate(self.table, rows, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestFeaturesStream(StreamJob):
    """Maintains the latest value per stay and item in a streaming aggregation."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        super().__init__(spark, landing_dir, state_dir)
        schema = f"{_STAY}, itemid bigint, charttime timestamp_ntz, value_num double"
        self.table = KeyedTable(
            spark, f"{state_dir}/latest", schema, [*STAY_KEY, "itemid"]
        )

    def stream(self) -> DataFrame:
        # The max of this struct is the latest reading. Ties go to the bedside feed, then the lowest row id.
        sort_key = struct("charttime", is_chart(), bitwise_not("row_id"), "value_num")
        latest = (
            filter_usable_readings(self.landed_readings())
            .groupBy(*STAY_KEY, "itemid")
            .agg(F.max(sort_key).alias("latest"))
        )
        return latest.select(
            *STAY_KEY, "itemid", "latest.charttime", "latest.value_num"
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        _store_aggregate(self.table, rows, batch_id)

    def result(self) -> DataFrame:
        """Return the latest values, computing ages at read time so one update does not rewrite the whole stay."""
        latest = self.table.read().withColumn(
            "freshest", F.max("charttime").over(Window.partitionBy(*STAY_KEY))
        )
        return latest.withColumn(
            "age_hours", hours_between("charttime", "freshest")
        ).drop("freshest")


def _store_aggregate(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch of updated aggregates into the table.

    An already written batch is still run against a no-op sink, because Spark must compute it to commit its state.
    """
    if table.has(batch_id):
        updates.write.format("noop").mode("append").save()
    else:
        table.write(batch_id, updates)


class StayPredictionsStream(StreamJob):
    """Maintains a forecast for every stay, rescoring only the stays present in each micro-batch.

    For each stay, only the readings that can still affect the latest window are retained.
    """

    rereads_batches = True

    def __init__(
        self, spark: SparkSession, landing_dir: str, state_dir: str, model: Model
    ):
        super().__init__(spark, landing_dir, state_dir)
        self.model = model
        schema = f"{_STAY}, window_start timestamp_ntz, window_end timestamp_ntz, predicted_hours double"
        self.forecasts = KeyedTable(spark, f"{state_dir}/forecasts", schema, STAY_KEY)
        self.recent = KeyedTable(
            spark, f"{state_dir}/recent_readings", USABLE_READING_SCHEMA, STAY_KEY
        )

    def stream(self) -> DataFrame:
        return filter_usable_readings(
            filter_by_items(self.landed_readings(), self.model.ranges.items)
        ).drop("storetime")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        window_length = self.model.window_length
        previous_readings = self.recent.read(
            before=batch_id, matching=rows.select(*STAY_KEY).distinct()
        )
        deduplicated = first_per_key(rows.unionByName(previous_readings), READING_KEY)
        windows = build_latest_windows(
            self.recent.write(batch_id, recent_readings(deduplicated, window_length)),
            self.model.ranges,
            window_length,
        )
        self.forecasts.write(batch_id, self.model.score(windows))

    def result(self) -> DataFrame:
        return self.forecasts.read()


def stream_first_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both feeds as streams and return the readings deduplicated by stay, timestamp and item."""
    return replay(FirstReadingsStream, spark, data_dir, out_dir)


def stream_feature_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both feeds as streams and return each item's scaling range and count of usable values."""
    return replay(FeatureRangesStream, spark, data_dir, out_dir)


def stream_latest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay both feeds as streams and return the latest value and its age per stay and item."""
    return replay(LatestFeaturesStream, spark, data_dir, out_dir)


def stream_stay_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay both feeds as streams and return a forecast of the remaining hours for every stay."""
    model = Model.of_checkpoint(open_checkpoint(spark, model_dir or data_dir))
    return replay(partial(StayPredictionsStream, model=model), spark, data_dir, out_dir)
