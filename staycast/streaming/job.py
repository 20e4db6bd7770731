"""Shared streaming infrastructure: file sources with explicit schemas, checkpointing and historical replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from staycast.functions.times import timestamp_ntz_literal
from staycast.io import files
from staycast.io.scratch import scratch_folder
from staycast.operators.readings import union_feeds
from staycast.schema import TABLE_SCHEMAS, to_ddl
from staycast.session import run_concurrently
from staycast.sources.tables import read_table

# The column in each table that records when a row became available.
_ARRIVAL_TIME_COLUMNS = {
    "chartevents": "storetime",
    "labevents": "storetime",
    "admissions": "dischtime",
    "forecasts": "scored_at",
    "epoch_log": "logged_at",
}


class StreamJob(ABC):
    """Base class for jobs that stream files from ``landing_dir`` and store checkpoints and results in ``state_dir``.

    After a restart, Spark retries an uncommitted micro-batch with the same batch ID. The output tables
    skip batch IDs they have already committed, which gives exactly-once semantics.
    """

    tables: tuple[str, ...] = ("chartevents", "labevents")
    # Whether store() reads its micro-batch more than once, in which case the batch is persisted during the call.
    rereads_batches = False

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_dir = state_dir

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query from its checkpoint, passing keyword arguments to ``DataStreamWriter.trigger``."""
        process_batch = self._store_cached if self.rereads_batches else self.store
        writer = (
            self.stream().writeStream.outputMode("update").foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.state_dir}/progress"
        )

    def _store_cached(self, rows: DataFrame, batch_id: int) -> None:
        try:
            self.store(rows.persist(), batch_id)
        finally:
            rows.unpersist()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def reader(self) -> DataStreamReader:
        """Return a stream reader that accepts files of any age.

        By default Spark skips files a week older than the newest, but a moved file keeps its modification time.
        """
        return self.spark.readStream.option("maxFileAge", "36500d")

    def landed(self, table: str) -> DataFrame:
        """Read the Parquet files in ``<landing_dir>/<table>`` as a stream."""
        table_dir = f"{self.landing_dir}/{table}"
        files.make_folder(self.spark, table_dir)
        return self.reader().schema(to_ddl(TABLE_SCHEMAS[table])).parquet(table_dir)

    def landed_readings(self) -> DataFrame:
        """Return the union of the chart and lab streams."""
        return union_feeds(self.landed("chartevents"), self.landed("labevents"))


def replay(
    job_factory: Callable[[SparkSession, str, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    """Backfill a streaming job from stored tables and return its result.

    Rows are written unchanged in two deliveries, split at the median arrival time, and the stream is
    restarted between them. A live job can resume from the ``landing`` and ``state`` directories in ``out_dir``.
    """
    job = job_factory(spark, *replay_folders(spark, out_dir))
    history = {table: read_table(spark, data_dir, table) for table in job.tables}
    main_table = job.tables[0]
    median = (
        history[main_table]
        .agg(
            percentile_approx(_ARRIVAL_TIME_COLUMNS[main_table], 0.5, 100).cast(
                "string"
            )
        )
        .first()[0]
    )

    def is_early(table: str) -> Column:
        return (
            col(_ARRIVAL_TIME_COLUMNS[table]) < timestamp_ntz_literal(median)
        ).eqNullSafe(True)

    def write_delivery(table: str, early: bool) -> None:
        history[table].filter(is_early(table) == early).write.mode("append").parquet(
            f"{job.landing_dir}/{table}"
        )

    for early in (True, False):
        run_concurrently(
            spark, *(partial(write_delivery, table, early) for table in job.tables)
        )
        job.catch_up()
    return job.result()


def replay_folders(spark: SparkSession, out_dir: str | None) -> tuple[str, str]:
    """Return the landing and state directories for a replay.

    Raises if the landing directory already exists, because a second replay would duplicate the data.
    """
    root = out_dir or scratch_folder(spark, "stream")
    if files.exists(spark, f"{root}/landing"):
        raise FileExistsError(
            f"{root} already holds a stream; run its job on it, or replay into a new folder"
        )
    return f"{root}/landing", f"{root}/state"
