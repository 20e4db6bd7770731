"""Streaming ingestion of CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from staycast.io import files
from staycast.io.versions import VersionStore
from staycast.sources.extracts import (
    IngestedTables,
    ingest_lines,
    read_lines,
    unpack_lines,
)
from staycast.sources.tables import read_table
from staycast.streaming.job import StreamJob, replay_folders


class ExtractStream(StreamJob):
    """Ingests each CSV file in the landing directory into the typed tables, exactly once.

    Files must arrive atomically: stage them elsewhere, or in a directory whose name starts with "_" or "." (which
    the stream ignores), then move them in. Rejected files and records are recorded and do not fail the stream.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str):
        super().__init__(spark, landing_dir, state_dir)
        self.batches = VersionStore(spark, f"{state_dir}/tables")

    def stream(self) -> DataFrame:
        files.make_folder(self.spark, self.landing_dir)
        return read_lines(self.reader(), self.landing_dir)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        if not self.batches.has(batch_id):
            with self.batches.create(batch_id) as path:
                ingest_lines(rows, self.landing_dir, path)

    def ingested(self) -> IngestedTables:
        """Return the typed tables, quarantined records and rejected files of all committed batches."""
        return IngestedTables(self.spark, self.batches.finished().values())

    def result(self) -> DataFrame:
        return self.ingested().records()


def stream_ingest_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archived CSV files into a landing directory and return the stream's typed records.

    The files are split arbitrarily into two deliveries, and the stream is restarted between them.
    """
    job = ExtractStream(spark, *replay_folders(spark, out_dir))
    lines = read_table(spark, data_dir, "extract_lines")
    in_first_delivery = xxhash64("folder", "file_name") < 0
    for delivery_filter in (in_first_delivery, ~in_first_delivery):
        unpack_lines(lines.filter(delivery_filter), job.landing_dir)
        job.catch_up()
    return job.result()
