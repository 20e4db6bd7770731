"""Jobs that load tables incrementally, processing batches of readings in arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from staycast.functions.times import timestamp_ntz_literal
from staycast.io.scratch import scratch_folder
from staycast.models.store import checkpoint_items
from staycast.operators.upkeep import FirstReadingsTable, StayWindowsTable
from staycast.sources.hospital import open_hospital


def _delivery_number(cutoffs: tuple[str, ...], undated: int) -> Column:
    """Return a reading's 1-based batch number, where each ``storetime`` cutoff starts a new batch."""
    cutoff_flags = [
        (col("storetime") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    ]
    return coalesce(sum(cutoff_flags, lit(1)), lit(undated))


def upsert_first_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: tuple[str, ...] = ("2131-07-01", "2131-12-01"),
    batches: tuple[int, ...] = (1, 2, 2, 3),
) -> DataFrame:
    """Upsert batches, including late-arriving rows, into the deduplicated readings table and return the table.

    ``batches`` lists batch numbers in arrival order; replaying a batch is a no-op. Readings
    with a null ``storetime`` are assigned to the last batch.
    """
    hospital = open_hospital(spark, data_dir)
    table = FirstReadingsTable(
        spark, out_dir or scratch_folder(spark, "first-readings")
    )
    batch_col = _delivery_number(cutoffs, undated=len(cutoffs) + 1)
    for batch in batches:
        table.merge(
            batch, hospital.readings.filter(batch_col == batch), hospital.admissions
        )
    return table.read()


def refresh_stay_windows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    cutoffs: tuple[str, ...] = ("2131-12-01",),
) -> DataFrame:
    """Incrementally refresh the stored windows for a checkpoint's items, rebuilding only the stays each load affects.

    Readings with a null ``storetime`` are assigned to the first load. Loads already applied to ``out_dir`` are skipped.
    """
    hospital = open_hospital(spark, data_dir)
    items = checkpoint_items(spark, model_dir or data_dir)
    table = StayWindowsTable(
        spark, out_dir or scratch_folder(spark, "stay-windows"), items
    )
    load_col = _delivery_number(cutoffs, undated=1)
    for load_no in range(1, len(cutoffs) + 2):
        table.refresh(
            load_no, hospital.readings.filter(load_col == load_no), hospital.admissions
        )
    return table.read()
