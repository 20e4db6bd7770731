"""Jobs that validate, ingest and cache the delivered CSV extracts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from staycast.errors import DeliveryError
from staycast.functions.csv_fields import is_blank
from staycast.io.scratch import materialize
from staycast.io.small_tables import create_local_dataframe
from staycast.io.versions import VersionStore
from staycast.schema import SOURCE_FILES
from staycast.session import run_concurrently
from staycast.sources.cache import LoadedSource, open_cache, load_sources
from staycast.sources.extracts import (
    IngestedTables,
    check_headers,
    resolve_csv_folder,
    extract_file_headers,
    ingest_files,
    is_archive,
    read_lines,
)
from staycast.sources.hospital import Hospital, open_hospital, within_cap
from staycast.sources.listing import Listing
from staycast.sources.tables import read_table

ROW_CAPS = (1_000, 1_000_000)

_TIME_COLUMN = {
    "chartevents": "charttime",
    "labevents": "charttime",
    "admissions": "admittime",
    "patients": "dob",
}


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered or archived file's header for its required columns before ingestion."""
    if is_archive(spark, data_dir):
        lines = read_table(spark, data_dir, "extract_lines")
        non_blank_lines = lines.filter(
            col("file_name").isin(*SOURCE_FILES.values()) & ~is_blank(col("line_text"))
        )
        headers = non_blank_lines.groupBy("folder", "file_name").agg(
            min_by("line_text", "line_id").alias("header"),
            (count("*") - 1).alias("n_records"),
        )
    else:
        headers = _read_headers(spark, Listing.of(spark, data_dir))
    header_checks = check_headers(headers)
    return header_checks.select(
        "folder",
        "file_name",
        "matched_columns",
        "missing_columns",
        "accepted",
        "n_records",
    )


def _read_headers(spark: SparkSession, listing: Listing) -> DataFrame:
    return extract_file_headers(
        read_lines(spark.read, listing.source_paths()), listing.data_dir
    )


def inspect_deliveries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the status of every required or present file, and whether each delivery is ready to load.

    A file is 'stray' if its name matches no source; otherwise 'missing', 'empty', 'refused' (invalid header) or 'ok'.
    With ``strict``, raise ``DeliveryError`` listing each missing file and column unless all deliveries are ready.
    """
    listing = Listing.of(spark, resolve_csv_folder(spark, data_dir))
    required = {
        (folder, name)
        for folder in listing.deliveries
        for name in SOURCE_FILES.values()
    }
    present = {file[:2] for file in listing.files}
    files_by_status = {
        "stray": present - required,
        "missing": required - present,
        "empty": required & present,
    }
    default_statuses = [
        (*file, status) for status, files in files_by_status.items() for file in files
    ]
    inventory = create_local_dataframe(
        spark, default_statuses, "folder string, file_name string, unread string"
    )
    header_checks = inventory.join(
        check_headers(_read_headers(spark, listing)), ["folder", "file_name"], "left"
    )
    status = (
        when(col("accepted"), "ok")
        .when(~col("accepted"), "refused")
        .otherwise(col("unread"))
    )
    report = header_checks.select(
        "folder",
        "file_name",
        status.alias("status"),
        coalesce("missing_columns", array()).alias("missing_columns"),
        (
            count_if("accepted").over(Window.partitionBy("folder")) == len(SOURCE_FILES)
        ).alias("folder_ready"),
    )
    if strict:
        report = materialize(report, "deliveries")
        failures = sorted(report.filter(~col("status").isin("ok", "stray")).collect())
        if failures or not required:
            raise DeliveryError(
                "; ".join(map(_format_file_error, failures))
                or f"{data_dir} holds no delivery"
            )
    return report


def _format_file_error(file: Row) -> str:
    columns = ", ".join(file.missing_columns)
    reason = f"lacks the required column {columns}" if columns else f"is {file.status}"
    return f"{file.folder or '.'}/{file.file_name} {reason}"


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, multi_line: bool
) -> IngestedTables:
    with VersionStore(spark, out_dir).create() as path:
        ingest_files(
            spark,
            Listing.of(spark, resolve_csv_folder(spark, data_dir)),
            path,
            multi_line=multi_line,
        )
    return IngestedTables(spark, [path])


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Validate the CSV extracts, write one typed table per source, and return their records.

    Columns are resolved from each file's header. Files missing a required column are listed in ``headers``, files with
    unrecognised names in ``stray_files``, and malformed records are quarantined. None of these fail the job. With
    ``multi_line``, quoted fields may contain line breaks; otherwise such lines are treated as malformed.
    """
    return _ingest(spark, data_dir, out_dir, multi_line).records()


def rejected_extract_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Ingest the CSV extracts and return records quarantined for bad quoting, IDs or timestamps, or extra fields."""
    return _ingest(spark, data_dir, out_dir, multi_line).rejected_records()


def cached_extracts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Warm and verify the cache by loading every source twice and summarising each load."""
    csv_dir, cache_dir = (
        resolve_csv_folder(spark, data_dir),
        open_cache(spark, cache_dir).folder,
    )
    summaries = [
        _describe_load(source, load_no, loaded)
        for load_no in (1, 2)
        for source, loaded in load_sources(spark, csv_dir, cache_dir).items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def _describe_load(source: str, load_no: int, loaded: LoadedSource) -> DataFrame:
    return loaded.rows.agg(
        lit(SOURCE_FILES[source]).alias("file_name"),
        lit(load_no).alias("load_no"),
        lit(loaded.from_cache).alias("from_cache"),
        count("*").alias("n_rows"),
        count_distinct("subject_id").alias("n_patients"),
        F.min(_TIME_COLUMN[source]).alias("min_time"),
        F.max(_TIME_COLUMN[source]).alias("max_time"),
    )


def capped_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    row_caps: tuple[int, ...] = ROW_CAPS,
) -> DataFrame:
    """Write the first rows of each source for trial runs, and report what each row cap excludes.

    Retained rows are written to ``first_<cap>/<source>.parquet``. Any job can use ``first_<cap>`` as its ``data_dir``.
    """
    hospital = open_hospital(spark, data_dir)
    with VersionStore(spark, out_dir).create() as path:
        tasks = [
            partial(_cap_source, hospital, source, row_caps, path)
            for source in SOURCE_FILES
        ]
        flagged_sources = run_concurrently(spark, *tasks)
    is_kept = col("kept")
    has_subject_id = col("subject_id").isNotNull()
    per_patient = (
        reduce(DataFrame.unionByName, flagged_sources)
        .groupBy("source", "row_cap", "subject_id")
        .agg(
            count_if(is_kept).alias("kept_rows"),
            count_if(~is_kept).alias("cut_rows"),
            F.max(when(is_kept, col("row_id"))).alias("last_kept"),
        )
    )
    is_patient_kept = has_subject_id & (col("kept_rows") > 0)
    return per_patient.groupBy("source", "row_cap").agg(
        F.sum("kept_rows").alias("n_kept"),
        F.sum("cut_rows").alias("n_cut"),
        F.max("last_kept").alias("last_row_id"),
        count_if(is_patient_kept).alias("n_patients_kept"),
        count_if(is_patient_kept & (col("cut_rows") > 0)).alias("n_patients_truncated"),
    )


def _cap_source(
    hospital: Hospital, source: str, row_caps: tuple[int, ...], path: str
) -> DataFrame:
    """Write the rows within each cap, and return every row once per cap with a ``kept`` flag."""
    table = hospital.table(source)
    n_rows, cap_flags = table.count(), []
    for cap in row_caps:
        is_kept = within_cap(table, n_rows, cap)
        table.filter(is_kept).write.parquet(f"{path}/first_{cap}/{source}.parquet")
        cap_flags.append(
            struct(lit(cap).cast("bigint").alias("row_cap"), is_kept.alias("kept"))
        )
    flagged_rows = table.select("row_id", "subject_id", inline(array(cap_flags)))
    # Add a placeholder row per cap so that an empty source still appears in the report.
    placeholders = create_local_dataframe(
        table.sparkSession, [(cap,) for cap in row_caps], "row_cap bigint"
    )
    return flagged_rows.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "source", lit(source)
    )
