"""Ingest CSV extracts: validate headers, cast fields and quarantine malformed records.

Each line is one record, unless ``spark.staycast.multiLine`` allows line breaks in quoted fields.
"""

import re
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    first,
    get,
    isnull,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    replace,
    row_number,
    size,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from staycast.functions.constants import constant_map
from staycast.functions.csv_fields import (
    field_text,
    has_broken_quotes,
    is_blank,
    split_fields,
    try_cast_text,
    unquote,
    strip_carriage_return,
)
from staycast.io import files
from staycast.io.scratch import materialize, scratch_folder, scratch_scope
from staycast.io.small_tables import write_small_table
from staycast.operators.joins import lookup
from staycast.schema import SOURCE_COLUMNS, SOURCE_FILES, TABLE_SCHEMAS, to_ddl
from staycast.session import run_concurrently
from staycast.sources.listing import EMPTY_PARTITION, Listing
from staycast.sources.multiline import SPLIT, join_quoted_lines, file_splits_window
from staycast.sources.tables import read_table

MULTI_LINE_SETTING = "spark.staycast.multiLine"
TIME_FORMAT_SETTING = "spark.staycast.timeFormat"

# Data types of the required columns across all sources. The order is consistent with each source's column order.
FIELD_TYPES = {
    name: TABLE_SCHEMAS[source][name]
    for source, names in SOURCE_COLUMNS.items()
    for name in names
}
RECORD_KEY = {"folder": "string", "file_name": "string", "record_no": "bigint"}

_ERROR_SCHEMA = {"reason": "string", "bad_column": "string", "line_text": "string"}
_FILE_SCHEMA = {"folder": "string", "file_name": "string"}
_HEADER_SCHEMA = _FILE_SCHEMA | {
    "missing_columns": "array<string>",
    "accepted": "boolean",
}
_REJECTED_TABLE = "rejected"


def get_time_format(spark: SparkSession) -> str | None:
    """Return the ``spark.staycast.timeFormat`` pattern for non-ISO timestamps, if set."""
    return spark.conf.get(TIME_FORMAT_SETTING, None)


def is_multiline_enabled(spark: SparkSession) -> bool:
    """Return whether ``spark.staycast.multiLine`` is enabled."""
    return spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"


def unpack_lines(extract_lines: DataFrame, data_dir: str) -> None:
    """Restore archived lines as CSV files. Large files are written in parallel as part files."""
    sorted_lines = extract_lines.orderBy("folder", "file_name", "line_id").drop(
        "line_id"
    )
    sorted_lines.write.mode("append").partitionBy("folder", "file_name").text(data_dir)


def is_archive(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` stores its CSV files line by line in an ``extract_lines`` table."""
    return files.exists(spark, f"{data_dir}/extract_lines.parquet")


def resolve_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Return ``data_dir`` or, if it is an ``extract_lines`` archive, a scratch directory of its unpacked CSV files."""
    if not is_archive(spark, data_dir):
        return data_dir
    unpacked_dir = scratch_folder(spark, "extracts")
    unpack_lines(read_table(spark, data_dir, "extract_lines"), unpacked_dir)
    return unpacked_dir


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read raw lines from the source files at ``paths``, tagging each with its ``path`` and ``split_start``."""
    path = col("_metadata.file_path")
    return (
        reader.text(paths, lineSep="\n", recursiveFileLookup=True)
        .filter(reduce(or_, (path.contains(name) for name in SOURCE_FILES.values())))
        .select(
            path.alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )


def extract_file_headers(lines: DataFrame, data_dir: str) -> DataFrame:
    """Return each source file's ``header`` (first non-blank line) and ``n_records`` from :func:`read_lines` output."""
    splits = _aggregate_split_stats(_single_line_records(lines))
    sort_key = struct(length("path"), *SPLIT)
    return (
        locate_files(splits, data_dir)
        .filter(col("file_name") != "")
        .groupBy(*_FILE_SCHEMA)
        .agg(
            min_by("first_line", sort_key).alias("header"),
            (F.sum("n_lines") - 1).alias("n_records"),
        )
    )


def locate_files(rows: DataFrame, data_dir: str) -> DataFrame:
    """Add ``folder`` and ``file_name``, parsed from the ``path`` URI. The name is empty for unrecognized files."""
    root = re.escape(files.absolute_path(rows.sparkSession, data_dir).rstrip("/"))
    name_pattern = "|".join(map(re.escape, SOURCE_FILES.values()))
    path_pattern = rf"\A[^/]*(?://[^/]*)?{root}/(?:(folder=)?(.*)/)?(?:file_name=)?({name_pattern})(?:/part-[^/]*)?\z"
    path = _percent_decode(col("path"))
    prefix, folder, file_name = (
        regexp_extract(path, path_pattern, group) for group in (1, 2, 3)
    )
    folder = (
        when(prefix == "", folder)
        .when(folder == EMPTY_PARTITION, "")
        .otherwise(_percent_decode(folder))
    )
    return rows.withColumns({"folder": folder, "file_name": file_name})


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def check_headers(headers: DataFrame) -> DataFrame:
    """Validate each ``header`` against the required columns for its ``file_name``.

    Each column resolves to its first lowercase match, falling back to uppercase. A byte-order mark is
    ignored. Adds ``n_fields``, the index ``<column>_at`` of each required column, ``matched_columns``,
    ``missing_columns`` and ``accepted``.
    """
    header_names = col("header_names")

    def is_required(name: str) -> Column:
        file_names = [
            file_name
            for source, file_name in SOURCE_FILES.items()
            if name in SOURCE_COLUMNS[source]
        ]
        return col("file_name").isin(file_names)

    def find_index(name: str) -> Column:
        positions = [
            nullifzero(array_position(header_names, variant))
            for variant in (name, name.upper())
        ]
        return when(is_required(name), coalesce(*positions) - 1).cast("int")

    matched = [get(header_names, f"{name}_at") for name in FIELD_TYPES]
    missing = [
        when(is_required(name) & col(f"{name}_at").isNull(), name)
        for name in FIELD_TYPES
    ]
    return (
        headers.withColumn(
            "header_names",
            transform(split_fields(ltrim("header", lit("\ufeff"))), unquote),
        )
        .withColumns(
            {
                "n_fields": size(header_names),
                **{f"{name}_at": find_index(name) for name in FIELD_TYPES},
            }
        )
        .withColumns(
            {
                "matched_columns": array_compact(array(matched)),
                "missing_columns": array_compact(array(missing)),
            }
        )
        .withColumn("accepted", size("missing_columns") == 0)
        .drop("header", "header_names")
    )


def ingest_files(
    spark: SparkSession,
    listing: Listing,
    path: str,
    sources: Iterable[str] = SOURCE_FILES,
    multi_line: bool = False,
) -> None:
    """Run :func:`ingest_lines` on the listed files for ``sources``, and record any unrecognized files."""
    ingest_lines(
        read_lines(spark.read, listing.source_paths(sources)),
        listing.data_dir,
        path,
        multi_line,
    )
    if unrecognized_files := listing.strays():
        write_small_table(
            spark, unrecognized_files, to_ddl(_FILE_SCHEMA), f"{path}/stray_files"
        )


def ingest_lines(
    lines: DataFrame, data_dir: str, path: str, multi_line: bool = False
) -> None:
    """Parse :func:`read_lines` output for complete files and write it under ``path`` for :class:`IngestedTables`.

    Single-line records are numbered without a shuffle. Each gets a sequence number within its input split,
    and a per-split metadata table supplies the header and the count of preceding records.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        if multi_line or is_multiline_enabled(spark):
            serial = monotonically_increasing_id()
            records = join_quoted_lines(
                lines.withColumn("serial", serial),
                partial(locate_files, data_dir=data_dir),
            )
        else:
            records = materialize(_single_line_records(lines), "lines")
        splits = materialize(_build_split_metadata(records, data_dir), "splits").filter(
            col("file_name") != ""
        )
        accepted_splits = splits.filter("accepted").drop(
            "matched_columns", "missing_columns", "accepted", "has_header"
        )
        parsed_df = _parse_records(
            lookup(records, accepted_splits, SPLIT)
        ).sortWithinPartitions("table", "row_id")
        run_concurrently(
            spark,
            lambda: parsed_df.write.partitionBy("table").parquet(f"{path}/records"),
            lambda: splits.filter("has_header")
            .select(*_HEADER_SCHEMA)
            .write.parquet(f"{path}/headers"),
        )


def _single_line_records(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    return lines.filter(~is_blank(text)).withColumns(
        {
            "line_text": strip_carriage_return(text),
            "serial": monotonically_increasing_id(),
        }
    )


def _aggregate_split_stats(records: DataFrame) -> DataFrame:
    return records.groupBy(SPLIT).agg(
        count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        min_by("line_text", "serial").alias("first_line"),
    )


def _build_split_metadata(records: DataFrame, data_dir: str) -> DataFrame:
    """Return each split's validated file header and the offsets from ``serial`` to ``record_no`` and ``row_id``."""
    splits = _aggregate_split_stats(records)
    file_window = file_splits_window()
    source_window = Window.partitionBy("file_name").orderBy(
        "folder", length("path"), *SPLIT
    )
    next_serial = col("first_serial") + col("n_lines")
    metadata_df = locate_files(splits, data_dir).select(
        "path",
        "split_start",
        "folder",
        "file_name",
        (F.sum("n_lines").over(source_window) - next_serial).alias("row_id_shift"),
        (F.sum("n_lines").over(file_window) - next_serial).alias("record_no_shift"),
        (row_number().over(file_window) == 1).alias("has_header"),
        first("first_line").over(file_window).alias("header"),
    )
    return check_headers(metadata_df)


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into typed fields, and add its rejection reason, if any, and its target ``table``."""
    records = lines.withColumns(
        {
            "record_no": col("serial") + col("record_no_shift"),
            "row_id": col("serial") + col("row_id_shift"),
            "fields": split_fields(col("line_text")),
        }
    ).filter(col("record_no") > 0)
    # Use one array: a column per field would push this stage's generated method past the JVM's compilation size limit.
    texts = transform(
        array([f"{name}_at" for name in FIELD_TYPES]),
        lambda idx: field_text(get("fields", idx)),
    )
    raw_values = {name: get("texts", idx) for idx, name in enumerate(FIELD_TYPES)}
    time_format = get_time_format(lines.sparkSession)
    typed_values = {
        name: try_cast_text(raw_values[name], dtype, time_format)
        for name, dtype in FIELD_TYPES.items()
    }
    records = records.withColumn("texts", texts).withColumns(typed_values)

    def find_first_invalid(*dtypes: str) -> Column:
        names = [name for name, dtype in FIELD_TYPES.items() if dtype in dtypes]
        return coalesce(
            *(when(raw_values[name].isNotNull() & isnull(name), name) for name in names)
        )

    has_extra_fields = size("fields") > col("n_fields")
    bad_number_column = find_first_invalid("bigint", "int")
    bad_time_column = find_first_invalid("timestamp_ntz")
    reason = (
        when(has_broken_quotes(col("line_text")), "broken_quotes")
        .when(has_extra_fields, "surplus_fields")
        .when(bad_number_column.isNotNull(), "bad_number")
        .when(bad_time_column.isNotNull(), "bad_time")
    )
    is_rejected = col("reason").isNotNull()
    source_by_file = constant_map(
        {file_name: source for source, file_name in SOURCE_FILES.items()},
        "string",
        "string",
    )
    return records.withColumn("reason", reason).select(
        *RECORD_KEY,
        "row_id",
        *FIELD_TYPES,
        "reason",
        when(
            col("reason").startswith("bad_"),
            coalesce(bad_number_column, bad_time_column),
        ).alias("bad_column"),
        when(is_rejected, col("line_text")).alias("line_text"),
        when(is_rejected, _REJECTED_TABLE)
        .otherwise(source_by_file[col("file_name")])
        .alias("table"),
    )


class IngestedTables:
    """Reader for the tables written by one or more calls to :func:`ingest_lines`."""

    def __init__(self, spark: SparkSession, paths: Iterable[str]):
        self.spark = spark
        self.paths = list(paths)

    def source(self, source: str) -> DataFrame:
        """Return a source's required columns. Within one ingestion run, ``row_id`` increases by folder, then record."""
        schema = {
            "row_id": "bigint",
            **{name: FIELD_TYPES[name] for name in SOURCE_COLUMNS[source]},
        }
        return self._scan([f"records/table={source}"], schema)

    def records(self) -> DataFrame:
        """Return the valid records of all sources, with nulls in columns that a source does not have."""
        return self._scan(
            [f"records/table={source}" for source in SOURCE_FILES],
            RECORD_KEY | FIELD_TYPES,
        )

    def rejected_records(self) -> DataFrame:
        """Return the quarantined records with their raw text and rejection reason."""
        return self._scan(
            [f"records/table={_REJECTED_TABLE}"], RECORD_KEY | _ERROR_SCHEMA
        )

    def headers(self) -> DataFrame:
        """Return ``missing_columns`` and the ``accepted`` flag for every file that has a header."""
        return self._scan(["headers"], _HEADER_SCHEMA)

    def stray_files(self) -> DataFrame:
        """Return the files that were skipped because their names match no source."""
        return self._scan(["stray_files"], _FILE_SCHEMA)

    def refused_files(self) -> DataFrame:
        """Return the files rejected by header validation, with their missing required columns."""
        return self.headers().filter(~col("accepted")).drop("accepted")

    def _scan(self, tables: Sequence[str], schema: dict[str, str]) -> DataFrame:
        table_dirs = [f"{path}/{table}" for path in self.paths for table in tables]
        existing_dirs = [
            table_dir for table_dir in table_dirs if files.exists(self.spark, table_dir)
        ]
        return self.spark.read.schema(to_ddl(schema)).parquet(*existing_dirs)
