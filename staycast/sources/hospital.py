"""Load the four hospital tables from Parquet, CSV extracts or an archive."""

import logging
from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from staycast.errors import MissingColumnError
from staycast.io import files
from staycast.operators.cohort import Cohort
from staycast.operators.ordering import among_first
from staycast.operators.readings import union_feeds, filter_by_items
from staycast.schema import SOURCE_FILES
from staycast.session import run_concurrently
from staycast.sources.cache import load_sources
from staycast.sources.extracts import resolve_csv_folder
from staycast.sources.tables import conform_to_schema, read_table

log = logging.getLogger(__name__)


class Hospital:
    """Lazily loaded tables of bedside readings, lab results, admissions and patients."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @property
    def chartevents(self) -> DataFrame:
        """Readings entered at the bedside."""
        return self.table("chartevents")

    @property
    def labevents(self) -> DataFrame:
        """Laboratory results."""
        return self.table("labevents")

    @property
    def admissions(self) -> DataFrame:
        """Admission records, typically one row per stay."""
        return self.table("admissions")

    @property
    def patients(self) -> DataFrame:
        """Patient records, typically one row per patient."""
        return self.table("patients")

    @cached_property
    def readings(self) -> DataFrame:
        """The union of the chart and lab feeds."""
        return union_feeds(self.chartevents, self.labevents)

    @cached_property
    def cohort(self) -> Cohort:
        """The stays whose readings are used to build time series."""
        return Cohort.of(self.admissions, self.chartevents)

    def first_readings(self, items: Sequence[int] | None = None) -> DataFrame:
        """Return the cohort's deduplicated readings, optionally filtered to ``items``."""
        return self.cohort.first_readings(
            self.readings if items is None else filter_by_items(self.readings, items)
        )

    def series(self, items: Sequence[int] | None = None) -> DataFrame:
        """Return the readings from :meth:`first_readings`, grouped into one row per time step."""
        return self.cohort.series(
            self.readings if items is None else filter_by_items(self.readings, items)
        )

    def instants(self) -> DataFrame:
        """Return the time steps of the cohort's series, without reading values."""
        return self.cohort.instants(self.readings)

    def capped(self, row_limit: int) -> "Hospital":
        """Return a copy with each table limited to its first ``row_limit`` rows, for a trial run."""

        def load_limited_table(source: str) -> DataFrame:
            table = self.table(source)
            return table.filter(within_cap(table, table.count(), row_limit))

        return Hospital(load_limited_table)


def within_cap(table: DataFrame, n_rows: int, row_limit: int) -> Column:
    """Return a predicate that selects the first ``row_limit`` rows in file order."""
    return among_first(table, n_rows, [col("row_id")], row_limit)


def open_hospital(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> Hospital:
    """Open the Parquet tables in ``data_dir`` or, if there are none, load its CSV extracts through the cache.

    Accessing a source that has no table, or no accepted file, raises an error.
    """
    if any(
        files.exists(spark, f"{data_dir}/{source}.parquet") for source in SOURCE_FILES
    ):
        return Hospital(partial(read_table, spark, data_dir))
    sources = load_sources(spark, data_dir, cache_dir)

    def load_table(source: str) -> DataFrame:
        _require_accepted_file(sources[source].headers, SOURCE_FILES[source], data_dir)
        return conform_to_schema(sources[source].rows, source)

    return Hospital(load_table)


def open_checked_hospital(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> Hospital:
    """Open all four tables eagerly so that a long job fails fast on a missing source or column."""
    hospital = open_hospital(spark, data_dir, cache_dir)
    run_concurrently(
        spark, *(partial(hospital.table, source) for source in SOURCE_FILES)
    )
    return hospital


def open_archived_hospital(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> Hospital:
    """Open the tables archived in ``extract_lines``. Archives may be partial, so a missing source loads as empty."""
    sources = load_sources(spark, resolve_csv_folder(spark, data_dir), cache_dir)
    return Hospital(lambda source: conform_to_schema(sources[source].rows, source))


def _require_accepted_file(headers: DataFrame, file_name: str, data_dir: str) -> None:
    """Raise if no file was accepted or a file directly in ``data_dir`` was rejected. Warn about other rejections."""
    first_rejected = F.min(when(~col("accepted"), struct("folder", "missing_columns")))
    n_accepted, rejected_file = headers.agg(
        count_if("accepted"), first_rejected
    ).first()
    if rejected_file:
        message = f"{file_name} lacks the required column {', '.join(rejected_file.missing_columns)}"
        if not (n_accepted and rejected_file.folder):
            raise MissingColumnError(message)
        log.warning(
            "Skipping refused files, the first of them in %s: %s",
            rejected_file.folder,
            message,
        )
    elif not n_accepted:
        raise FileNotFoundError(
            f"{data_dir} has no hospital table, and no file named {file_name} with a header"
        )
