"""Cache typed source tables so that CSV files are parsed and validated only when they change."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from staycast.io import files
from staycast.io.versions import VersionStore
from staycast.schema import SOURCE_FILES
from staycast.sources.extracts import (
    IngestedTables,
    is_multiline_enabled,
    ingest_files,
    locate_files,
    get_time_format,
)
from staycast.sources.listing import Listing

log = logging.getLogger(__name__)

CACHE_SETTING = "spark.staycast.cacheDir"
_MANIFEST = "fingerprints.json"
_NO_FILES = "no files"


@dataclass(frozen=True)
class LoadedSource:
    """A source's typed rows, its header validation results, and whether it was a cache hit."""

    rows: DataFrame
    headers: DataFrame
    from_cache: bool


def open_cache(spark: SparkSession, cache_dir: str | None) -> VersionStore:
    """Open the cache in ``cache_dir``, falling back to ``spark.staycast.cacheDir`` and then to a new directory."""
    return VersionStore(spark, cache_dir or spark.conf.get(CACHE_SETTING, None))


def load_sources(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> dict[str, LoadedSource]:
    """Load the four sources, ingesting those without a committed cache entry in a single pass."""
    cache = open_cache(spark, cache_dir)
    listing = Listing.of(spark, data_dir)
    fingerprints = _compute_fingerprints(spark, listing)
    entry_paths = _find_entries(cache, fingerprints)
    cache_misses = {
        source: fingerprint
        for source, fingerprint in fingerprints.items()
        if source not in entry_paths
    }
    if cache_misses:
        log.info(
            "Reading %s from the CSV files in %s", ", ".join(cache_misses), data_dir
        )
        with cache.create() as path:
            ingest_files(spark, listing, path, cache_misses)
            files.write_bytes(
                spark, f"{path}/{_MANIFEST}", json.dumps(cache_misses).encode()
            )
        entry_paths |= dict.fromkeys(cache_misses, path)

    def load_source(source: str) -> LoadedSource:
        tables = IngestedTables(spark, [entry_paths[source]])
        headers = tables.headers().filter(col("file_name") == SOURCE_FILES[source])
        return LoadedSource(
            tables.source(source), headers, from_cache=source not in cache_misses
        )

    return {source: load_source(source) for source in SOURCE_FILES}


def _compute_fingerprints(spark: SparkSession, listing: Listing) -> dict[str, str]:
    """Hash each source's file paths, sizes, modification times and read options, without opening any file."""
    files_df = spark.read.format("binaryFile").load(
        listing.source_paths(), recursiveFileLookup=True
    )
    metadata_df = files_df.select(
        col("_metadata.file_path").alias("path"), "length", "modificationTime"
    )
    options = lit(repr((get_time_format(spark), is_multiline_enabled(spark))))
    digest = F.hex(bit_xor(xxhash64(*metadata_df.columns, options)))
    digests = dict(
        locate_files(metadata_df, listing.data_dir)
        .groupBy("file_name")
        .agg(digest)
        .collect()
    )
    return {
        source: digests.get(file_name, _NO_FILES)
        for source, file_name in SOURCE_FILES.items()
    }


def _find_entries(cache: VersionStore, fingerprints: dict[str, str]) -> dict[str, str]:
    """Return the path of the latest committed cache entry that matches each source's fingerprint, if any."""
    hits = {}
    for path in reversed(cache.finished().values()):
        manifest = json.loads(files.read_bytes(cache.spark, f"{path}/{_MANIFEST}"))
        hits = {
            source: path
            for source, fingerprint in manifest.items()
            if fingerprints[source] == fingerprint
        } | hits
        if len(hits) == len(fingerprints):
            break
    return hits
