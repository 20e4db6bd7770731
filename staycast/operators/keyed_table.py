"""A keyed Parquet table that is updated by numbered batches of upserts."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from staycast.io import files
from staycast.io.versions import VersionStore
from staycast.operators.joins import lookup

BUCKETS_SETTING = "spark.staycast.tableBuckets"
_DEFAULT_BUCKETS = 16
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class _Manifest:
    """A snapshot of the table after a batch. Paths are relative to the table's ``parts`` folder.

    ``buckets`` lists each bucket's parts, oldest first, as [path, compaction level]. ``changes`` lists the parts that
    hold this batch's changes, and ``batches`` all committed batch IDs as inclusive [first, last] ranges.
    """

    buckets: list[list[list]]
    changes: list[str] = field(default_factory=list)
    batches: list[list[int]] = field(default_factory=list)

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.batches)

    def batches_with(self, batch_id: int) -> list[list[int]]:
        if self.has(batch_id - 1):
            return [*self.batches[:-1], [self.batches[-1][0], batch_id]]
        return [*self.batches, [batch_id, batch_id]]

    def paths(self) -> set[str]:
        return {*self.changes, *(path for parts in self.buckets for path, _ in parts)}


class KeyedTable:
    """A merge-on-read table in which each batch stores only its changes, bucketed by a hash of the first key.

    Batches are atomic and idempotent, and read and write only the buckets they affect. A batch's rows replace all
    earlier rows with the same ``keys``, unless ``combine`` provides an aggregation that merges them instead. Whenever
    a bucket has ``merge_parts`` parts at the same level they are compacted into one, so a row is rewritten only
    O(log n) times in n batches.

    Snapshots of the last ``keep_batches`` batches remain readable. An instance deletes the files it wrote once no
    retained snapshot references them; :meth:`superseded` lists the obsolete folders left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        merge_parts: int = 8,
        keep_batches: int = 8,
    ):
        if merge_parts < 2 or keep_batches < 2:
            raise ValueError(
                "A table merges at least two parts, and keeps at least two batches so that one can be redone"
            )
        self.spark = spark
        self.versions = VersionStore(spark, folder)
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine
        self.merge_parts = merge_parts
        self.keep_batches = keep_batches
        self._parts_dir = f"{folder}/parts"
        self._own_parts: dict[files.ManagedFolder, set[str]] = {}

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._manifest().has(batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``.

        If ``matching`` is given, the result is semi-joined to it on all of its columns, which must include the first
        key. The scan is then pruned to the matching buckets and to the min/max range of that key.
        """
        buckets = self._manifest(before).buckets
        if matching is None or not any(buckets):
            return self._live(self._current(buckets))
        key = col(self.keys[0])
        bucket_ids, low, high = matching.agg(
            collect_set(self._bucket(len(buckets))), F.min(key), F.max(key)
        ).first()

        def filter_matching(stored_df: DataFrame) -> DataFrame:
            in_range_df = stored_df.filter(key.between(low, high))
            return lookup(in_range_df, matching, matching.columns, "semi").select(
                stored_df.columns
            )

        return self._live(
            self._current([buckets[bucket] for bucket in bucket_ids], filter_matching)
        )

    def write(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Commit a batch unless already committed, and return a scan of its rows, valid while it is retained.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement for them.
        """
        previous = self._manifest()
        if previous.has(batch_id):
            version_path = self.versions.finished().get(batch_id)
            return self._live(
                self._scan(self._load(version_path).changes if version_path else [])
            )
        if previous.batches and batch_id < previous.batches[-1][1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {previous.batches[-1][1]} in {self.versions.folder}"
            )
        changes = self._tagged(df, batch_id)
        if cleared is not None and any(previous.buckets):
            tombstones = self._tagged(cleared.select(*self.keys), batch_id, live=False)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        folder = files.ManagedFolder(self.spark, self._parts_dir, f"b{batch_id}")
        added = self._store(changes, len(previous.buckets), folder, "changes")
        buckets = [
            [*parts, [added[bucket], 0]] if bucket in added else parts
            for bucket, parts in enumerate(previous.buckets)
        ]
        manifest = _Manifest(
            self._merge_due(buckets, folder),
            list(added.values()),
            previous.batches_with(batch_id),
        )
        with self.versions.create(batch_id) as path:
            files.write_bytes(
                self.spark, f"{path}/{_MANIFEST}", json.dumps(asdict(manifest)).encode()
            )
        self._own_parts[folder] = manifest.paths() - previous.paths()
        self._expire_own()
        return self._live(self._scan(manifest.changes))

    def superseded(self) -> list[str]:
        """List the folders that no retained snapshot references. Delete them only while no write is in progress."""
        referenced = {path.partition("/")[0] for path in self._needed_parts()}
        existing = (
            files.list_folder(self.spark, self._parts_dir)
            if files.exists(self.spark, self._parts_dir)
            else {}
        )
        old_manifests = list(self.versions.finished().values())[: -self.keep_batches]
        return old_manifests + [
            f"{self._parts_dir}/{name}" for name in sorted(existing.keys() - referenced)
        ]

    def _manifest(self, before: int | None = None) -> _Manifest:
        if not (latest_path := self.versions.latest()):
            return _Manifest(
                [[]] * int(self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
            )
        manifest = self._load(latest_path)
        if before is None or before > manifest.batches[-1][1]:
            return manifest
        earlier_batches = [
            min(last, before - 1) for first, last in manifest.batches if first < before
        ]
        if not earlier_batches:
            return _Manifest([[]] * len(manifest.buckets))
        if not (version_path := self.versions.finished().get(earlier_batches[-1])):
            raise ValueError(
                f"{self.versions.folder} no longer keeps its state after batch {earlier_batches[-1]}"
            )
        return self._load(version_path)

    def _load(self, version_path: str) -> _Manifest:
        return _Manifest(
            **json.loads(files.read_bytes(self.spark, f"{version_path}/{_MANIFEST}"))
        )

    def _bucket(self, n_buckets: int) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(n_buckets)
        )

    def _store(
        self, df: DataFrame, n_buckets: int, folder: files.ManagedFolder, name: str
    ) -> dict[int, str]:
        """Write one part per non-empty bucket. The rebalance hint lets Spark split a skewed bucket across tasks."""
        bucketed = df.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed.sortWithinPartitions("bucket", self.keys[0]).write.partitionBy(
            "bucket"
        ).parquet(f"{folder.path}/{name}")
        parts = [
            part
            for part in files.list_folder(self.spark, f"{folder.path}/{name}")
            if part.startswith("bucket=")
        ]
        return {
            int(part.removeprefix("bucket=")): f"{folder.name}/{name}/{part}"
            for part in parts
        }

    def _merge_due(
        self, buckets: list[list[list]], folder: files.ManagedFolder
    ) -> list[list[list]]:
        """Compact each bucket's newest ``merge_parts`` parts if they share a level, cascading to higher levels."""
        plan = {}
        for bucket, parts in enumerate(buckets):
            levels = [level for _, level in parts]
            while (
                levels[-self.merge_parts :] == levels[-1:] * self.merge_parts and levels
            ):
                levels[-self.merge_parts :] = [levels[-1] + 1]
                plan[bucket] = len(levels) - 1, levels[-1]
        if not plan:
            return buckets
        merged_df = self._current(
            [buckets[bucket][start:] for bucket, (start, _) in plan.items()]
        )
        needs_tombstones = self._bucket(len(buckets)).isin(
            [bucket for bucket, (start, _) in plan.items() if start]
        )
        compacted = self._store(
            merged_df.filter(col("_live") | needs_tombstones),
            len(buckets),
            folder,
            "merged",
        )
        buckets = list(buckets)
        for bucket, (start, level) in plan.items():
            buckets[bucket] = buckets[bucket][:start] + (
                [[compacted[bucket], level]] if bucket in compacted else []
            )
        return buckets

    def _needed_parts(self) -> set[str]:
        retained_versions = list(self.versions.finished().values())[
            -self.keep_batches :
        ]
        return {
            path
            for version_path in retained_versions
            for path in self._load(version_path).paths()
        }

    def _expire_own(self) -> None:
        if not self.versions.expire_own(self.keep_batches):
            return
        referenced = self._needed_parts()
        for folder, parts in list(self._own_parts.items()):
            if parts & referenced:
                for part in parts - referenced:
                    folder.remove(part.partition("/")[2])
                parts &= referenced
            else:
                folder.remove()
                del self._own_parts[folder]

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _batch bigint, _live boolean")
        return reader.parquet(*(f"{self._parts_dir}/{part}" for part in parts))

    def _current(
        self,
        buckets: list[list[list]],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the given parts of each bucket into their current rows and tombstones."""
        stored_df = row_filter(
            self._scan(path for parts in buckets for path, _ in parts)
        )
        delta_parts = [path for parts in buckets for path, _ in parts[1:]]
        if not delta_parts:
            return stored_df
        if self.combine:
            return self._tagged(self.combine(self._live(stored_df)), None)
        # Look up only the keys changed since each bucket's oldest part, to avoid shuffling the base data.
        latest_batches = (
            self._scan(delta_parts)
            .groupBy(*self.keys)
            .agg(F.max("_batch").alias("_newest"))
        )
        joined = lookup(stored_df, latest_batches, self.keys, "left")
        return joined.filter(
            col("_newest").isNull() | (col("_batch") == col("_newest"))
        ).select(stored_df.columns)

    @staticmethod
    def _tagged(df: DataFrame, batch_id: int | None, live: bool = True) -> DataFrame:
        return df.withColumns(
            {"_batch": lit(batch_id).cast("bigint"), "_live": lit(live)}
        )

    @staticmethod
    def _live(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("_live").drop("_batch", "_live")
