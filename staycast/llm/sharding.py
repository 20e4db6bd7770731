"""Byte-balanced sharding that keeps groups of rows together, using Karmarkar-Karp differencing."""

import heapq
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from staycast.functions.constants import constant_array
from staycast.io.scratch import materialize, materialize_and_cleanup
from staycast.llm.documents import nest_columns, unnest_columns
from staycast.operators.joins import lookup, shuffled_lookup
from staycast.operators.ordering import add_row_index

# A group is heavy if it exceeds this fraction of a bucket's average contribution to one shard.
_HEAVY_GROUP_FRACTION = 1 / 4
# Part ids are unique across buckets: each bucket's ids start at bucket_id * n_shards.
_GROUP_PART_SCHEMA = "group bigint, size bigint, part bigint"


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a shard assignment for each entry of ``sizes``, given the shards' existing ``loads``.

    An item is a single size, or a row with one size per shard. Each item starts as a partial partition padded with
    empty parts, and the loads form one more. The two partitions with the largest spread are repeatedly merged, pairing
    the largest part of one with the smallest of the other, until one remains.
    """
    items = sizes[:, None] if sizes.ndim == 1 else sizes
    (n_items, width), n_shards = items.shape, len(loads)
    size_order = np.argsort(-items, axis=1, kind="stable")
    items, empty_parts = np.take_along_axis(items, size_order, 1), np.zeros(
        n_shards - width, items.dtype
    )
    spreads = items[:, 0] - (items[:, -1] if width == n_shards else 0)
    shards_by_load = np.argsort(-loads, kind="stable")
    part_sums = {n_items: loads[shards_by_load]}
    spread_heap = [
        (-spread, node)
        for node, spread in enumerate([*spreads.tolist(), np.ptp(loads)])
    ]
    heapq.heapify(spread_heap)

    def pop_part_sums(node: int) -> np.ndarray:
        return (
            part_sums.pop(node)
            if node >= n_items
            else np.concatenate([items[node], empty_parts])
        )

    merges = []
    while len(spread_heap) > 1:
        first = heapq.heappop(spread_heap)[1]
        second = heapq.heappop(spread_heap)[1]
        totals = pop_part_sums(first) + pop_part_sums(second)[::-1]
        order = np.argsort(-totals, kind="stable")
        merges.append((first, second, order))
        node = n_items + len(merges)
        part_sums[node] = totals[order]
        heapq.heappush(
            spread_heap, (float(part_sums[node][-1] - part_sums[node][0]), node)
        )

    # Backtrack through the merges to map each node's parts to the final parts.
    final_part = {n_items + len(merges): np.arange(n_shards)}
    for node, (first, second, order) in reversed(list(enumerate(merges, n_items + 1))):
        final_part[first] = np.empty(n_shards, np.int32)
        final_part[first][order] = final_part.pop(node)
        final_part[second] = final_part[first][::-1]
    part_to_shard = np.empty(n_shards, np.int32)
    part_to_shard[final_part[n_items]] = shards_by_load
    shards = np.empty(items.shape, np.int32)
    for item in range(n_items):
        shards[item, size_order[item]] = part_to_shard[final_part[item][:width]]
    return shards.reshape(sizes.shape)


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    n_shards: int,
    groups_per_part: int = 512,
) -> DataFrame:
    """Add ``shard``, balanced by total ``size``, and ``slot``, a dense 0-based index per shard in pseudo-random order.

    Rows with the same ``group``, including null, share a shard; a group larger than the average shard gets its own
    shard. Each task balances about ``groups_per_part * n_shards`` groups and receives only their sizes.

    All rows and their other columns are preserved, and each duplicate row gets its own slot. Existing ``shard`` and
    ``slot`` columns are replaced. Null sizes count as 0, size ties are broken by group hash, and empty input returns
    an empty DataFrame.
    """
    if n_shards < 1 or groups_per_part * _HEAVY_GROUP_FRACTION < 4:
        raise ValueError("Sharding needs at least one shard and 16 groups per part")

    def build_assignments() -> DataFrame:
        sized = nest_columns(
            df, group=xxhash64(group), size=coalesce(size, lit(0)).cast("bigint")
        )
        sized = materialize(sized, "sized")
        groups = materialize(
            sized.groupBy("group").agg(F.sum("size").alias("size")), "groups"
        )
        shards = _assign_group_shards(
            groups, n_shards, groups_per_part * n_shards
        ).select("group", "shard")
        sharded = shuffled_lookup(
            sized.withColumn("draw", xxhash64(to_json("row"))), shards, ["group"]
        )
        indexed, _ = add_row_index(
            sharded.select("row", "shard", "draw"), ["shard", "draw"], "place"
        )
        counts = dict(indexed.groupBy("shard").count().collect())
        offsets = constant_array(
            accumulate((counts.get(shard, 0) for shard in range(n_shards)), initial=0),
            "bigint",
        )
        return indexed.select(
            "row", "shard", (col("place") - get(offsets, "shard")).alias("slot")
        )

    return unnest_columns(
        materialize_and_cleanup(df.sparkSession, build_assignments, "shards"),
        {"shard": col("shard"), "slot": col("slot")},
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet to the new directory ``path``, partitioned by shard.

    Within a shard, file name order matches slot order. Multiple tasks can write one shard; empty shards are omitted.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_group_shards(
    groups: DataFrame, n_shards: int, groups_per_bucket: int
) -> DataFrame:
    """Assign groups to shards by differencing within hash buckets in parallel, then across buckets.

    The small fraction of groups too heavy to balance within one bucket is assigned first, recursively.
    Each bucket then starts from an equal share of the resulting loads, so together the buckets offset the skew.
    Groups are indivisible and cannot match those shares exactly, so one bucket runs last, using the actual loads.
    """
    n_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    n_buckets = ceil(n_groups / groups_per_bucket)
    fan_in = groups_per_bucket // n_shards
    if n_buckets <= 1:
        return _difference_in_buckets(groups, 1, np.zeros(n_shards), fan_in)

    def collect_loads(assignments: DataFrame) -> np.ndarray:
        shard_sizes = dict(assignments.groupBy("shard").sum("size").collect())
        return np.array([shard_sizes.get(shard, 0) for shard in range(n_shards)], float)

    is_heavy = col("size") > _HEAVY_GROUP_FRACTION * total_size / (n_buckets * n_shards)
    is_last = pmod("group", lit(n_buckets)) == 0
    heavy = _assign_group_shards(groups.filter(is_heavy), n_shards, groups_per_bucket)
    light = groups.filter(~is_heavy)
    bulk = _difference_in_buckets(
        light.filter(~is_last), n_buckets - 1, collect_loads(heavy) / n_buckets, fan_in
    )
    assignments = bulk.unionByName(heavy)
    return assignments.unionByName(
        _difference_in_buckets(
            light.filter(is_last), 1, collect_loads(assignments), fan_in
        )
    )


def _difference_in_buckets(
    groups: DataFrame, n_buckets: int, loads: np.ndarray, fan_in: int
) -> DataFrame:
    """Add ``shard`` to the groups by differencing in ``n_buckets`` buckets, each initialised with ``loads``."""
    n_shards = len(loads)

    def assign_parts(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "size"]).sort_by("group")
        parts = largest_differencing(bucket["size"].to_numpy(), loads).astype(np.int64)
        return bucket.append_column("part", pa.array(key[0].as_py() * n_shards + parts))

    buckets = groups.withColumn("bucket", pmod("group", lit(n_buckets))).groupBy(
        "bucket"
    )
    assignments = materialize(
        buckets.applyInArrow(assign_parts, _GROUP_PART_SCHEMA), "placed"
    )
    return _combine_buckets(assignments, n_buckets, loads, fan_in)


def _combine_buckets(
    assignments: DataFrame,
    n_buckets: int,
    loads: np.ndarray,
    fan_in: int,
    span: int = 1,
) -> DataFrame:
    """Map each group's ``part`` to a ``shard`` by differencing the buckets' partial partitions in a tree reduction.

    Each task merges the part sums of ``fan_in`` buckets into a parent bucket, treating parts as groups, until one
    remains. An input bucket covers up to ``span`` of the original ``n_buckets``, each balanced against ``loads``.
    """
    if span >= n_buckets:
        return assignments.select(
            "group", "size", col("part").cast("int").alias("shard")
        )
    n_shards, parent_span = len(loads), span * fan_in

    def merge_partitions(key: tuple, sums: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        child, part = np.divmod(
            sums["group"].to_numpy() % (fan_in * n_shards), n_shards
        )
        partitions = np.zeros((child.max() + 1, n_shards), np.int64)
        partitions[child, part] = sums["size"].to_numpy()
        initial_loads = loads * min(parent_span, n_buckets - bucket_id * parent_span)
        parts = largest_differencing(partitions, initial_loads)[child, part].astype(
            np.int64
        )
        return sums.select(["group", "size"]).append_column(
            "part", pa.array(bucket_id * n_shards + parts)
        )

    part_sums = assignments.groupBy("part").sum("size").toDF("group", "size")
    parent_buckets = part_sums.withColumn(
        "bucket", floor(col("group") / (fan_in * n_shards))
    ).groupBy("bucket")
    combined = materialize(
        parent_buckets.applyInArrow(merge_partitions, _GROUP_PART_SCHEMA), "combined"
    )
    shards = _combine_buckets(combined, n_buckets, loads, fan_in, parent_span)
    shards = shards.select(col("group").alias("part"), "shard")
    return lookup(
        assignments, shards, ["part"], max_rows=ceil(n_buckets / span) * n_shards
    ).drop("part")
