"""Near-duplicate document detection using SimHash fingerprints indexed by BK-trees.

The bits are split into blocks. Fingerprints within Hamming distance d differ in at most d blocks, so they match on
some combination of all but d blocks. The distinct fingerprints that match on a combination form a shard, indexed by
one BK-tree that is searched locally. An oversized shard is split into several trees, which are matched with each
other's fingerprints by a broadcast join, or by a shuffle join if their total size is too large. Neither loses links.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from staycast.io.scratch import materialize, materialize_and_cleanup
from staycast.llm.bk_trees import TREE_SCHEMA, build_trees, link_probes
from staycast.llm.components import connected_components
from staycast.llm.documents import (
    limit_arrow_batch_bytes,
    nest_columns,
    text_or_empty,
    texts,
    unnest_columns,
)
from staycast.operators.joins import broadcast_limit, lookup, shuffled_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_NODES = 2048
HASH_SEED = 42

_MAX_RANDOM_COLLISIONS = 64
_NODE_BYTES = 16
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's BIGINT fingerprint, keeping the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    shorter than one shingle is treated as a single shingle, and null or blank texts have fingerprint 0.
    """

    def fingerprint_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in batched(
            map(b" ".join, zip(*shifted, strict=False)), _SHINGLES_PER_BATCH
        ):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                np.uint64,
                len(shingles),
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(shingles)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @arrow_udf("bigint")
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(fingerprint_text(content.as_py()) for content in batch),
                np.int64,
            )
        )

    return fingerprint_batch(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the connected component's smallest id.

    Rows with a null id are dropped; every other row, including duplicates, yields one row. Null, empty and blank texts
    share fingerprint 0 and are linked normally. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)

    def assign_components() -> DataFrame:
        hashes = xxhash64("text").alias("text_hash"), simhash(
            "text", shingle_words
        ).alias("fingerprint")
        hashed = materialize(
            texts(documents)
            .filter(col("doc_id").isNotNull())
            .select("doc_id", *hashes),
            "simhashes",
        )
        with_components = shuffled_lookup(
            hashed,
            fingerprint_components(hashed, max_distance),
            ["fingerprint"],
            "left",
        )
        return with_components.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )

    return materialize_and_cleanup(spark, assign_components, "near-duplicates").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to one row with the smallest id, keeping all columns."""
    keys = ["doc_id", "text_hash"]
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical = groups.filter(col("doc_id") == col("component_id"))
    canonical = canonical.groupBy("doc_id").agg(F.min("text_hash").alias("text_hash"))
    nested = nest_columns(
        documents,
        doc_id=col("doc_id").cast("bigint"),
        text_hash=xxhash64(text_or_empty()),
    )
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(to_json(col("row").dropFields("text")))
    )
    return unnest_columns(
        nested.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .join(canonical, keys, "semi")
    )


def fingerprint_components(
    df: DataFrame, max_distance: int, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row component to ``component_id``, the component's smallest ``doc_id``.

    Fingerprints are deduplicated first, and each tree is limited to roughly ``tree_nodes`` nodes.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    aggregates = F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(*aggregates), "fingerprints"
    )
    roots = connected_components(
        _find_links(
            _build_shard_trees(fingerprints, max_distance, tree_nodes), max_distance
        )
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = fingerprints.join(members, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("n_rows") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", "fingerprint")), "shared"
    )
    component_ids = duplicates.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return shuffled_lookup(duplicates, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )


def shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks wide enough to limit random collisions. Near-duplicates match on at least one mask."""
    required_bits = (n_fingerprints // _MAX_RANDOM_COLLISIONS).bit_length()
    n_blocks = next(
        (
            n
            for n in range(max_distance + 1, 64)
            if 64 * (n - max_distance) >= n * required_bits
        ),
        64,
    )
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Build a ``tree`` row per ``part`` (of ``n_parts``) of each ``shard``, skipping single-fingerprint shards."""
    masks = [
        lit(mask).cast("bigint")
        for mask in shard_masks(fingerprints.count(), max_distance)
    ]
    shards = array(
        *(xxhash64(mask, mask.bitwiseAND(col("fingerprint"))) for mask in masks)
    )
    entries = fingerprints.select(
        "fingerprint", explode(array_distinct(shards)).alias("shard")
    )
    oversized = entries.groupBy("shard").agg(
        ceil(count("*") / tree_nodes).alias("n_parts")
    )
    oversized = materialize(oversized.filter(col("n_parts") > 1), "overfull")
    entries = lookup(entries, oversized, ["shard"], "left").fillna(1, "n_parts")
    parts = entries.groupBy(
        "shard", "n_parts", pmod(xxhash64("fingerprint"), "n_parts").alias("part")
    )
    parts = parts.agg(sort_array(collect_list("fingerprint")).alias("members"))
    parts = parts.filter((size("members") > 1) | (col("n_parts") > 1))
    tree = arrow_udf(build_trees, TREE_SCHEMA)("members").alias("tree")
    return materialize(parts.select("shard", "part", "n_parts", tree), "trees")


def _find_links(trees: DataFrame, max_distance: int) -> DataFrame:
    """Find near-duplicate links by probing each tree with its own fingerprints and those of its shard's later parts."""
    spark = trees.sparkSession
    probes = col("tree.nodes").alias("probes")
    searches = trees.select("tree", probes)
    shared_trees = trees.filter(col("part") < col("n_parts") - 1).select(
        "shard", "part", "tree"
    )
    if n_shared_nodes := shared_trees.agg(F.sum(size("tree.nodes"))).first()[0]:
        if n_shared_nodes * _NODE_BYTES <= broadcast_limit(spark):
            shared_trees = broadcast(shared_trees)
        earlier_part = explode(sequence(lit(0).cast("bigint"), col("part") - 1)).alias(
            "part"
        )
        cross_probes = (
            trees.filter(col("part") > 0)
            .select("shard", earlier_part, probes)
            .repartition("shard", "part")
        )
        searches = searches.unionByName(
            cross_probes.join(shared_trees, ["shard", "part"]).select("tree", "probes")
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(link_probes(batch["tree"], batch["probes"], max_distance)),
                ["left", "right"],
            )

    return materialize(
        searches.mapInArrow(search, "left bigint, right bigint"), "links"
    )
