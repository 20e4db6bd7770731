"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by its ranked nearest pivots, and added to each pivot's posting list with that pivot's rank.
Vectors with similar pivot rankings have similar directions. A query reads only the posting lists of its own pivots,
ranks the vectors by Spearman's footrule, and computes exact scores for the top candidates.

The index is hash-partitioned by id into shards of bounded size, so hot pivots and duplicate clusters cause no skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from staycast.io.scratch import materialize
from staycast.io.small_tables import write_small_table
from staycast.io.versions import VersionStore
from staycast.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from staycast.operators.ordering import top_k_per_group

N_PIVOTS = 1024
PREFIX_LENGTH = 128
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

_QUERIES_PER_BATCH = 512
_PIVOTS_SCHEMA = "prefix_length int, dimensions int, components array<float>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """Index of unit-length ``pivots`` and ``entries`` holding each vector's id, ``embedding`` and ranked pivots.

    Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is null,
    or if its vector is null, zero, not of the most common dimension, or has a null or non-finite component.
    Identical rows are deduplicated. Empty input produces an empty index, whose searches return no results.
    """

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = N_PIVOTS,
        prefix_length: int = PREFIX_LENGTH,
    ) -> "PermutationIndex":
        """Index all vectors, using a normalised, hash-based sample of at most ``n_pivots`` of them as pivots."""
        if not (0 < n_pivots <= 1 << 16 and 0 < prefix_length < 1 << 8):
            raise ValueError(
                "An index takes up to 65,536 pivots and prefixes of up to 255"
            )
        valid_vectors = _filter_valid_vectors(vectors)
        most_common = (
            valid_vectors.groupBy(size("embedding").alias("n"))
            .count()
            .orderBy(desc("count"), "n")
            .first()
        )
        dimensions = most_common.n if most_common else 1
        sample_key = xxhash64("vec_id", "embedding")
        sample = (
            valid_vectors.filter(size("embedding") == dimensions)
            .orderBy(sample_key)
            .limit(n_pivots)
        )
        pivots = np.unique(
            _l2_normalise(
                _to_matrix(sample.toArrow()["embedding"].combine_chunks(), dimensions)
            ),
            axis=0,
        )
        prefix_length = min(prefix_length, len(pivots))
        return cls(
            pivots,
            prefix_length,
            materialize(
                _with_pivot_prefix(vectors, pivots, prefix_length), "permutations"
            ),
        )

    def save(self, index_dir: str) -> None:
        """Save the index as a new version in ``index_dir`` for later applications to search."""
        spark = self.entries.sparkSession
        pivots_row = self.prefix_length, self.pivots.shape[1], self.pivots.ravel()
        with VersionStore(spark, index_dir).create() as path:
            write_small_table(spark, [pivots_row], _PIVOTS_SCHEMA, f"{path}/pivots")
            self.entries.write.parquet(f"{path}/entries")

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> "PermutationIndex":
        """Load the latest fully written version of the index from ``index_dir``."""
        if (path := VersionStore(spark, index_dir).latest()) is None:
            raise FileNotFoundError(f"No finished index in {index_dir}")
        prefix_length, dimensions, components = spark.read.parquet(
            f"{path}/pivots"
        ).first()
        pivots = np.array(components, np.float32).reshape(-1, dimensions)
        return cls(pivots, prefix_length, spark.read.parquet(f"{path}/entries"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        shard_vectors: int = SHARD_VECTORS,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        A query's own id is excluded, and ties go to the smaller id. Within each shard, candidates are scored exactly
        in footrule order, doubling the candidate count until a whole batch leaves the top ``k`` unchanged.
        """
        n_pivots = len(self.pivots)
        prefix_length = self.prefix_length

        def compute_overlaps(block: pa.Table, shard: pa.Table) -> np.ndarray:
            query_prefixes, index_prefixes = (
                flatten_bytes(table["prefix"].combine_chunks())[0].view(np.uint16)
                for table in (block, shard)
            )
            return footrule_overlaps(
                query_prefixes.reshape(-1, prefix_length),
                index_prefixes.reshape(-1, prefix_length),
                n_pivots,
            )

        return self._best(queries, k, compute_overlaps, shard_vectors, block_queries)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` that :meth:`search` approximates, using brute-force scoring."""
        return self._best(queries, k, None, SHARD_VECTORS, BLOCK_QUERIES)

    def recall(self, queries: DataFrame, k: int) -> float | None:
        """Return recall@k: the fraction of the true ``k`` nearest neighbours that :meth:`search` finds."""
        join_keys = ["query_id", "vec_id"]
        joined = (
            self.exact_search(queries, k)
            .select(join_keys)
            .join(self.search(queries, k), join_keys, "left")
        )
        return joined.agg(avg(col("rank").isNotNull().cast("int"))).first()[0]

    def _best(
        self,
        queries: DataFrame,
        k: int,
        overlap_fn: Callable | None,
        shard_vectors: int,
        block_queries: int,
    ) -> DataFrame:
        """Search every (query block, shard) pair and merge the results into the top ``k`` per query."""
        dimensions = self.pivots.shape[1]
        encoded_queries = materialize(
            _with_pivot_prefix(queries, self.pivots, self.prefix_length), "queries"
        )
        n_shards = ceil(self.entries.count() / shard_vectors) or 1
        n_blocks = ceil(encoded_queries.count() / block_queries) or 1

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (len(block) and len(shard)):
                return _RESULT_SCHEMA.empty_table()
            batches = (
                block.slice(start, _QUERIES_PER_BATCH)
                for start in range(0, len(block), _QUERIES_PER_BATCH)
            )
            results = [
                _rerank(
                    batch,
                    shard,
                    dimensions,
                    k,
                    overlap_fn(batch, shard) if overlap_fn else None,
                )
                for batch in batches
            ]
            return pa.concat_tables(results)

        def group_by_shard_and_block(
            df: DataFrame, shard: Column, block: Column
        ) -> GroupedData:
            keyed = df.withColumn("shard", shard).withColumn("block", block)
            return keyed.repartition(n_tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        # Each (block, shard) pair is small in bytes but compute-heavy, so Spark must not coalesce these partitions.
        n_tasks = min(
            n_shards * n_blocks,
            8 * int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        blocks = group_by_shard_and_block(
            encoded_queries, _explode_buckets(n_shards), _hash_bucket(n_blocks)
        )
        shards = group_by_shard_and_block(
            self.entries, _hash_bucket(n_shards), _explode_buckets(n_blocks)
        )
        candidates = blocks.cogroup(shards).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def footrule_overlaps(
    query_prefixes: np.ndarray, index_prefixes: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Return (maximum footrule distance - actual distance) / 2 for each pair of query prefix and index prefix.

    A pivot missing from a prefix of length L is assigned rank L. Each shared pivot then reduces the distance by
    2 * (L - max(its two ranks)), so only the posting lists of the query's pivots need to be read.
    """
    prefix_length = index_prefixes.shape[1]
    rank_weights = np.arange(prefix_length, 0, -1, dtype=np.int16)
    postings = np.argsort(index_prefixes, axis=None, kind="stable")
    posting_offsets = lengths_to_offsets(
        np.bincount(index_prefixes.ravel(), minlength=n_pivots)
    )
    query_weights = np.zeros((n_pivots, len(query_prefixes)), np.int16)
    query_weights[query_prefixes, np.arange(len(query_prefixes))[:, None]] = (
        rank_weights
    )
    overlaps = np.zeros((len(index_prefixes), len(query_prefixes)), np.int16)
    for pivot in np.unique(query_prefixes).tolist():
        rows, ranks = np.divmod(
            postings[posting_offsets[pivot] : posting_offsets[pivot + 1]], prefix_length
        )
        overlaps[rows] += np.minimum(rank_weights[ranks, None], query_weights[pivot])
    return overlaps.T


def _rerank(
    block: pa.Table,
    shard: pa.Table,
    dimensions: int,
    k: int,
    overlaps: np.ndarray | None,
) -> pa.Table:
    """Return each query's top ``k`` in one shard. The footrule ignores magnitude, so overlaps are scaled by norm."""
    queries, vectors = (
        _to_matrix(table["embedding"].combine_chunks(), dimensions)
        for table in (block, shard)
    )
    ids = shard["vec_id"].to_numpy()
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
    results = []
    for i, (query_id, query) in enumerate(
        zip(block["vec_id"].to_pylist(), queries, strict=True)
    ):
        approx_scores = (
            np.zeros(len(ids)) if overlaps is None else (overlaps[i] + 1.0) * norms
        )
        thresholds = np.sort(approx_scores)[::-1]
        is_pending = ids != query_id
        n_candidates = np.count_nonzero(~is_pending) + max(4 * k, len(ids) // 32)
        best_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        while is_pending.any():
            batch = np.flatnonzero(
                is_pending
                & (approx_scores >= thresholds[min(n_candidates, len(ids)) - 1])
            )
            best_indices = np.concatenate([best_indices, batch])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", vectors[batch], query)]
            )
            top_k = _top_k_indices(scores, ids[best_indices], k)
            best_indices = best_indices[top_k]
            scores = scores[top_k]
            if not is_pending[best_indices].any():
                break
            is_pending[batch] = False
            n_candidates = 2 * np.count_nonzero(~is_pending)
        results.append(
            (np.full(len(best_indices), query_id), ids[best_indices], scores)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
    return candidates[np.lexsort([ids[candidates], -scores[candidates]])[:k]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return df.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _with_pivot_prefix(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Return the valid vectors with a ``prefix`` column: the uint16 indices of their nearest pivots, nearest first."""

    @arrow_udf("binary")
    def compute_prefix(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalise(_to_matrix(embeddings, pivots.shape[1]))
        batches = np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1)
        nearest = np.concatenate(
            [
                np.argsort(-batch @ pivots.T)[:, :prefix_length].astype(np.uint16)
                for batch in batches
            ]
        )
        return to_binary_array(
            nearest.ravel(), np.arange(len(nearest) + 1) * 2 * prefix_length
        ).cast(pa.binary())

    valid_vectors = _filter_valid_vectors(vectors).filter(
        size("embedding") == pivots.shape[1]
    )
    return valid_vectors.distinct().withColumn("prefix", compute_prefix("embedding"))


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))
