"""Tests that the permutation index ranks by footrule distance, computes exact scores and reaches 90% recall."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from staycast.io.small_tables import create_local_dataframe
from staycast.llm import jobs
from staycast.llm.neighbours import PermutationIndex, footrule_overlaps

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def check_and_compute_recall(rows, vectors, k):
    """Check result order and scores for every twentieth vector, and return recall@k against brute-force search."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors.astype(np.float64) * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_overlaps_give_footrule_distance():
    rng = np.random.default_rng(0)
    query_prefixes, indexed_prefixes = (
        np.array([rng.permutation(12)[:5] for _ in range(n)], np.uint16)
        for n in (4, 30)
    )

    def get_pivot_ranks(prefix):
        return np.array(
            [list(prefix).index(pivot) if pivot in prefix else 5 for pivot in range(12)]
        )

    expected = [
        [
            np.abs(get_pivot_ranks(query) - get_pivot_ranks(vector)).sum()
            for vector in indexed_prefixes
        ]
        for query in query_prefixes
    ]
    assert (
        5 * 6 - 2 * footrule_overlaps(query_prefixes, indexed_prefixes, 12)
    ).tolist() == expected


def test_recall_on_stored_embeddings(spark, large_dir):
    vectors = np.array(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        check_and_compute_recall(
            jobs.search_neighbours(spark, large_dir).collect(), vectors, 20
        )
        >= 0.95
    )


def test_recall_with_varying_norms_and_near_duplicates_across_shards(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] + 0.001 * rng.normal(size=(1000, 32))
    vectors[1:300:3] = vectors[1]
    embeddings = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    index = PermutationIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    assert (
        check_and_compute_recall(
            index.search(queries, 10, shard_vectors=1000, block_queries=64).collect(),
            vectors,
            10,
        )
        >= 0.9
    )
    assert (
        check_and_compute_recall(index.exact_search(queries, 10).collect(), vectors, 10)
        == 1
    )
    assert index.recall(queries, 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [9.0, float("-inf")],
        [9.0, 9.0, 9.0],
    ]
    embeddings = create_local_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 0.0])],
        VECTOR_SCHEMA,
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(("shard", "block", "prefix", "score"), lit("clash"))
    )
    rows = PermutationIndex.build(embeddings).search(embeddings, 20).collect()
    assert {row.query_id for row in rows} == {0, 2, 3, 4} and len(rows) == 12
    assert sorted(row for row in rows if row.query_id == 0) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    embeddings = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    assert PermutationIndex.build(embeddings).search(embeddings, 20).collect() == []


@pytest.mark.parametrize("n_vectors", [0, 300])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, n_vectors):
    embeddings = create_local_dataframe(
        spark,
        enumerate(np.random.default_rng(0).normal(size=(n_vectors, 8)).tolist()),
        VECTOR_SCHEMA,
    )
    with pytest.raises(FileNotFoundError):
        PermutationIndex.load(spark, str(tmp_path))
    index = PermutationIndex.build(embeddings, n_pivots=32, prefix_length=8)
    index.save(str(tmp_path))
    loaded = PermutationIndex.load(spark, str(tmp_path))
    assert np.array_equal(loaded.pivots, index.pivots)
    assert sorted(loaded.search(embeddings, 3).collect()) == sorted(
        index.search(embeddings, 3).collect()
    )
