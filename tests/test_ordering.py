"""Tests for row indexing, selection and dataset splits, using a full sort as the reference ordering."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from staycast.operators.ordering import among_first, nth_smallest, add_row_index
from staycast.operators.splits import assign_folds, holdout_size, holdout_predicate


def test_row_index_follows_sort_order_across_partitions(strained_spark):
    indexed_df, n_rows = add_row_index(
        strained_spark.range(5000).selectExpr("xxhash64(id) AS key"), ["key"], "place"
    )
    assert n_rows == 5000
    assert [row.place for row in sorted(indexed_df.collect())] == list(range(5000))


@pytest.mark.parametrize(
    "leading",
    [
        "xxhash64(id)",
        "id * id * id",
        "CAST(id > 9 AS bigint)",
        "IF(id = 0, 9223372036854775807, id div 25000 - 1)",
    ],
)
def test_selection_is_exact_for_uniform_skewed_and_tied_values(spark, leading):
    df = spark.range(60_000).selectExpr(f"{leading} AS a", "-id AS b")
    sorted_rows = sorted(map(tuple, df.collect()))
    sort_cols = [col("a"), col("b")]
    for n in (1, 25_001, 60_000):
        assert nth_smallest(df, 60_000, sort_cols, n) == sorted_rows[n - 1]
    assert df.filter(among_first(df, 60_000, sort_cols, 33_333)).count() == 33_333


@pytest.mark.parametrize(
    "n_members, expected",
    [(0, 0), (1, 1), (11, 3), (15, 3), (5 * 10**17 + 1, 10**17 + 1)],
)
def test_holdout_size_is_one_fifth_rounded_up(n_members, expected):
    assert holdout_size(n_members) == expected


def test_holdout_is_exact_uniform_and_independent_of_partitioning(spark):
    def get_holdout_ids(df, seed=42):
        return {
            row.id
            for row in df.filter(
                holdout_predicate(df, ["id"], 60_001, seed=seed)
            ).collect()
        }

    df = spark.range(60_001)
    holdout_ids = get_holdout_ids(df)
    assert len(holdout_ids) == 12_001
    assert all(
        2_800 < count < 3_200
        for count in Counter(row_id // 15_001 for row_id in holdout_ids).values()
    )
    assert (
        get_holdout_ids(df.repartition(5).sortWithinPartitions(desc("id")))
        == holdout_ids
    )
    assert get_holdout_ids(df, seed=7) != holdout_ids


@pytest.mark.parametrize("n_members", [3, 5, 104])
def test_fold_sizes_differ_by_at_most_one(spark, n_members):
    df = spark.range(n_members)
    fold_sizes = Counter(
        row[0] for row in df.select(assign_folds(df, ["id"], n_members, 5)).collect()
    )
    assert set(fold_sizes) <= set(range(5))
    assert {fold_sizes[fold] for fold in range(5)} <= {
        n_members // 5,
        n_members // 5 + 1,
    }
