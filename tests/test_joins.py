"""Tests that lookup joins broadcast only tables verified to be small, and salt skewed keys otherwise."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from staycast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup,
    lookup_for_aggregation,
)
from tests.compare import assert_same_rows


def make_skewed_tables(spark):
    key = "CASE WHEN id < 10000 THEN 5 WHEN id < 20000 THEN NULL ELSE id div 10 END AS key"
    return spark.range(30_000).selectExpr(key, "id"), spark.range(5_000).selectExpr(
        "id div 2 AS key", "id AS extra"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    fact_df, lookup_df = make_skewed_tables(strained_spark)
    assert_same_rows(
        lookup(fact_df, lookup_df, ["key"], how), fact_df.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df, lookup_df = make_skewed_tables(session)
    joined_df = lookup(fact_df, lookup_df.groupBy("key").count(), ["key"], "left")
    sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("count"))
        .collect()
    ]
    assert sum(sizes) == 30_000
    assert max(sizes) < 1.6 * 30_000 / 8


def test_broadcast_size_check_includes_string_length(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def uses_sort_merge_join(text_length):
        lookup_df = session.range(3).withColumn("note", lit("x" * text_length))
        joined_df = lookup(session.range(100), lookup_df, ["id"], max_rows=3)
        return (
            "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    assert not uses_sort_merge_join(10)
    assert uses_sort_merge_join(1000)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_lookup_bounds_partition_size_for_two_stage_aggregation(
    spark, monkeypatch, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    fact_df = session.range(1_000_000).selectExpr("id % 3 AS key", "id")
    joined_df = lookup_for_aggregation(
        fact_df,
        session.range(3).toDF("key"),
        ["key"],
        ["id"],
        fact_df,
        grouped_twice=True,
    )
    sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_000_000
    assert max(sizes) <= 400_000
