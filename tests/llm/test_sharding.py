"""Tests that largest differencing balances shard sizes, keeps each group in one shard and assigns contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from staycast.io.small_tables import create_local_dataframe
from staycast.llm import jobs
from staycast.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, load_texts


def check_slots_and_get_loads(rows, get_size):
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += get_size(row)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sorted(loads.values())


def test_largest_differencing_matches_textbook_examples():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(largest_differencing(sizes, np.zeros(2)), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(largest_differencing(sizes, np.zeros(3)), sizes)) == [
        8,
        11,
        11,
    ]


def test_balances_existing_loads():
    sizes = np.array([5, 3, 2])
    loads = np.array([7.0, 10.0, 3.0])
    assert (
        loads + np.bincount(largest_differencing(sizes, loads), sizes)
    ).tolist() == [10, 10, 10]


def test_partial_partitions_are_combined_in_opposite_order():
    partitions = np.array([[4, 9, 6], [5, 2, 7]])
    shards = largest_differencing(partitions, np.zeros(3))
    assert np.sort(shards).tolist() == [[0, 1, 2]] * 2
    assert np.bincount(shards.ravel(), partitions.ravel()).tolist() == [11, 11, 11]


@pytest.mark.parametrize(
    "heavy", [[], [(-1, 20_000), (-2, 7000)]], ids=["equal", "heavy"]
)
def test_imbalance_does_not_accumulate_across_buckets(strained_spark, heavy):
    rows = [(group, 100) for group in range(3001)] + heavy
    df = create_local_dataframe(strained_spark, rows, "family bigint, bytes bigint")
    assigned = assign_shards(
        df, col("family"), col("bytes"), 6, groups_per_part=16
    ).collect()
    assert Counter((row.family, row.bytes) for row in assigned) == Counter(rows)
    loads = check_slots_and_get_loads(assigned, lambda row: row.bytes)
    assert len(loads) == 6 and loads[-1] - loads[0] == 100


def test_balances_skewed_groups_and_isolates_dominant_group_with_many_buckets(
    strained_spark,
):
    rng = random.Random(0)
    rows = [(group, rng.randint(1, 1000)) for group in range(3000)]
    rows += [(-1, 900)] * 1500 + [(-2, 200_000), (-3, 90_000), (-4, 30_000)]
    df = create_local_dataframe(strained_spark, rows, "family bigint, bytes bigint")
    assigned = assign_shards(
        df, col("family"), col("bytes"), 6, groups_per_part=64
    ).collect()
    assert Counter((row.family, row.bytes) for row in assigned) == Counter(rows)
    assert len({(row.family, row.shard) for row in assigned}) == 3004
    *other_loads, max_load = check_slots_and_get_loads(assigned, lambda row: row.bytes)
    assert max_load == 1500 * 900
    assert len(other_loads) == 5 and other_loads[-1] - other_loads[0] < 100


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = assign_shards(odd_documents, col("text"), length("text"), 40).collect()
    assert Counter((row.doc_id, row.text, row.group) for row in rows) == Counter(
        (*input_row, "kept") for input_row in EDGE_CASE_ROWS
    )
    assert len({row.shard for row in rows if row.doc_id in (5, 6)}) == 1
    check_slots_and_get_loads(rows, lambda row: 1)
    assert assign_shards(no_documents, col("text"), length("text"), 40).collect() == []


def test_job_balances_stored_documents_across_shards(spark, large_dir):
    texts = load_texts(large_dir)
    rows = jobs.balance_shards(spark, large_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = check_slots_and_get_loads(rows, lambda row: row.size)
    assert len(loads) == 40 and loads[-1] < 1.001 * loads[0]


def test_writes_shard_files_in_slot_order(strained_spark, tmp_path):
    rows = [
        (shard, slot, f"text {shard} {slot}")
        for shard, size in enumerate([300, 40])
        for slot in range(size)
    ]
    shuffled = random.Random(0).sample(rows, len(rows))
    write_shards(
        create_local_dataframe(
            strained_spark, shuffled, "shard int, slot bigint, text string"
        ),
        f"{tmp_path}/shards",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert sum(file.parent.name == "shard=0" for file in files) > 1
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == [text for *_, text in rows]
