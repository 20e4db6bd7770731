"""Tests for versioned output, scratch storage and keyed tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staycast.io import files
from staycast.io.scratch import materialize, shared_folder, temporary_folder
from staycast.io.small_tables import create_local_dataframe
from staycast.io.versions import VersionStore, publish, read_published
from staycast.operators.keyed_table import BUCKETS_SETTING, KeyedTable

SCHEMA = "key bigint, amount bigint"


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir, "numbers")
    publish(spark.range(1), output_dir, "numbers")
    with pytest.raises(InterruptedError), VersionStore(
        spark, output_dir
    ).create() as path:
        spark.range(2).write.parquet(f"{path}/numbers")
        raise InterruptedError
    assert read_published(spark, output_dir, "numbers").count() == 1
    publish(spark.range(3), output_dir, "numbers")
    assert read_published(spark, output_dir, "numbers").count() == 3


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(5), "test").inputFiles()
    assert paths and all(
        shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    other_df = materialize(spark.range(5), "test")
    with temporary_folder(spark, "test") as temp_dir:
        files.write_bytes(spark, f"{temp_dir}/note", b"")
    assert not files.exists(spark, temp_dir)
    assert other_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_folder(mock_spark) == "hdfs:///shared"


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_parts=2)
    batches = [
        (
            [(1, 10), (1, 11), (2, 20), (3, 30)],
            [],
            [(1, 10), (1, 11), (2, 20), (3, 30)],
        ),
        ([(1, 12)], [1, 2], [(1, 12), (3, 30)]),
        ([(4, 40)], [3], [(1, 12), (4, 40)]),
        ([(2, 21), (4, 41)], [], [(1, 12), (2, 21), (4, 41)]),
    ]
    assert table.read().collect() == []
    for batch_id, (upserts, deletes, expected) in enumerate(batches):
        table.write(
            batch_id,
            create_local_dataframe(spark, upserts, SCHEMA),
            create_local_dataframe(spark, zip(deletes), "key bigint"),
        )
        assert sorted(table.read().collect()) == expected
    assert not any("/b0-" in path for path in table.read().inputFiles())
    assert sorted(table.read(before=2).collect()) == batches[1][2]
    assert table.read(
        matching=create_local_dataframe(spark, [(4,)], "key bigint")
    ).collect() == [(4, 41)]


def test_write_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], sum_by_key, merge_parts=2)
    for batch_id in (1, 3, 3, 4, 4, 1, 5):
        table.write(batch_id, create_local_dataframe(spark, [(1, batch_id)], SCHEMA))
    assert table.read().collect() == [(1, 13)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.write(2, create_local_dataframe(spark, [], SCHEMA))


def test_deleted_key_stays_deleted_after_partial_compaction(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "1")
    table = KeyedTable(session, str(tmp_path), SCHEMA, ["key"], merge_parts=2)
    for batch_id in range(8):
        deletes_df = create_local_dataframe(
            session, [(0,)] * (batch_id == 4), "key bigint"
        )
        table.write(
            batch_id,
            create_local_dataframe(session, [(batch_id, 0)], SCHEMA),
            deletes_df,
        )
        assert sorted(row.key for row in table.read().collect()) == list(
            range(batch_id >= 4, batch_id + 1)
        )


def test_single_key_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_parts=2)
    table.write(
        0, create_local_dataframe(spark, [(key, 0) for key in range(200)], SCHEMA)
    )
    files_before = set(table.read().inputFiles())
    [bucket_file] = table.read(
        matching=create_local_dataframe(spark, [(7,)], "key bigint")
    ).inputFiles()
    table.write(1, create_local_dataframe(spark, [(7, 1)], SCHEMA))
    assert len(files_before) == 16
    assert files_before - set(table.read().inputFiles()) == {bucket_file}
    assert sorted(table.read().collect()) == [
        (key, int(key == 7)) for key in range(200)
    ]


def test_retention_bounds_file_count_and_preserves_previous_run_files(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], merge_parts=5, keep_batches=2
        )

    open_table().write(0, create_local_dataframe(spark, [(0, 0)], SCHEMA))
    previous_run_files = set(tmp_path.rglob("*"))
    table = open_table()
    for batch_id in range(1, 101):
        table.write(batch_id, create_local_dataframe(spark, [(0, batch_id)], SCHEMA))
        assert (
            len(list(tmp_path.glob("v*"))) <= 3
            and len(list(tmp_path.rglob("*.parquet"))) <= 14
        )
    assert table.read().collect() == [(0, 100)] and table.has(50)
    assert previous_run_files <= set(tmp_path.rglob("*"))
    assert [
        path.rpartition("/")[2].partition("-")[0] for path in table.superseded()
    ] == ["v0000000000", "b0"]
    with pytest.raises(ValueError, match="no longer keeps"):
        table.read(before=50)
