"""Tests comparing block-wise filling and windowing with a sequential reference over the full sorted table."""

from collections import defaultdict
from dataclasses import replace
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from staycast.io.small_tables import create_local_dataframe
from staycast.operators import fill
from staycast.operators.fill import FillScope, FillSpec, Scale, filled_rows
from staycast.operators.timeline import Timeline
from staycast.operators.windows import (
    build_packed_windows,
    build_sliding_windows,
    windows_to_numpy,
)
from tests.compare import assert_same_rows
from tests.made_up import at

ITEMS = [1, 2, 3]
SERIES_SCHEMA = (
    "subject_id bigint, hadm_id bigint, charttime timestamp_ntz, hospital_expire_flag int, "
    "dischtime timestamp_ntz, measured map<bigint, double>"
)


def make_timeline(spark, values):
    readings_by_time = defaultdict(list)
    for (stay, hour, item), value in values.items():
        readings_by_time[stay, hour].append((item, value))
    rows = [
        (stay // 2, stay, at(hour), 0, at(10), readings)
        for (stay, hour), readings in readings_by_time.items()
    ]
    return Timeline.of(create_local_dataframe(spark, rows, SERIES_SCHEMA))


def reference_windows(values, fill_scope, length):
    samples, fill_values = {}, {}
    for stay, row_keys in groupby(
        sorted({key[:2] for key in values}), key=lambda row_key: row_key[0]
    ):
        if fill_scope is not FillScope.ACROSS_STAYS:
            fill_values = {}
        if fill_scope is FillScope.BOTH_WAYS_IN_STAY:
            fill_values = {
                key[2]: values[key]
                for key in sorted(values, reverse=True)
                if key[0] == stay
            }
        vectors = []
        for step, (_, hour) in enumerate(row_keys):
            if step >= length:
                samples[stay, step] = vectors[-length:], 10 - hour
            fill_values |= {
                item: values[stay, hour, item]
                for item in ITEMS
                if (stay, hour, item) in values
            }
            vectors.append([fill_values.get(item) for item in ITEMS])
    return samples


def random_values(rng):
    def sample_key():
        return (
            rng.choice([0, 1, 1, 1, 2, 3]),
            rng.randrange(14),
            rng.choices(ITEMS, [8, 3, 1])[0],
        )

    return {sample_key(): float(i) for i in range(45)}


@pytest.mark.parametrize("carry", FillScope)
@settings(max_examples=7, deadline=None, derandomize=True, database=None)
@given(
    rng=st.randoms(use_true_random=True),
    length=st.integers(1, 4),
    block_rows=st.integers(1, 9),
)
def test_windows_are_independent_of_block_boundaries(
    spark, carry, rng, length, block_rows
):
    values = random_values(rng)
    timeline = replace(make_timeline(spark, values), block_rows=block_rows)
    samples = build_sliding_windows(timeline, FillSpec(ITEMS, carry), length).collect()
    actual = sorted(((row.hadm_id, row.step), (row.x, row.y_hours)) for row in samples)
    assert actual == sorted(reference_windows(values, carry, length).items())


@pytest.mark.parametrize("carry", FillScope)
def test_wide_and_narrow_schema_fill_paths_match(spark, carry, monkeypatch):
    timeline = replace(make_timeline(spark, random_values(Random(0))), block_rows=11)
    fill_spec = FillSpec(
        [2, 3, 4, 5],
        carry,
        defaults={3: -7.0, 4: 0.5},
        scales={2: Scale(1, 1, 3), 3: Scale(0.5, -7, 0.1)},
    )
    expected = filled_rows(timeline, fill_spec), build_sliding_windows(
        timeline, fill_spec, 2
    )
    monkeypatch.setattr(fill, "MAX_WINDOW_COLUMNS", 0)
    monkeypatch.setattr(fill, "_VALUES_AT_ONCE", 12)
    assert_same_rows(filled_rows(timeline, fill_spec), expected[0], tolerance=0)
    assert_same_rows(
        build_sliding_windows(timeline, fill_spec, 2), expected[1], tolerance=0
    )


def test_long_stay_is_split_evenly_across_partitions(spark):
    values = {(0, hour, 1): float(hour) for hour in range(2000)} | {(0, 0, 2): -1.0}
    timeline = replace(make_timeline(spark, values), block_rows=250)
    windows_df = build_sliding_windows(
        timeline, FillSpec([1, 2], FillScope.FORWARD_IN_STAY), 3
    )
    assert (
        sorted(
            row[1] for row in windows_df.groupBy(spark_partition_id()).count().collect()
        )
        == [247] + [250] * 7
    )
    assert windows_df.filter("step = 1999").first().x == [
        [1996, -1],
        [1997, -1],
        [1998, -1],
    ]


def test_rejects_zero_window_length(spark):
    with pytest.raises(ValueError, match="at least one row"):
        build_sliding_windows(
            make_timeline(spark, {}), FillSpec(ITEMS, FillScope.ACROSS_STAYS), 0
        )


def test_wide_windows_use_smaller_blocks(spark):
    values = {(1, hour, 1): float(hour) for hour in range(2000)}
    timeline = replace(make_timeline(spark, values), block_rows=2000)
    windows_df = build_sliding_windows(
        timeline, FillSpec(range(1, 21), FillScope.ACROSS_STAYS), 1000
    )
    rows = windows_df.select("step", spark_partition_id().alias("task")).collect()
    assert sorted(row.step for row in rows) == list(range(1000, 2000))
    assert {row.task for row in rows} == {1}


@pytest.mark.parametrize("carry", FillScope)
@pytest.mark.parametrize(
    "precision, last_rows, block_rows", [(np.float64, 2, 7), (np.float32, None, 2)]
)
def test_packed_windows_match_unpacked_windows(
    spark, carry, precision, last_rows, block_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    timeline = replace(
        make_timeline(session, random_values(Random(0))), block_rows=block_rows
    )
    fill_spec = FillSpec(
        [1, 2, 3, 4],
        carry,
        defaults={3: -7.0},
        scales={2: Scale(1, 1, 3), 3: Scale(0.5, -7, 0.1)},
    )
    unpacked, packed = (
        df.toArrow().combine_chunks().to_batches()[0]
        for df in (
            build_sliding_windows(timeline, fill_spec, 3),
            build_packed_windows(timeline, fill_spec, 3, precision, last_rows),
        )
    )
    assert (
        packed.drop_columns("x").to_pylist() == unpacked.drop_columns("x").to_pylist()
    )
    expected = np.array(unpacked["x"].to_pylist(), precision)[:, -(last_rows or 3) :]
    np.testing.assert_array_equal(windows_to_numpy(packed, precision), expected)
    np.testing.assert_array_equal(
        windows_to_numpy(packed[2:5], precision), expected[2:5]
    )
