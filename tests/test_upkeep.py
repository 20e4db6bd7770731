"""Tests for incremental table loads: late-arriving rows, pending rows, replayed batches and interrupted writes."""

import pytest

from staycast.operators.upkeep import FirstReadingsTable, StayWindowsTable
from staycast.sources.hospital import open_hospital
from tests.interruptions import stopped_before_finishing
from tests.made_up import make_admission, make_reading, write_tables

ADMISSIONS = [make_admission(1, 1, 10), make_admission(2, 2, 10)]


@pytest.mark.parametrize("stopped_table", ["chosen", "held"])
def test_merge_defers_lab_rows_and_recovers_from_interrupted_write(
    spark, tmp_path, stopped_table
):
    table = FirstReadingsTable(spark, str(tmp_path / "table"))

    def merge_batch(batch_id, **source_tables):
        hospital = open_hospital(
            spark,
            write_tables(
                tmp_path / str(batch_id), admissions=ADMISSIONS, **source_tables
            ),
        )
        table.merge(batch_id, hospital.readings, hospital.admissions)

    def read_rows():
        columns = "hadm_id", "itemid", "value_num", "inserted_batch", "updated_batch"
        return sorted(table.read().select(*columns).collect())

    merge_batch(
        1,
        chartevents=[make_reading(5, 1, 0, 1, 50), make_reading(6, 1, 0, 2, 60)],
        labevents=[make_reading(1, 2, 0, 1, 7)],
    )
    assert read_rows() == [(1, 1, 50, 1, 1), (1, 2, 60, 1, 1)]
    assert [row.hadm_id for row in table.held().collect()] == [2]

    late_events = {
        "chartevents": [
            make_reading(4, 1, 0, 1, 40),
            make_reading(7, 2, 5, 1, "asleep"),
        ],
        "labevents": [make_reading(2, 1, 0, 2, 20)],
    }
    with stopped_before_finishing(stopped_table):
        merge_batch(2, **late_events)
    assert read_rows() == [(1, 1, 50, 1, 1), (1, 2, 60, 1, 1)]
    for batch_id in (2, 2, 3):
        merge_batch(batch_id, **late_events)
        assert read_rows() == [(1, 1, 40, 1, 2), (1, 2, 60, 1, 1), (2, 1, 7, 2, 2)]
    assert table.held().count() == 0


@pytest.mark.parametrize("stopped_table", ["readings", "windows"])
def test_refresh_rebuilds_only_affected_stays(spark, tmp_path, stopped_table):
    chart_events = [
        make_reading(10 * stay + hour, stay, hour, 1, hour)
        for stay in (1, 2)
        for hour in (1, 3, 4)
    ]
    chart_events.append(make_reading(99, 2, 2, 1, 2))
    hospital = open_hospital(
        spark, write_tables(tmp_path, admissions=ADMISSIONS, chartevents=chart_events)
    )
    initial_df = hospital.readings.filter("row_id < 99")
    late_df = hospital.readings.filter("row_id = 99")
    table = StayWindowsTable(spark, str(tmp_path / "table"), items=[1], window_length=2)

    def read_rows():
        return sorted(
            table.read().select("hadm_id", "step", "x", "y_hours", "load_no").collect()
        )

    table.refresh(1, initial_df, hospital.admissions)
    with stopped_before_finishing(stopped_table):
        table.refresh(2, late_df, hospital.admissions)
    assert read_rows() == [(1, 2, [[1], [3]], 6, 1), (2, 2, [[1], [3]], 6, 1)]
    for _ in range(2):
        table.refresh(2, late_df, hospital.admissions)
        assert read_rows() == [
            (1, 2, [[1], [3]], 6, 1),
            (2, 2, [[1], [2]], 7, 2),
            (2, 3, [[2], [3]], 6, 2),
        ]
