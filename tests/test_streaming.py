"""Tests that streaming jobs match the batch result despite out-of-order data and mid-batch failures."""

import random
from functools import partial

import pytest

from staycast.models.model import Checkpoint, Model
from staycast.sources.tables import released_models
from staycast.streaming import monitoring, monitoring_sql, readings, readings_sql
from staycast.streaming.extracts import ExtractStream
from tests.compare import assert_same_rows, run_sql
from tests.interruptions import stopped_before_finishing
from tests.made_up import make_reading, write_rows, write_tables


def run_with_crash(make_job, spark, data_dir, work_dir, crashing_table):
    """Ingest randomly ordered rows in three batches, restarting the job for each and failing the second once."""

    def create_job():
        return make_job(spark, str(work_dir / "landing"), str(work_dir / "state"))

    rows_by_table = {
        table: run_sql(f"FROM {table}", data_dir).to_pylist()
        for table in create_job().tables
    }
    for table_rows in rows_by_table.values():
        random.Random(0).shuffle(table_rows)
    for batch_index in range(3):
        for table, table_rows in rows_by_table.items():
            write_rows(
                work_dir / "landing" / table / f"{batch_index}.parquet",
                table,
                table_rows[batch_index::3],
            )
        if batch_index == 1:
            result_before_crash = create_job().result().toArrow()
            with stopped_before_finishing(crashing_table):
                create_job().catch_up()
            assert_same_rows(create_job().result(), result_before_crash)
        else:
            create_job().catch_up()
    create_job().catch_up()
    return create_job().result()


@pytest.mark.parametrize(
    "make_job, crashing_table, statement",
    [
        (
            readings.FirstReadingsStream,
            "first_readings",
            readings_sql.STREAM_FIRST_READINGS,
        ),
        (readings.FeatureRangesStream, "ranges", readings_sql.STREAM_FEATURE_RANGES),
        (readings.LatestFeaturesStream, "latest", readings_sql.STREAM_LATEST_FEATURES),
        (
            monitoring.EarlyStoppingStream,
            "status",
            monitoring_sql.STREAM_EARLY_STOPPING,
        ),
    ],
    ids=["first_readings", "feature_ranges", "latest_features", "early_stopping"],
)
def test_stream_processes_records_exactly_once(
    spark, odd_dir, tmp_path, make_job, crashing_table, statement
):
    assert_same_rows(
        run_with_crash(make_job, spark, odd_dir, tmp_path, crashing_table),
        run_sql(statement, odd_dir),
    )


def test_forecasts_join_discharges_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    make_job = partial(
        monitoring.ForecastErrorsStream, models=released_models(spark, odd_dir)
    )
    result_df = run_with_crash(make_job, spark, odd_dir, tmp_path, "daily")
    assert_same_rows(result_df, run_sql(monitoring_sql.STREAM_FORECAST_ERRORS, odd_dir))


def test_late_readings_update_streaming_forecasts(spark, odd_dir, tmp_path):
    make_job = partial(
        readings.StayPredictionsStream,
        model=Model.of_checkpoint(Checkpoint.load(spark, odd_dir)),
    )
    result_df = run_with_crash(make_job, spark, odd_dir, tmp_path, "forecasts")
    assert_same_rows(result_df, readings.stream_stay_predictions(spark, odd_dir))


def test_crash_after_batch_write_preserves_aggregation_state(spark, tmp_path):
    class CrashingStream(readings.FeatureRangesStream):
        def store(self, df, batch_id):
            super().store(df, batch_id)
            raise InterruptedError("stopped by the test")

    stream_dirs = str(tmp_path / "landing"), str(tmp_path / "state")
    write_rows(
        tmp_path / "landing/chartevents/0.parquet",
        "chartevents",
        [{"row_id": 1, "itemid": 1, "value": "5"}],
    )
    with pytest.raises(Exception, match="stopped by the test"):
        CrashingStream(spark, *stream_dirs).catch_up()
    write_rows(
        tmp_path / "landing/chartevents/1.parquet",
        "chartevents",
        [{"row_id": 2, "itemid": 1, "value": "9"}],
    )
    job = readings.FeatureRangesStream(spark, *stream_dirs)
    job.catch_up()
    assert job.result().collect() == [(1, 2, 2, 5, 9, None)]


def test_files_are_ingested_once_and_malformed_input_does_not_stop_stream(
    spark, tmp_path
):
    job = ExtractStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"))

    def write_extract(subdir, csv_text):
        (tmp_path / "landing" / subdir).mkdir(parents=True)
        (tmp_path / "landing" / subdir / "PATIENTS.csv").write_text(csv_text)

    # Synthetic extracts, including a malformed ID and a header with a missing column.
    write_extract("a", "subject_id,gender,dob\n1,F,\nx,F,\n1,F,\n")
    job.catch_up()
    write_extract("b", "subject_id,gender\n2,M\n")
    write_extract("c", "DOB,GENDER,SUBJECT_ID\n,M,3\n")
    with stopped_before_finishing("tables"):
        job.catch_up()
    job.catch_up()
    records_df = job.result().select("folder", "record_no", "subject_id")
    assert sorted(records_df.collect()) == [("a", 1, 1), ("a", 3, 1), ("c", 1, 3)]
    assert job.ingested().refused_files().collect() == [("b", "PATIENTS.csv", ["dob"])]
    assert [row.line_text for row in job.ingested().rejected_records().collect()] == [
        "x,F,"
    ]


def test_live_stream_resumes_from_replay_state(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "history",
        chartevents=[make_reading(1, 1, 0, 1, 10), make_reading(2, 1, 1, 2, 20)],
    )
    readings.stream_latest_features(spark, data_dir, str(tmp_path))
    job = readings.LatestFeaturesStream(
        spark, str(tmp_path / "landing"), str(tmp_path / "state")
    )
    write_rows(
        tmp_path / "landing/labevents/new.parquet",
        "labevents",
        [make_reading(1, 1, 3, 1, 11)],
    )
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        job.result().select("itemid", "value_num", "age_hours").collect()
    ) == [(1, 11, 0), (2, 20, 2)]


def test_replay_rejects_existing_landing_directory(spark, odd_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    with pytest.raises(FileExistsError):
        readings.stream_feature_ranges(spark, odd_dir, str(tmp_path))
