"""Tests for training datasets: a hand-computed example, error handling, train/test splits and job outputs."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycast.errors import EmptyDatasetError, MissingColumnError, SizeLimitError
from staycast.io import scratch
from staycast.io.versions import VersionStore, read_published
from staycast.operators import scaling
from staycast.plans import datasets, extracts, quality, readings, series
from staycast.plans.datasets_sql import BUILD_DATASET, LABELLED_ROWS
from staycast.plans.quality_sql import READING_OUTCOMES
from staycast.plans.readings_sql import FEATURE_RANGES
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_admission, make_reading, write_tables

# Synthetic patient data, small enough to verify by hand.
EXAMPLE_FILES = {
    "CHARTEVENTS.csv": """SUBJECT_ID,HADM_ID,CHARTTIME,ITEMID,VALUE,NOTE
1,10,2100-01-01 01:00:00,1,ERROR,dropped before the first is chosen
1,10,2100-01-01 01:00:00,1,60,wins
1,10,2100-01-01 01:00:00,1,99,later repeat
1,10,2100-01-01 04:00:00,1,100,out of time order
1,10,2100-01-01 02:00:00,1, 80% ,beats the lab row
2,20,2100-01-02 01:00:00,1,70,no patient row
2,20,2100-01-02 03:00:00,3,5,constant feature after discharge
3,30,2100-01-03 01:00:00,1,140,short stay that still sets the maximum
3,30,2100-01-03 02:00:00,1,120,short stay
5,50,2100-01-05 01:00:00,1,999,null flag
9,10,2100-01-01 05:00:00,1,999,wrong patient
""",
    "LABEVENTS.csv": """subject_id,hadm_id,charttime,itemid,value
1,10,2100-01-01 02:00:00,1,61
1,10,2100-01-01 03:00:00,2,"1,000"
2,20,2100-01-02 02:00:00,2,3000
4,40,2100-01-04 01:00:00,2,9999
1,,2100-01-01 06:00:00,2,9999
""",
    "ADMISSIONS.csv": """subject_id,hadm_id,admittime,dischtime,hospital_expire_flag
1,10,2100-01-01 00:00:00,2100-01-01 10:00:00,0
2,20,2100-01-02 00:00:00,2100-01-02 02:00:00,1
3,30,2100-01-03 00:00:00,2100-01-03 10:00:00,0
4,40,2100-01-04 00:00:00,2100-01-04 10:00:00,0
5,50,2100-01-05 00:00:00,2100-01-05 10:00:00,
""",
    "PATIENTS.csv": "subject_id,gender,dob\n1,F,2040-01-01 00:00:00\n3,M,1800-01-01 00:00:00\n",
}


@pytest.fixture
def worked_dir(tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for name, text in EXAMPLE_FILES.items():
        (folder / name).write_text(text)
    return folder


def test_builds_example_dataset_from_csv_and_cache(spark, worked_dir, tmp_path):
    cache_dir = str(tmp_path / "cache")
    out_dir = str(tmp_path / "out")
    first_df, second_df = (
        datasets.build_dataset_from_files(spark, str(worked_dir), cache_dir, 2, out_dir)
        for _ in range(2)
    )
    rows = sorted(first_df.collect())
    assert [(row.hadm_id, row.step, row.x, row.y_hours) for row in rows] == [
        (10, 2, [[0, 0, 0], [0.25, 0, 0]], 7),
        (10, 3, [[0.25, 0, 0], [0.25, 0, 0]], 6),
        (20, 2, [[0.125, 0, 0], [0.125, 1, 0]], -1),
    ]
    assert [row.y_norm for row in rows] == pytest.approx(
        [0.842927, 0.561951, -1.404879], abs=1e-6
    )
    assert_same_rows(second_df, first_df)
    assert len(VersionStore(spark, cache_dir).finished()) == 1
    assert_same_rows(read_published(spark, out_dir, "samples"), first_df)
    assert read_published(spark, out_dir, "features").collect() == [
        (1, 0, 60, 140),
        (2, 1, 1000, 3000),
        (3, 2, 5, 5),
    ]
    assert tuple(
        read_published(spark, out_dir, "label_scale").first()
    ) == pytest.approx((4, (38 / 3) ** 0.5))


def test_row_cap_keeps_first_records_of_each_file(spark, worked_dir):
    samples_df = datasets.build_dataset_from_files(
        spark, str(worked_dir), window_length=2, row_cap=2
    )
    assert samples_df.select("hadm_id", "x", "y_hours", "y_norm").collect() == [
        (10, [[0, 0], [1, 0]], 7, 0)
    ]


def test_build_fails_when_only_source_file_lacks_required_column(spark, worked_dir):
    (worked_dir / "PATIENTS.csv").write_text("subject_id,Gender,dob\n1,F,2040-01-01\n")
    with pytest.raises(
        MissingColumnError, match="PATIENTS.csv lacks the required column gender"
    ):
        datasets.build_dataset_from_files(spark, str(worked_dir))


def test_build_fails_when_source_file_is_missing(spark, worked_dir):
    (worked_dir / "LABEVENTS.csv").rename(worked_dir / "LABEVENTS.csv.gz")
    with pytest.raises(FileNotFoundError, match="no file named LABEVENTS.csv"):
        datasets.build_dataset_from_files(spark, str(worked_dir), window_length=2)


def test_build_fails_when_directory_has_no_source_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has no hospital table"):
        datasets.build_dataset(spark, str(tmp_path))


def test_table_columns_match_in_lower_or_upper_case_only(spark, tmp_path):
    data_dir = write_tables(tmp_path, chartevents=[make_reading(1, 1, 0, 1, 5)])
    table = pq.read_table(tmp_path / "chartevents.parquet")
    pq.write_table(
        table.rename_columns({"value": "VALUE"}), tmp_path / "chartevents.parquet"
    )
    assert readings.clean_numeric_values(spark, data_dir).collect() == [("chart", 1, 5)]
    pq.write_table(
        table.rename_columns({"value": "Value"}), tmp_path / "chartevents.parquet"
    )
    with pytest.raises(
        MissingColumnError, match="chartevents lacks the required column value"
    ):
        datasets.build_dataset(spark, data_dir)


@pytest.mark.parametrize(
    "job, values, end, message",
    [
        (datasets.build_dataset, ["ERROR"] * 12, 20, "No complete row"),
        (datasets.build_dataset, range(10), 20, "No sample"),
        (datasets.build_dataset, range(12), None, "No sample"),
        (datasets.build_dataset_per_stay, range(12), 20, "No complete row"),
        (datasets.build_dataset_split_first, range(12), 20, "No sample"),
    ],
)
def test_build_fails_when_dataset_is_empty(spark, tmp_path, job, values, end, message):
    chart_rows = [
        make_reading(hour, 1, hour, 1, value) for hour, value in enumerate(values)
    ]
    with pytest.raises(EmptyDatasetError, match=message):
        job(
            spark,
            write_tables(
                tmp_path, chartevents=chart_rows, admissions=[make_admission(1, 1, end)]
            ),
        )


def test_exceeding_feature_limit_raises_instead_of_truncating(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_FEATURES", 3)
    with pytest.raises(SizeLimitError, match="more than 3 items"):
        datasets.build_dataset(spark, odd_dir)


def test_feature_ranges_supports_more_items_than_feature_limit(spark, tmp_path):
    items = range(scaling.MAX_FEATURES + 1)
    chart_rows = [make_reading(item, 1, 0, 3 * item, item) for item in items]
    ranges_df = readings.feature_ranges(
        spark,
        write_tables(
            tmp_path, chartevents=chart_rows, admissions=[make_admission(1, 1, 9)]
        ),
    )
    assert sorted(ranges_df.collect()) == [
        (3 * item, item, 1, item, item, True) for item in items
    ]


def test_min_max_scaling_handles_range_that_overflows_double(spark, tmp_path):
    chart_rows = [
        make_reading(hour, 1, hour, 1, value)
        for hour, value in enumerate([-1e308, 0, 1e308, 5])
    ]
    data_dir = write_tables(
        tmp_path, chartevents=chart_rows, admissions=[make_admission(1, 1, 9)]
    )
    assert sorted(
        row.scaled for row in readings.scaled_readings(spark, data_dir).collect()
    ) == [0, 0.5, 0.5, 1]
    assert datasets.build_dataset(spark, data_dir, window_length=3).first().x == [
        [0],
        [0.5],
        [1],
    ]


def test_many_features_are_forward_filled_across_stays_and_scaled(
    strained_spark, tmp_path
):
    """Item k is 10 at hour k and 20 at hour k + 1 of the first stay; the second stay measures only item 0."""
    chart_rows = [
        make_reading(2 * item + offset, 1, item + offset, item, 10 + 10 * offset)
        for item in range(100)
        for offset in (0, 1)
    ]
    chart_rows += [make_reading(200 + hour, 2, hour, 0, 15) for hour in range(3)]
    data_dir = write_tables(
        tmp_path,
        chartevents=chart_rows,
        admissions=[make_admission(1, 1, 200), make_admission(2, 2, 200)],
    )
    rows = [[float(item < hour) for item in range(100)] for hour in range(101)]
    expected = [(1, step, rows[step - 2 : step]) for step in range(2, 101)] + [
        (2, 2, [[0.5] + [1] * 99] * 2)
    ]
    samples_df = datasets.build_dataset(strained_spark, data_dir, window_length=2)
    assert sorted(samples_df.select("hadm_id", "step", "x").collect()) == expected


def test_held_out_patient_does_not_leak_into_training_set(spark, tmp_path):
    def build_samples(dir_name, test_readings, test_end_hours):
        chart_rows = [
            make_reading(10 * stay + n, stay, stay + n, 1, 10 * stay + 10 * n)
            for stay in range(4)
            for n in (0, 1)
        ]
        chart_rows += [
            make_reading(90 + n, 9, 50 + n, item, value)
            for n, (item, value) in enumerate(test_readings)
        ]
        admissions = [
            *(make_admission(stay, stay, 3) for stay in range(4)),
            make_admission(9, 9, test_end_hours),
        ]
        data_dir = write_tables(
            tmp_path / dir_name, chartevents=chart_rows, admissions=admissions
        )
        samples_df = datasets.build_dataset_split_first(
            spark, data_dir, window_length=1
        )
        return sorted(
            samples_df.select("hadm_id", "split", "x", "y_hours", "y_norm").collect()
        )

    *train_rows, test_row = build_samples("one", [(1, 80), (1, 5)], 52)
    assert [row[:4] for row in train_rows] == [
        (stay, "train", [[stay / 4]], 2 - stay) for stay in range(4)
    ]
    assert test_row == (9, "test", [[2]], 1, pytest.approx(0.5 / 1.25**0.5))
    assert build_samples("other", [(2, 7), (1, -999)], 5000)[:-1] == train_rows


def test_build_cleans_up_shared_scratch_directory(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda session: str(tmp_path / "shared")
    )
    samples_df = datasets.train_test_split(spark, odd_dir, str(tmp_path / "out"))
    assert list((tmp_path / "shared").iterdir()) == []
    assert samples_df.count() > 0


def test_sample_split_is_exact_deterministic_and_published_with_windows(
    spark, strained_spark, odd_dir, tmp_path
):
    split_df = datasets.train_test_split(spark, odd_dir, str(tmp_path))
    assert split_df.where("split = 'test'").count() == -(-split_df.count() // 5)
    assert_same_rows(datasets.train_test_split(strained_spark, odd_dir), split_df)
    assert_same_rows(
        read_published(spark, str(tmp_path), "samples").drop("split"),
        run_sql(BUILD_DATASET, odd_dir),
    )


def test_sample_split_is_unbiased_across_stays_and_labels(spark, medium_dir):
    split_pdf = datasets.train_test_split(spark, medium_dir).toPandas()
    for sort_columns in (["subject_id", "hadm_id", "step"], ["y_hours"]):
        quartiles = np.array_split(
            split_pdf.sort_values(sort_columns)["split"].to_numpy() == "test", 4
        )
        assert all(0.15 < quartile.mean() < 0.25 for quartile in quartiles)


def test_patient_split_assigns_each_patient_to_one_split(
    spark, strained_spark, odd_dir
):
    split_df = datasets.split_by_patient(spark, odd_dir)
    assert_same_rows(
        split_df.drop("split"),
        run_sql(f"FROM ({LABELLED_ROWS}) WHERE step >= 10", odd_dir),
    )
    assignments_pdf = split_df.select("subject_id", "split").distinct().toPandas()
    assert assignments_pdf["subject_id"].is_unique
    assert (assignments_pdf["split"] == "test").sum() == -(-len(assignments_pdf) // 5)
    assert_same_rows(datasets.split_by_patient(strained_spark, odd_dir), split_df)


def test_export_preserves_row_order_across_sorted_part_files(
    strained_spark, odd_dir, tmp_path
):
    n_rows = series.timeline_export(strained_spark, odd_dir, str(tmp_path)).count()
    part_files = sorted(tmp_path.glob("*/timeline/part-*"))
    exported = pa.concat_tables(pq.read_table(part_file) for part_file in part_files)
    assert len(part_files) > 5
    assert exported["timeline_no"].to_pylist() == list(range(n_rows))
    assert [len(values) for values in exported["measured"].to_pylist()] == exported[
        "n_measured"
    ].to_pylist()


@pytest.mark.parametrize("job", [series.wide_series, readings.feature_ranges])
def test_feature_order_is_published(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    columns = ["itemid", "feature_no", "range_min", "range_max"]
    published_df = read_published(spark, str(tmp_path), "features").select(columns)
    assert_same_rows(published_df, run_sql(FEATURE_RANGES, odd_dir).select(columns))


def test_dropped_readings_are_published_with_reasons(spark, odd_dir, tmp_path):
    quality.reading_loss_audit(spark, odd_dir, str(tmp_path))
    dropped_sql = f"SELECT feed, row_id, outcome AS reason FROM ({READING_OUTCOMES}) WHERE outcome <> 'used'"
    assert_same_rows(
        read_published(spark, str(tmp_path), "dropped_readings"),
        run_sql(dropped_sql, odd_dir),
    )


def test_capped_sources_writes_valid_data_directory(spark, odd_dir, tmp_path):
    extracts.capped_sources(spark, odd_dir, str(tmp_path), row_caps=(200,))
    capped_dir = str(next(Path(tmp_path).glob("*/first_200")))
    for table in ("chartevents", "labevents", "admissions", "patients"):
        assert_same_rows(
            run_sql(f"FROM {table}", capped_dir),
            run_sql(f"FROM {table} ORDER BY row_id LIMIT 200", odd_dir),
        )
    assert readings.clean_numeric_values(spark, capped_dir).count() == 400
