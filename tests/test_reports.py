"""Tests for reports using small synthetic tables and hand-computed expected values."""

from datetime import date, datetime

import pytest

from staycast.plans import evaluation, profiles, quality, run_logs
from tests.made_up import make_admission, at, make_reading, write_tables

# With mean 0 and standard deviation 1, standardised predictions are already in hours.
MODELS = [{"model_id": model, "y_mean": 0.0, "y_std": 1.0} for model in (1, 2, 3)]


def forecast(forecast_id, model, hadm_id, chart_hour, prediction, scored=None):
    timestamps = {
        "charttime": at(chart_hour),
        "scored_at": at(chart_hour if scored is None else scored),
    }
    return {
        "forecast_id": forecast_id,
        "model_id": model,
        "hadm_id": hadm_id,
        "pred_norm": float(prediction),
    } | timestamps


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, *args, **tables):
        return sorted(
            map(
                tuple,
                job(
                    spark,
                    write_tables(tmp_path, released_models=MODELS, **tables),
                    *args
                ).collect(),
            ),
            key=repr,
        )

    return run_report


def test_compare_models_uses_latest_forecasts_at_common_timestamps(report):
    forecasts = [
        forecast(1, 1, 1, 0, 99),
        forecast(2, 1, 1, 0, 11),
        forecast(3, 2, 1, 0, 7),
        forecast(4, 1, 1, 2, 10),
        forecast(5, 2, 1, 2, 6),
        forecast(6, 3, 1, 2, 8),
        forecast(7, 3, 1, 5, 0),
    ]
    assert report(
        evaluation.compare_models,
        admissions=[make_admission(1, 1, 10)],
        forecasts=forecasts,
    ) == [
        (1, 2, 2, 1.5, 2.5, 1, 0, 1),
        (1, 3, 1, 2, 0, 0, 1, 0),
        (2, 3, 1, 2, 0, 0, 1, 0),
    ]


def test_error_by_stay_length_handles_bucket_boundaries(report):
    stays = [
        make_admission(1, 1, 167),
        make_admission(2, 2, 168),
        make_admission(3, 3, 1500),
        make_admission(4, 4, 9, admittime=None),
    ]
    predictions = [(1, 168), (1, 160), (2, 170), (3, 1497), (4, 9)]
    forecasts = [
        forecast(i, 1, hadm_id, 0, hours)
        for i, (hadm_id, hours) in enumerate(predictions)
    ]
    assert report(
        evaluation.error_by_stay_length, admissions=stays, forecasts=forecasts
    ) == [
        (1, "long", 1, 1, 3, 3, -3),
        (1, "medium", 1, 1, 2, 2, 2),
        (1, "short", 2, 1, 4, 5, -3),
        (1, "unknown", 1, 1, 0, 0, 0),
    ]


def test_error_by_patient_group_uses_first_patient_record(report):
    patients = [
        {"row_id": 1, "subject_id": 1, "gender": " f", "dob": datetime(1831, 1, 1)},
        {"row_id": 2, "subject_id": 1, "gender": "M", "dob": datetime(2100, 1, 1)},
        {"row_id": 3, "subject_id": 2, "gender": "F", "dob": datetime(2091, 12, 31)},
    ]
    stays = [
        make_admission(1, 1, 10, hospital_expire_flag=1),
        make_admission(2, 2, 10),
        make_admission(3, 3, 10, hospital_expire_flag=None),
    ]
    forecasts = [
        forecast(1, 1, 1, 0, 11),
        forecast(2, 1, 2, 0, 3),
        forecast(3, 1, 3, 0, 12),
    ]
    assert report(
        evaluation.error_by_patient_group,
        patients=patients,
        admissions=stays,
        forecasts=forecasts,
    ) == [
        (1, "age", "40", 1, 7, 7, -7),
        (1, "age", "90", 1, 1, 1, 1),
        (1, "age", "unknown", 1, 2, 2, 2),
        (1, "gender", "F", 2, 4, 5, -3),
        (1, "gender", "unknown", 1, 2, 2, 2),
        (1, "outcome", "died", 1, 1, 1, 1),
        (1, "outcome", "survived", 1, 7, 7, -7),
        (1, "outcome", "unknown", 1, 2, 2, 2),
    ]


def test_backtest_uses_only_forecasts_available_as_of_midnight(report):
    stays = [make_admission(1, 1, 96), make_admission(2, 2, 48)]
    forecasts = [
        forecast(1, 1, 1, 0, 24.5),
        forecast(2, 1, 1, 20, 90, scored=73),
        forecast(3, 1, 1, 30, 66),
        forecast(4, 1, 1, 10, 500, scored=47),
        forecast(5, 1, 2, 24, 25),
    ]
    assert report(
        evaluation.backtest_daily_discharges, admissions=stays, forecasts=forecasts
    ) == [
        (1, date(2131, 3, 11), 1, 0, 0, 0),
        (1, date(2131, 3, 12), 2, 1, 1, 0),
        (1, date(2131, 3, 14), 1, 1, 1, 1),
    ]


EPOCH_LOG = [
    {
        "log_id": 10 * run_id + epoch,
        "run_id": run_id,
        "epoch": epoch,
        "val_loss": loss,
        "val_mae": 1.0,
    }
    for run_id, losses in {1: [5, 4, 4, 9, 1], 2: [float("nan"), 6, None, 7, 3]}.items()
    for epoch, loss in enumerate(losses, 1)
] + [{"log_id": 0, "run_id": 1, "epoch": 3, "val_loss": 0.5}]


def test_early_stopping_patience_counts_ties_and_skips_unvalidated_epochs(report):
    assert report(run_logs.early_stopping, 2, epoch_log=EPOCH_LOG) == [
        (1, True, 4, 2, 4, 1),
        (2, False, 5, 5, 3, 0),
    ]


def test_checkpoints_are_saved_only_on_improvement_before_early_stop(report):
    assert report(run_logs.checkpoint_saves, 2, epoch_log=EPOCH_LOG) == [
        (1, 1, 1, 5, 1, False, False),
        (1, 2, 2, 4, 1, True, False),
        (2, 2, 1, 6, 1, False, False),
        (2, 5, 2, 3, 1, True, True),
    ]


def test_admission_checks_report_one_issue_per_failed_check(report):
    stays = [
        make_admission(1, 1, 10),
        make_admission(2, 2, -1),
        make_admission(3, 2, 5, subject_id=7, hospital_expire_flag=1),
        make_admission(4, 3, None, hospital_expire_flag=None),
    ]
    tables = {
        "admissions": stays,
        "patients": [
            {"row_id": subject_id, "subject_id": subject_id} for subject_id in (1, 2)
        ],
        "chartevents": [
            make_reading(1, 1, 10, 1, "asleep"),
            make_reading(2, 2, 0, 1, 5),
        ],
        "labevents": [make_reading(1, 3, 0, 1, 5)],
    }
    stay_2_issues = [
        "end_conflict",
        "ends_before_start",
        "flag_conflict",
        "patient_conflict",
        "readings_after_end",
        "repeated",
    ]
    stay_3_issues = ["no_bedside_data", "no_end", "no_flag", "no_patient"]
    expected = [(2, issue, 2) for issue in stay_2_issues] + [
        (3, issue, 4) for issue in stay_3_issues
    ]
    assert report(quality.admission_checks, **tables) == expected


def test_fill_source_report_attributes_imputed_values_to_their_source(report):
    stays = [
        make_admission(1, 1, 9),
        make_admission(2, 2, 9, subject_id=1),
        make_admission(3, 3, 9),
    ]
    chart_events = [make_reading(hour, 1, hour, 1, 0) for hour in range(4)] + [
        make_reading(9, 1, 1, 2, 0)
    ]
    chart_events += [
        make_reading(10 + hour, 2, hour, 1, 0, subject_id=1) for hour in range(3)
    ]
    chart_events += [make_reading(20 + hour, 3, hour, 1, 0) for hour in range(5)]
    expected = [(1, 12, 0, 0, 0, 0), (2, 1, 2, 3, 5, 1)]
    assert (
        report(quality.fill_source_report, admissions=stays, chartevents=chart_events)
        == expected
    )


def test_stage_counts_report_output_size_of_each_stage(report):
    stays = [
        make_admission(1, 1, 9),
        make_admission(2, 1, 9, hospital_expire_flag=1),
        make_admission(3, 2, 9),
        make_admission(4, 3, 9),
    ]
    chart_events = [
        make_reading(1, 1, 0, 1, 5),
        make_reading(2, 1, 0, 1, 6),
        make_reading(3, 1, 1, 2, 7),
        make_reading(4, 2, 0, 1, "asleep"),
    ]
    lab_events = [make_reading(1, 1, 1, 3, 8), make_reading(2, 3, 0, 4, 9)]
    counts = {
        stage: n
        for stage, n, _ in report(
            quality.stage_counts,
            3,
            admissions=stays,
            chartevents=chart_events,
            labevents=lab_events,
        )
    }
    assert counts == {
        "chart_rows": 4,
        "lab_rows": 2,
        "cohort_admissions": 2,
        "numeric_readings": 5,
        "first_readings": 6,
        "features": 3,
        "series_rows": 4,
        "samples": 1,
    }


def test_stay_length_summary_computes_exact_median_of_valid_stays(report):
    stays = [
        make_admission(hadm_id, hadm_id, end)
        for hadm_id, end in enumerate([10, 20, 30, 1500, -5, None, 77])
    ]
    stays.append(make_admission(9, 7, None, admission_type="URGENT"))
    chart_events = [
        make_reading(hadm_id, hadm_id, 0, 1, "asleep")
        for hadm_id in range(8)
        if hadm_id != 6
    ]
    assert report(
        profiles.stay_length_summary, admissions=stays, chartevents=chart_events
    ) == [
        ("URGENT", 0, 1, 0, 0, None, None, None),
        (None, 0, 6, 4, 1, 390, 25, 1500),
    ]
