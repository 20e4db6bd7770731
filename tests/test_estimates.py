"""Test approximate aggregations, sampling and recalibration against exact results."""

import numpy as np
import pytest

from staycast.io.small_tables import create_local_dataframe
from staycast.models.calibration import calibrate
from staycast.models.network import huber_loss
from staycast.plans import evaluation, profiles
from staycast.plans.evaluation_sql import COMPARISON
from staycast.plans.readings_sql import READINGS, USABLE_READINGS
from tests.compare import assert_same_rows, sql_frame


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, values, percentiles):
    sorted_values = np.sort(values)
    for percentile in percentiles:
        ranks = (
            np.flatnonzero(
                np.isclose(sorted_values, row[f"p{percentile:02d}"], rtol=1e-12)
            )
            + 1
        )
        assert (
            np.abs(ranks - percentile / 100 * len(sorted_values)).min()
            <= 0.001 * len(sorted_values) + 1
        )


def test_item_quantiles_are_within_rank_tolerance(spark, data_dir):
    readings_pdf = sql_frame(
        f"FROM ({READINGS}) WHERE value_num IS NOT NULL AND itemid IS NOT NULL",
        data_dir,
    )
    rows = profiles.approx_item_quantiles(spark, data_dir).collect()
    assert sorted(row.itemid for row in rows) == sorted(set(readings_pdf.itemid))
    for row in rows:
        item_values = readings_pdf.value_num[readings_pdf.itemid == row.itemid]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(item_values),
            item_values.min(),
            item_values.max(),
        )
        assert_quantiles(row, item_values, (1, 25, 50, 75, 99))


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    comparison_pdf = sql_frame(COMPARISON, data_dir)
    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row.model_id for row in rows) == sorted(set(comparison_pdf.model_id))
    for row in rows:
        errors = comparison_pdf.error_hours[
            comparison_pdf.model_id == row.model_id
        ].abs()
        assert (row.n, row.max_abs_error) == pytest.approx((len(errors), errors.max()))
        assert_quantiles(row, errors, (50, 90, 95, 99))


def test_item_coverage_is_within_five_percent(spark, data_dir):
    counts_sql = (
        "count(*), count(DISTINCT subject_id), count(DISTINCT (subject_id, hadm_id))"
    )
    time_count_sql = "count(DISTINCT (subject_id, hadm_id, charttime))"
    exact = sql_frame(
        f"SELECT itemid, {counts_sql}, {time_count_sql} FROM ({USABLE_READINGS}) GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    exact = exact.to_numpy()
    estimated = np.array(
        sorted(profiles.approx_item_coverage(spark, data_dir).collect())
    )
    np.testing.assert_array_equal(estimated[:, :2], exact[:, :2])
    np.testing.assert_allclose(estimated[:, 2:], exact[:, 2:], rtol=0.05)


def test_scatter_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, strained_spark, data_dir
):
    comparison_pdf = sql_frame(COMPARISON, data_dir)
    sample_df = evaluation.scatter_sample(spark, data_dir)
    assert_same_rows(evaluation.scatter_sample(strained_spark, data_dir), sample_df)
    sample_pdf = sample_df.toPandas()
    assert sample_pdf.forecast_id.is_unique
    for model_id, rows in comparison_pdf.groupby("model_id"):
        sampled = sample_pdf[sample_pdf.model_id == model_id].set_index(
            "forecast_id", drop=False
        )
        assert len(sampled) == min(len(rows), 500)
        assert set(sampled.n_total) == {len(rows)}
        hour_columns = ["actual_hours", "predicted_hours"]
        np.testing.assert_allclose(
            sampled[hour_columns],
            rows.set_index("forecast_id").loc[sampled.index, hour_columns],
        )
        if len(rows) > 500:
            assert all(
                0.4 < (sampled[name] < rows[name].median()).mean() < 0.6
                for name in ("forecast_id", "actual_hours")
            )


def find_min_loss(x, y):
    """Return the minimum mean Huber loss over intercept and slope, using nested ternary search (the loss is convex)."""

    def ternary_search(objective, low, high):
        for _ in range(70):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def min_loss_for_slope(slope):
        return ternary_search(
            lambda intercept: huber_loss(intercept + slope * x, y)[0].mean(), -1e4, 1e4
        )

    return ternary_search(min_loss_for_slope, -1e3, 1e3)


def assert_optimal(row, x, y):
    assert row.n == len(x)
    assert row.loss_before == pytest.approx(huber_loss(x, y)[0].mean())
    assert row.loss_after == pytest.approx(
        huber_loss(row.intercept + row.slope * x, y)[0].mean()
    )
    assert row.loss_after <= min(
        row.loss_before, find_min_loss(x, y) * (1 + 1e-5) + 1e-15
    )


def test_recalibration_reaches_minimum_loss(spark, data_dir):
    rows_by_model = {
        model_id: rows
        for model_id, rows in sql_frame(COMPARISON, data_dir).groupby("model_id")
        if len(rows) >= 10
    }
    fitted = evaluation.recalibrate_models(spark, data_dir).collect()
    assert sorted(row.model_id for row in fitted) == sorted(rows_by_model)
    for row in fitted:
        assert_optimal(
            row,
            rows_by_model[row.model_id].pred_norm.to_numpy(),
            rows_by_model[row.model_id].label.to_numpy(),
        )


def test_recalibration_handles_degenerate_models(spark):
    rng = np.random.default_rng(0)
    x, noise = rng.normal(size=(2, 40))
    cases = [
        (np.full(40, 0.1), noise),
        (x, x),
        (x, 300 * x + 80 * noise + 2000),
        (np.append(x[1:], 1e9), x + noise),
        (np.append(x[1:], 1e200), x + noise),
        (x / 1000 + 5, x / 2 + noise),
    ]
    rows = [
        (model_id, pred, label)
        for model_id, case in enumerate(cases)
        for pred, label in zip(*case, strict=True)
    ]
    predictions_df = create_local_dataframe(
        spark, rows, "model_id bigint, pred_norm double, label double"
    )
    fitted = calibrate(predictions_df, range(len(cases)), min_rows=10).collect()
    assert len(fitted) == len(cases)
    for row in fitted:
        assert_optimal(row, *cases[row.model_id])
