"""Tests for physical plan properties that the jobs need in order to scale to large datasets."""

import re

import pytest

from staycast.operators.datasets import standard_dataset
from staycast.plans import evaluation, quality, readings
from staycast.sources.hospital import Hospital, open_hospital


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(
        open_hospital(spark, small_dir).first_readings([93, 407]), "formatted"
    )
    assert "In(itemid, [407,93])" in plan and "IsNotNull(charttime)" in plan
    assert not re.search("storetime|valueuom|diagnosis|admittime", plan)


def test_deduplication_partially_aggregates_before_shuffling_on_composite_key(
    spark, small_dir, plan_of
):
    plan = plan_of(readings.first_readings(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(.*charttime.*itemid.*\n.*HashAggregate.*partial_min_by",
        plan,
    )
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
@pytest.mark.parametrize("step", [Hospital.first_readings, Hospital.series])
def test_readings_are_shuffled_once_with_or_without_broadcasts(
    request, small_dir, plan_of, session, step
):
    plan = plan_of(
        step(open_hospital(request.getfixturevalue(session), small_dir)), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("charttime" in columns for columns in exchange_inputs) == 1


def test_stage_counts_do_not_rescan_event_tables(spark, small_dir):
    assert not any(
        "events" in path for path in quality.stage_counts(spark, small_dir).inputFiles()
    )


def test_windows_are_built_per_block_in_jvm_and_never_shuffled(
    spark, small_dir, plan_of
):
    plan = plan_of(standard_dataset(open_hospital(spark, small_dir).series()).samples)
    final_stage = plan.partition("Exchange")[0]
    assert not re.search("Python|Arrow|Pandas|Join|Cartesian|SinglePartition", plan)
    assert "collect_list" in final_stage
    assert set(re.findall(r"windowspecdefinition\((\w+)", final_stage)) == {"block"}
    assert final_stage.count("Sort [") == 1


@pytest.mark.parametrize(
    "job",
    [
        evaluation.preview_predictions,
        evaluation.scatter_sample,
        evaluation.worst_predicted_stays,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(model_id#\w+, \d+\).*\n.*WindowGroupLimit.*Partial",
        plan,
    )
