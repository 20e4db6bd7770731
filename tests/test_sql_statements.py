"""Parity tests between Spark jobs and their reference DuckDB queries, where one is defined."""

import importlib
import importlib.util
from functools import partial

import pytest

from staycast.cli import JOBS
from staycast.plans.extracts_sql import INGEST_EXTRACTS
from tests.background import in_background
from tests.compare import assert_same_rows, run_sql
from tests.made_up import write_tables


def _find_statement(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


STATEMENTS = {name: _find_statement(name) for name in JOBS if _find_statement(name)} | {
    "stream_ingest_extracts": INGEST_EXTRACTS
}
CASES = [
    (dataset, job_name)
    for dataset in ("given", "odd", "empty")
    for job_name in STATEMENTS
    if not (dataset == "empty" and job_name.startswith("build_dataset"))
]


@pytest.fixture(scope="module")
def folders(medium_dir, odd_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    checkpoint_tables = {
        table: run_sql(f"FROM {table}", odd_dir).to_pylist()
        for table in ("checkpoint_features", "checkpoint_tensors")
    }
    return {
        "given": medium_dir,
        "odd": odd_dir,
        "empty": write_tables(empty_dir, **checkpoint_tables),
    }


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, folders):
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        (dataset, job_name): partial(
            JOBS[job_name],
            strained_spark if dataset == "odd" else spark,
            folders[dataset],
        )
        for dataset, job_name in selected_cases
    }
    with in_background(jobs) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(case, results, folders):
    dataset, job_name = case
    expected = run_sql(STATEMENTS[job_name], folders[dataset])
    assert expected.num_rows or dataset == "empty"
    assert_same_rows(results[case].result(), expected)
