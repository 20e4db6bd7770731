"""Tests that every pipeline stage is applied and that clean documents pass through unchanged."""

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from staycast.io.scratch import write_table
from staycast.io.small_tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [-7, 1, 4, 5, 2**40]), ([], [])],
    ids=["odd", "empty"],
)
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows, kept):
    labels = create_local_dataframe(
        spark, [(5, 1), (None, 0), (4, None)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    tables = [make_documents(spark, rows).withColumn("removed_lines", lit("kept"))]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            write_table(stage(spark, tables[-1], str(tmp_path)), f"{tmp_path}/{name}")
        )
    *_, documents, pieces = tables
    assert sorted(documents.collect()) == sorted(
        {row for row in tables[0].collect() if row.doc_id in kept}
    )
    assert sorted(row.doc_id for row in pieces.filter("start = 0").collect()) == kept
