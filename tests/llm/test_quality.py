"""Tests for the quality model's gradients, attention weights and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from staycast.io.small_tables import create_local_dataframe
from staycast.llm import jobs
from staycast.llm.attention import GatedAttention
from staycast.llm.passages import N_FEATURES, encode_passages
from staycast.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    load_quality_model,
    save_quality_model,
    score_documents,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = GatedAttention.initial(5, rng)
    model.weights["score"] += rng.normal(size=model.weights["score"].shape)
    passages = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.forward(passages, sizes).scores)
        ).mean()

    for name, gradient in model.gradients(passages, sizes, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_peaks_on_passage_that_determines_label():
    rng = np.random.default_rng(0)
    passages = rng.normal(size=(600, 20, 4))
    sizes = np.full(600, 20)
    labels = np.arange(600) % 2.0
    passages[labels == 0, 13, 0] += 6
    model = GatedAttention.fit(passages[:400].reshape(-1, 4), sizes[:400], labels[:400])
    held_out_output = model.forward(passages[400:].reshape(-1, 4), sizes[400:])
    assert ((held_out_output.scores >= 0.5) == labels[400:]).mean() > 0.95
    assert (
        held_out_output.attention.reshape(-1, 20)[::2].argmax(axis=1) == 13
    ).mean() > 0.95


def test_passages_cover_full_text_and_are_independent_of_batching():
    texts = ["", "short ", LONG_TEXT, LONG_TEXT[:-1] + "!", ""]
    passages, sizes = encode_passages(pa.array(texts))
    assert passages.shape == (sizes.sum(), N_FEATURES) and np.isfinite(passages).all()
    unbatched = [encode_passages(pa.array([text]))[0] for text in texts]
    assert np.array_equal(passages, np.concatenate(unbatched))
    assert not np.array_equal(unbatched[2][-1], unbatched[3][-1])


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    scored = jobs.score_quality(spark, medium_dir)
    held_out = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95

    flipped = when(jobs.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_corpus_table(spark, medium_dir).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(jobs.score_quality(spark, str(tmp_path)).collect()) == sorted(
        scored.collect()
    )


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    labels = create_local_dataframe(
        spark,
        [(1, 0), (2, 0), (5, 1), (5, 1), (4, None), (None, 1), (99, 0), (2**40, 1)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(odd_documents, labels, max_passages=50)
    rows = score_documents(odd_documents, model).collect()
    assert [(row.doc_id, row.text, row["row"]) for row in rows] == [
        (*input_row, "kept") for input_row in EDGE_CASE_ROWS
    ]
    scores = {row.doc_id: row.score for row in rows}
    assert 0 <= scores[1] == scores[2] < 0.5 < scores[5] == scores[6] <= 1
    retained_ids = [
        row.doc_id for row in keep_good_documents(odd_documents, model).collect()
    ]
    assert retained_ids == [row.doc_id for row in rows if row.score >= 0.5]


def test_keeps_all_documents_when_training_set_is_empty(
    spark, odd_documents, no_documents
):
    model = fit_quality_model(
        no_documents, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert keep_good_documents(odd_documents, model).count() == len(EDGE_CASE_ROWS)
    assert score_documents(no_documents, model).collect() == []


def test_load_restores_latest_saved_model_exactly(spark, tmp_path):
    old, new = (
        GatedAttention.initial(N_FEATURES, np.random.default_rng(seed))
        for seed in range(2)
    )
    for model in (old, new):
        save_quality_model(spark, model, str(tmp_path))
    np.testing.assert_equal(
        load_quality_model(spark, str(tmp_path)).weights, new.weights
    )
