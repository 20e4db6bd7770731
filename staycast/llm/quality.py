"""A document quality classifier that applies attention over all passages and is trained on document-level labels."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from staycast.io.small_tables import create_local_dataframe
from staycast.io.versions import publish, read_published
from staycast.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from staycast.llm.attention import GatedAttention
from staycast.llm.documents import (
    limit_arrow_batch_bytes,
    nest_columns,
    text_or_empty,
    texts,
    unnest_columns,
)
from staycast.llm.passages import N_FEATURES, encode_passages, passage_count

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 100_000
THRESHOLD = 0.5

_VECTOR_BYTES = 2 * N_FEATURES


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> GatedAttention:
    """Train on the texts of the documents that appear in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Whole documents are sampled in hash order, up to ``max_documents`` documents and ``max_passages`` total passages
    (26 MB of features by default). Null ids and labels are ignored, rows are deduplicated, and multiple labels for a
    document are averaged. If no document is labelled, the model scores everything 0.5.
    """
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)
    corpus = texts(documents).withColumn("draw", xxhash64("doc_id", "text"))
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    eligible = corpus.select("doc_id", "draw", passage_count("text").alias("n")).filter(
        col("n") <= max_passages
    )
    candidates = (
        eligible.distinct().join(targets, "doc_id").orderBy("draw").take(max_documents)
    )
    totals = accumulate(row.n for row in candidates)
    selected = [
        (row.draw, row.target)
        for row, total in zip(candidates, totals, strict=True)
        if total <= max_passages
    ]

    @arrow_udf("binary")
    def encode_bags(batch: pa.Array) -> pa.Array:
        features, n_passages = encode_passages(batch)
        return to_binary_array(
            features.ravel(), lengths_to_offsets(n_passages) * _VECTOR_BYTES
        ).cast(pa.binary())

    sample = corpus.join(
        broadcast(
            create_local_dataframe(spark, selected, "draw bigint, target double")
        ),
        "draw",
    ).distinct()
    sample = (
        sample.select("draw", "target", encode_bags("text").alias("bag"))
        .toArrow()
        .sort_by("draw")
    )
    data, offsets = flatten_bytes(sample["bag"].combine_chunks())
    features = data.view(np.float16).reshape(-1, N_FEATURES)
    return GatedAttention.fit(
        features, np.diff(offsets) // _VECTOR_BYTES, sample["target"].to_numpy()
    )


def save_quality_model(
    spark: SparkSession, model: GatedAttention, model_dir: str
) -> None:
    """Publish the weights as the latest version in ``model_dir``, so later crawls can be scored without labels."""
    tensors = [
        (name, list(weights.shape), weights.ravel())
        for name, weights in model.weights.items()
    ]
    publish(
        create_local_dataframe(
            spark, tensors, "name string, shape array<int>, weights array<double>"
        ),
        model_dir,
        "tensors",
    )


def load_quality_model(spark: SparkSession, model_dir: str) -> GatedAttention:
    """Load the latest fully written model from ``model_dir``."""
    tensors = read_published(spark, model_dir, "tensors").collect()
    return GatedAttention(
        {name: np.reshape(weights, shape) for name, shape, weights in tensors}
    )


def quality_score(text: Column | str, model: GatedAttention) -> Column:
    """Return the probability that a text is high quality, using all of its passages and no other input.

    Null is scored as an empty string. Scores are rounded to nine decimal places so that identical texts tie exactly.
    """

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.forward(*encode_passages(batch)).scores.round(9))

    return score(text_or_empty(text))


def score_documents(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Add each document's :func:`quality_score` as ``score``, replacing any existing column of that name.

    All rows are preserved, including duplicates and rows without an id. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    return unnest_columns(
        nest_columns(documents), {"score": quality_score("row.text", model)}
    )


def keep_good_documents(
    documents: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows whose :func:`quality_score` is at least ``threshold``, leaving them unchanged."""
    limit_arrow_batch_bytes(documents.sparkSession)
    return documents.filter(quality_score("text", model) >= threshold)
