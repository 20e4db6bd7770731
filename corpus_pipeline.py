"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last preserve
the input columns, regardless of column names or nulls, and return an empty DataFrame for empty input.

Null text is treated as empty text. Duplicate rows and rows with a null id pass through the first two stages. The third
deduplicates rows, drops null ids, and keeps the smallest id in each group of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staycast.io.scratch import materialize_and_cleanup
from staycast.llm import jobs, line_dedup, pii, quality, simhash


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality.keep_good_documents(docs, jobs.train_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first. Full duplicates become empty and are left to the next stage."""
    return _update_char_count(line_dedup.remove_repeated_runs(docs, report=False))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its type."""
    return _update_char_count(pii.redact_personal_data(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the segments of each sequence."""
    return jobs.packed_pieces(docs)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage and deleted once the next stage has consumed it.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return jobs.read_corpus_table(spark, sf_dir)
        name, stage = STAGES[n_stages - 1]
        return materialize_and_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
