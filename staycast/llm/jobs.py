"""Jobs that run each corpus operator on a data directory and report digests for auditing the output.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` or ``embeddings.parquet``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring,
    transform,
    xxhash64,
)

from staycast.llm import bpe, line_dedup, packing, pii, quality, sharding, simhash
from staycast.llm.attention import GatedAttention
from staycast.llm.documents import texts
from staycast.llm.neighbours import PermutationIndex
from staycast.llm.pii_rules import KINDS

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
ROW_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE; return the token count and digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(_tokenizer_path(tokenizer_dir, RANK_FILE))
    return bpe.encode(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping first occurrences and reporting the removed lines."""
    return line_dedup.remove_repeated_runs(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span count per base PII kind, a digest of those spans, and all detected spans."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return pii.find_personal_data(texts(read_corpus_table(spark, data_dir))).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.base),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate the quality classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(documents: DataFrame, data_dir: str) -> GatedAttention:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~is_held_out()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document, flagging those in the holdout set."""
    documents = texts(read_corpus_table(spark, data_dir))
    scored = quality.score_documents(
        documents, train_quality_model(documents, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with the CRC-32 of its token ids."""
    sequences = packing.pack_documents(
        documents, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )

    def with_checksum(piece: Column) -> Column:
        start, length = (
            (packing.ID_BYTES * piece[name]).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", crc32(substring("token_ids", start + 1, length))
        )

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`packed_pieces` on all documents in ``data_dir``."""
    return packed_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)


def balance_shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Build a manifest of each document's shard and slot, co-locating identical texts and balancing bytes per shard.

    Byte-balanced shards are reassigned from scratch when the shard count changes, so ``grown_shard`` is null.
    """
    manifest = texts(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = sharding.assign_shards(
        manifest, col("text_hash"), col("size"), n_shards
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def search_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")
