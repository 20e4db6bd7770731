"""Pack tokenised documents into training sequences using first-fit decreasing bin packing."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from staycast.io.scratch import materialize
from staycast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    lengths_to_parent_indices,
    ranges,
)
from staycast.llm.documents import limit_arrow_batch_bytes, texts
from staycast.llm.tokenizer_files import text_encoder
from staycast.operators.joins import lookup

ID_BYTES = 4
SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_CHUNKS_PER_GROUP = 16


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each item, in input order, to the first bin with enough free space and return the bin indices.

    The bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree,
    so finding a bin takes a single root-to-leaf traversal.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``token_ids`` as little-endian uint32, and ``pieces``.

    Documents are hash-partitioned by id, text and ``seed`` into groups of about ``group_bytes`` of text, which mixes
    sources and spreads out duplicates. Texts are shuffled only once, then each group is tokenised and packed
    independently. Each document is terminated by ``end_id`` and is split only if it is longer than a sequence.
    Special token strings are treated as ordinary text. Sequence ids are unique but not consecutive.

    Every input row is packed, including duplicates and rows with a null id. Null or empty text encodes to just
    ``end_id``. Equal-length pieces are placed in id order. Empty input yields no sequences; other columns are ignored.
    """
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)
    corpus = texts(documents).withColumn("text", make_valid_utf8("text"))
    tokenize = text_encoder(tokenizer_file)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        group = group.take(lengths_to_parent_indices(group["copies"].to_numpy()))
        ids, lengths = flatten_lists(tokenize(group["text"].combine_chunks()))
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        token_ids, pieces = _pack(
            group["doc_id"].combine_chunks(), ids, lengths + 1, sequence_length
        )
        sequence_ids = (group["group"][0].as_py() << 32) + np.arange(len(pieces))
        return pa.table(
            {"sequence_id": sequence_ids, "token_ids": token_ids, "pieces": pieces}
        )

    assigned, n_groups = assign_groups(corpus, group_bytes, seed)
    n_tasks = min(n_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        assigned.repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def assign_groups(
    documents: DataFrame, group_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, ``text``, ``copies`` (input row count) and ``group``, and the group count.

    Rows with the same id and text always hash to the same group. When such duplicates are large enough to cause skew,
    they are collapsed to a count and split into salted chunks instead.
    """
    chunk_bytes = group_bytes // _CHUNKS_PER_GROUP
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    df = texts(documents).withColumns(
        {"draw": row_hash, "copies": lit(1).cast("bigint")}
    )
    key_stats = df.groupBy("draw").agg(
        F.sum(_row_bytes()).alias("bytes"), F.count("*").alias("copies")
    )
    is_skewed = (col("copies") > 1) & (col("bytes") > chunk_bytes)
    n_bytes, n_skewed = key_stats.agg(F.sum("bytes"), count_if(is_skewed)).first()
    if n_skewed:
        skewed_keys = materialize(
            key_stats.filter(is_skewed).select("draw"), "repeated-rows"
        )
        skewed, unskewed = (
            lookup(df, skewed_keys, ["draw"], how, max_rows=n_skewed)
            for how in ("semi", "anti")
        )
        df = unskewed.unionByName(_chunk_duplicates(skewed, chunk_bytes))
    n_groups = ceil((n_bytes or 1) / group_bytes)
    return (
        df.select(
            "doc_id",
            "text",
            "copies",
            pmod("draw", lit(n_groups)).cast("int").alias("group"),
        ),
        n_groups,
    )


def _row_bytes() -> Column:
    """Estimate a row's size in bytes, with a fixed overhead so that a corpus of empty texts is still distributed."""
    return octet_length("text").cast("bigint") + 64


def _chunk_duplicates(duplicates: DataFrame, chunk_bytes: int) -> DataFrame:
    count = col("count")
    rows_per_chunk = greatest(floor(chunk_bytes / _row_bytes()), lit(1))
    chunk_start = explode(sequence(lit(0).cast("bigint"), count - 1, rows_per_chunk))
    chunks = (
        duplicates.groupBy("doc_id", "text", "draw")
        .count()
        .withColumn("first", chunk_start)
    )
    copies = least(rows_per_chunk, count - col("first"))
    return chunks.select(
        "doc_id",
        "text",
        xxhash64("draw", "first").alias("draw"),
        copies.alias("copies"),
    )


def _pack(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> tuple[pa.Array, pa.Array]:
    """Pack one group's documents into sequences and return each sequence's token ids and pieces."""
    n_pieces = -(-doc_tokens // capacity)
    doc_index = lengths_to_parent_indices(n_pieces)
    start = ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)

    longest_first = np.argsort(-length, kind="stable")
    sequence_index = np.array(first_fit(length[longest_first].tolist(), capacity))
    packed_order = longest_first[np.argsort(sequence_index, kind="stable")]
    doc_index, start, length = (
        doc_index[packed_order],
        start[packed_order],
        length[packed_order],
    )

    piece_offsets = lengths_to_offsets(np.bincount(sequence_index))
    token_offsets = lengths_to_offsets(length)
    offset = token_offsets[:-1] - token_offsets[piece_offsets[np.sort(sequence_index)]]
    source_offsets = lengths_to_offsets(doc_tokens)[doc_index] + start
    packed = np.concatenate(
        [ids[pos : pos + n] for pos, n in zip(source_offsets, length, strict=True)]
    )
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_index), start, length, doc_tokens[doc_index], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    token_ids = to_binary_array(
        packed.astype("<u4"), ID_BYTES * token_offsets[piece_offsets]
    ).cast(pa.binary())
    return token_ids, pa.ListArray.from_arrays(piece_offsets, pieces)
