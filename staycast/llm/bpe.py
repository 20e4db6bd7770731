"""Vectorized byte-level BPE tokenization.

Instead of merging one word at a time, a whole batch of distinct words is represented as linked lists of tokens. An
inverted index maps each mergeable pair to its positions. Merges are applied in rank order at all matching
positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import base64
import heapq
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from staycast.llm.arrays import lengths_to_offsets, flatten_bytes
from staycast.llm.documents import limit_arrow_batch_bytes, texts
from staycast.llm.splitting import piece_splitter
from staycast.llm.words import (
    LEXICON_WORDS,
    split_words,
    make_phrase_encoder,
    encode_word_lists,
    make_lexicon_encoder,
    make_lookup_encoder,
)

_NONE = -1
_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary mapping ids to token bytes and id pairs to merged tokens. A token's id is its merge rank."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    splitter: re.Pattern

    @classmethod
    def load(cls, rank_file: str) -> "Vocabulary":
        """Load a tiktoken rank file, where each line holds a base64-encoded token and its rank."""
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(
            tokens, byte_ids, pairs.copy(), merged.astype(np.int32), piece_splitter()
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair, returning -1 for pairs that cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], _NONE)

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word as a list of token ids."""
        return make_phrase_encoder(
            self._encode_phrases, np.diff(flatten_bytes(self.tokens)[1])
        )(words)

    def _encode_phrases(self, phrases: pa.Array) -> pa.LargeListArray:
        """Pre-tokenize and encode phrases, skipping merges for pieces that are already in the vocabulary."""
        pieces = [
            self.splitter.findall(phrase.decode()) for phrase in phrases.to_pylist()
        ]
        ids = np.arange(len(self.tokens) + 1, dtype=np.int32)
        singleton_ids = pa.LargeListArray.from_arrays(ids, ids[:-1])
        encode = make_lookup_encoder(
            self.tokens, singleton_ids, lambda misses: _MergeReplay(self, misses).run()
        )
        return encode_word_lists(
            pa.array(pieces, pa.large_list(pa.large_binary())), encode
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_known, ids, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


class _MergeReplay:
    """Applies BPE merges to pieces held as doubly linked lists, with each token stored at its first byte's position."""

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array):
        data, self.bounds = flatten_bytes(pieces)
        self.vocabulary = vocabulary
        self.token = vocabulary.byte_ids[data]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = _NONE
        # Inverted index keyed by merge rank. Entries can go stale, so they are validated against ``pending``.
        self.positions: dict[int, list[np.ndarray]] = {}
        self.pending = np.full(len(data), _NONE, np.int32)
        self.ranks: list[int] = []

    def run(self) -> pa.LargeListArray:
        """Apply all merges and return the token ids of each piece."""
        for start in range(0, len(self.token), _PAIRS_PER_BATCH):
            self._index_pairs(
                np.arange(
                    start,
                    min(start + _PAIRS_PER_BATCH, len(self.token)),
                    dtype=np.int32,
                )
            )
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.positions.pop(rank))
            positions = np.sort(positions[self.pending[positions] == rank])
            if len(positions):
                self._merge(self._without_overlaps(positions), rank)
        token_positions = np.flatnonzero(self.token != _NONE)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_positions, self.bounds), self.token[token_positions]
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        positions = positions[self.after[positions] != _NONE]
        self.pending[positions] = self.vocabulary.merge_of(
            self.token[positions], self.token[self.after[positions]]
        )
        positions = positions[self.pending[positions] != _NONE]
        positions = positions[np.argsort(self.pending[positions])]
        ranks = self.pending[positions]
        starts = np.flatnonzero(_is_first_occurrence(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)], strict=False
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.ranks, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as "aaaaa", keep the leftmost pair and every second one after it."""
        overlaps = np.concatenate(
            [[False], self.after[positions[:-1]] == positions[1:]]
        )
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.token[positions], self.token[right_positions] = rank, _NONE
        self.pending[positions] = self.pending[right_positions] = _NONE
        self.after[positions] = next_positions
        self.before[next_positions[next_positions != _NONE]] = positions[
            next_positions != _NONE
        ]
        prev_positions = self.before[positions]
        affected_positions = np.sort(
            np.concatenate([prev_positions[prev_positions != _NONE], positions])
        )
        self._index_pairs(affected_positions[_is_first_occurrence(affected_positions)])


def _is_first_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def encode(
    documents: DataFrame, vocabulary: Vocabulary, lexicon_size: int = LEXICON_WORDS
) -> DataFrame:
    """Tokenize each document's full text without special tokens, returning ``doc_id`` and ``token_ids``.

    The ``lexicon_size`` most frequent words in the corpus are encoded once up front. Rarer words are encoded
    once per batch of documents in which they occur. Document text is never shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text yields no
    tokens, empty input yields empty output, and other columns are ignored. Invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    corpus_df = texts(documents).withColumn("text", make_valid_utf8("text"))
    encode_words = make_lexicon_encoder(
        corpus_df, vocabulary.encode_words, lexicon_size
    )

    @arrow_udf("array<int>")
    def tokenize(text: pa.Array) -> pa.Array:
        return encode_word_lists(split_words(text), encode_words).cast(
            pa.list_(pa.int32())
        )

    return corpus_df.select("doc_id", tokenize("text").alias("token_ids"))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode_ids(id_lists)

    return decoded(token_ids)
