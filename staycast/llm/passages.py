"""Batched chunking of texts into passages, each encoded as a fixed-length feature vector."""

import zlib
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit, octet_length

from staycast.llm.arrays import flatten_bytes, lengths_to_parent_indices, ranges
from staycast.llm.words import split_words

PASSAGE_BYTES = 512

# Each lowercase letter and punctuation mark has its own class; unlisted control characters map to class 0.
_BYTE_CLASSES = [
    *([ord(character)] for character in ascii_lowercase + punctuation + " \n"),
    list(ascii_uppercase.encode()),
    list(digits.encode()),
    list(range(0x80, 0x100)),
]
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_WORD_BUCKETS = 64
N_FEATURES = _N_CLASSES + _WORD_BUCKETS + 4


def passage_count(text: Column | str) -> Column:
    """Return the number of passages that :func:`encode_passages` produces for a text."""
    return greatest(ceil(octet_length(text) / PASSAGE_BYTES), lit(1))


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature vectors of all passages in order, and the passage count of each text.

    Each text is split evenly into passages of at most 512 bytes; an empty text yields one empty passage. The features
    are character class and hashed word frequencies, the fractions of words that occur earlier in the passage and that
    repeat the previous word, the mean word length and the passage length.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    n_passages = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_ids = lengths_to_parent_indices(n_passages)
    starts = (
        offsets[text_ids]
        + ranges(np.zeros_like(n_passages), n_passages)
        * lengths[text_ids]
        // n_passages[text_ids]
    )
    n_bytes = np.diff(starts, append=len(data))

    def count_per_passage(
        passage_ids: np.ndarray, bucket: np.ndarray | int = 0, n_buckets: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * n_buckets + bucket, minlength=len(starts) * n_buckets
        ).reshape(-1, n_buckets)

    byte_to_passage = np.repeat(np.arange(len(starts), dtype=np.int32), n_bytes)
    char_freqs = (
        count_per_passage(byte_to_passage, _CLASS_OF_BYTE[data], _N_CLASSES)
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = split_words(texts).values
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    passage_ids = byte_to_passage[flatten_bytes(words)[1][:-1]].astype(np.int64)
    buckets = (
        np.fromiter(map(zlib.crc32, encoded.dictionary.to_pylist()), np.int64)
        % _WORD_BUCKETS
    )
    word_keys = passage_ids << 32 | word_ids
    repeat_counts = [
        count_per_passage(keys[1:][keys[1:] == keys[:-1]] >> 32)
        for keys in (np.sort(word_keys), word_keys)
    ]
    n_words = np.maximum(count_per_passage(passage_ids), 1)
    features = [
        np.sqrt(char_freqs),
        np.sqrt(
            count_per_passage(passage_ids, buckets[word_ids], _WORD_BUCKETS) / n_words
        )
        / 2,
        *(count / n_words for count in repeat_counts),
        np.log1p(n_bytes[:, None] / n_words) / 4,
        np.log1p(n_bytes[:, None]) / 16,
    ]
    return np.hstack(features).astype(np.float16), n_passages
