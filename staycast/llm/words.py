"""Deduplicate words before tokenising, so each distinct word is encoded only once.

Word boundaries are spaces followed by a visible character. Byte-level BPE never merges across
these boundaries, so a text's token ids are exactly the concatenated ids of its words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from staycast.io.scratch import materialize, scratch_scope
from staycast.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

ID_LISTS = pa.large_list(pa.int32())
LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 32

WordEncoder = Callable[[pa.Array], pa.LargeListArray]

# UTF-8 leading bytes that never start a whitespace character.
_IS_VISIBLE_START_BYTE = np.zeros(256, bool)
_IS_VISIBLE_START_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    True
)


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into words, as bytes. Concatenating the words reproduces the text."""
    data, text_offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = _IS_VISIBLE_START_BYTE[data[space_indices + 1]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), to_binary_array(data, word_offsets)
    )


def make_phrase_encoder(
    encode: WordEncoder, token_lengths: np.ndarray, words_per_phrase: int = 64
) -> WordEncoder:
    """Return an encoder that joins words into phrases before calling ``encode``, to reduce per-string overhead.

    ``token_lengths`` holds each token's byte length, indexed by id, and is used to split a phrase's ids by word.
    """

    def encode_words(words: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        continues_phrase = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & _IS_VISIBLE_START_BYTE[second_bytes]
        )
        continues_phrase[::words_per_phrase] = False
        ids = encode(
            to_binary_array(data, np.append(starts[~continues_phrase], len(data)))
        ).flatten()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets),
            ids,
        )

    return encode_words


def encode_word_lists(
    word_lists: pa.LargeListArray, encode: WordEncoder
) -> pa.LargeListArray:
    """Return the token ids for each word list, encoding each distinct word only once."""
    dictionary_array = word_lists.values.dictionary_encode()
    ids = encode(dictionary_array.dictionary).take(dictionary_array.indices)
    return pa.LargeListArray.from_arrays(
        ids.offsets.take(word_lists.offsets), ids.values
    )


def make_lookup_encoder(
    known_words: pa.Array, known_ids: pa.LargeListArray, encode: WordEncoder
) -> WordEncoder:
    """Return an encoder that looks up known words and falls back to ``encode`` for the rest."""

    def encode_words(words: pa.Array) -> pa.LargeListArray:
        indices = np.array(pc.index_in(words, known_words).fill_null(-1))
        is_unknown = indices < 0
        indices[is_unknown] = len(known_words) + np.arange(is_unknown.sum())
        return pa.concat_arrays([known_ids, encode(words.filter(is_unknown))]).take(
            indices
        )

    return encode_words


def make_lexicon_encoder(
    texts: DataFrame, encode: WordEncoder, max_words: int = LEXICON_WORDS
) -> WordEncoder:
    """Return an encoder with a precomputed lookup table for the most frequent words in the corpus.

    The table sent to tasks holds at most ``max_words`` words of up to 32 bytes each. All other words fall back
    to ``encode``, so the limit affects only performance.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode(batch["word"].cast(pa.large_binary()))
            yield batch.append_column("ids", ids.cast(pa.list_(pa.int32())))

    with scratch_scope(texts.sparkSession):
        counts = (
            texts.select("text")
            .mapInArrow(_count_words, "word binary, n bigint")
            .groupBy("word")
        )
        tiers = materialize(
            counts.agg(floor(4 * log2(F.sum("n"))).alias("tier")), "words"
        )
        frequent_words = tiers.filter(
            col("tier") > _highest_excluded_tier(tiers, max_words)
        ).select("word")
        lexicon = frequent_words.mapInArrow(
            encode_batches, "word binary, ids array<int>"
        ).toArrow()
    words = lexicon["word"].cast(pa.large_binary())
    ids = lexicon["ids"].cast(ID_LISTS)
    return make_lookup_encoder(words.combine_chunks(), ids.combine_chunks(), encode)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = split_words(batch["text"]).values.value_counts().flatten()
        word_counts = pa.record_batch({"word": words.cast(pa.binary()), "n": counts})
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(words), LEXICON_WORD_BYTES)
        )


def _highest_excluded_tier(tiers: DataFrame, max_words: int) -> int:
    """Return the highest frequency tier at which the cumulative word count exceeds ``max_words``, or -1 if none.

    There are four tiers per doubling of frequency, so fewer than 256 rows are collected.
    """
    n_words = 0
    for tier, count in sorted(tiers.groupBy("tier").count().collect(), reverse=True):
        n_words += count
        if n_words > max_words:
            return tier
    return -1
