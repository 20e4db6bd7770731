"""Tokenise batches of texts using a ``tokenizers`` JSON file."""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from staycast.llm.splitting import SPLIT_PATTERN, piece_splitter
from staycast.llm.words import (
    ID_LISTS,
    split_words,
    make_phrase_encoder,
    encode_word_lists,
)

_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_LONG_PHRASE = 100_000
_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


def text_encoder(tokenizer_file: str) -> Callable[[pa.Array], pa.LargeListArray]:
    """Return a function that encodes texts as token ids, adding no special tokens and treating any as plain text.

    For plain byte-level BPE, tiktoken encodes only the distinct words, which gives the same ids many times faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if not (ranks := _byte_ranks(json.loads(tokenizer.to_str()))):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(_encode_each, partial(_encode_ordinary, tokenizer))
    make_encoding = partial(
        tiktoken.Encoding, "byte-level", mergeable_ranks=ranks, special_tokens={}
    )
    encoding = make_encoding(pat_str=SPLIT_PATTERN)
    splitter = piece_splitter()

    def encode(phrase: str) -> list[int]:
        if len(phrase) < _LONG_PHRASE:
            return encoding.encode_ordinary(phrase)
        # Split here because a very long run of whitespace would overflow the stack in tiktoken's splitter.
        no_split_encoding = make_encoding(pat_str="(?s).+")
        return [
            token
            for piece in splitter.findall(phrase)
            for token in no_split_encoding.encode_ordinary(piece)
        ]

    token_lengths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
        np.int64
    )
    encode_words = make_phrase_encoder(partial(_encode_each, encode), token_lengths)
    return lambda texts: encode_word_lists(split_words(texts), encode_words)


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = (
        config["pre_tokenizer"] or {}
    ).items() >= _BYTE_LEVEL_PRE_TOKENIZER.items()
    is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, _BPE_OPTIONS))
    if config["normalizer"] or not (
        is_byte_level
        and is_plain_bpe
        and all(token["special"] for token in added_tokens)
    ):
        return None
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # Visible bytes keep their own code point; the rest are assigned code points starting at U+0100.
    visible = [value for value in range(0x21, 0x100) if chr(value).isprintable()]
    byte_decoder = dict(zip(visible, visible, strict=True)) | dict(
        enumerate(sorted({*range(256)} - {*visible}), 256)
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _encode_ordinary(tokenizer: Tokenizer, text: str) -> list[int]:
    # Set this flag here because it is lost when the tokenizer is serialised for a task.
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_each(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.LargeListArray:
    return pa.array(
        [
            np.array(encode(text), np.int32)
            for text in texts.cast(pa.large_string()).to_pylist()
        ],
        ID_LISTS,
    )
