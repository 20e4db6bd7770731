"""The pre-tokenization regex for byte-level BPE. Merges never cross the boundaries of the pieces it produces.

Regex engines support different Unicode versions and disagree on thousands of recently added letters. Token ids must
not depend on the engine, so the character classes are expanded into explicit ranges from tiktoken's Unicode tables.
"""

import re
import sys

import numpy as np
import tiktoken

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def piece_splitter() -> re.Pattern:
    """Compile :data:`SPLIT_PATTERN` with explicit code point ranges for letters, numbers and whitespace."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letter, number, space = (
        _character_ranges(name, characters) for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    contractions = SPLIT_PATTERN.partition("| ")[0]
    runs = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(f"{contractions}|{runs}|[{space}]+(?![^{space}])|[{space}]+")


def _character_ranges(character_class: str, characters: str) -> str:
    """Expand a character class into ranges. An encoding with no merges returns only the bytes its pattern matches."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(encoding.encode_ordinary(characters)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
