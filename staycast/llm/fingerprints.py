"""Document fingerprints for detecting changed paragraphs, based on invertible Bloom lookup tables (IBLTs).

A fingerprint has three rows of cells. Each paragraph digest is added to one cell per row, which stores a count,
the sum of its digests and the sum of their checksums. Subtracting two fingerprints cancels out all shared
paragraphs, regardless of their number, and peeling the remaining cells recovers those that differ.

A paragraph is a non-blank line, and a text is treated as a set of paragraphs, ignoring order and duplicates.
Null and empty texts have no paragraphs. All functions are row-level column expressions, so they are unaffected by
ids, duplicate rows, other columns and empty DataFrames.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    lit,
    split,
    transform,
    xxhash64,
)

from staycast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    lengths_to_parent_indices,
)
from staycast.llm.documents import text_or_empty

ROWS = 3
CELLS_PER_ROW = 8
DIFFERENCE_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, cells_per_row: int>"

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<i8"), ("checksums", "<i8")])


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct XXH64 digests of a text's paragraphs."""
    paragraphs = F.filter(
        split(text_or_empty(text), "\n"), lambda line: btrim(line, lit(" \t\r")) != ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column | str, cells_per_row: int = CELLS_PER_ROW) -> Column:
    """Return a text's serialised IBLT, which takes ``60 * cells_per_row`` bytes regardless of text length."""

    @arrow_udf("binary")
    def build_fingerprints(digests: pa.Array) -> pa.Array:
        offsets = (
            np.arange(len(digests) + 1) * ROWS * cells_per_row * _CELL_DTYPE.itemsize
        )
        return to_binary_array(
            _build_tables(digests, cells_per_row).ravel(), offsets
        ).cast(pa.binary())

    return build_fingerprints(paragraph_digests(text))


def compare_fingerprints(
    old: Column | str, new: Column | str, cells_per_row: int = CELLS_PER_ROW
) -> Column:
    """Compute the same diff as :func:`compare_versions` using only two stored fingerprints.

    The result is null if either is null, or if too many paragraphs differ to decode, which starts to happen
    at about twice ``cells_per_row``. The original texts are needed only in those cases.
    """

    @arrow_udf(DIFFERENCE_SCHEMA)
    def compute_diff(old_bytes: pa.Array, new_bytes: pa.Array) -> pa.Array:
        empty_table = bytes(ROWS * cells_per_row * _CELL_DTYPE.itemsize)
        old_tables, new_tables = (
            flatten_bytes(array.fill_null(empty_table))[0]
            .view(_CELL_DTYPE)
            .reshape(len(array), ROWS, cells_per_row)
            for array in (old_bytes, new_bytes)
        )
        return _decode_difference(
            old_tables,
            new_tables,
            np.array(old_bytes.is_null()) | np.array(new_bytes.is_null()),
        )

    return compute_diff(old, new)


def compare_versions(
    old_text: Column | str, new_text: Column | str, cells_per_row: int = CELLS_PER_ROW
) -> Column:
    """Return the sorted digests ``removed`` and ``added`` between two texts by subtracting their fingerprints.

    If decoding fails, both tables are rebuilt at twice the width until it succeeds; the ``cells_per_row`` field
    reports the final width. ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    @arrow_udf(DIFFERENCE_SCHEMA)
    def compute_diff(old: pa.Array, new: pa.Array) -> pa.Array:
        results, decoded_indices = [], []
        pending = np.arange(len(old))
        width = cells_per_row
        while len(pending) or not results:
            diffs = _decode_difference(
                _build_tables(old.take(pending), width),
                _build_tables(new.take(pending), width),
            )
            decode_failed = np.array(diffs.is_null())
            results.append(diffs.drop_null())
            decoded_indices.append(pending[~decode_failed])
            pending, width = pending[decode_failed], 2 * width
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(decoded_indices))
        )

    return compute_diff(paragraph_digests(old_text), paragraph_digests(new_text))


def _hash_digests(digests: np.ndarray, seed: int) -> np.ndarray:
    """Hash each digest using the SplitMix64 constants. Each ``seed`` gives an independent hash function."""
    mixed = digests.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed ^ (mixed >> 31)).view(np.int64)


def _update_tables(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Insert each digest into its table, or delete it if its sign is -1. Sums wrap around on overflow."""
    deltas = {
        "count": signs,
        "digests": signs * digests,
        "checksums": signs * _hash_digests(digests, ROWS),
    }
    for row in range(ROWS):
        cell_indices = (table_ids, row, _hash_digests(digests, row) % tables.shape[2])
        for field, delta in deltas.items():
            np.add.at(tables[field], cell_indices, delta)


def _build_tables(digest_lists: pa.Array, width: int) -> np.ndarray:
    digests, lengths = flatten_lists(digest_lists)
    tables = np.zeros((len(lengths), ROWS, width), _CELL_DTYPE)
    _update_tables(
        tables,
        lengths_to_parent_indices(lengths),
        digests,
        np.ones(len(digests), np.int32),
    )
    return tables


def _peel(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel pure (single-digest) cells in place until none remain; return each digest's table index, value and sign."""
    peeled = []
    while not peeled or any(len(table_ids) for table_ids, _, _ in peeled[-ROWS:]):
        for row in range(ROWS):
            table_ids, cell_indices = np.nonzero(np.abs(tables["count"][:, row]) == 1)
            cells = tables[table_ids, row, cell_indices]
            digests = cells["count"] * cells["digests"]
            is_pure = (
                _hash_digests(digests, ROWS) == cells["count"] * cells["checksums"]
            )
            peeled.append(
                (table_ids[is_pure], digests[is_pure], cells["count"][is_pure])
            )
            _update_tables(
                tables, table_ids[is_pure], digests[is_pure], -cells["count"][is_pure]
            )
    return tuple(np.concatenate(part) for part in zip(*peeled, strict=True))


def _decode_difference(
    old: np.ndarray, new: np.ndarray, is_missing: np.ndarray | bool = False
) -> pa.StructArray:
    """Subtract and decode pairs of tables, returning null for any pair that cannot be fully decoded."""
    residual = old.copy()
    for field in _CELL_DTYPE.names:
        residual[field] -= new[field]
    table_ids, digests, signs = _peel(residual)
    decode_failed = (residual != np.zeros((), _CELL_DTYPE)).any(axis=(1, 2))

    def collect_digests(sign: int) -> tuple[pa.ListArray, np.ndarray]:
        ids = table_ids[signs == sign]
        values = digests[signs == sign]
        counts = np.bincount(ids, minlength=len(residual))
        return (
            pa.ListArray.from_arrays(
                lengths_to_offsets(counts), values[np.lexsort([values, ids])]
            ),
            counts,
        )

    (removed, n_removed), (added, n_added) = collect_digests(1), collect_digests(-1)
    n_old = old["count"][:, 0].sum(axis=1)
    similarity = np.divide(
        n_old - n_removed,
        n_old + n_added,
        out=np.ones(len(residual)),
        where=n_old + n_added > 0,
    )
    return pa.StructArray.from_arrays(
        [
            removed,
            added,
            similarity,
            np.full(len(residual), residual.shape[2], np.int32),
        ],
        ["removed", "added", "likeness", "cells_per_row"],
        mask=pa.array(decode_failed | is_missing),
    )
