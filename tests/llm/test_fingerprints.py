"""Tests that subtracting and decoding fingerprints recovers the exact paragraph diff between two texts."""

import random

import xxhash

from staycast.io.small_tables import create_local_dataframe
from staycast.llm.fingerprints import (
    CELLS_PER_ROW,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS


def digests(text):
    hashes = (
        xxhash.xxh64(line.encode(), 42).digest()
        for line in (text or "").split("\n")
        if line.strip(" \t\r")
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def test_diff_matches_paragraph_set_difference(spark):
    rng = random.Random(0)

    def generate_text():
        return "\n".join(
            f"paragraph {rng.randrange(80)}" for _ in range(rng.randrange(60))
        )

    pairs = [(generate_text(), generate_text()) for _ in range(300)]
    pairs += [(old, new) for _, old in EDGE_CASE_ROWS for _, new in EDGE_CASE_ROWS[:6]]
    versions = create_local_dataframe(spark, pairs, "old string, new string")
    rows = versions.withColumn("found", compare_versions("old", "new")).collect()
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.found.removed, row.found.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
    assert {CELLS_PER_ROW, 2 * CELLS_PER_ROW, 4 * CELLS_PER_ROW} <= {
        row.found.cells_per_row for row in rows
    }


def test_stored_fingerprints_recover_small_edit_and_return_null_for_rewrite(spark):
    edited = LONG_TEXT.replace("line 77 of", "line seventy-seven of")
    versions = create_local_dataframe(
        spark, [(LONG_TEXT, edited), (LONG_TEXT, "all new")], "old string, new string"
    )
    fingerprint_pairs = [
        tuple(row)
        for row in versions.select(fingerprint("old"), fingerprint("new")).collect()
    ]
    assert {len(sketch) for pair in fingerprint_pairs for sketch in pair} == {
        60 * CELLS_PER_ROW
    }
    stored = create_local_dataframe(
        spark,
        [*fingerprint_pairs, (None, fingerprint_pairs[1][1])],
        "old binary, new binary",
    )
    edit_diff, rewrite_diff, null_input_diff = (
        row[0] for row in stored.select(compare_fingerprints("old", "new")).collect()
    )
    assert set(edit_diff.removed) == digests(LONG_TEXT) - digests(edited)
    assert set(edit_diff.added) == digests(edited) - digests(LONG_TEXT)
    assert rewrite_diff is None and null_input_diff is None


def test_fingerprints_match_iff_paragraph_sets_match(odd_documents):
    rows = odd_documents.select("text", fingerprint("text")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    pairs = {(frozenset(digests(text)), bytes(sketch)) for text, sketch in rows}
    assert (
        len(pairs)
        == len({hashes for hashes, _ in pairs})
        == len({sketch for _, sketch in pairs})
    )


def test_empty_input(no_documents):
    assert (
        no_documents.select(
            fingerprint("text"), compare_versions("text", "text")
        ).collect()
        == []
    )
