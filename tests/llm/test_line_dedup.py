"""Tests that the suffix array and line deduplication match brute-force results."""

import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql.functions import spark_partition_id

from staycast.io.small_tables import create_local_dataframe
from staycast.llm.line_dedup import remove_repeated_runs
from staycast.llm.suffix_array import rank_pairs, suffix_array
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    uses_python_workers,
)


def find_duplicate_lines(texts, min_chars):
    """Return the (document, line) indices in runs of at least ``min_chars`` that also start at an earlier position."""
    suffixes = [
        (doc_id, offset, text.split("\n")[offset:])
        for doc_id, text in enumerate(texts)
        for offset in range(text.count("\n") + 1)
    ]
    duplicates = set()
    for suffix_index, (doc_id, offset, lines) in enumerate(suffixes):
        run = max(
            (
                commonprefix([lines, earlier])
                for _, _, earlier in suffixes[:suffix_index]
            ),
            key=len,
            default=[],
        )
        if len("\n".join(run)) >= min_chars:
            duplicates |= {(doc_id, offset + i) for i in range(len(run))}
    return duplicates


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices(range(3), [6, 2, 1], k=rng.randint(1, 30)) for _ in range(25)
    ]
    sequences += [[0] * 29, [0] * 8, [0, 1] * 11, sequences[0], sequences[1][2:]]
    rows = suffix_array(
        create_local_dataframe(
            spark, enumerate(sequences), "sequence bigint, symbols array<bigint>"
        )
    ).collect()
    rows.sort()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row.place for row in rows] == list(range(len(rows)))
    assert suffixes == sorted(
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes, strict=False)
    ]


def test_skewed_pair_gets_same_rank_across_partitions(strained_spark):
    rows = [(i, *((7, -1) if i % 3 else (i % 11, i))) for i in range(900)]
    pairs = create_local_dataframe(
        strained_spark, rows, "sequence bigint, first_half bigint, second_half bigint"
    )
    ranked = rank_pairs(pairs).withColumn("task", spark_partition_id()).collect()
    assert (
        sorted((row.sequence, row.first_half, row.second_half) for row in ranked)
        == rows
    )
    ranks = [
        rank
        for *_, rank in sorted(
            {(row.first_half, row.second_half, row.rank) for row in ranked}
        )
    ]
    assert len(ranks) == 301 and ranks == sorted(set(ranks))
    assert (
        max(Counter(row.task for row in ranked if row.second_half == -1).values()) < 450
    )


def test_removes_only_later_occurrences_of_maximal_runs(strained_spark):
    rng = random.Random(1)
    common_lines = ["", "a", "bb", "ccc", "seven..", "a line that counts by itself"]

    def generate_line():
        return (
            rng.choice(common_lines) if rng.random() < 0.93 else f"rare {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 16))) for _ in range(70)
    ]
    texts += [texts[3], "\n".join(["bb"] * 16), f"{texts[5]}\nnew end"]
    duplicates = find_duplicate_lines(texts, 10)
    for row in remove_repeated_runs(
        make_documents(strained_spark, list(enumerate(texts))), 10
    ).collect():
        lines = texts[row.doc_id].split("\n")
        expected_removed = [
            offset for offset in range(len(lines)) if (row.doc_id, offset) in duplicates
        ]
        assert [
            offset for start, end in row.removed_runs for offset in range(start, end)
        ] == expected_removed
        assert row.removed_lines == len(expected_removed)
        assert row.text == "\n".join(
            line for offset, line in enumerate(lines) if offset not in expected_removed
        )


def test_keeps_only_first_occurrence_of_frequent_short_footer(spark):
    rows = [
        (doc_id, f"story {doc_id}" + "\nRead more" * (doc_id % 3 == 0))
        for doc_id in range(30)
    ]
    texts = dict(
        remove_repeated_runs(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {doc_id: f"story {doc_id}" for doc_id in range(30)} | {
        0: "story 0\nRead more"
    }


def test_removes_shortest_duplicates_and_keeps_isolated_paragraph_breaks(spark):
    rng = random.Random(2)
    texts = ["x\none\n\ntwo", "three\n\nfour\nx"]
    texts += [
        "\n".join(rng.choices(["", "", "a", "}", "Yes.", f"own {i}"], k=4))
        for i in range(40)
    ]
    rows = sorted(
        remove_repeated_runs(make_documents(spark, list(enumerate(texts)))).collect()
    )
    removed = {
        (row.doc_id, offset)
        for row in rows
        for start, end in row.removed_runs
        for offset in range(start, end)
    }
    assert [row.text for row in rows[:2]] == [texts[0], "three\n\nfour"]
    assert removed == find_duplicate_lines(texts, 1)


def test_handles_edge_case_rows_without_python_workers(odd_documents):
    result = remove_repeated_runs(
        odd_documents.withColumnRenamed("source", "removed_lines")
    )
    assert not uses_python_workers(result)
    rows = result.collect()
    expected = [
        (doc_id, "" if doc_id == 6 else text, 2 * (doc_id == 6))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((row.doc_id, row.text, row.removed_lines) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"kept"}


def test_removes_long_duplicate_as_single_run(spark):
    rows = [
        (1, LONG_TEXT),
        (2, f"new start\n{LONG_TEXT}\nnew end"),
        (3, "\n".join(["the same line over and over"] * 5000)),
    ]
    original, duplicate, repetitive = sorted(
        remove_repeated_runs(make_documents(spark, rows)).collect()
    )
    assert original.text == LONG_TEXT
    assert (duplicate.text, duplicate.removed_runs) == (
        "new start\nnew end",
        [(1, 8001)],
    )
    assert repetitive.text == "the same line over and over"


def test_empty_input(no_documents):
    assert remove_repeated_runs(no_documents).collect() == []
