"""Test SimHash against a reference implementation and BK-tree search against an all-pairs comparison."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from staycast.io.small_tables import create_local_dataframe
from staycast.llm import jobs
from staycast.llm.bk_trees import build_trees
from staycast.llm.components import connected_components
from staycast.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
    shard_masks,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, load_texts


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    """Map each ID to the smallest ID in its connected component."""
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            current = fingerprints[stack.pop()]
            unvisited = fingerprints.keys() - components.keys()
            neighbors = [
                other
                for other in unvisited
                if (current ^ fingerprints[other]).bit_count() <= max_distance
            ]
            components |= dict.fromkeys(neighbors, root_id)
            stack += neighbors
    return components


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_children_are_keyed_by_distance_to_parent():
    [tree] = build_trees(
        pa.array([[0b0000, 0b0111, 0b0001, 0b1110, 0b0010]])
    ).to_pylist()
    assert tree["nodes"] == [0b0000, 0b0001, 0b0111, 0b0010, 0b1110]
    assert [divmod(edge, 65) for edge in tree["edges"][1:]] == [
        (0, 1),
        (0, 3),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_near_duplicates_share_a_shard_at_any_corpus_size(n_fingerprints):
    rng = random.Random(0)
    masks = shard_masks(n_fingerprints, 3)
    for _ in range(2000):
        diff_bits = flip_random_bits(rng, 0, 3)
        assert any(mask & diff_bits == 0 for mask in masks)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_oversized_shards_preserve_components_with_broadcast_or_shuffle(
    request, session
):
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]
    while len(values) < 700:
        values.append(flip_random_bits(rng, rng.choice(values), rng.randint(0, 6)))
    fingerprints_df = create_local_dataframe(
        request.getfixturevalue(session),
        enumerate(map(signed, values)),
        "doc_id bigint, fingerprint bigint",
    )
    actual = dict(fingerprint_components(fingerprints_df, 3, tree_nodes=8).collect())
    expected = reference_connected_components(dict(enumerate(values)))
    assert {
        doc_id: actual.get(signed(value), doc_id) for doc_id, value in enumerate(values)
    } == expected


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9000, 9000),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "left bigint, right bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_groups_and_deduplicates_edge_case_rows(odd_documents):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id is not None
    }
    components = reference_connected_components(fingerprints)
    actual = near_duplicate_groups(odd_documents).drop("text_hash").collect()
    expected = [
        (doc_id, signed(fingerprints[doc_id]), components[doc_id])
        for doc_id, _ in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    deduplicated = drop_near_duplicates(odd_documents).collect()
    assert sorted(row.doc_id for row in deduplicated) == [-7, 1, 4, 5, 2**40]
    assert {row[name] for row in deduplicated for name in CONFLICTING_COLUMNS} == {
        "kept"
    }


def test_drop_near_duplicates_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


def test_job_matches_all_pairs_comparison(spark, medium_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in load_texts(medium_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in reference_connected_components(fingerprints).items()
    ]
    assert sorted(jobs.group_near_duplicates(spark, medium_dir).collect()) == sorted(
        expected
    )
