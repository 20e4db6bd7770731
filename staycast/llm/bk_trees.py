"""BK-trees over 64-bit values, with construction and search vectorized across an Arrow batch of trees.

Each tree is stored as two lists in breadth-first order: ``nodes`` holds the values and ``edges`` holds each node's
incoming edge key, computed as the parent index times 65 plus the Hamming distance to the parent. The keys are sorted,
so a node's children within a distance range form a contiguous slice.
"""

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    lengths_to_parent_indices,
    ranges,
)
from staycast.llm.components import union_sets

TREE_SCHEMA = "struct<nodes: array<bigint>, edges: array<int>>"

_N_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 20


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(members: pa.Array) -> pa.Array:
    """Build a BK-tree for each non-empty list of distinct values. Edge key 0 is reserved for the root."""
    values, sizes = flatten_lists(members)
    offsets = lengths_to_offsets(sizes)
    tree_idx = lengths_to_parent_indices(sizes)
    node_idx, edge_keys = np.zeros((2, len(values)), np.int64)
    n_inserted = np.ones(len(sizes), np.int64)
    pending = np.flatnonzero(np.arange(len(values)) != offsets[tree_idx])
    parents = offsets[tree_idx[pending]]
    while len(pending):
        # For each (parent, distance) pair, the first value becomes the child and the rest descend into its subtree.
        edge_keys[pending] = node_idx[parents] * _N_DISTANCES + _hamming_distance(
            values[pending], values[parents]
        )
        branch_ids = offsets[tree_idx[pending]] * _N_DISTANCES + edge_keys[pending]
        _, first_idx, branch_ids = np.unique(
            branch_ids, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        n_children = np.bincount(tree_idx[children], minlength=len(sizes))
        node_idx[children] = ranges(n_inserted, n_children)
        n_inserted += n_children
        is_pending = pending != children[branch_ids]
        pending = pending[is_pending]
        parents = children[branch_ids][is_pending]
    order = np.argsort(offsets[tree_idx] + node_idx)
    lists = [
        pa.ListArray.from_arrays(offsets, items[order])
        for items in (values, edge_keys.astype(np.int32))
    ]
    return pa.StructArray.from_arrays(lists, ["nodes", "edges"])


def link_probes(
    trees: pa.StructArray, probe_lists: pa.Array, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each tree for values within Hamming distance ``radius`` of its probes.

    Matches are merged incrementally with union-find. The result links each value to the minimum of its connected
    component (omitting self-links), which avoids emitting every pair in a dense cluster.
    """
    nodes, sizes = flatten_lists(trees.field("nodes"))
    probes, n_probes = flatten_lists(probe_lists)
    root_offsets = lengths_to_offsets(sizes)[:-1]
    edge_keys = (
        flatten_lists(trees.field("edges"))[0]
        + np.repeat(root_offsets, sizes) * _N_DISTANCES
    )
    values, value_ids = np.unique(np.concatenate([nodes, probes]), return_inverse=True)
    component_ids = np.arange(len(values))

    tree_idx = lengths_to_parent_indices(n_probes)
    batch_ids = np.cumsum(sizes[tree_idx]) // _VISITS_PER_BATCH
    for probe_idx in np.split(
        np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        node_idx = root_offsets[tree_idx[probe_idx]]
        while len(probe_idx):
            distance = _hamming_distance(probes[probe_idx], nodes[node_idx])
            is_match = distance <= radius
            union_sets(
                component_ids,
                value_ids[node_idx[is_match]],
                value_ids[len(nodes) + probe_idx[is_match]],
            )
            # By the triangle inequality, only subtrees whose edge is within distance +/- radius can contain matches.
            start = np.searchsorted(
                edge_keys, node_idx * _N_DISTANCES + np.maximum(distance - radius, 1)
            )
            end = np.searchsorted(
                edge_keys,
                node_idx * _N_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            probe_idx = np.repeat(probe_idx, end - start)
            node_idx = ranges(start, end - start)
    is_linked = values != values[component_ids]
    return values[is_linked], values[component_ids[is_linked]]
