"""Distributed connected components for graphs that do not fit on a single machine."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from staycast.io.scratch import materialize
from staycast.operators.joins import lookup


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over the given edges within a task. ``roots`` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``left``, ``right``), return each non-root ``node`` with its component's smallest node as ``root``.

    In each iteration, a node's parent is its smallest neighbour. The node is attached to its grandparent, and its
    other edges are rewired to the parents of their endpoints. This halves path lengths without increasing the edge
    count, and repeats until every component is a star.
    """
    edges = _canonical_edges(pairs, col("left"), col("right"))
    while True:
        parent_candidates = edges.select(
            col("high").alias("node"), col("low").alias("above")
        )
        endpoints = parent_candidates.unionByName(
            edges.select(col("low").alias("node")), allowMissingColumns=True
        )
        parents = endpoints.groupBy("node").agg(
            F.min("above").alias("root"), count("*").alias("degree")
        )
        parents = materialize(parents.filter(col("root").isNotNull()), "parents")
        n_nodes, max_degree = parents.agg(count("*"), F.max("degree")).first()
        parents = parents.drop("degree")
        if not n_nodes or max_degree == 1:
            return parents
        edges = lookup(
            edges, parents.toDF("high", "high_parent"), ["high"], max_rows=n_nodes
        )
        edges = lookup(
            edges, parents.toDF("low", "low_parent"), ["low"], "left", max_rows=n_nodes
        )
        new_src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = _canonical_edges(edges, new_src, coalesce("low_parent", "low"))


def _canonical_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize(ordered.distinct(), "edges")
