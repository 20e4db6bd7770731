"""Exact-size random splits that are independent of input partitioning and row order.

Members are ranked by a seeded hash of their key. A split is then a comparison with the hash at the
boundary, so applying it to the samples needs neither a join nor a shuffle.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from staycast.operators.ordering import among_first, add_row_index
from staycast.schema import SEED, TEST_SHARE
from staycast.session import run_concurrently

TRAIN, TEST = "train", "test"


def random_order(keys: Sequence[str], seed: int = SEED) -> list[Column]:
    """Return a reproducible random sort order for BIGINT keys, using the keys to break hash ties."""
    return [xxhash64(lit(seed), *keys), *map(col, keys)]


def holdout_size(n_members: int, fraction: float = TEST_SHARE) -> int:
    """Return ``ceil(fraction * n_members)`` without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, unlike {fraction}")
    return math.ceil(Fraction(str(fraction)) * n_members)


def holdout_predicate(
    members: DataFrame,
    keys: Sequence[str],
    n_members: int,
    fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> Column:
    """Return a predicate on ``keys`` that selects exactly ``fraction`` of the distinct ``members``, rounded up."""
    return among_first(
        members, n_members, random_order(keys, seed), holdout_size(n_members, fraction)
    )


def split_name(is_test: Column) -> Column:
    """Return the ``split`` column: 'test' where ``is_test`` is true, otherwise 'train'."""
    return when(is_test, TEST).otherwise(TRAIN).alias("split")


def assign_folds(
    members: DataFrame,
    keys: Sequence[str],
    n_members: int,
    n_folds: int,
    seed: int = SEED,
) -> Column:
    """Return a zero-based fold index for ``keys``. Fold sizes differ by at most one member."""
    order = random_order(keys, seed)
    boundaries = [
        math.ceil(Fraction(fold * n_members, n_folds)) for fold in range(1, n_folds)
    ]
    tasks = [
        partial(among_first, members, n_members, order, boundary)
        for boundary in boundaries
    ]
    predicates = run_concurrently(members.sparkSession, *tasks)
    return sum(
        ((~within_boundary).cast("int") for within_boundary in predicates), lit(0)
    )


def split_patients_chronologically(
    readings: DataFrame, fraction: float = TEST_SHARE
) -> DataFrame:
    """Assign each patient a ``split`` by first reading time, with the latest ``fraction`` in the test set."""
    first_seen_df = readings.groupBy("subject_id").agg(
        F.min("charttime").alias("first_seen")
    )
    ranked, n_patients = add_row_index(
        first_seen_df, ["first_seen", "subject_id"], "place"
    )
    return ranked.select(
        "subject_id",
        split_name(col("place") >= n_patients - holdout_size(n_patients, fraction)),
    )
