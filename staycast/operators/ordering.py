"""Exact global row indexing and order statistics that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
)

from staycast.functions.constants import constant_array
from staycast.io.scratch import materialize
from staycast.operators.joins import lookup

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33
_HISTOGRAM_BITS = 10
MAX_SORT_ROWS = 20_000


def add_row_index(
    rows: DataFrame, order: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index by ``order`` as ``index_col``, and return the result with its row count.

    The rows are range-partitioned, sorted and materialized so that partitions stay stable across retries.
    The index is a row's offset in its partition plus the sizes of all preceding partitions, so only one
    count per partition is collected.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(index_col, monotonically_increasing_id()),
        "sorted",
    )
    partition = shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    index = get(constant_array(offsets, "bigint"), partition) + col(
        index_col
    ).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(index_col, index), offsets[-1]


def flag_median_rows(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Set ``is_middle`` on the one or two rows per group whose mean ``value_col`` is the exact median.

    Spark's built-in median gathers each group's values in one task. This uses a distributed row index, with
    the other columns as tie-breakers, and aggregates only each group's minimum and maximum index.
    """
    order = [
        *group_cols,
        value_col,
        *(name for name in rows.columns if name not in (*group_cols, value_col)),
    ]
    group_key = to_json(struct(*group_cols))
    indexed_df = add_row_index(rows, order, "place")[0].withColumn(
        "group_key", group_key
    )
    grouped = indexed_df.filter(col(value_col).isNotNull()).groupBy("group_key")
    midpoints = grouped.agg((F.min("place") + F.max("place")).alias("twice_middle"))
    is_middle = F.abs(2 * col("place") - col("twice_middle")) <= 1
    return lookup(indexed_df, midpoints, ["group_key"], "left").select(
        *rows.columns, is_middle.alias("is_middle")
    )


def nth_smallest(
    rows: DataFrame, n_rows: int, order: Sequence[Column], n: int
) -> tuple[int, ...]:
    """Return the sort key of the n-th (one-based) of ``n_rows`` rows.

    ``order`` must contain non-null BIGINT expressions. Each pass builds a histogram of about a thousand
    buckets and keeps only the bucket that contains the target row, until few enough rows remain to sort.
    """
    keys_df = rows.select(*(expr.alias(f"key_{i}") for i, expr in enumerate(order)))
    for name in keys_df.columns:
        low, high = -(1 << 63), (1 << 63) - 1
        while low < high and n_rows > MAX_SORT_ROWS:
            bucket = shiftright(
                name, max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
            )
            histogram = (
                keys_df.groupBy(bucket)
                .agg(F.min(name), F.max(name), F.count("*"))
                .collect()
            )
            low, high, n_rows, n = _find_nth_row_bucket(histogram, n)
            keys_df = keys_df.filter(col(name).between(low, high))
    return tuple(keys_df.orderBy(*keys_df.columns).offset(n - 1).first())


def _find_nth_row_bucket(histogram: list, n: int) -> tuple[int, int, int, int]:
    """Return the bounds and size of the bucket containing the n-th row, and that row's rank within it."""
    for _, low, high, count in sorted(histogram):
        if n <= count:
            return low, high, count, n
        n -= count
    raise IndexError("The table has fewer rows than the place asked for")


def among_first(
    rows: DataFrame, n_rows: int, order: Sequence[Column], n: int
) -> Column:
    """Return a predicate matching exactly the first ``n`` of ``n_rows`` rows. ``order`` must be unique per row."""
    if not 0 < n < n_rows:
        return lit(n > 0)
    cutoff = [
        lit(value).cast("bigint") for value in nth_smallest(rows, n_rows, order, n)
    ]
    # The first comparison is redundant but enables predicate pushdown, which the array comparison does not.
    return (order[0] <= cutoff[0]) & (array(*order) <= array(*cutoff))


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based row number as ``place``.

    Spark applies the limit in every input task before the shuffle, so no task has to receive
    all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)
