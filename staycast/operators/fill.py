"""Convert sparse rows to feature vectors and fill missing values."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    create_map,
    expr,
    lead,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from staycast.functions.constants import constant_array
from staycast.operators.timeline import (
    ORDER_IN_STAY,
    Timeline,
    replicate_to_blocks,
    stay_block_window,
)
from staycast.schema import STAY_KEY

# Above this many items, one window function per item is slow to plan and exceeds code generation limits.
MAX_WINDOW_COLUMNS = 90
_VALUES_AT_ONCE = 1 << 19

FilledBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]


class FillScope(Enum):
    """The scope and direction in which measured values fill missing ones."""

    ACROSS_STAYS = auto()
    FORWARD_IN_STAY = auto()
    BOTH_WAYS_IN_STAY = auto()


class Scale(NamedTuple):
    """Parameters of the scaling transform ``(value * factor - shift) / span``."""

    factor: float = 1.0
    shift: float = 0.0
    span: float = 1.0

    @classmethod
    def to_unit(cls, low: float, high: float) -> "Scale":
        """Create a min-max scale to [0, 1]. A zero-width range divides by 1; one that overflows a double is halved first."""
        factor = 1.0 if math.isfinite(high - low) else 0.5
        return cls(factor, low * factor, (high * factor - low * factor) or 1.0)


@dataclass(frozen=True)
class FillSpec:
    """Specification for building feature vectors from measured values.

    A vector has one element per entry in ``items``. Missing values are filled within the ``carry`` scope,
    falling back to ``defaults``. Items in ``scales`` are then scaled.
    """

    items: Sequence[int]
    carry: FillScope
    defaults: Mapping[int, float] = field(default_factory=dict)
    scales: Mapping[int, Scale] = field(default_factory=dict)


def feature_vector(items: Sequence[int]) -> Column:
    """Convert the ``measured`` map to an array in item order, with nulls for missing items."""
    return transform(
        constant_array(items, "bigint"), lambda item: col("measured")[item]
    )


def count_nulls(vector: Column) -> Column:
    """Count the null elements of a feature vector."""
    return size(vector) - size(array_compact(vector))


def filled_rows(timeline: Timeline, fill: FillSpec) -> DataFrame:
    """Return every row of the timeline with its filled ``features``."""
    return timeline.own_rows(filled_blocks(timeline, fill))


def filled_blocks(timeline: Timeline, fill: FillSpec, lookback: int = 0) -> DataFrame:
    """Return the timeline's blocks with ``features``, valid for their own rows and the ``lookback`` preceding rows.

    With a lookback, the blocks also include stay start markers so that step numbers can be computed.
    """
    blocks = blocks_to_fill(timeline, fill, lookback)
    if len(fill.items) <= MAX_WINDOW_COLUMNS:
        return blocks.withColumn("features", _fill_by_windows(fill)).drop("measured")
    filled = _fill_by_batches(blocks, fill)
    # Spark loses partitioning information after mapInArrow, and the downstream window functions need it.
    return timeline.by_block(filled) if lookback else filled


def blocks_to_fill(timeline: Timeline, fill: FillSpec, lookback: int) -> DataFrame:
    """Return the timeline's sparse blocks with the context rows needed to fill them."""
    context = [_forward_fill_context(timeline, lookback)]
    if fill.carry is FillScope.BOTH_WAYS_IN_STAY:
        context.append(_backward_fill_context(timeline))
    elif lookback:
        context.append(timeline.stay_starts())
    return timeline.blocks(context, lookback)


def _fill_by_windows(fill: FillSpec) -> Column:
    """Fill with one window function per item, written in SQL to avoid a JVM round trip per Column call."""
    stay_key = ", ".join(STAY_KEY)
    order_by = ", ".join(ORDER_IN_STAY)
    if fill.carry is FillScope.ACROSS_STAYS:
        window = f"PARTITION BY block ORDER BY {stay_key}, {order_by} ROWS UNBOUNDED PRECEDING"
    else:
        window = f"PARTITION BY block, {stay_key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"

    def build_feature_sql(item: int) -> str:
        value = f"last(measured[{item:d}L], true) OVER ({window})"
        if item in fill.defaults:
            value = f"coalesce({value}, double('{fill.defaults[item]}'))"
        if item in fill.scales:
            factor, shift, span = fill.scales[item]
            value = f"({value} * {factor}D - double('{shift}')) / double('{span}')"
        return value

    return expr(
        f"CAST(array({', '.join(map(build_feature_sql, fill.items))}) AS array<double>)"
    )


def _fill_by_batches(blocks: DataFrame, fill: FillSpec) -> DataFrame:
    """Apply the same fill to Arrow batches, keeping the query plan size independent of the number of items."""

    def append_features(batches: FilledBatches) -> Iterator[pa.RecordBatch]:
        for batch, values in batches:
            offsets = np.arange(0, values.size + 1, values.shape[1])
            vectors = pa.ListArray.from_arrays(
                offsets, pa.array(values.ravel(), from_pandas=True)
            )
            yield batch.append_column("features", vectors)

    schema = (
        blocks.drop("measured")
        .withColumn("features", lit(None).cast("array<double>"))
        .schema
    )
    return map_filled(blocks, fill, append_features, schema)


def map_filled(
    blocks: DataFrame,
    fill: FillSpec,
    convert: Callable[[FilledBatches], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Fill each block and apply ``convert`` to its ordered (record batch, feature matrix) pairs."""
    items = list(fill.items)
    n_features = len(fill.items)
    defaults = np.array([fill.defaults.get(item, np.nan) for item in items])
    factors, shifts, spans = np.array(
        [fill.scales.get(item, Scale()) for item in items]
    ).T
    passthrough_columns = blocks.drop("measured").columns
    chunk_size = max(_VALUES_AT_ONCE // n_features, 1)

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> FilledBatches:
        last_values = np.full(n_features, np.nan)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                filled = _forward_fill(chunk, items, last_values)
                last_values = filled[-1]
                values = (
                    np.where(np.isnan(filled), defaults, filled) * factors - shifts
                ) / spans
                yield chunk.select(passthrough_columns), values

    resets_fill = (
        lit(False)
        if fill.carry is FillScope.ACROSS_STAYS
        else row_number().over(stay_block_window()) == 1
    )
    sparse = {
        "items": map_keys("measured"),
        "values": map_values("measured"),
        "restarts": resets_fill,
    }
    return (
        blocks.withColumns(sparse)
        .drop("measured")
        .mapInArrow(lambda batches: convert(fill_batches(batches)), schema)
    )


def _forward_fill(
    rows: pa.RecordBatch, items: list[int], last_values: np.ndarray
) -> np.ndarray:
    """Convert sparse rows to a dense matrix and forward-fill each column, starting from ``last_values``."""
    dense = np.full((rows.num_rows + 1, len(items) + 1), np.nan)
    dense[0, :-1] = last_values
    # Values of non-feature items go to the extra column, which is discarded.
    column_indices = (
        pc.index_in(rows["items"].flatten(), pa.array(items))
        .fill_null(len(items))
        .to_numpy()
    )
    dense[rows["items"].value_parent_indices().to_numpy() + 1, column_indices] = (
        rows["values"].flatten().to_numpy()
    )
    is_source = ~np.isnan(dense)
    is_source[1:] |= rows["restarts"].to_numpy(zero_copy_only=False)[:, None]
    source_indices = np.maximum.accumulate(is_source * np.arange(len(dense))[:, None])
    return np.take_along_axis(dense, source_indices, axis=0)[1:, :-1]


def _forward_fill_context(timeline: Timeline, lookback: int) -> DataFrame:
    """Build context rows with the last value of each item before each block's earliest row.

    Values are first aggregated to one per item and block, so each window partition has at most
    one row per block.
    """
    last_seen_by = timeline.block_of(col("timeline_no") + lookback).alias(
        "last_seen_by"
    )
    latest = (
        timeline.values()
        .groupBy("itemid", last_seen_by)
        .agg(
            F.max("timeline_no").alias("timeline_no"),
            *(
                max_by(name, "timeline_no").alias(name)
                for name in (*STAY_KEY, "value_num")
            ),
        )
    )
    item_window = Window.partitionBy("itemid").orderBy("last_seen_by")
    block_ranges = latest.withColumn(
        "needed_until", lead("last_seen_by", 1, timeline.n_blocks - 1).over(item_window)
    )
    replicated = replicate_to_blocks(
        block_ranges, col("last_seen_by") + 1, col("needed_until")
    )
    return replicated.select(
        "block",
        *STAY_KEY,
        "timeline_no",
        create_map("itemid", "value_num").alias("measured"),
    )


def _backward_fill_context(timeline: Timeline) -> DataFrame:
    """Build context rows that seed each stay with its first value of every item.

    Forward-filling from these rows gives a backward fill without a second sort. They also mark the stay's start.
    """
    per_item = (
        timeline.values()
        .groupBy(*STAY_KEY, "itemid")
        .agg(
            min_by("value_num", "timeline_no").alias("value_num"),
            F.min("timeline_no").alias("first_no"),
            F.max("timeline_no").alias("last_no"),
        )
    )
    per_stay = per_item.groupBy(*STAY_KEY).agg(
        map_from_entries(collect_list(struct("itemid", "value_num"))).alias("measured"),
        F.min("first_no").alias("timeline_no"),
        F.max("last_no").alias("last_no"),
    )
    first_block = timeline.block_of(col("timeline_no"))
    last_block = timeline.block_of(col("last_no"))
    return replicate_to_blocks(per_stay, first_block, last_block).drop("last_no")
