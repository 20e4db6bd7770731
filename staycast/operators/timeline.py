"""The time series of all stays as one globally indexed sequence, partitioned into equal-sized blocks.

Gap filling spans the whole table, and a single stay may account for a third of its rows, so window
functions can be neither unpartitioned nor partitioned by stay. Instead the rows are indexed once and
windows run within blocks of consecutive indices. Each block receives the state it needs from earlier
rows as a few *context rows*, which have a null ``charttime`` and sort before the rows they describe,
and as lookback copies of the rows immediately before it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    first,
    least,
    lit,
    sequence,
    when,
)

from staycast.functions.times import hours_between
from staycast.operators.ordering import add_row_index
from staycast.schema import SERIES_KEY, STAY_KEY
from staycast.session import task_slots

BLOCK_ROWS_SETTING = "spark.staycast.blockRows"
_DEFAULT_BLOCK_ROWS = 250_000
_MIN_BLOCK_ROWS = 500
# 256 MiB of doubles, small enough for one task to cache or read a whole block.
_MAX_BLOCK_VALUES = 1 << 25
# Spark pads part-file numbers to five digits, so file names sort in block order up to this limit.
_MAX_BLOCKS = 100_000

ORDER_IN_STAY = ("timeline_no", "charttime")


@dataclass(frozen=True)
class Timeline:
    """Time series rows with their label ``y_hours`` and global row index ``timeline_no``."""

    rows: DataFrame
    n_rows: int
    block_rows: int

    @classmethod
    def of(cls, series_df: DataFrame) -> "Timeline":
        """Index and label the rows, which must be unique by stay, ``charttime`` and expire flag."""
        spark = series_df.sparkSession
        labelled_df = series_df.withColumn(
            "y_hours", hours_between("charttime", "dischtime")
        ).drop("dischtime")
        indexed_df, n_rows = add_row_index(labelled_df, SERIES_KEY, "timeline_no")
        rows_per_slot = max(math.ceil(n_rows / task_slots(spark)), _MIN_BLOCK_ROWS)
        target_block_rows = min(
            rows_per_slot,
            int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS))),
        )
        return cls(
            indexed_df, n_rows, max(target_block_rows, math.ceil(n_rows / _MAX_BLOCKS))
        )

    @property
    def n_blocks(self) -> int:
        """The number of blocks, each processed by one task."""
        return max(math.ceil(self.n_rows / self.block_rows), 1)

    def for_width(self, values_per_row: int) -> "Timeline":
        """Return a copy with blocks sized to limit memory use when each row holds ``values_per_row`` values."""
        n_splits = max(
            math.ceil(self.block_rows * values_per_row / _MAX_BLOCK_VALUES), 1
        )
        min_block_rows = max(
            min(self.block_rows, _MIN_BLOCK_ROWS), math.ceil(self.n_rows / _MAX_BLOCKS)
        )
        return replace(
            self, block_rows=max(math.ceil(self.block_rows / n_splits), min_block_rows)
        )

    def values(self) -> DataFrame:
        """Return the timeline in long format, with one row per measured ``itemid`` and ``value_num``."""
        return explode_measurements(self.rows)

    def block_of(self, timeline_no: Column) -> Column:
        """Return the block that owns a row index, clamped to the last block."""
        block = call_function("div", timeline_no, lit(self.block_rows))
        return least(block, lit(self.n_blocks - 1)).cast("int")

    def stay_starts(self) -> DataFrame:
        """Return context rows that give each block the start index of a stay continuing into it."""
        stay_bounds = self.rows.groupBy(*STAY_KEY).agg(
            F.min("timeline_no").alias("timeline_no"),
            F.max("timeline_no").alias("last_no"),
        )
        first_block = self.block_of(col("timeline_no"))
        last_block = self.block_of(col("last_no"))
        return replicate_to_blocks(stay_bounds, first_block + 1, last_block).drop(
            "last_no"
        )

    def blocks(self, context_dfs: Sequence[DataFrame], lookback: int = 0) -> DataFrame:
        """Build one partition per ``block`` with its own rows, the preceding ``lookback`` rows and context rows."""
        row_index = col("timeline_no")
        df = replicate_to_blocks(
            self.rows, self.block_of(row_index), self.block_of(row_index + lookback)
        )
        for context_df in context_dfs:
            df = df.unionByName(context_df, allowMissingColumns=True)
        return self.by_block(df)

    def by_block(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per ``block``, sorted so that window functions need no further sort."""
        return df.repartitionById(self.n_blocks, "block").sortWithinPartitions(
            "block", *STAY_KEY, *ORDER_IN_STAY
        )

    def is_own(self) -> Column:
        """Return a predicate that excludes context rows and lookback copies from earlier blocks."""
        return col("charttime").isNotNull() & (
            col("block") == self.block_of(col("timeline_no"))
        )

    def own_rows(self, blocks: DataFrame) -> DataFrame:
        """Drop context and lookback rows, leaving every row of the timeline exactly once."""
        return blocks.filter(self.is_own()).drop("block")

    def with_steps(self) -> DataFrame:
        """Return the rows with a ``step`` column, sorted within and across partitions."""
        return self.own_rows(
            self.blocks([self.stay_starts()]).withColumn("step", step())
        )


def explode_measurements(df: DataFrame) -> DataFrame:
    """Explode the ``measured`` map into one row per ``itemid`` and ``value_num``."""
    return df.select("*", explode("measured").alias("itemid", "value_num")).drop(
        "measured"
    )


def replicate_to_blocks(
    df: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each row to every ``block`` in the inclusive range, dropping rows whose range is empty."""
    return df.withColumn(
        "block",
        explode(when(first_block <= last_block, sequence(first_block, last_block))),
    )


def stay_block_window() -> WindowSpec:
    """Return a window spec partitioned by block and stay, in timeline order."""
    return Window.partitionBy("block", *STAY_KEY).orderBy(*ORDER_IN_STAY)


def step() -> Column:
    """Return a row's zero-based index within its stay. The blocks must include the stay-start context rows."""
    return col("timeline_no") - first("timeline_no").over(
        stay_block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
