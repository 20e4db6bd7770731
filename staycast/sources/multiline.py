"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in a single task.

Whether a line ends inside quotes depends only on its text and on whether it started inside quotes. Each line therefore
sets, toggles or preserves the quote state, as does any sequence of lines. Each input split is scanned for both initial
states as it is read. A per-split table then gives its actual initial state and the number of preceding records.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    first,
    last,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from staycast.functions.csv_fields import (
    ends_inside_quotes,
    is_blank,
    strip_carriage_return,
)
from staycast.io.scratch import materialize
from staycast.operators.joins import lookup

# A quote that is still open after this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 16 << 20

SPLIT = ["path", "split_start"]
_RECORD = ["file", "record"]
# Each line's starting quote state and running record count, if its split starts outside (0) or inside (1) quotes.
_TRACES = {
    "inside_0": "boolean",
    "inside_1": "boolean",
    "begun_0": "bigint",
    "begun_1": "bigint",
}


def file_splits_window() -> WindowSpec:
    """Return a window over each file's input splits, in file order."""
    return Window.partitionBy("file_name", "folder").orderBy(length("path"), *SPLIT)


def join_quoted_lines(
    lines: DataFrame, add_file_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge raw lines with a ``serial`` into non-blank records of the same schema, treating each file as one split.

    ``add_file_columns`` derives ``folder`` and ``file_name`` from the path. An oversized record is truncated to its
    first line, which is later quarantined for its unterminated quote. ``lines`` must come directly from the file scan,
    and the result reads only materialized tables.
    """
    text = col("line_text")
    transitions = lines.withColumns(
        {
            "opens": text.contains('"') & ends_inside_quotes(text),
            "stays_open": ~text.contains('"')
            | ends_inside_quotes(concat(lit('"'), text)),
            "is_blank": is_blank(text),
        }
    )
    schema = transitions.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _TRACES.items()}
    ).schema
    states_df = materialize(
        transitions.mapInArrow(_track_quote_state, schema),
        "traced-lines",
        compression="zstd",
    )

    end_state_0, end_state_1 = (
        max_by(
            when(col(state_column), col("stays_open")).otherwise(col("opens")), "serial"
        ).cast("int")
        for state_column in ("inside_0", "inside_1")
    )
    splits = states_df.groupBy(SPLIT).agg(
        when(end_state_0 == end_state_1, end_state_0).alias("fixes"),
        (end_state_0 > end_state_1).cast("int").alias("flips"),
        array(F.max("begun_0"), F.max("begun_1")).alias("n_records"),
    )
    splits = _with_initial_quote_state(add_file_columns(splits), file_splits_window())
    n_records = col("n_records")[col("state")]
    splits = splits.select(
        *SPLIT,
        "state",
        first("path").over(file_splits_window()).alias("file"),
        (F.sum(n_records).over(file_splits_window()) - n_records).alias(
            "earlier_records"
        ),
    )

    def resolve(prefix: str) -> Column:
        return when(col("state") == 0, col(f"{prefix}_0")).otherwise(col(f"{prefix}_1"))

    record_lines = lookup(states_df, materialize(splits, "splits"), SPLIT).filter(
        resolve("inside") | ~col("is_blank")
    )
    record_lines = record_lines.select(
        "file",
        (col("earlier_records") + resolve("begun")).alias("record"),
        struct(
            length("path").alias("path_length"), *SPLIT, "serial", "line_text"
        ).alias("line"),
        (~resolve("inside")).alias("is_first"),
        (~resolve("inside") & ~col("opens")).alias("is_whole"),
    )
    records = _assemble_records(record_lines)
    return records.select("file", lit(0), strip_carriage_return(text), "record").toDF(
        *SPLIT, "line_text", "serial"
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ``_TRACES`` columns to lines in read order, avoiding the shuffle that a window function would need."""
    split_key = None
    for lines in (
        chunk for batch in batches for chunk in _slice_at_split_boundaries(batch)
    ):
        if split_key != (current_key := [lines[name][0].as_py() for name in SPLIT]):
            split_key = current_key
            states = np.array([[False], [True]])
            counts = 0
        opens, stays_open, blank = (
            np.asarray(lines[name]) for name in ("opens", "stays_open", "is_blank")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_set_idx = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        end_states = (
            np.where(last_set_idx < 0, states, (opens ^ toggle_parity)[last_set_idx])
            ^ toggle_parity
        )
        starts_in_quotes = np.hstack([states, end_states[:, :-1]])
        running_counts = counts + np.cumsum(~starts_in_quotes & ~blank, axis=1)
        states = end_states[:, -1:]
        counts = running_counts[:, -1:]
        yield pa.record_batch(
            [*lines.columns, *starts_in_quotes, *running_counts],
            names=[*lines.schema.names, *_TRACES],
        )


def _slice_at_split_boundaries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = {
        end
        for name in SPLIT
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    return (batch[start:end] for start, end in pairwise([0, *sorted(boundaries)]))


def _with_initial_quote_state(splits: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each split's initial ``state``: the last state set (default 0, outside quotes) with later toggles applied."""
    toggles = splits.withColumn(
        "earlier_flips", F.sum("flips").over(window) - col("flips")
    )
    base = col("fixes") - col("earlier_flips") - col("flips")
    last_base = last(base, True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return toggles.withColumn(
        "state", pmod(zeroifnull(last_base) + col("earlier_flips"), lit(2)).cast("int")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Build each record's ``line_text``. Only multiline records are shuffled, and only after their size is known."""
    fragments = lines.filter(~col("is_whole"))
    record_sizes = fragments.groupBy(_RECORD).agg(
        F.sum(octet_length("line.line_text") + 1).alias("n_bytes")
    )
    fragments = lookup(
        fragments,
        record_sizes.filter(col("n_bytes") > MAX_RECORD_BYTES),
        _RECORD,
        "left",
    )
    text = array_join(sort_array(collect_list("line"))["line_text"], "\n").alias(
        "line_text"
    )
    multiline_df = (
        fragments.filter(col("is_first") | col("n_bytes").isNull())
        .groupBy(_RECORD)
        .agg(text)
    )
    return (
        lines.filter("is_whole")
        .select(*_RECORD, "line.line_text")
        .unionByName(materialize(multiline_df, "joined"))
    )
