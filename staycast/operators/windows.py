"""Build sliding windows from gap-filled time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit

from staycast.operators.fill import (
    FillSpec,
    FilledBatches,
    blocks_to_fill,
    filled_blocks,
    map_filled,
)
from staycast.operators.timeline import Timeline, stay_block_window, step
from staycast.schema import EXPIRE_FLAG, SAMPLE_KEY

_PACK_CHUNK_SIZE = 1 << 19


def has_label() -> Column:
    """Return a predicate matching labelled rows, whose stay has a known discharge time."""
    return col("y_hours").isNotNull()


def build_sliding_windows(
    timeline: Timeline, fill_spec: FillSpec, length: int
) -> DataFrame:
    """Build one sample per row from step ``length`` on, with the preceding ``length`` rows as ``x``, oldest first.

    The current row provides the label and is excluded from its window, so n rows yield n - length samples.
    """
    timeline = _resize_blocks_for_windows(timeline, fill_spec, length)
    lookback_window = stay_block_window().rowsBetween(-length, -1)
    blocks = filled_blocks(timeline, fill_spec, lookback=length).withColumns(
        {"step": step(), "x": collect_list("features").over(lookback_window)}
    )
    samples = (
        timeline.own_rows(blocks)
        .filter(col("step") >= length)
        .drop("features", "timeline_no", EXPIRE_FLAG)
    )
    return _reorder_columns(samples)


def build_packed_windows(
    timeline: Timeline,
    fill_spec: FillSpec,
    length: int,
    dtype: type = np.float64,
    last_n_rows: int | None = None,
) -> DataFrame:
    """Like :func:`build_sliding_windows`, but pack each row of ``x`` as bytes for models, with NaN for missing values.

    Spark transfers binary data to and from Python in bulk, but converts arrays element by element.
    Decode the result with :func:`windows_to_numpy`. ``last_n_rows`` truncates each window to its latest rows.
    """
    timeline = _resize_blocks_for_windows(timeline, fill_spec, length)
    row_offsets = np.arange(-min(last_n_rows or length, length), 0)
    samples_per_chunk = max(
        _PACK_CHUNK_SIZE // (len(row_offsets) * len(fill_spec.items)), 1
    )

    def pack_windows(batches: FilledBatches) -> Iterator[pa.RecordBatch]:
        vectors = np.zeros((length, len(fill_spec.items)), dtype)
        for batch, values in batches:
            vectors = np.concatenate([vectors[-length:], values], dtype=dtype)
            sample_indices = np.flatnonzero(
                batch["is_sample"].to_numpy(zero_copy_only=False)
            )
            for start in range(0, len(sample_indices), samples_per_chunk):
                chunk_indices = sample_indices[start : start + samples_per_chunk]
                x = _serialize_windows(
                    vectors.take(length + chunk_indices[:, None] + row_offsets, axis=0)
                )
                yield batch.drop_columns("is_sample").take(chunk_indices).append_column(
                    "x", x
                )

    blocks = blocks_to_fill(timeline, fill_spec, length).withColumn("step", step())
    blocks = blocks.withColumn("is_sample", timeline.is_own() & (col("step") >= length))
    schema = (
        blocks.drop("measured", "is_sample")
        .withColumn("x", lit(None).cast("array<binary>"))
        .schema
    )
    return _reorder_columns(
        map_filled(blocks, fill_spec, pack_windows, schema).drop(
            "block", "timeline_no", EXPIRE_FLAG
        )
    )


def windows_to_numpy(batch: pa.RecordBatch, dtype: type = np.float64) -> np.ndarray:
    """Convert ``x`` from nested arrays or packed ``dtype`` bytes to an array shaped (sample, window row, feature)."""
    rows = batch["x"].flatten()
    if pa.types.is_nested(rows.type):
        values = rows.flatten().to_numpy()
    else:
        rows = rows.cast(pa.large_binary())
        offsets = np.frombuffer(
            rows.buffers()[1], np.int64, len(rows) + 1, 8 * rows.offset
        )
        values = np.frombuffer(rows.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values.reshape(batch.num_rows, len(rows) // batch.num_rows, -1)


def _serialize_windows(windows: np.ndarray) -> pa.ListArray:
    n_samples, length, _ = windows.shape
    buffers = [None, pa.py_buffer(windows)]
    rows = pa.Array.from_buffers(
        pa.binary(windows[0, 0].nbytes), n_samples * length, buffers
    ).cast(pa.binary())
    return pa.ListArray.from_arrays(np.arange(0, len(rows) + 1, length), rows)


def _resize_blocks_for_windows(
    timeline: Timeline, fill_spec: FillSpec, length: int
) -> Timeline:
    if length < 1:
        raise ValueError(f"A window needs at least one row, not {length}")
    return timeline.for_width(length * len(fill_spec.items))


def _reorder_columns(samples: DataFrame) -> DataFrame:
    leading_cols = [*SAMPLE_KEY, "charttime", "x", "y_hours"]
    return samples.select(
        *leading_cols, *(name for name in samples.columns if name not in leading_cols)
    )


def build_sample_labels(timeline: Timeline, length: int) -> DataFrame:
    """Return the labelled samples without their windows, for statistics and splits. Measurements are not read."""
    return (
        timeline.with_steps()
        .filter((col("step") >= length) & has_label())
        .drop("measured")
    )
