"""Helpers for running vectorized code in Spark tasks, slicing text batches to bound memory use."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from ringback.llm.workers import mark_busy

SLICE_BYTES = 1 << 19

# Assumed per-row overhead, so that empty texts also count toward the slice size.
_ROW_BYTES = 64


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    If workers cannot access that directory, install the package or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
    bounds = run_bounds(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
    for start, end in zip(bounds, bounds[1:]):
        mark_busy()
        yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice. The ``text`` column must not contain nulls."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, slice_batch(batch, slice_bytes))

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Group sizes must be bounded."""

    def apply(group: pa.Table) -> pa.Table:
        mark_busy()
        return func(group)

    add_package_to_worker_path(groups.session)
    return groups.applyInArrow(apply, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batch(pa.record_batch({"text": texts}))
        return pa.concat_arrays([func(batch_slice["text"]) for batch_slice in slices])

    add_package_to_worker_path(SparkSession.active())
    return arrow_udf(apply, return_type)(coalesce(text, lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into an Arrow binary array with one value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
