"""Helpers for running NumPy code on text columns in batches of a few megabytes.

Variable-length lists use the Arrow layout: a flat values array plus an `offsets` array of length `n_lists + 1`.
"""

import operator
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` to slices of the sanitized text (see `sanitize_text`), returning one result per row."""

    @F.arrow_udf(return_type)
    def by_slice(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in text_slices(texts, slice_bytes):
            results.append(batch_fn(texts[row_slice]))
            # Arrow's allocator would otherwise retain memory from earlier slices, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return by_slice(sanitize_text(text))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most `max_size`. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the start index of each run of equal values. Runs also break at the list boundaries in `offsets`."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `offsets` into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class _DeferredCall:
    """Defers a function call until unpickling, which returns the call's result."""

    def __init__(self, function: Callable, *args: object) -> None:
        self._call = function, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Broadcast:
    """Create a broadcast variable that each Python worker initializes lazily with `factory` and reuses across tasks."""
    return spark.sparkContext.broadcast(
        _DeferredCall(
            operator.call, _DeferredCall(pickle.loads, cloudpickle.dumps(factory))
        )
    )
