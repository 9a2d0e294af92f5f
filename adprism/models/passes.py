"""Repeated aggregation passes over a cached training table, the only Spark operation the iterative models need.

In each pass, every task reduces its partition to a few arrays and emits them as fixed-point rows, which a standard
`groupBy().sum()` aggregates. Integer addition is order-independent, so results are bitwise reproducible.
"""

import functools
import gc
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

Shape = tuple[int, ...]
Transform = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]

SLICE_ROWS = 2048
# Tokenizing a text uses roughly 50 times its size in memory.
_TEXT_SLICE_BYTES = 400_000
# Partitions grow to this multiple of the minimum size before the task count exceeds the core count.
_MAX_TASK_GROWTH = 64
_MAX_TASKS = 100_000
# Chosen so that summing the fractional parts from `_MAX_TASKS` tasks does not overflow a bigint.
_FRACTION_UNIT = 2.0**-46
# Above this many values, several adjacent values are packed into each row to reduce the row count.
_MAX_SINGLE_VALUES = 20_000
_VALUES_PER_WIDE_ROW = 4
_LINES_PER_BATCH = 20_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_CONF_LOCK = threading.Lock()
_ACTIVE_FITS: Counter[SparkSession] = Counter()


def task_count(spark: SparkSession, n_rows: int, min_task_rows: int) -> int:
    """Return a task count that keeps tasks large enough to amortize their overhead but still cheap to retry."""
    max_useful_tasks = max(math.ceil(n_rows / min_task_rows), 1)
    return min(
        max_useful_tasks,
        max(
            spark.sparkContext.defaultParallelism, max_useful_tasks // _MAX_TASK_GROWTH
        ),
        _MAX_TASKS,
    )


def repartition_by_key(frame: DataFrame, key: str, n_tasks: int) -> DataFrame:
    """Hash-partition and sort by a unique key, so partitions are balanced and deterministic even when recomputed."""
    return frame.repartition(n_tasks, key).sortWithinPartitions(key)


def iter_slices(rows: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield slices of at most `SLICE_ROWS` rows to limit the size of temporary arrays."""
    return (rows.slice(start, SLICE_ROWS) for start in range(0, len(rows), SLICE_ROWS))


def iter_text_slices(
    rows: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield slices like `iter_slices`, with fewer rows per slice for longer texts."""
    rows_per_slice = min(
        len(rows) * _TEXT_SLICE_BYTES // max(rows.nbytes, 1) + 1, SLICE_ROWS
    )
    return (
        rows.slice(start, rows_per_slice)
        for start in range(0, len(rows), rows_per_slice)
    )


@functools.cache
def settle_worker() -> None:
    """Exclude this Python worker's imported modules from future garbage collections.

    A reused worker runs a collection after every task, and scanning all its modules takes as long as a short pass.
    """
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()


def to_fixed_point(values: np.ndarray, n_tasks: int) -> np.ndarray:
    """Split one task's values into integer and scaled fractional parts, stacked as int64 along a new first axis."""
    if not np.abs(values).max(initial=0) < 2**62 / n_tasks:
        raise OverflowError("a training statistic is too large or not a number")
    integer_part = np.rint(values)
    return np.array(
        [integer_part, np.rint((values - integer_part) / _FRACTION_UNIT)],
        np.int64,
        order="C",
    )


def from_fixed_point(parts: np.ndarray) -> np.ndarray:
    return parts[0] + parts[1] * _FRACTION_UNIT


@dataclass(frozen=True)
class TrainingRows:
    """Training rows with the given `schema`, split into `n_tasks` partitions by `repartition_by_key`.

    Each row of `slices` holds one serialized Arrow record batch, so passes send bytes to Python without row conversion.
    """

    slices: DataFrame
    schema: StructType | str
    n_tasks: int

    @property
    def frame(self) -> DataFrame:
        return self.map(lambda slices: slices, self.schema)

    def map(self, func: Transform, schema: StructType | str) -> DataFrame:
        """Apply `func` to each partition's deserialized slices using `mapInArrow`."""
        return self.slices.mapInArrow(
            lambda batches: func(_deserialize_slices(batches)), schema
        )

    def first_slice(self) -> pa.RecordBatch:
        return next(_deserialize_slices(self.slices.limit(1).toArrow().to_batches()))

    def total(
        self,
        compute_stats: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
        shapes: Sequence[Shape],
    ) -> list[np.ndarray]:
        """Apply `compute_stats` to every slice and sum the resulting arrays, which must have the given `shapes`."""
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        n_tasks = self.n_tasks
        values_per_row = (
            1 if end_offsets[-1] <= _MAX_SINGLE_VALUES else _VALUES_PER_WIDE_ROW
        )
        sum_cols = [
            f"{part}_{i}"
            for part in ("whole", "fraction")
            for i in range(values_per_row)
        ]

        def compute_partial_sums(
            slices: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slice_stats = (
                np.concatenate([*compute_stats(rows)], axis=None) for rows in slices
            )
            values = np.pad(
                functools.reduce(np.add, slice_stats, np.zeros(end_offsets[-1])),
                (0, -end_offsets[-1] % values_per_row),
            )
            nonzero_rows = np.flatnonzero(
                values.reshape(-1, values_per_row).any(axis=1)
            )
            for row_indices in np.split(
                nonzero_rows,
                range(_LINES_PER_BATCH, len(nonzero_rows), _LINES_PER_BATCH),
            ):
                integer_part, fractional_part = to_fixed_point(
                    values.reshape(-1, values_per_row)[row_indices].T, n_tasks
                )
                yield pa.record_batch(
                    [row_indices, *integer_part, *fractional_part], ["line", *sum_cols]
                )

        schema = StructType(
            [StructField(name, LongType()) for name in ["line", *sum_cols]]
        )
        sums_df = self.map(compute_partial_sums, schema)
        if self.n_tasks > 1:
            sums_df = sums_df.groupBy("line").sum(*sum_cols)
        row_indices, *fixed_point_sums = (
            column.to_numpy() for column in sums_df.toArrow().columns
        )
        values = np.zeros((math.ceil(end_offsets[-1] / values_per_row), values_per_row))
        values[row_indices] = from_fixed_point(
            np.array(
                [fixed_point_sums[:values_per_row], fixed_point_sums[values_per_row:]]
            )
        ).T
        return [
            part.reshape(shape)
            for part, shape in zip(
                np.split(values.ravel(), end_offsets), shapes, strict=False
            )
        ]


@contextmanager
def cached_rows(
    frame: DataFrame, n_tasks: int, prepare: Transform = iter, schema: str | None = None
) -> Iterator[TrainingRows]:
    """Cache `frame` as `TrainingRows` within the context, optionally transformed by `prepare` into rows of `schema`."""
    with _limit_arrow_batch_size(frame.sparkSession):
        slices_df = frame.mapInArrow(
            lambda batches: _serialize_slices(prepare(batches)),
            "layout binary, slice binary",
        ).persist()
        try:
            yield TrainingRows(slices_df, schema or frame.schema.toNullable(), n_tasks)
        finally:
            slices_df.unpersist()


def _serialize_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_evenly(batches):
        data_buffer = table.combine_chunks().to_batches()[0].serialize()
        offsets_buffer = pa.py_buffer(np.array([0, data_buffer.size], np.int32))
        slice_array = pa.Array.from_buffers(
            pa.binary(), 1, [None, offsets_buffer, data_buffer]
        )
        yield pa.record_batch(
            {"layout": [table.schema.serialize().to_pybytes()], "slice": slice_array}
        )
        # Arrow's memory pool would otherwise retain the memory of many previous slices.
        pa.default_memory_pool().release_unused()


def _deserialize_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for schema_bytes, slice_bytes in zip(
            batch["layout"], batch["slice"], strict=True
        ):
            yield pa.ipc.read_record_batch(
                slice_bytes.as_buffer(), pa.ipc.read_schema(schema_bytes.as_buffer())
            )


def _rebatch_evenly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield slices of `SLICE_ROWS` rows plus any remainder, regardless of the input batch boundaries."""
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= SLICE_ROWS:
            yield table.slice(0, SLICE_ROWS)
            table = table.slice(SLICE_ROWS)
        buffered_batches = table.to_batches()
    if any(map(len, buffered_batches)):
        yield pa.Table.from_batches(buffered_batches)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few slices while any fit is running, unless the session already sets a limit."""
    with _CONF_LOCK:
        if (
            is_overridden := _ACTIVE_FITS[spark] > 0
            or spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
        ):
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
            _ACTIVE_FITS[spark] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            if is_overridden:
                _ACTIVE_FITS[spark] -= 1
                if not _ACTIVE_FITS[spark]:
                    del _ACTIVE_FITS[spark]
                    spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
