"""Count hashed keys, such as n-grams, across a corpus and look up the counts for each text.

There is roughly one key per word, too many to use one Spark row per key. Instead, each task pre-aggregates its
keys and shuffles them as packed, sorted runs, one run per shard of the key space.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adprism.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    get_binary_buffers,
    concat_ranges,
    find_run_starts,
    text_slices,
)
from adprism.llm.mapped import broadcast_mapped
from adprism.workspace import materialize

MAX_BROADCAST_BYTES = 256 << 20

_TEXT_BYTES_PER_SHARD = 8 << 20
_MIN_SHARDS = 16
_SLICES_PER_RUN = 5
_KEYS_BETWEEN_MERGES = 2 << 20
_OVERFLOW_COUNT = 255


class KeyedBatch(Protocol):
    """Features extracted from a batch of texts, including its uniformly distributed unsigned 64-bit keys."""

    keys: np.ndarray


ExtractKeysFn = Callable[[pa.Array], KeyedBatch]
ReadCountsFn = Callable[[bytes | memoryview, np.ndarray], np.ndarray]
FinalizeBatchFn = Callable[[pa.RecordBatch, KeyedBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class KeyCounts:
    """Sharded key counts. `table` has one row per `shard`, with a binary `summary` of counts that `read` decodes."""

    table: DataFrame
    shards: int
    describe: ExtractKeysFn
    read: ReadCountsFn

    def apply(
        self,
        df: DataFrame,
        finalize: FinalizeBatchFn,
        output_schema: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Call `finalize` with each batch of `df`, its `KeyedBatch` and its key counts, and return the output rows.

        If the summaries total at most `max_broadcast_bytes`, they are broadcast and `df` is not shuffled. Otherwise,
        each batch's distinct keys are shuffled to their shards for lookup. Both strategies give the same result.
        """
        size = self.table.agg(F.sum(F.length("summary"))).first()[0] or 0
        if size <= max_broadcast_bytes:
            return self._apply_broadcast(df, finalize, output_schema, size)
        return self._apply_shuffled(df, finalize, output_schema)

    def _apply_broadcast(
        self, df: DataFrame, finalize: FinalizeBatchFn, output_schema: str, size: int
    ) -> DataFrame:
        n_shards = self.shards
        extract_keys = self.describe
        read_counts = self.read
        broadcast_summaries = broadcast_mapped(
            self.table.select("shard", "summary"), size
        )

        def finalize_slice(
            summaries: dict[int, memoryview], batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            keyed_batch = extract_keys(batch["text"])
            keys, inverse = np.unique(keyed_batch.keys, return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            shard_ids, offsets = _split_by_shard(keys, n_shards)
            for shard, start, stop in zip(shard_ids.tolist(), offsets, offsets[1:]):
                if shard in summaries:
                    counts[start:stop] = read_counts(summaries[shard], keys[start:stop])
            return finalize(batch, keyed_batch, counts[inverse])

        def finalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                partial(finalize_slice, broadcast_summaries.open()),
                _slice_batches(batches),
            )

        return df.mapInArrow(finalize_partition, output_schema)

    def _apply_shuffled(
        self, df: DataFrame, finalize: FinalizeBatchFn, output_schema: str
    ) -> DataFrame:
        n_shards = self.shards
        extract_keys = self.describe
        read_counts = self.read
        response_schema = "batch int, shard int, counts binary"
        empty_responses = to_arrow_schema(
            StructType.fromDDL(response_schema)
        ).empty_table()

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(extract_keys(rows["text"].combine_chunks()).keys)
            keys = keys[find_run_starts(keys)]
            shard_ids, offsets = _split_by_shard(keys, n_shards)
            batch_ids = pa.repeat(rows["batch"][0], len(shard_ids))
            return pa.table(
                {
                    "batch": batch_ids,
                    "shard": shard_ids,
                    "keys": _pack_byte_planes(keys, offsets),
                }
            )

        def look_up_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(requests):
                return empty_responses
            keys, offsets = _unpack_byte_planes(
                requests["keys"].combine_chunks(), np.uint64
            )
            counts = (
                read_counts(shard["summary"][0].as_py(), keys)
                if len(shard)
                else np.zeros(len(keys), np.int64)
            )
            return requests.select(["batch", "shard"]).append_column(
                "counts", _pack_byte_planes(counts, offsets)
            )

        def finalize_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
            (batch,) = rows.combine_chunks().to_batches()
            keyed_batch = extract_keys(batch["text"])
            _, inverse = np.unique(keyed_batch.keys, return_inverse=True)
            counts, _ = _unpack_byte_planes(
                responses.sort_by("shard")["counts"].combine_chunks(), np.int64
            )
            return pa.Table.from_batches(
                [finalize(batch, keyed_batch, counts[inverse])]
            )

        # Assign batches by content hash so that a retried task produces the same lookup requests.
        n_batches = 1 + total_text_bytes(df) // SLICE_BYTES
        batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches)).cast("int")
        batches = _repartition_and_group(
            df.withColumn("batch", batch_id), "batch", n_batches
        )
        requests = _repartition_and_group(
            batches.applyInArrow(build_requests, "batch int, shard int, keys binary"),
            "shard",
            n_shards,
        )
        responses = requests.cogroup(
            _repartition_and_group(self.table, "shard", n_shards)
        ).applyInArrow(look_up_counts, response_schema)
        return batches.cogroup(
            _repartition_and_group(responses, "batch", n_batches)
        ).applyInArrow(finalize_batch, output_schema)


def count_keys(
    df: DataFrame,
    size: int,
    extract_keys: ExtractKeysFn,
    summarise: Callable[[np.ndarray, np.ndarray], dict[str, object]],
    read_counts: ReadCountsFn,
    summary_schema: str = "summary binary",
) -> KeyCounts:
    """Count the keys that `extract_keys` returns for the non-null `text` column. `size` is its `total_text_bytes`.

    `summarise` converts a shard's sorted keys and their exact counts into a row matching `summary_schema`.
    """
    n_shards = max(_MIN_SHARDS, size // _TEXT_BYTES_PER_SHARD)
    output_schema = StructType.fromDDL(f"shard int, {summary_schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def pack_runs(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard_ids, offsets = _split_by_shard(keys, n_shards)
        packed = {
            "keys": _pack_byte_planes(keys, offsets),
            "counts": _pack_byte_planes(counts.astype(np.int32), offsets),
        }
        return pa.record_batch({"shard": shard_ids, **packed})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            np.unique(extract_keys(batch["text"]).keys, return_counts=True)
            for batch in _slice_batches(batches)
        )
        while partial_counts := list(islice(slice_counts, _SLICES_PER_RUN)):
            yield pack_runs(*_merge_counts(partial_counts))

    def merge_shard(
        group_key: tuple[pa.Scalar, ...], runs: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for run in runs:
            partial_counts.append(
                (
                    _unpack_byte_planes(run["keys"], np.uint64)[0],
                    _unpack_byte_planes(run["counts"], np.int32)[0],
                )
            )
            if sum(len(keys) for keys, _ in partial_counts[1:]) > _KEYS_BETWEEN_MERGES:
                partial_counts = [_merge_counts(partial_counts)]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": group_key[0].as_py(),
                    **summarise(*_merge_counts(partial_counts)),
                }
            ],
            arrow_schema,
        )

    runs = df.select("text").mapInArrow(
        count_partition, "shard int, keys binary, counts binary"
    )
    merged = _repartition_and_group(runs, "shard", n_shards).applyInArrow(
        merge_shard, output_schema
    )
    return KeyCounts(materialize(merged), n_shards, extract_keys, read_counts)


def _repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by `key` using at least `n_groups` partitions.

    Group size is bounded, so this also bounds task size regardless of corpus size.
    """
    has_enough_partitions = n_groups <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (df if has_enough_partitions else df.repartition(n_groups, key)).groupBy(key)


def encode_exact_summary(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts for `read_exact_counts`.

    Each count takes one byte. The few that overflow are stored separately.
    """
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    int64_section = np.concatenate(
        [
            [len(keys), len(overflow_indices)],
            keys.view(np.int64),
            overflow_indices,
            counts[overflow_indices],
        ],
        dtype=np.int64,
    )
    capped_counts = np.pad(
        np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), (0, -len(keys) % 8)
    )
    return int64_section.tobytes() + capped_counts.tobytes()


def read_exact_counts(summary: bytes | memoryview, keys: np.ndarray) -> np.ndarray:
    """Look up each key's count in a summary from `encode_exact_summary`, returning 0 for missing keys."""
    n_keys, n_overflow = np.frombuffer(summary, np.int64, 2).tolist()
    if not n_keys:
        return np.zeros(len(keys), np.int64)
    int64_section = np.frombuffer(summary, np.int64, 2 + n_keys + 2 * n_overflow)
    stored_keys, overflow_indices, overflow_counts = np.split(
        int64_section[2:], [n_keys, n_keys + n_overflow]
    )
    stored_keys = stored_keys.view(np.uint64)
    capped_counts = np.frombuffer(summary, np.uint8, offset=int64_section.nbytes)

    positions = np.minimum(np.searchsorted(stored_keys, keys), n_keys - 1)
    counts = np.where(
        stored_keys[positions] == keys, capped_counts[positions], 0
    ).astype(np.int64)
    is_overflow = counts == _OVERFLOW_COUNT
    counts[is_overflow] = overflow_counts[
        np.searchsorted(overflow_indices, positions[is_overflow])
    ]
    return counts


def total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys, returning the ids of the non-empty shards and the offsets of their keys."""
    shard_ids = ((sorted_keys >> 32) * n_shards >> 32).astype(np.int32)
    starts = find_run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(shard_ids))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _pack_byte_planes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list as byte planes (all first bytes, then all second bytes, etc.) to improve shuffle compression."""
    packed = np.empty(values.nbytes, np.uint8)
    for plane, positions in enumerate(_iter_byte_positions(offsets, values.itemsize)):
        packed[positions] = values.view(np.uint8)[plane :: values.itemsize]
    return to_binary_array(packed, offsets * values.itemsize)


def _unpack_byte_planes(
    packed_lists: pa.BinaryArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    packed, byte_offsets = get_binary_buffers(packed_lists)
    width = np.dtype(dtype).itemsize
    values = np.empty(len(packed), np.uint8)
    offsets = byte_offsets // width
    for plane, positions in enumerate(_iter_byte_positions(offsets, width)):
        values[plane::width] = packed[positions]
    return values.view(dtype), offsets


def _iter_byte_positions(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    positions = concat_ranges(offsets[:-1] * width, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield positions
        positions += strides
