"""Broadcast large binary values as files that are memory-mapped by all Python workers on an executor.

A regular broadcast passes through the application's heap, and every worker unpickles its own copy.
These files are written by the executors and use memory once per executor, regardless of its core count.
Files in a mounted shared folder are mapped in place; otherwise Spark copies them to each executor.
"""

import os
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from adprism.llm.batches import broadcast_per_worker
from adprism.workspace import new_run_folder

_BYTES_PER_FILE = 64 << 20
_BYTES_PER_LINE = 256 << 10
_NEWLINE_PATTERN = re.compile(b"\n")
# A record header holds the record number and the value length, each as this many hexadecimal digits.
_HEADER_FIELD_WIDTH = 8


@dataclass(frozen=True)
class MappedValues:
    """Numbered binary values available on every executor, including replacements for lost executors."""

    uris: tuple[str, ...]

    def open(self) -> dict[int, memoryview]:
        """Return read-only, 8-byte-aligned views of the values, keyed by record number. Call this inside a task."""
        return dict(
            record
            for uri in self.uris
            for record in _read_records(_resolve_local_path(uri))
        )


def broadcast_mapped(values: DataFrame, total_bytes: int) -> MappedValues:
    """Broadcast rows of (unique non-negative int, binary) to all executors. The caller must check `total_bytes`.

    The files are stored in the shared folder and must not be deleted while the application is running.
    """
    header = f"binary(format_string('%0{_HEADER_FIELD_WIDTH}x%0{_HEADER_FIELD_WIDTH}x', number, length(value)))"
    # The text writer copies the bytes verbatim, and its trailing newline completes the 8-byte padding.
    records = values.toDF("number", "value").selectExpr(
        f"string({header} || rpad(value, length(value) | 7, X'00'))"
    )
    return _distribute_files(records.coalesce(1 + total_bytes // _BYTES_PER_FILE))


def build_mapped(spark: SparkSession, build: Callable[[], object]) -> Broadcast:
    """Like `broadcast_per_worker`, but build the model once, in a task, and memory-map its NumPy arrays on the workers.

    Intended for large models of bounded size. The arrays are read-only, and their file must be retained as described
    in `broadcast_mapped`.
    """

    def build_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            buffers: list[pickle.PickleBuffer] = []
            payload = cloudpickle.dumps(build(), buffer_callback=buffers.append)
            for number, value in enumerate(
                [memoryview(payload), *(buffer.raw() for buffer in buffers)]
            ):
                yield from (
                    pa.record_batch({"line": [line]})
                    for line in _encode_record_lines(number, value)
                )

    def deserialize() -> object:
        payload, *buffers = mapped_values.open().values()
        return pickle.loads(payload, buffers=buffers)

    mapped_values = _distribute_files(
        spark.range(1, numPartitions=1)
        .mapInArrow(build_and_serialize, "line binary")
        .selectExpr("string(line)")
    )
    return broadcast_per_worker(spark, deserialize)


def _encode_record_lines(number: int, value: memoryview) -> Iterator[bytes]:
    """Encode a record as moderately sized rows, splitting on existing newline bytes that the text writer restores."""
    header = (
        f"{number:0{_HEADER_FIELD_WIDTH}x}{len(value):0{_HEADER_FIELD_WIDTH}x}".encode()
    )
    start = 0
    while newline_match := _NEWLINE_PATTERN.search(value, start + _BYTES_PER_LINE):
        yield header + value[start : newline_match.start()]
        header, start = b"", newline_match.end()
    yield header + value[start:] + bytes((len(value) | 7) - len(value))


def _distribute_files(lines: DataFrame) -> MappedValues:
    spark = lines.sparkSession
    folder = new_run_folder(lines.sparkSession)
    lines.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\n"
    )
    uris = tuple(spark.read.text(folder).inputFiles())
    for uri in uris:
        if not _is_mounted(uri):
            spark.sparkContext.addFile(uri)
    return MappedValues(uris)


def _is_mounted(uri: str) -> bool:
    return urlparse(uri).scheme == "file"


def _resolve_local_path(uri: str) -> str:
    return (
        unquote(urlparse(uri).path)
        if _is_mounted(uri)
        else SparkFiles.get(uri.rpartition("/")[2])
    )


def _read_records(path: str) -> Iterator[tuple[int, memoryview]]:
    remaining = memoryview(np.memmap(path, mode="r") if os.path.getsize(path) else b"")
    while len(remaining):
        header = bytes(remaining[: 2 * _HEADER_FIELD_WIDTH])
        remaining = remaining[2 * _HEADER_FIELD_WIDTH :]
        number = int(header[:_HEADER_FIELD_WIDTH], 16)
        length = int(header[_HEADER_FIELD_WIDTH:], 16)
        yield number, remaining[:length]
        remaining = remaining[(length | 7) + 1 :]
