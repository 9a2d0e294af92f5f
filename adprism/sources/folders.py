"""Folder and small-file helpers built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the Spark job that wrote this folder committed."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def get_modification_time(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def compute_files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the files at or under `path`."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_count, checksum = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}:{checksum}"


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line file without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(f"{line}\n".encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the line written by `write_text`, or None if the file is missing or truncated."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a `_SUCCESS` marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{folder}/*/{_SUCCESS_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    )


def list_child_numbers(
    spark: SparkSession, folder: str, prefix: str, suffix: str = ""
) -> list[int]:
    """Return, in ascending order, each N for which `folder` has a child named `prefix` + N + `suffix`."""
    pattern = re.compile(f"{re.escape(prefix)}([0-9]+){re.escape(suffix)}")
    return sorted(
        int(match[1])
        for match in map(pattern.fullmatch, children(spark, folder))
        if match
    )
