"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from adprism.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed.

    The folder must be configured except in local mode, which falls back to a temporary folder that is removed on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="adprism-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if current_dir is None or urlparse(folder).path not in current_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder for the outputs of one run."""
    return f"{get_checkpoint_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage. Use this for results that are read more than once."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as compressed Parquet. Use this for wide rows that benefit from column pruning.

    The output folder is removed when the application exits.
    """
    path = new_run_folder(frame.sparkSession)
    frame.write.parquet(path, compression="zstd")
    file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
