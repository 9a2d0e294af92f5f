"""Batch and streaming readers for a folder of raw JSON downloads. A file's path suffix determines its kind:

    ads/account=ACCOUNT/NAME    an ad export for that account
    creatives/NAME              a creative export
    votes/NAME                  a vote file

These paths may be nested under other folders, such as one per day. NAME may be prefixed with a number and two
underscores, as in `17__result.json`. That number gives the download order, which defaults to the modification time in
milliseconds. Names and accounts may be percent-encoded. Files must be moved into place atomically, and Spark skips
those that start with `_` or `.`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import columns, literal, aliased_columns
from adprism.sources.folders import resolve_hadoop_path

ADS = "ads"
CREATIVES = "creatives"
VOTES = "votes"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_OPEN_COST_BYTES = 16 << 10
_DOWNLOAD_PATH_PATTERN = rf"/(?:{ADS}/account=([^/]*)|({CREATIVES}|{VOTES}))/(?:(-?[0-9]{{1,19}})__)?([^/]*)\z"


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its `path`, `kind`, `export_id`, `file_name`, `account_id` and full `content`.

    `kind` is null for files that do not match the expected layout.
    """
    files = _create_small_file_session(spark, folder).read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    )
    return _parse_download_paths(_rebind_to_session(spark, files))


def stream_downloads(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Stream the rows of `read_downloads`, oldest file first. If `batch_bytes` is 0, read the backlog in one batch."""
    options = {
        "recursiveFileLookup": True,
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}),
    }
    files = _create_small_file_session(spark, folder).readStream.load(
        folder, "binaryFile", _FILE_SCHEMA, **options
    )
    return _parse_download_paths(_rebind_to_session(spark, files))


def read_empty_downloads(
    files: DataFrame, checkpoint_dir: str, batch: int
) -> DataFrame:
    """Return a micro-batch's zero-byte files with the same schema as `read_downloads`.

    Spark omits them from the batch's `files` but lists them in the stream's checkpoint.
    """
    spark = files.sparkSession
    entries = spark.read.json(
        f"{checkpoint_dir}/sources/0/{{{batch},{batch}.compact}}",
        "path string, batchId long",
    )
    paths = entries.filter(f"batchId = {batch}").select(
        *aliased_columns(path=f"replace({_url_decode_expr('path')}, ':///', ':/')")
    )
    empty_files = paths.join(files.select("path"), "path", "left_anti")
    return _parse_download_paths(
        empty_files.withColumns(
            columns(modificationTime="timestamp(NULL)", content="binary(NULL)")
        )
    )


def _create_small_file_session(spark: SparkSession, folder: str) -> SparkSession:
    """Clone the session and tune it to list and open many small files per task.

    By default, Spark launches one listing task per file in a batch and one read task per 32 files.
    A stream reads these settings for as long as it runs, so they cannot be set temporarily on the caller's session.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    if resolve_hadoop_path(spark, folder)[0].getUri().getScheme() == "file":
        # On a local or mounted file system, listing on the driver is cheaper than launching tasks.
        session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", 2**31 - 1
        )
    return session


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to `spark`, whose settings and listeners then apply to all but the scan."""
    view_name = f"downloads_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _url_decode_expr(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def _parse_download_paths(files: DataFrame) -> DataFrame:
    full_match, account, kind, export_id, file_name = (
        f"regexp_extract(path, {literal(_DOWNLOAD_PATH_PATTERN)}, {group})"
        for group in range(5)
    )
    parsed_columns = aliased_columns(
        kind=f"if({full_match} = '', NULL, coalesce(nullif({kind}, ''), '{ADS}'))",
        export_id=f"coalesce(try_cast({export_id} AS bigint), unix_millis(modificationTime))",
        file_name=_url_decode_expr(file_name),
        account_id=f"if({kind} = '', {_url_decode_expr(account)}, NULL)",
        content="string(content)",
    )
    return files.select("path", *parsed_columns)
