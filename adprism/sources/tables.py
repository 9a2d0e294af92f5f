"""Read and write Parquet tables and reports.

External tables are stored at FOLDER/NAME.parquet. Jobs write to FOLDER/NAME/version-N.parquet, alongside earlier
versions, and readers use the latest committed version. A failed or killed write therefore leaves the last good version
in use, and writes never affect active readers. Cleanup of old versions is left to the storage retention policy.
Reports and JSON exports are versioned the same way, at NAME.csv/version-N and NAME.json/version-N.
"""

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adprism.functions.sql import literal, aliased_columns
from adprism.sources.folders import is_complete, list_child_numbers
from adprism.sources.schemas import RAW_SCHEMAS, STAGED_SCHEMAS, Schema, to_ddl

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as model parameters."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()
    }
    return spark.range(1).where("false").select(*aliased_columns(**null_exprs))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_SCHEMAS[name])).parquet(
        table_path(folder, name)
    )


def check_raw_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Raise if a declared column has the wrong type or is missing. A missing column would be read as all null."""
    actual_types = dict(spark.read.parquet(table_path(folder, name)).dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in RAW_SCHEMAS[name].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise ValueError(f"{name}: {'; '.join(mismatches)}")


def next_version_name(spark: SparkSession, path: str, suffix: str = "") -> str:
    """Return the next version name under `path`. Version numbers from failed writes are not reused."""
    return f"{_VERSION_PREFIX}{max(list_child_numbers(spark, path, _VERSION_PREFIX, suffix), default=0) + 1}{suffix}"


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete version of a report or export.

    An unversioned file, glob or folder path is returned unchanged.
    """
    if not (versions := _list_versions_newest_first(spark, path)):
        return path
    if (current_path := _find_first_complete_path(spark, [*versions, path])) is None:
        raise FileNotFoundError(
            f"no complete version in {path}; run the job that writes it"
        )
    return current_path


def _list_versions_newest_first(
    spark: SparkSession, path: str, suffix: str = ""
) -> list[str]:
    version_numbers = list_child_numbers(spark, path, _VERSION_PREFIX, suffix)
    return [
        f"{path}/{_VERSION_PREFIX}{number}{suffix}"
        for number in reversed(version_numbers)
    ]


def _find_first_complete_path(spark: SparkSession, paths: Sequence[str]) -> str | None:
    return next((path for path in paths if is_complete(spark, path)), None)


def _find_current_path(spark: SparkSession, folder: str, name: str) -> str | None:
    return _find_first_complete_path(
        spark,
        [
            *_list_versions_newest_first(spark, f"{folder}/{name}", ".parquet"),
            table_path(folder, name),
        ],
    )


def is_staged(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a complete version of the table exists."""
    return _find_current_path(spark, folder, name) is not None


def staged_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the table's current version, skipping partially written versions."""
    if (path := _find_current_path(spark, folder, name)) is None:
        raise FileNotFoundError(
            f"no complete table {name} in {folder}; run the job that writes it"
        )
    return path


def read_staged(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read the current version of a table written by an upstream job."""
    schema = schema or STAGED_SCHEMAS[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(staged_path(spark, folder, name))
        .selectExpr(*schema)
    )


def stage_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as the table's new current version and read it back."""
    path = f"{folder}/{name}/" + next_version_name(
        frame.sparkSession, f"{folder}/{name}", ".parquet"
    )
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    logger.info("wrote table %s", path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_json_lines(
    frame: DataFrame, folder: str, name: str, version: str | None = None
) -> DataFrame:
    """Write a new `version` of FOLDER/NAME.json in JSON Lines format and read it back.

    Without a version the output is overwritten in place, which suits rejected records that are rewritten on replay.
    """
    path = f"{folder}/{name}.json" + (f"/{version}" if version else "")
    frame.write.json(
        path, mode="error" if version else "overwrite", ignoreNullFields=False
    )
    logger.info("wrote records %s", path)
    return frame.sparkSession.read.schema(frame.schema).json(path)


def report_path(folder: str, name: str) -> str:
    return f"{folder}/reports/{name}.csv"


def write_report(frame: DataFrame, folder: str, name: str) -> None:
    """Write a new version of FOLDER/reports/NAME.csv, with a header and spreadsheet-compatible quoting."""
    base_path = report_path(folder, name)
    path = f"{base_path}/{next_version_name(frame.sparkSession, base_path)}"
    frame.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    logger.info("wrote report %s", path)


def write_figures(
    spark: SparkSession, folder: str, name: str, **figures: float
) -> None:
    """Write a single-row report with one column per metric in `figures`."""
    metrics_df = spark.range(1, numPartitions=1).select(
        *aliased_columns(**{label: literal(value) for label, value in figures.items()})
    )
    write_report(metrics_df, folder, name)
