"""JDBC readers for the ad metrics and orders in the shop's database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.sources.schemas import RAW_SCHEMAS
from adprism.sources.tables import read_raw

# Maps database column names to their names in the declared schemas, where the two differ.
COLUMN_ALIASES = {"deletedAt": "deleted_at"}


def read_database_table(
    spark: SparkSession, options: Mapping[str, str], connections: int = 16
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on `id`.

    `options` are Spark's JDBC options: `url`, `dbtable` and the credentials of a read-only user.
    Spark pushes column pruning and the soft-delete filter down to the database.
    """
    defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
    reader_options = {**defaults, **options}
    bounds_query = f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {options['dbtable']}) id_range"
    min_id, max_id = spark.read.load(
        format="jdbc", **{**reader_options, "dbtable": bounds_query}
    ).first()
    if min_id is not None:
        reader_options.update(
            partitionColumn="id",
            lowerBound=str(min_id),
            upperBound=str(max_id),
            numPartitions=str(connections),
        )
    return spark.read.load(format="jdbc", **reader_options)


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename, reorder and cast columns to match the declared schema of the raw table `table_name`."""
    casts = {
        column: f"CAST(`{column}` AS {data_type})"
        for column, data_type in RAW_SCHEMAS[table_name].items()
    }
    return df.withColumnsRenamed(COLUMN_ALIASES).select(*aliased_columns(**casts))


def read_source(
    spark: SparkSession, source: str | DataFrame, table_name: str
) -> DataFrame:
    """Read a raw table from a folder of Parquet tables or from any DataFrame, such as a database table."""
    return (
        read_raw(spark, source, table_name)
        if isinstance(source, str)
        else conform_to_schema(source, table_name)
    )
