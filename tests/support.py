"""Test helpers for building small DataFrames and comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adprism.sources.schemas import RAW_SCHEMAS, STAGED_SCHEMAS, to_ddl
from adprism.sources.tables import (
    resolve_current_version,
    report_path,
    create_small_df,
    stage_table,
    staged_path,
    table_path,
)

# Disable partition coalescing and automatic broadcast joins so that groups span multiple tasks.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def raw_table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the named raw table's schema. Omitted columns are null."""
    return create_small_df(spark, rows, RAW_SCHEMAS[name])


def write_raw_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def stage_rows(spark: SparkSession, output_dir: str, name: str, *rows: Mapping) -> None:
    """Write rows to the named staged table. Omitted columns are null."""
    stage_table(create_small_df(spark, rows, STAGED_SCHEMAS[name]), output_dir, name)


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(staged_path(spark, output_dir, name))


def get_data_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def evaluate_expression(
    spark: SparkSession, expression: str, inputs: Sequence, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression over column `x` for each input value."""
    df = table(spark, f"x {data_type}", [[value] for value in inputs])
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_by_key(frame: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Fails on duplicate keys."""
    rows = frame.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_col} is not unique"
    return values_by_key


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    return frame.toArrow().to_pandas()


def read_report(output_dir: str, name: str) -> pd.DataFrame:
    part_files = sorted(
        Path(
            resolve_current_version(
                SparkSession.active(), report_path(output_dir, name)
            )
        ).glob("part-*.csv")
    )
    return pd.concat([pd.read_csv(path) for path in part_files], ignore_index=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats must agree to nine digits."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    nested_cols = [
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in float_cols + nested_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including AQE changes."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block, including writes.

    The yielded list is populated on exit.
    """

    def get_plans_by_id() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            e.executionId(): e.physicalPlanDescription()
            for e in map(executions.apply, range(executions.size()))
        }

    plans, previous_plans = [], get_plans_by_id()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    plans.extend(
        plan
        for execution_id, plan in get_plans_by_id().items()
        if execution_id not in previous_plans
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
