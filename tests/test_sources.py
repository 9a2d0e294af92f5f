import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pandas as pd

from adprism.sources.database import conform_to_schema, read_database_table
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.schemas import RAW_SCHEMAS
from adprism.sources.tables import create_small_df, write_report
from tests.support import collect_by_key, read_report, table


def test_jdbc_read_is_partitioned_by_id_range():
    mock_spark = Mock()
    mock_spark.read.load.return_value.first.return_value = (5, 905)
    # Placeholder URL; no connection is opened.
    read_database_table(
        mock_spark,
        {"url": "jdbc:postgresql://db.example/shop", "dbtable": "orders"},
        connections=9,
    )
    options = mock_spark.read.load.call_args.kwargs
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "5",
        "upperBound": "905",
        "numPartitions": "9",
    }
    assert options["dbtable"] == "orders"
    assert partition_options.items() <= options.items()


def test_conform_to_schema_applies_declared_column_names_and_types(spark):
    source_schema = {
        **RAW_SCHEMAS["ad_insights_raw"],
        "id": "int",
        "spend": "decimal(12,2)",
        "extra": "string",
    }
    source_df = create_small_df(
        spark, [{"id": 1, "spend": Decimal("12.50")}], source_schema
    )
    conformed_df = conform_to_schema(
        source_df.withColumnRenamed("deleted_at", "deletedAt"), "ad_insights_raw"
    )
    assert conformed_df.dtypes == list(RAW_SCHEMAS["ad_insights_raw"].items())
    assert conformed_df.first().spend == "12.50"


def test_reports_preserve_special_characters_and_whitespace(spark, folder):
    text = ' a, "b"\nc '
    write_report(table(spark, "text string, n int", [(text, 1)]), folder, "sample")
    assert read_report(folder, "sample").equals(
        pd.DataFrame({"text": [text], "n": [1]})
    )


def test_keyed_table_upserts_skips_incomplete_batches_and_reads_from_latest_snapshot(
    spark, folder
):
    keyed_table = KeyedTable(
        folder, "key", {"key": "string", "n": "int"}, snapshot_every=2
    )

    def upsert(batch_id, **rows):
        keyed_table.upsert(
            table(spark, "key string, n int", list(rows.items())), batch_id
        )

    assert keyed_table.read(spark).isEmpty()
    upsert(0, a=1, b=1)
    upsert(1, b=None, c=2)
    Path(f"{folder}/batch-2").mkdir()
    assert collect_by_key(keyed_table.read(spark), "key", "n") == {
        "a": 1,
        "b": None,
        "c": 2,
    }

    upsert(2, c=3)
    upsert(3, d=4)
    expected = {"a": (1, 0), "b": (None, 1), "c": (3, 2), "d": (4, 3)}
    assert (
        collect_by_key(keyed_table.read_versions(spark), "key", "n", "batch")
        == expected
    )
    assert {
        Path(file).parent.name for file in keyed_table.read(spark).inputFiles()
    } == {"batch-2", "batch-3"}
    assert collect_by_key(keyed_table.read_versions(spark, before=1), "key", "n") == {
        "a": 1,
        "b": 1,
    }
