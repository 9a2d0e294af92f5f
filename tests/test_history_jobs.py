import datetime
import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adprism.jobs import history
from adprism.sources.tables import table_path
from tests.support import (
    collect_by_key,
    raw_table,
    read_report,
    session_settings,
    get_data_file_mtimes,
    write_raw_tables,
)


def get_rewritten_tables(folder, mtimes_before):
    return {
        path.relative_to(folder).parts[0]
        for path in get_data_file_mtimes(folder).keys() - mtimes_before.keys()
    } - {"reports"}


def test_reads_jdbc_options_from_file(spark, tmp_path, folder, monkeypatch):
    captured_options = []

    def fake_read_table(_spark, options, _connections):
        captured_options.append(options)
        return raw_table(spark, options["dbtable"])

    # Dummy password, not a real credential.
    (tmp_path / "login.json").write_text('{"password": "made-up"}')
    monkeypatch.setattr(history, "read_database_table", fake_read_table)
    tables = "ad_insights_raw", "orders_raw"
    history.extract_from_database(
        spark, "jdbc:x", *tables, folder, options_file=str(tmp_path / "login.json")
    )
    assert captured_options == [
        {"url": "jdbc:x", "password": "made-up", "dbtable": name} for name in tables
    ]


def test_rebuild_rejects_input_schema_mismatch(spark, tmp_path):
    data_dir = write_raw_tables(tmp_path / "raw", {})
    pq.write_table(
        pa.table({"seq": [1], "id": [42]}), table_path(data_dir, "creatives")
    )
    with pytest.raises(
        ValueError,
        match="id should be string but is bigint; name should be string but is missing",
    ):
        history.rebuild_copy_history(spark, data_dir, str(tmp_path / "out"))


def test_orders_preserve_wall_clock_time_regardless_of_session_time_zone(
    spark, tmp_path, folder
):
    dst_gap_timestamp = datetime.datetime(2026, 3, 8, 2, 30)
    orders = [
        {"id": 1, "created_date": dst_gap_timestamp, "total_amount": float("-inf")}
    ]
    data_dir = write_raw_tables(tmp_path / "raw", {"orders_raw": orders})
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        staged_df = history.extract_attributed_orders(spark, data_dir, folder)
        assert collect_by_key(staged_df, "id", "created_date", "total_amount") == {
            1: (dst_gap_timestamp, None)
        }
    assert read_report(folder, "orders_attributed").first_date.item() == "2026-03-08"


def test_refresh_ad_totals_applies_inserts_updates_and_deletes_idempotently(
    spark, folder
):
    def merge(load_number, *rows):
        raw_rows = [
            {"id": sign, "ad_id": ad_id, "spend": spend} for ad_id, spend, sign in rows
        ]
        load_df = raw_table(spark, "ad_insights_raw", *raw_rows).withColumn(
            "sign", F.col("id")
        )
        return collect_by_key(
            history.refresh_ad_totals(load_df, folder, load_number),
            "ad_id",
            "change",
            "n_rows",
            "spend",
        )

    merge(0, ("kept", "5", 1), ("cut", "0.1", 1), ("cut", "0.2", 1), ("gone", "7", 1))
    second_load = [("cut", "0.1", -1), ("gone", "7", -1), ("new", "1", 1)]
    expected = {
        "kept": ("unchanged", 1, 5.0),
        "cut": ("updated", 1, 0.2),
        "gone": ("deleted", 0, 0.0),
        "new": ("inserted", 1, 1.0),
    }
    assert merge(1, *second_load) == expected
    assert merge(1, *second_load) == expected
    assert "gone" not in merge(2, ("new", "1", 1))
    assert merge(3, ("gone", "2", 1))["gone"] == ("inserted", 1, 2.0)
