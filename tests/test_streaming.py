"""Tests for streaming failure recovery. Parity with the batch definitions is covered by the SQL statement tests."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.logs import AD_MAP, CREATIVES, HarvestLog
from adprism.streaming import harvest, panel, totals
from tests.support import collect_by_key, raw_table


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def land(spark, landing):
    def append_rows(table_name, *rows):
        raw_table(spark, table_name, *rows).write.mode("append").parquet(landing)

    return append_rows


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Fail a query between writing and committing a micro-batch, then restart it so Spark replays the batch."""

    def run(start_query, sink_class, method_name):
        original_write = getattr(sink_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(sink_class, method_name, write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ad_totals_are_idempotent_on_batch_replay(
    spark, landing, folder, land, crash_and_resume
):
    start_query = partial(totals.start_ad_totals, spark, landing, folder)
    land(
        "ad_insights_raw", {"id": 9, "ad_id": "a", "ad_name": "newest", "spend": "0.1"}
    )
    query = start_query()
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )

    land("ad_insights_raw", {"id": 1, "ad_id": "a", "ad_name": "late", "spend": "0.2"})
    crash_and_resume(start_query, KeyedTable, "upsert")
    totals_df = totals.ad_totals_table(folder).read(spark)
    assert collect_by_key(totals_df, "ad_id", "n_rows", "ad_name", "spend") == {
        "a": (2, "newest", 0.3)
    }


def test_ad_map_deduplicates_ads_across_batches_and_restarts(
    spark, landing, folder, land, crash_and_resume
):
    def make_export(export_id, *ad_ids):
        content = json.dumps({"ad_entities": [{"id": ad_id} for ad_id in ad_ids]})
        return {
            "export_id": export_id,
            "file_name": str(export_id),
            "account_id": "x",
            "content": content,
        }

    start_query = partial(harvest.start_ad_map, spark, landing, folder)
    land("ad_entity_exports", make_export(1, "a"))
    crash_and_resume(start_query, HarvestLog, "append")
    land("ad_entity_exports", make_export(2, "b", "a"), make_export(1, "a"))
    start_query().awaitTermination()
    assert collect_by_key(AD_MAP.read(spark, folder), "ad_id", "seq", "export_id") == {
        "a": (1, 1),
        "b": (2, 2),
    }


def test_buyer_totals_are_idempotent_on_batch_replay(
    spark, landing, folder, land, crash_and_resume
):
    start_query = partial(totals.start_buyer_totals, spark, landing, folder)
    land(
        "orders_raw", {"id": 1, "user_id": 7, "ad_platform": "ig", "total_amount": 0.1}
    )
    start_query().awaitTermination()
    land(
        "orders_raw", {"id": 2, "user_id": 7, "ad_platform": "fb", "total_amount": 0.2}
    )
    crash_and_resume(start_query, KeyedTable, "upsert")
    totals_df = totals.buyer_totals_table(folder).read(spark)
    assert collect_by_key(
        totals_df, "user_id", "n_orders", "total_amount", "ig_share"
    ) == {7: (2, 0.3, 0.5)}


def test_creative_backlog_is_processed_in_batches_and_recovers_from_failure(
    spark, landing, folder, land, crash_and_resume
):
    rows = [
        {"seq": n, "ad_id": str(n), "account_id": "x", "creative_id": creative_id}
        for n, creative_id in enumerate("abcde")
    ]
    AD_MAP.import_once(raw_table(spark, "ad_creative_map", *rows), folder)
    CREATIVES.import_once(raw_table(spark, "creatives", {"seq": 1, "id": "a"}), folder)
    for export_id, creative_ids in enumerate(["ab", "bc", "dz"]):
        content = json.dumps(
            {"ad_creatives": [{"id": creative_id} for creative_id in creative_ids]}
        )
        land(
            "creative_exports",
            {"export_id": export_id, "file_name": creative_ids, "content": content},
        )

    start_query = partial(
        harvest.start_creative_backlog, spark, landing, folder, batch_bytes=1
    )
    crash_and_resume(start_query, HarvestLog, "append")
    progress_df = harvest.progress_table(folder).read_versions(spark)
    assert collect_by_key(
        progress_df, "account_id", "held_before", "fetched", "remaining", "batch"
    ) == {"x": (1, 3, 1, 2)}
    assert sorted(
        collect_by_key(CREATIVES.read(spark, folder), "id", "seq").values()
    ) == [1, 2, 3, 4, 5]
