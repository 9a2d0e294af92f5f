import datetime
import re

import pytest

from adprism.jobs import history, quality
from adprism.operators import repair
from adprism.sources.logs import AD_MAP
from adprism.sources.schemas import AD_DAILY_SCHEMA
from adprism.sources.tables import empty_table
from tests.support import (
    collect_by_key,
    executed_plans,
    raw_table,
    read_report,
    read_table,
    session_settings,
    stage_rows,
)

MAY = datetime.date(2026, 5, 1)
JUNE = datetime.date(2026, 6, 30)


@pytest.fixture
def repaired(spark, folder):
    """Repair five rows for one delivery, two for another with null fields, two unique rows and two with no ad ID."""
    delivery = {
        "ad_id": "a",
        "date": MAY,
        "offering_id": "p",
        "spend": 10.0,
        "impressions": 5,
        "link_click": 1,
    }
    daily_rows = [
        {
            "id": 1,
            **delivery,
            "type": "puja",
            "orders": 2,
            "revenue": 7.0,
            "campaign": "outrun by its id",
        },
        {
            "id": 2,
            **delivery,
            "type": "puja",
            "orders": 2,
            "revenue": 7.0,
            "campaign": "kept",
        },
        {"id": 3, **delivery, "orders": 2},
        {"id": 4, **delivery, "orders": 1, "revenue": 99.0},
        {"id": 5, **delivery, "revenue": 100.0},
        {"id": 6, "ad_id": "b", "type": "chadhawa", "orders": -1},
        {"id": 7, "ad_id": "b"},
        {"id": 8, **delivery, "offering_id": "P", "type": "Puja", "account_id": "own"},
        {"id": 9, "ad_id": "unmapped"},
        {"id": 10, "ad_id": "", "spend": 1.0},
        {"id": 11},
    ]
    ad_map_rows = [(2, "a", "later"), (1, "a", "first"), (3, "b", "only")]
    stage_rows(spark, folder, "ad_daily", *daily_rows)
    mappings = (
        dict(zip(("seq", "ad_id", "account_id"), row, strict=True))
        for row in ad_map_rows
    )
    AD_MAP.import_once(raw_table(spark, "ad_creative_map", *mappings), folder)
    return quality.repair_ad_days(spark, folder, folder)


def test_repair_deduplicates_deliveries_and_records_rejected_rows(
    spark, folder, repaired
):
    assert collect_by_key(
        repaired,
        "id",
        "type",
        "account_id",
        "account_filled",
        "merged_rows",
        "campaign",
    ) == {
        2: ("pooja", "first", True, 5, "kept"),
        6: ("chadhaava", "only", True, 2, None),
        8: ("Puja", "own", False, 1, None),
        9: (None, None, False, 1, None),
    }
    duplicates_df = read_table(spark, f"{folder}/rejected", "repeated_ad_days")
    assert collect_by_key(duplicates_df, "id", "kept_id") == {
        1: 2,
        3: 2,
        4: 2,
        5: 2,
        7: 6,
    }
    assert collect_by_key(
        read_table(spark, f"{folder}/rejected", "ad_days_without_ad"), "id", "ad_id"
    ) == {10: "", 11: None}
    assert read_report(folder, "ad_day_repair").values.tolist() == [
        ["before", 11, 61.0, 6, 213.0],
        ["without an ad", 2, 1.0, 0, 0.0],
        ["repeats", 5, 40.0, 5, 206.0],
        ["after", 4, 20.0, 1, 7.0],
    ]


def test_repaired_table_feeds_ads_master_and_repair_is_idempotent(
    spark, folder, repaired
):
    ads_df = history.build_ads_master(
        spark, folder, folder, days_table=quality.REPAIRED_TABLE
    )
    assert collect_by_key(ads_df, "ad_id", "spend") == {
        "a": 20.0,
        "b": 0.0,
        "unmapped": 0.0,
    }
    rerun_df = quality.repair_ad_days(
        spark, folder, folder, days_table=quality.REPAIRED_TABLE
    )
    assert sorted(rerun_df.select(*AD_DAILY_SCHEMA).collect()) == sorted(
        repaired.select(*AD_DAILY_SCHEMA).collect()
    )
    assert rerun_df.filter("merged_rows > 1 OR account_filled").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_hot_ad_id_and_large_duplicate_group_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr("adprism.operators.keys.MAX_BROADCAST_ROWS", -1)
    skewed_df = spark.range(90_000).selectExpr(
        "id", "'catalogue' AS ad_id", "if(id % 3 = 0, 0, id) AS impressions"
    )
    ad_days = skewed_df.unionByName(
        empty_table(spark, AD_DAILY_SCHEMA), allowMissingColumns=True
    )
    ad_map = raw_table(
        spark, "ad_creative_map", {"seq": 1, "ad_id": "catalogue", "account_id": "x"}
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        deduped_df = repair.repair_ad_days(ad_days, ad_map).kept
        step_dfs = (
            repair._find_duplicate_deliveries(ad_days),
            repair._lookup_missing_accounts(ad_days, ad_map),
            deduped_df,
        )
        for step_df, n_rows in zip(step_dfs, (30_000, 90_000, 60_001), strict=True):
            partition_counts = (
                step_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            assert (
                sum(sizes := collect_by_key(partition_counts, "task", "count").values())
                == n_rows
            )
            assert max(sizes) < n_rows / 2


def test_reconciliation_preserves_both_sides_without_join_fanout(spark, folder):
    def make_order(order_id, ad_name, day=MAY, platform="FB"):
        created_at = day and datetime.datetime.combine(day, datetime.time(23, 59))
        return {
            "id": order_id,
            "adname": ad_name,
            "created_date": created_at,
            "ad_platform": platform,
            "total_amount": 100.0,
        }

    ad_names = {"1": "shared", "2": "shared", "3": "Shared", "4": "", "5": None}
    stage_rows(
        spark,
        folder,
        "ads_master",
        *({"ad_id": ad_id, "ad_name": name} for ad_id, name in ad_names.items()),
    )
    metrics = {
        "spend": 25.0,
        "orders": 1,
        "revenue": 50.0,
        "purchases_meta": 0.5,
        "ad_name": "an earlier name",
    }
    ad_dates = [
        ("1", MAY),
        ("1", MAY),
        ("2", MAY),
        ("2", MAY),
        ("3", None),
        ("4", MAY),
        ("5", MAY),
        ("", MAY),
        (None, MAY),
    ]
    ad_days = (
        {"id": row_id, "ad_id": ad_id, "date": day, **metrics}
        for row_id, (ad_id, day) in enumerate(ad_dates)
    )
    stage_rows(spark, folder, "ad_daily", *ad_days)
    orders = [
        *(make_order(n, "shared") for n in range(3)),
        make_order(3, "shared", JUNE),
        make_order(4, "shared", platform="google"),
    ]
    stage_rows(
        spark,
        folder,
        "orders_attributed",
        *orders,
        make_order(5, ""),
        make_order(6, None),
        make_order(7, None, platform=None),
    )

    with executed_plans(spark) as plans:
        result = quality.reconcile_ad_orders(spark, folder, folder)
    assert sorted(map(tuple, result.collect())) == [
        ("Shared", "unknown", "ads_only", 25.0, 1, 50.0, 0.5, 0, 0.0, -1, 2.0, 0.0),
        ("shared", "2026-05", "both", 100.0, 4, 200.0, 2.0, 3, 300.0, -1, 2.0, 3.0),
        ("shared", "2026-06", "shop_only", 0.0, 0, 0.0, 0.0, 1, 100.0, 1, None, None),
    ]
    counts = read_report(folder, "unreconciled_rows").values.tolist()
    assert counts == [
        ["ads", "no ad", 2],
        ["ads", "no name", 2],
        ["shop", "no name", 2],
    ]
    assert set(
        collect_by_key(
            read_table(spark, f"{folder}/rejected", "unnamed_ad_days"), "id", "ad_id"
        )
    ) == {5, 6, 7, 8}
    assert set(
        collect_by_key(
            read_table(spark, f"{folder}/rejected", "unnamed_orders"), "id", "adname"
        )
    ) == {5, 6}
    pre_aggregation_pattern = (
        r"(?s)FullOuter.*HashAggregate\(keys=\[ad_name.*HashAggregate\(keys=\[adname"
    )
    assert any(re.search(pre_aggregation_pattern, plan) for plan in plans)
