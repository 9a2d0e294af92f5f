import datetime
import re
from pathlib import Path

import pytest

from adprism.jobs import history, sync
from adprism.sources.monthly import AD_DAY_FACTS, MonthlyFactTable
from adprism.sources.tables import read_staged, staged_path
from tests.support import (
    collect_by_key,
    executed_plans,
    raw_table,
    read_report,
    stage_rows,
    get_data_file_mtimes,
)

SOFT_DELETE_FIELDS = {"deleted_at": datetime.datetime(2026, 8, 1)}


def make_ad_day(number, month, **overrides):
    return {
        "id": number,
        "ad_id": "a",
        "date": month and datetime.date(2026, month, number),
        "revenue": "0.1",
        **overrides,
    }


FIRST_SYNC_ROWS = [
    make_ad_day(1, 1),
    make_ad_day(2, 2),
    make_ad_day(3, 3),
    make_ad_day(4, 4),
    make_ad_day(5, None),
]
# January is unchanged, February gets a late-arriving row, March is emptied, April has a row replaced and May is new.
SECOND_SYNC_ROWS = [
    *FIRST_SYNC_ROWS[:2],
    make_ad_day(3, 3, **SOFT_DELETE_FIELDS),
    make_ad_day(4, 4, **SOFT_DELETE_FIELDS),
    make_ad_day(5, None),
    make_ad_day(6, 2),
    make_ad_day(7, 4),
    make_ad_day(8, 5),
]


def run_sync(spark, folder, rows):
    changes_df = sync.sync_facts(
        AD_DAY_FACTS, raw_table(spark, "ad_insights_raw", *rows), folder
    )
    return collect_by_key(
        changes_df,
        "month",
        "rows_before",
        "added",
        "removed",
        "rows_after",
        "rewritten",
    )


def read_staged_ids(spark, folder):
    return sorted(row.id for row in read_staged(spark, folder, "ad_daily").collect())


def test_sync_rewrites_only_changed_partitions_and_is_idempotent(spark, folder):
    run_sync(spark, folder, FIRST_SYNC_ROWS)
    mtimes_before = get_data_file_mtimes(f"{folder}/ad_daily")
    assert run_sync(spark, folder, SECOND_SYNC_ROWS) == {
        "2026-01": (1, 0, 0, 1, False),
        "2026-02": (1, 1, 0, 2, True),
        "2026-03": (1, 0, 1, 0, True),
        "2026-04": (1, 1, 1, 1, True),
        "2026-05": (0, 1, 0, 1, True),
        "unknown": (1, 0, 0, 1, False),
    }
    mtimes_after = get_data_file_mtimes(f"{folder}/ad_daily")
    assert {
        path.parent.name for path, _ in mtimes_before.items() & mtimes_after.items()
    } == {"month=2026-01", "month=unknown"}
    assert read_staged_ids(spark, folder) == [1, 2, 5, 6, 7, 8]
    assert read_report(folder, "ad_daily_sync").values.tolist() == [
        [4, 0.4, "2026-02-02", "2026-05-08"]
    ]

    assert not any(
        rewritten
        for *_, rewritten in run_sync(spark, folder, SECOND_SYNC_ROWS).values()
    )
    assert get_data_file_mtimes(f"{folder}/ad_daily") == mtimes_after
    run_sync(spark, folder, [])
    assert read_staged_ids(spark, folder) == []


def test_sync_recovers_from_partial_commit(spark, folder, monkeypatch):
    original_replace_months = MonthlyFactTable.replace_months

    def commit_partially_then_fail(facts, rows, table_dir, emptied):
        original_replace_months(
            facts, rows.filter("id = 8"), table_dir, emptied=["2026-02"]
        )
        raise RuntimeError("stopped")

    run_sync(spark, folder, FIRST_SYNC_ROWS)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(MonthlyFactTable, "replace_months", commit_partially_then_fail)
        run_sync(spark, folder, SECOND_SYNC_ROWS)
    changes = run_sync(spark, folder, SECOND_SYNC_ROWS)
    assert [month for month, (*_, rewritten) in changes.items() if rewritten] == [
        "2026-02",
        "2026-03",
        "2026-04",
    ]
    assert read_staged_ids(spark, folder) == [1, 2, 5, 6, 7, 8]


def test_reading_one_month_prunes_other_partitions(spark, folder):
    history.extract_ad_daily(
        spark, raw_table(spark, "ad_insights_raw", *FIRST_SYNC_ROWS), folder
    )
    for path in Path(staged_path(spark, folder, "ad_daily")).glob(
        "month=2026-0[134]/part-*"
    ):
        path.write_text("spoiled for the test")
    with executed_plans(spark) as plans:
        assert collect_by_key(
            AD_DAY_FACTS.read(spark, folder, ["2026-02"]), "id", "month"
        ) == {2: "2026-02"}
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2026-02", plans[0])


def test_sync_rejects_table_not_partitioned_by_month(spark, folder):
    stage_rows(spark, folder, "ad_daily", {"id": 9})
    with pytest.raises(ValueError, match="not stored by month"):
        run_sync(spark, folder, FIRST_SYNC_ROWS)
    assert read_staged_ids(spark, folder) == [9]
