"""Download ingestion tests. All files are synthetic, and some are intentionally malformed."""

import itertools
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from adprism.jobs.harvest import plan_creative_harvest
from adprism.operators.harvest import deduplicate_log
from adprism.operators.votes import extract_votes
from adprism.plans.dataset import Dataset
from adprism.plans.sql import load_sql
from adprism.sources.downloads import (
    read_empty_downloads,
    read_downloads,
    stream_downloads,
)
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.logs import AD_MAP, CREATIVES
from adprism.streaming.downloads import (
    start_downloads,
    trace_downloads,
    latest_votes_table,
)
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_rows, collect_by_key, read_report, run_sql


@pytest.fixture
def download_dir(tmp_path):
    return tmp_path / "my downloads"


@pytest.fixture
def land(download_dir):
    """Return a function that writes a download file, with an mtime one second after the previous file's."""
    mtimes = itertools.count(1)

    def write_file(name, content):
        path, mtime = download_dir / name, next(mtimes)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content), "utf-8"
        )
        os.utime(path, (mtime, mtime))

    return write_file


def run_downloads_stream(spark, download_dir, store_dir, **options):
    query = start_downloads(spark, str(download_dir), store_dir, **options)
    query.awaitTermination()
    return len(query.recentProgress)


def test_parses_kind_account_export_id_and_file_name_from_path(
    spark, download_dir, land
):
    for name in (
        "may/ads/account=4%2F2/17__a b+c%3A.json",
        "creatives/100%.json",
        "votes/-3__4__v.json",
        "ads/x.json",
    ):
        land(name, "{\n}")
    files_df = read_downloads(spark, str(download_dir))
    assert collect_by_key(
        files_df, "kind", "account_id", "export_id", "file_name", "content"
    ) == {
        "ads": ("4/2", 17, "a b+c:.json", "{\n}"),
        "creatives": (None, 2000, "100%.json", "{\n}"),
        "votes": (None, -3, "4__v.json", "{\n}"),
        None: ("", 4000, "", "{\n}"),
    }


def test_stream_matches_batch_results_across_micro_batches_and_restart(
    spark, awkward_dir, download_dir, land
):
    tables = generate_edge_case_tables()
    store_dir = Dataset(spark, awkward_dir).stage(AD_MAP, CREATIVES)
    subdirs = {
        "ad_entity_exports": "ads/account=2",
        "creative_exports": "creatives",
        "panel_vote_files": "votes",
    }
    batch_count = 0
    for run_index, row_slice in enumerate((slice(15), slice(10, None))):
        for name, subdir in subdirs.items():
            for file_index, file in enumerate(tables[name][row_slice]):
                land(
                    f"{run_index}-{file_index}/{subdir}/{file['file_name']}",
                    file["content"] or "",
                )
        batch_count += run_downloads_stream(
            spark, download_dir, store_dir, batch_bytes=20_000
        )
    assert batch_count > 2

    for log, query_name in ((AD_MAP, "append_ad_map"), (CREATIVES, "append_creatives")):
        deduplicated_df = deduplicate_log(log.read(spark, store_dir), log)
        flagged_df = deduplicated_df.selectExpr(
            *log.fields, "export_id IS NOT NULL AS is_new"
        )
        assert_same_rows(
            flagged_df.toArrow(), run_sql(load_sql(query_name), awkward_dir)
        )
    votes_df = extract_votes(latest_votes_table(store_dir).read(spark))
    assert_same_rows(
        votes_df.toArrow(), run_sql(load_sql("load_panel_votes"), awkward_dir)
    )


def test_reports_lineage_and_rejects_after_crash_recovery(
    spark, download_dir, folder, land, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    land(
        "ads/account=1/first.json",
        {"ad_entities": [{"name": "no id"}, {"id": "7", "creative_id": "c"}]},
    )
    land("creatives/cut.json", '{"ad_creatives": [')
    land("creatives/nothing here.json", "")
    land(
        "votes/votes_2.json",
        [{"pair_id": "x", "votes": {"p": {}}}, 5, {"pair_id": "x"}, {"pair_id": "y"}],
    )
    land("notes.txt", "not a download")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_downloads_stream(spark, download_dir, folder)
    land(
        "ads/account=2/second.json",
        {"ad_entities": [{"id": "7", "creative_id": "other"}]},
    )
    land("creatives/whole.json", {"ad_creatives": [{"id": "c", "body": " Om\n"}]})
    land("votes/votes_10.json", [{"pair_id": "x", "votes": {"p": {}}}])
    land("votes/votes_3.json", [{"pair_id": "y", "votes": {"p": {}, "q": None}}])
    run_downloads_stream(spark, download_dir, folder)

    lineage_df = trace_downloads(spark, folder)
    assert collect_by_key(
        lineage_df,
        "record_id",
        "kind",
        "file_name",
        "position",
        "creative_id",
        "body",
        "votes",
    ) == {
        "7": ("ad", "first.json", 1, "c", None, None),
        "c": ("creative", "whole.json", 0, None, " Om\n", None),
        "x": ("pair", "votes_2.json", 2, None, None, 0),
        "y": ("pair", "votes_3.json", 0, None, None, 2),
    }
    rejected_df = spark.read.json(f"{folder}/rejected", recursiveFileLookup=True)
    assert collect_by_key(
        rejected_df.filter("file_name IS NOT NULL"), "file_name", "problem"
    ) == {
        "first.json": "record without an id",
        "cut.json": "unreadable file",
        "votes_2.json": "record without an id",
        "nothing here.json": None,
    }
    assert rejected_df.filter("file_name IS NULL").first().path.endswith("/notes.txt")


def test_packs_small_files_into_few_tasks(spark, download_dir, folder, land):
    for i in range(400):
        land(f"votes/{i}.json", [])
    original_conf = spark.conf.getAll
    tracker = spark.sparkContext.statusTracker()
    writer = stream_downloads(spark, str(download_dir), 0).writeStream.format("noop")
    query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.processAllAvailable()
        assert query.id in [active.id for active in spark.streams.active]
    finally:
        query.stop()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_count = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 400
    assert 0 < task_count <= 3 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_each_micro_batch_lists_only_its_own_empty_files(
    spark, download_dir, folder, land
):
    names = [f"{i} + ॐ 100%.json" for i in range(12)]
    names_by_batch = {}
    checkpoint = f"{folder}/checkpoint"
    for i, name in enumerate(names):
        land(f"votes/{name}", "")
        land(f"votes/{i}.json", [])

    def record_empty_files(batch_df, batch_id):
        names_by_batch[batch_id] = [
            row.file_name
            for row in read_empty_downloads(batch_df, checkpoint, batch_id).collect()
        ]

    writer = stream_downloads(
        spark, str(download_dir), batch_bytes=2
    ).writeStream.foreachBatch(record_empty_files)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    assert len(names_by_batch) > 10
    assert sorted(itertools.chain(*names_by_batch.values())) == sorted(names)


def test_harvest_plan_from_download_dir_writes_next_batch_for_account(
    spark, tmp_path, download_dir, folder, land
):
    def run_plan(account_id):
        batches_df = plan_creative_harvest(
            spark, str(download_dir), folder, batch_size=2, account_id=account_id
        )
        next_batch = json.loads((tmp_path / "next_batch.json").read_text())
        progress = read_report(folder, "harvest_plan").values.tolist()
        return (
            collect_by_key(batches_df, "batch_no", "creative_ids"),
            next_batch,
            progress,
        )

    land(
        "ads/account=x/1.json",
        {
            "ad_entities": [
                {"id": str(n), "creative_id": c} for n, c in enumerate("dcdba")
            ]
        },
    )
    land("ads/account=y/1.json", {"ad_entities": [{"id": "9", "creative_id": "b"}]})
    land("creatives/1.json", {"ad_creatives": [{"id": "b"}]})
    assert run_plan("x") == (
        {1: ["d", "c"], 2: ["a"]},
        ["d", "c"],
        [["x", 3, 4, False]],
    )
    assert run_plan("y") == ({0: []}, [], [["y", 0, 1, True]])
    land("creatives/2.json", {"ad_creatives": [{"id": "d"}, {"id": "c"}]})
    assert run_plan("x") == ({1: ["a"]}, ["a"], [["x", 1, 4, False]])
    assert (
        AD_MAP.read(spark, folder).count(),
        CREATIVES.read(spark, folder).count(),
    ) == (6, 3)
