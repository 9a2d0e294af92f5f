import datetime
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from adprism.sources.logs import CREATIVES
from adprism.sources.metered import ObservedFrame
from adprism.sources.tables import read_staged, stage_table, table_path, write_report
from tests.support import read_report, read_table

RUN_DATE = datetime.date(2026, 1, 1)
TABLE_BUILDERS = {
    "ads_master": "build_ads_master",
    "ads_with_copy": "build_ads_with_copy",
    "copies": "build_copy_table",
}


def test_failed_or_interrupted_write_preserves_previous_table_version(
    spark, tmp_path, folder
):
    def count_staged_rows():
        return read_staged(spark, folder, "numbers", {"id": "bigint"}).count()

    spark.range(2).write.parquet(table_path(folder, "numbers"))
    assert count_staged_rows() == 2
    previous_df = stage_table(spark.range(3), folder, "numbers")
    with pytest.raises(PySparkException, match="stopped"):
        stage_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
            folder,
            "numbers",
        )
    incomplete_dir = tmp_path / "numbers" / "version-7.parquet"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("cut off")
    assert count_staged_rows() == 3

    stage_table(previous_df.union(previous_df), folder, "numbers")
    assert (count_staged_rows(), previous_df.count()) == (6, 3)


def inject_failure(df):
    return df.filter("boolean(raise_error('stopped'))")


def test_failed_write_preserves_previous_report(spark, folder):
    write_report(spark.range(2), folder, "numbers")
    with pytest.raises(PySparkException, match="stopped"):
        write_report(inject_failure(spark.range(9)), folder, "numbers")
    assert read_report(folder, "numbers").id.tolist() == [0, 1]
    write_report(spark.range(1), folder, "numbers")
    assert read_report(folder, "numbers").id.tolist() == [0]


@pytest.mark.parametrize("n_rows", [0, 5])
def test_observed_metrics_are_collected_during_write(spark, folder, n_rows):
    df = spark.range(9).repartition(3).filter(f"id < {n_rows}")
    observed = ObservedFrame(
        df, [{"n": "count(*)", "last": "max(date_add(DATE '2026-01-01', int(id)))"}]
    )
    stage_table(observed.frame, folder, "numbers")
    assert observed.figures() == [
        {"n": n_rows, "last": "2026-01-05" if n_rows else None}
    ]
    assert observed.report().dtypes == [("n", "bigint"), ("last", "date")]
