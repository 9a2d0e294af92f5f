import gc
import math

import numpy as np
import pyarrow as pa
import pytest
from adprism.models.passes import (
    cached_rows,
    iter_text_slices,
    settle_worker,
    repartition_by_key,
)
from tests.support import executed_plans

SHAPES = [(), (3, 7), (2,)]


def statistics(rows):
    x = rows["x"].to_numpy()
    return (
        x.sum(),
        np.bincount(rows["id"].to_numpy() % 3, x, 21).reshape(3, 7),
        [1e15 * len(x), 1e-6 * x.sum()],
    )


def compute_partition_totals(rows):
    return [total.tolist() for total in rows.total(statistics, SHAPES)]


def build_cached_sine_rows(ids_df, n_tasks):
    return cached_rows(
        repartition_by_key(ids_df.selectExpr("id", "sin(id) AS x"), "id", n_tasks),
        n_tasks,
    )


@pytest.mark.parametrize("n_tasks", [1, 20])
def test_totals_are_bit_identical_regardless_of_input_order_and_partitioning(
    spark, n_tasks
):
    with build_cached_sine_rows(spark.range(30), n_tasks) as rows, executed_plans(
        spark
    ) as plans:
        totals = compute_partition_totals(rows)
    for actual, expected in zip(totals, statistics(rows.frame.toArrow()), strict=True):
        np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert ("HashAggregate(keys=[line" in plans[-1]) == (n_tasks > 1)
    with build_cached_sine_rows(
        spark.range(29, -1, -1, numPartitions=3), n_tasks
    ) as rows:
        assert compute_partition_totals(rows) == totals


def test_aggregates_large_statistics_in_wide_rows(spark):
    pattern = np.random.default_rng(0).normal(size=(3, 10_001)) * (
        np.arange(10_001) % 50 < 30
    )
    with build_cached_sine_rows(spark.range(30), 3) as rows:
        (actual,) = rows.total(lambda batch: [len(batch) * pattern], [pattern.shape])
    np.testing.assert_allclose(actual, 30 * pattern, atol=1e-12)


def test_recomputed_totals_are_bit_identical_after_cache_and_shuffle_loss(spark):
    def compute_total(rows):
        return rows.total(lambda batch: [batch["x"].to_numpy().sum()], [()])

    with build_cached_sine_rows(spark.range(9000), 3) as rows:
        expected = compute_total(rows)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert compute_total(rows) == expected


@pytest.mark.parametrize("value", [1e19, math.nan])
def test_total_raises_on_fixed_point_overflow_or_nan(spark, value):
    with build_cached_sine_rows(spark.range(3), 1) as rows, pytest.raises(
        Exception, match="too large or not a number"
    ):
        rows.total(lambda batch: [value], [()])


def test_worker_buffer_size_is_bounded_for_large_partitions(spark):
    def count_rows_in_large_buffers(rows):
        buffer = rows["x"].values.buffers()[1]
        while buffer.parent is not None:
            buffer = buffer.parent
        return len(rows), len(rows) * (buffer.size > 10_000_000)

    original_conf = spark.conf.getAll
    wide_df = spark.range(12_000).selectExpr("id", "array_repeat(sin(id), 500) AS x")
    with cached_rows(repartition_by_key(wide_df, "id", 1), 1) as rows:
        assert rows.total(count_rows_in_large_buffers, [(), ()]) == [12_000, 0]
    assert spark.conf.getAll == original_conf


def test_iter_text_slices_limits_slice_size_for_long_texts():
    texts = pa.array([f"{i:05}" * 2000 for i in range(500)])
    slices = list(iter_text_slices(texts))
    assert pa.concat_arrays(slices) == texts
    assert max(text_slice.nbytes for text_slice in slices) < 500_000


def test_settle_worker_freezes_gc_on_workers_but_not_on_driver(spark):
    def is_numpy_tracked_after_settle(_):
        settle_worker()
        return any(obj is vars(np) for obj in gc.get_objects())

    freeze_count = gc.get_freeze_count()
    assert spark.sparkContext.parallelize(range(2), 2).map(
        is_numpy_tracked_after_settle
    ).collect() == [False, False]
    assert is_numpy_tracked_after_settle(None) and gc.get_freeze_count() == freeze_count
