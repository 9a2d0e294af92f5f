"""Shared helpers for reading stream sources, starting queries and backfilling from a stored table."""

import itertools
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adprism.functions.sql import literal, aliased_columns
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.schemas import Schema, to_ddl

# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 8 << 30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: Schema, batch_bytes: int
) -> DataFrame:
    """Stream Parquet files from `landing_dir`, oldest first. If `batch_bytes` is 0, read any backlog in one batch."""
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(landing_dir)


def build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregation that changed in each batch."""
    return (
        aggregated_df.select(*table.schema)
        .writeStream.outputMode("update")
        .foreachBatch(table.upsert)
    )


def checkpoint_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/checkpoints/{name}"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in `output_dir`.

    With a trigger `interval` such as '1 minute' it runs indefinitely; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _STREAM_START_LOCK, _use_rocksdb_state_store(spark):
        return (
            writer.option("checkpointLocation", checkpoint_path(output_dir, name))
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def backfill(
    df: DataFrame,
    order_expr: str,
    landing_dir: str,
    stream_starters: Sequence[Callable[[], StreamingQuery]],
    n_chunks: int = 3,
) -> None:
    """Append `df` to `landing_dir` in chunks ordered by the numeric `order_expr`, running the streams after each chunk.

    `landing_dir` must not already contain these rows. Each of `stream_starters` must start a query that terminates
    on its own; the queries run sequentially.
    """
    fractions = literal([i / n_chunks for i in range(n_chunks)])
    boundaries = (
        df.agg(
            *aliased_columns(
                starts=f"approx_percentile({order_expr}, {fractions}, 100)"
            )
        )
        .first()
        .starts
        or []
    )
    for low, high in itertools.pairwise([None, *sorted(set(boundaries[1:])), None]):
        chunk = df.filter(
            f"({order_expr} > {literal(low)}) IS NOT FALSE AND ({order_expr} <= {literal(high)}) IS NOT FALSE"
        )
        chunk.write.mode("append").parquet(landing_dir)
        for start_stream in stream_starters:
            start_stream().awaitTermination()
