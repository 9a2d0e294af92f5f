"""Upserts on plain Parquet, for aggregates that are updated incrementally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.operators.keys import keep_last, semi_join_batch
from adprism.sources.folders import is_complete, list_child_numbers
from adprism.sources.schemas import Schema, to_ddl
from adprism.sources.tables import empty_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, updated by batches with increasing IDs.

    Each batch writes only its changed rows to a separate folder, so write cost scales with batch
    size and replays are idempotent. Readers take the latest row per key and skip uncommitted
    folders. Every `snapshot_every`-th batch is a full snapshot; older folders are no longer read
    and can be left to the storage retention policy.
    """

    path: str
    key: str
    schema: Schema
    snapshot_every: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_versions(spark).drop("batch")

    def read_versions(
        self,
        spark: SparkSession,
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key with the `batch` that last changed it.

        `before` limits the read to earlier batches. `among`, a materialized DataFrame, limits it to the keys it holds.
        """
        stored_schema = {**self.schema, "batch": "bigint"}
        folders = []
        for batch in reversed(list_child_numbers(spark, self.path, "batch-")):
            if (before is None or batch < before) and self.has_batch(spark, batch):
                folders.append(self._folder(batch))
                if self._is_snapshot(batch):
                    break
        if not folders:
            return empty_table(spark, stored_schema)
        versions = spark.read.schema(to_ddl(stored_schema)).parquet(*folders)
        if among is not None:
            versions = semi_join_batch(versions, among, self.key)
        return (
            versions
            if len(folders) == 1
            else keep_last(versions, self.key, order="batch")
        )

    def has_batch(self, spark: SparkSession, batch: int) -> bool:
        return is_complete(spark, self._folder(batch))

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Upsert `updates_df`, which must have one row per key. Can be passed to `foreachBatch`."""
        df = updates_df.select(*self.schema, *aliased_columns(batch=f"bigint({batch})"))
        if batch > 0 and self._is_snapshot(batch):
            existing_df = self.read_versions(updates_df.sparkSession, before=batch)
            df = keep_last(existing_df.unionByName(df), self.key, order="batch")
        df.write.mode("overwrite").parquet(self._folder(batch))

    def _is_snapshot(self, batch: int) -> bool:
        return batch % self.snapshot_every == 0

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch}"
