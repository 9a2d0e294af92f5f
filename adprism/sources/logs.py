"""The two append-only JSON Lines logs written by creative ingestion. Each supports one writer at a time."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.dates import parse_date_prefix
from adprism.functions.payloads import MAX_JSON_STRING_LENGTH
from adprism.sources import downloads
from adprism.sources.folders import (
    children,
    list_complete_children,
    exists,
    is_complete,
    make_folder,
    list_child_numbers,
)
from adprism.sources.schemas import AD_MAP_FIELDS, CREATIVE_FIELDS, Schema, to_ddl
from adprism.sources.tables import empty_table


@dataclass(frozen=True)
class HarvestLog:
    """An append-only log and the mapping from the platform's export files to its records.

    In addition to `fields`, each record has `seq`, its arrival sequence number, and the lineage columns `export_id`,
    `file_name` and `position`. The lineage columns are null for records imported from an earlier ingestion.
    """

    name: str
    key: str
    fields: Schema
    export_table: str
    download_kind: str
    array_key: str
    record_keys: tuple[str, ...]
    field_values: Mapping[str, str]

    @property
    def schema(self) -> Schema:
        return {
            "seq": "bigint",
            **self.fields,
            "export_id": "bigint",
            "file_name": "string",
            "position": "int",
        }

    def path(self, spark: SparkSession, folder: str) -> str:
        """Return the folder that holds the log's parts: NAME.jsonl, or the latest restart's folder after a reset."""
        return self._path(folder, self._restarts(spark, folder))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all records, or return an empty DataFrame if the log does not exist yet."""
        path = self.path(spark, folder)
        return (
            self.read_parts(spark, [path])
            if exists(spark, path)
            else empty_table(spark, self.schema)
        )

    def read_parts(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(to_ddl(self.schema)).option(
            "maxStringLen", MAX_JSON_STRING_LENGTH
        )
        return reader.json(paths, mode="FAILFAST", recursiveFileLookup=True)

    def read_ids(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the key, `seq` and `export_id` of every record.

        These columns are copied to a Parquet index once per committed part, so appends avoid reparsing the JSON.
        """
        path = self.path(spark, folder)
        schema = {self.key: "string", "seq": "bigint", "export_id": "bigint"}
        index_path = path.removesuffix(".jsonl") + "_ids.parquet"
        committed_parts = list_complete_children(spark, path)
        for part in set(committed_parts).difference(
            name.removeprefix("part=")
            for name in list_complete_children(spark, index_path)
        ):
            self.read_parts(spark, [f"{path}/{part}"]).select(*schema).write.parquet(
                f"{index_path}/part={part}", "append"
            )
        ids = (
            spark.read.schema(to_ddl(schema)).parquet(index_path).drop("part")
            if committed_parts
            else empty_table(spark, schema)
        )
        unindexed_paths = [
            f"{path}/{part}"
            for part in set(children(spark, path)).difference(committed_parts)
        ]
        return (
            ids.union(self.read_parts(spark, unindexed_paths).select(*schema))
            if unindexed_paths
            else ids
        )

    def append(self, records: DataFrame, path: str, part_number: int) -> None:
        """Append records in a new subfolder. Committing to a shared one would publish a killed job's partial output."""
        records.write.json(f"{path}/appended-{part_number}-{uuid.uuid4().hex}")

    def import_once(self, records: DataFrame, folder: str) -> None:
        """Seed the log with records from an earlier ingestion, unless they have already been imported."""
        path = f"{self.path(records.sparkSession, folder)}/imported"
        if not is_complete(records.sparkSession, path):
            records.select("seq", *self.fields).write.mode("overwrite").json(path)

    def start_over(self, spark: SparkSession, folder: str) -> None:
        """Reset to an empty log. Existing records remain in storage but are no longer read."""
        make_folder(spark, self._path(folder, self._restarts(spark, folder) + 1))

    def _restarts(self, spark: SparkSession, folder: str) -> int:
        return max(
            list_child_numbers(spark, folder, f"{self.name}.restart-"), default=0
        )

    def _path(self, folder: str, restart_count: int) -> str:
        return (
            f"{folder}/{self.name}.restart-{restart_count}/lines.jsonl"
            if restart_count
            else f"{folder}/{self.name}.jsonl"
        )


AD_MAP = HarvestLog(
    name="ad_creative_map",
    key="ad_id",
    fields=AD_MAP_FIELDS,
    export_table="ad_entity_exports",
    download_kind=downloads.ADS,
    array_key="ad_entities",
    record_keys=("id", "name", "creative_id", "created_time"),
    field_values={
        "ad_id": "record.id",
        "ad_name": "record.name",
        "creative_id": "record.creative_id",
        "created_time": parse_date_prefix("record.created_time"),
        "account_id": "account_id",
    },
)

CREATIVES = HarvestLog(
    name="creatives",
    key="id",
    fields=CREATIVE_FIELDS,
    export_table="creative_exports",
    download_kind=downloads.CREATIVES,
    array_key="ad_creatives",
    record_keys=tuple(CREATIVE_FIELDS),
    field_values={field: f"record.{field}" for field in CREATIVE_FIELDS},
)
