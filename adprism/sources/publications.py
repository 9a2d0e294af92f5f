"""Atomic multi-table publishing. Tables are written to a staging folder, then committed by a manifest pointing to it.

A reader resolves a version once and reads all tables from its folder, so it always sees a consistent snapshot.
Published versions are never modified or deleted. Each root supports one publisher at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from adprism.sources.folders import list_child_numbers, read_text, write_text

_MANIFEST_PREFIX = "version-"


@dataclass(frozen=True)
class Publication:
    """A published version. `folder` can be any job's input folder; `source` identifies the data it was built from."""

    number: int
    folder: str
    source: str
    figures: Mapping[str, object]


def new_staging_folder(root: str) -> str:
    """Return a unique folder path for staging the tables of a new version."""
    return f"{root}/editions/{uuid.uuid4().hex}"


def publish(
    spark: SparkSession,
    root: str,
    staging_folder: str,
    source: str,
    metrics: Mapping[str, object],
) -> Publication:
    """Publish the fully written tables in a folder from `new_staging_folder` as the current version."""
    version = next((latest.number for latest in iter_publications(spark, root)), 0) + 1
    manifest = {
        "edition": staging_folder.removeprefix(f"{root}/"),
        "source": source,
        "figures": metrics,
    }
    write_text(
        spark, f"{root}/published/{_MANIFEST_PREFIX}{version}", json.dumps(manifest)
    )
    return Publication(version, staging_folder, source, metrics)


def iter_publications(spark: SparkSession, root: str) -> Iterator[Publication]:
    """Yield published versions, newest first, skipping truncated manifests."""
    for version in reversed(
        list_child_numbers(spark, f"{root}/published", _MANIFEST_PREFIX)
    ):
        if manifest_json := read_text(
            spark, f"{root}/published/{_MANIFEST_PREFIX}{version}"
        ):
            manifest = json.loads(manifest_json)
            yield Publication(
                version,
                f"{root}/{manifest['edition']}",
                manifest["source"],
                manifest["figures"],
            )


def open_publication(
    spark: SparkSession, root: str, version: int | None = None
) -> Publication:
    """Return the given published version, or the latest if `version` is None."""
    for publication in iter_publications(spark, root):
        if version in (None, publication.number):
            return publication
    raise FileNotFoundError(
        f"{'no version' if version is None else f'no version {version}'} is published in {root}"
    )
