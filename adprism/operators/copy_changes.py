"""Diff two versions of the copy table on the fields that affect ranker training."""

from pyspark.sql import DataFrame

from adprism.functions.sql import case_when, aliased_columns, struct
from adprism.functions.text import digest
from adprism.operators.copies import temporal_split

_COUNT_COLUMNS = ("n_ads", "impressions", "clicks", "orders")
_REPORT_COLUMNS = (*_COUNT_COLUMNS, "ctr", "roas", "split")


def diff_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each copy in either table as 'added', 'removed', 'unchanged' or 'updated' (a count or its split changed).

    The join key is the text hash rather than `copy_id`, which changes when an ad with a lower id reuses the text.
    """

    def prepare_version(copies: DataFrame, name: str) -> DataFrame:
        fields = aliased_columns(
            text=digest("copy_key"), **{name: struct(["copy_id", *_REPORT_COLUMNS])}
        )
        return temporal_split(copies).copies.select(*fields)

    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in (*_COUNT_COLUMNS, "split")
    )
    change_type = case_when(
        [
            ("old IS NULL", "added"),
            ("new IS NULL", "removed"),
            (is_unchanged, "unchanged"),
        ],
        "'updated'",
    )
    version_cols = {
        f"{version}_{name}": f"{version}.{name}"
        for name in _REPORT_COLUMNS
        for version in ("old", "new")
    }
    joined = prepare_version(old, "old").join(
        prepare_version(new, "new"), "text", "full"
    )
    return joined.select(
        *aliased_columns(
            copy_id="coalesce(new.copy_id, old.copy_id)",
            change=change_type,
            **version_cols,
        )
    )
