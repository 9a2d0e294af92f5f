"""Clean the ad history: deduplicate deliveries, normalize legacy type names and backfill missing accounts.

Changes are computed on a few narrow columns and then joined back to the wide rows on their unique id.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from adprism.functions.sql import columns, aliased_columns, map_aliases, struct
from adprism.operators.extraction import HAS_AD_ID
from adprism.operators.keys import keep_first, salted_join
from adprism.settings import AD_TYPE_ALIASES
from adprism.sources.schemas import AD_DAILY_SCHEMA
from adprism.workspace import materialize

# Deduplication key for a delivery. Wrapping the columns in a struct makes the comparison null-safe.
_DELIVERY_KEY = struct(
    ["ad_id", "date", "offering_id", "spend", "impressions", "link_click"]
)


class RepairResult(NamedTuple):
    """Output of `repair_ad_days`. Every input row is in exactly one of the three DataFrames.

    `kept` rows have `merged_rows` and `account_filled`; `repeats` have the `kept_id` of the row that replaces them.
    """

    kept: DataFrame
    repeats: DataFrame
    without_ad: DataFrame


def repair_ad_days(
    ad_days: DataFrame,
    ad_map: DataFrame,
    type_aliases: Mapping[str, str] = AD_TYPE_ALIASES,
) -> RepairResult:
    """Deduplicate deliveries, keeping the row with the most orders, then the most revenue, then the highest id.

    Orders were tracked on only one of a delivery's rows, so that row is kept whole and nothing is summed. A missing
    account is backfilled from the ad's first row in `ad_map`.
    """
    valid_ad_days = ad_days.filter(HAS_AD_ID)
    duplicates = materialize(_find_duplicate_deliveries(valid_ad_days))
    changes = materialize(
        duplicates.join(_lookup_missing_accounts(valid_ad_days, ad_map), "id", "full")
    )
    joined = valid_ad_days.select(*AD_DAILY_SCHEMA).join(changes, "id", "left")
    repaired_cols = columns(
        type=map_aliases("type", type_aliases, otherwise="type"),
        account_id="coalesce(account_id, mapped_account)",
        merged_rows="coalesce(merged_rows, 1)",
        account_filled="mapped_account IS NOT NULL",
    )
    deduplicated = joined.filter("coalesce(kept_id, id) = id").withColumns(
        repaired_cols
    )
    return RepairResult(
        deduplicated.select(*AD_DAILY_SCHEMA, "merged_rows", "account_filled"),
        joined.filter("kept_id <> id").select(*AD_DAILY_SCHEMA, "kept_id"),
        ad_days.filter(f"({HAS_AD_ID}) IS NOT TRUE"),
    )


def _find_duplicate_deliveries(ad_days: DataFrame) -> DataFrame:
    """Return the `id` of each row of a duplicated delivery, with that delivery's `kept_id` and row count."""
    deliveries = ad_days.select(
        "id", "orders", "revenue", *aliased_columns(delivery=_DELIVERY_KEY)
    )
    dedup_aggs = aliased_columns(
        kept_id="max(struct(orders, revenue, id)).id", merged_rows="count(*)"
    )
    duplicate_keys = materialize(
        deliveries.groupBy("delivery").agg(*dedup_aggs).filter("merged_rows > 1")
    )
    duplicates = salted_join(
        deliveries,
        duplicate_keys,
        ["delivery"],
        spread_by="id",
        how="inner",
        table_rows=duplicate_keys.count(),
    )
    return duplicates.select("id", "kept_id", "merged_rows")


def _lookup_missing_accounts(ad_days: DataFrame, ad_map: DataFrame) -> DataFrame:
    accounts = keep_first(ad_map, "ad_id", order="seq").select(
        "ad_id", *aliased_columns(mapped_account="account_id")
    )
    missing_account_rows = ad_days.filter("account_id IS NULL").select("id", "ad_id")
    return salted_join(
        missing_account_rows, accounts, ["ad_id"], spread_by="id", how="inner"
    ).drop("ad_id")
