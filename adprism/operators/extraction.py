"""Extract typed ad-day and order records from the raw database tables."""

import datetime

from pyspark.sql import DataFrame

from adprism.functions.aggregates import total
from adprism.functions.dates import month_label
from adprism.functions.numbers import finite_or_null, to_number
from adprism.functions.payloads import (
    ACTION_FIELDS,
    parse_actions_elementwise,
    first_action_value,
    parse_object,
)
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.sources.schemas import (
    AD_DAILY_SCHEMA,
    ORDERS_SCHEMA,
    RANKING_COLUMNS,
    to_ddl,
    columns_of_type,
)

NOT_DELETED = "deleted_at IS NULL"
HAS_AD_ID = "ad_id <> ''"

# Keys in the platform's JSON payload. Labels keep their names; the dicts map output columns to payload keys.
_LABEL_KEYS = ("objective", *RANKING_COLUMNS)
_NUMBER_KEYS = {
    "ctr_meta": "ctr",
    "cpm": "cpm",
    "cpc": "cpc",
    "frequency": "frequency",
    "clicks_all": "clicks",
}
_VIDEO_KEYS = {
    "video_plays": "video_play_actions",
    "video_30s": "video_30_sec_watched_actions",
    **{
        f"video_p{percent}": f"video_p{percent}_watched_actions"
        for percent in (25, 50, 75, 95, 100)
    },
    "video_avg_watch_s": "video_avg_time_watched_actions",
}
_ACTION_KEYS = ("actions", *_VIDEO_KEYS.values())
_PAYLOAD_SCHEMA = {
    **columns_of_type("string", *_LABEL_KEYS, *_NUMBER_KEYS.values()),
    **columns_of_type(f"array<struct<{ACTION_FIELDS}>>", *_ACTION_KEYS),
}


def parse_money(insights: DataFrame) -> DataFrame:
    """Parse the spend and revenue strings as numbers. Invalid values become null."""
    return insights.withColumns(
        columns(spend=to_number("spend"), revenue=to_number("revenue"))
    )


def flatten_payload(insights: DataFrame) -> DataFrame:
    """Flatten the JSON payload into eighteen columns, all null if the payload cannot be parsed."""
    purchases = first_action_value("actions", "purchase")
    omni_purchases = first_action_value("actions", "omni_purchase")
    flattened_cols = columns(
        **{key: f"payload.{key}" for key in _LABEL_KEYS},
        **{name: to_number(f"payload.{key}") for name, key in _NUMBER_KEYS.items()},
        **{name: first_action_value(key) for name, key in _VIDEO_KEYS.items()},
        purchases_meta=f"coalesce(nullif({purchases}, 0), {omni_purchases})",
    )
    parsed = insights.withColumns(
        columns(payload=parse_object("json", to_ddl(_PAYLOAD_SCHEMA)))
    )
    with_actions = parsed.withColumns(
        columns(**{key: _actions_expr(key) for key in _ACTION_KEYS})
    )
    return with_actions.withColumns(flattened_cols).drop(
        "json", "payload", *_ACTION_KEYS
    )


def _actions_expr(key: str) -> str:
    """Select a payload action array, re-parsing it element-wise if it is null but the raw JSON may contain the key."""
    may_contain_key = rf"payload IS NOT NULL AND (contains(json, '\"{key}\"') OR contains(json, '\\u00'))"
    return f"coalesce(payload.{key}, if({may_contain_key}, {parse_actions_elementwise('json', key)}, NULL))"


def extract_ad_days(raw_insights: DataFrame) -> DataFrame:
    """Return non-deleted ad-day rows, typed and flattened. Duplicates and rows without an ad id are kept."""
    return flatten_payload(parse_money(raw_insights.filter(NOT_DELETED))).selectExpr(
        *AD_DAILY_SCHEMA
    )


def extract_orders(raw_orders: DataFrame) -> DataFrame:
    """Return non-deleted orders, with non-finite amounts replaced by null."""
    return (
        raw_orders.filter(NOT_DELETED)
        .withColumns(columns(total_amount=finite_or_null("total_amount")))
        .selectExpr(*ORDERS_SCHEMA)
    )


def _revert_deletions_since(raw_df: DataFrame, day: datetime.date) -> DataFrame:
    return raw_df.withColumns(
        columns(deleted_at=f"if(date(deleted_at) < {literal(day)}, deleted_at, NULL)")
    )


def snapshot_by_event_time(
    raw_df: DataFrame, event_time_col: str, day: datetime.date
) -> DataFrame:
    """Return raw rows with an event time before `day`, reverting soft deletes made on or after that day."""
    return _revert_deletions_since(
        raw_df.filter(f"date({event_time_col}) < {literal(day)}"), day
    )


def snapshot_by_arrival(
    raw_df: DataFrame, event_time_col: str, day: datetime.date
) -> DataFrame:
    """Return a raw table as of the start of `day`. Ids increase in arrival order, so the day's first id is the cutoff."""
    (cutoff_id,) = (
        raw_df.filter(f"date({event_time_col}) >= {literal(day)}")
        .selectExpr("min(id)")
        .first()
    )
    return _revert_deletions_since(
        raw_df if cutoff_id is None else raw_df.filter(f"id < {cutoff_id}"), day
    )


def insight_quality_by_month(raw_insights: DataFrame) -> DataFrame:
    """Count, per month, raw rows, deleted rows, and non-deleted rows that are invalid, incomplete or duplicated."""
    invalid_money = (
        f"({column} IS NOT NULL AND {to_number(column)} IS NULL)"
        for column in ("spend", "revenue")
    )
    checks = {
        "n_rows": "true",
        "deleted": f"NOT {NOT_DELETED}",
        "no_ad_id": f"{NOT_DELETED} AND coalesce(ad_id, '') = ''",
        "no_account": f"{NOT_DELETED} AND account_id IS NULL",
        "bad_money": f"{NOT_DELETED} AND ({' OR '.join(invalid_money)})",
        "bad_payload": f"{NOT_DELETED} AND {parse_object('json', 'objective string')} IS NULL",
    }
    ad_day_key = f"if({NOT_DELETED} AND {HAS_AD_ID} AND date IS NOT NULL, struct(ad_id, offering_id), NULL)"
    checked = raw_insights.select("date", *aliased_columns(ad_day=ad_day_key, **checks))
    per_ad_day = checked.groupBy("date", "ad_day").agg(
        *aliased_columns(**{name: f"count_if({name})" for name in checks})
    )
    return per_ad_day.groupBy(*aliased_columns(month=month_label("date"))).agg(
        *aliased_columns(
            **{name: total(name) for name in checks},
            extra_rows=total("if(ad_day IS NULL, 0, n_rows - 1)"),
        )
    )
