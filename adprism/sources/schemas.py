"""Schemas for the raw inputs and the staged tables passed between jobs."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Return schema entries for consecutive columns of the same type."""
    return dict.fromkeys(names, data_type)


RANKING_COLUMNS = (
    "quality_ranking",
    "engagement_rate_ranking",
    "conversion_rate_ranking",
)

_AD_DAY_FIELDS = {
    "id": "bigint",
    **columns_of_type("string", "ad_id", "ad_name", "campaign", "ad_set"),
    "date": "date",
    **columns_of_type("string", "type", "offering_id", "account_id", "spend"),
    **columns_of_type(
        "bigint", "impressions", "reach", "link_click", "unique_link_click"
    ),
    **columns_of_type("bigint", "landing_page_view", "add_to_cart", "orders"),
    **columns_of_type("string", "revenue", "ad_copy_link"),
}

AD_DAILY_SCHEMA = {
    **_AD_DAY_FIELDS,
    **columns_of_type("double", "spend", "revenue"),
    "objective": "string",
    **columns_of_type("double", "ctr_meta", "cpm", "cpc", "frequency", "clicks_all"),
    **columns_of_type("string", *RANKING_COLUMNS),
    **columns_of_type(
        "double",
        "video_plays",
        "video_30s",
        "video_p25",
        "video_p50",
        "video_p75",
        "video_p95",
    ),
    **columns_of_type("double", "video_p100", "video_avg_watch_s", "purchases_meta"),
}

ORDERS_SCHEMA = {
    "id": "bigint",
    "order_id": "string",
    "user_id": "bigint",
    "created_date": "timestamp_ntz",
    "order_type": "string",
    "total_amount": "double",
    "user_order_count": "bigint",
    "is_repeat_order": "boolean",
    **columns_of_type("string", "campaign", "adname", "ad_platform", "placement"),
    **columns_of_type("string", "cityinfo", "stateinfo", "device", "platform"),
    "signup_date": "timestamp_ntz",
    "days_after_booking": "bigint",
    **columns_of_type("string", "wish", "wish_category"),
}

ADS_MASTER_SCHEMA = {
    **columns_of_type(
        "string",
        "ad_id",
        "ad_name",
        "campaign",
        "ad_set",
        "offering_type",
        "objective",
        "account_id",
    ),
    **columns_of_type("date", "first_date", "last_date"),
    "active_days": "bigint",
    "spend": "double",
    **columns_of_type(
        "bigint", "impressions", "reach", "link_clicks", "unique_link_clicks"
    ),
    **columns_of_type("bigint", "landing_page_views", "add_to_cart", "orders"),
    **columns_of_type(
        "double",
        "revenue",
        "video_plays",
        "video_30s",
        "video_p25",
        "video_p50",
        "video_p75",
    ),
    **columns_of_type("double", "video_p100", "frequency_mean"),
    **columns_of_type("string", *RANKING_COLUMNS, "creative_link"),
    **columns_of_type(
        "double", "ctr", "cpm", "cpc", "cvr_click_to_order", "cpa", "roas"
    ),
    **columns_of_type("double", "hook_rate", "hold_rate", "completion_rate"),
    **columns_of_type("string", "hook_theme", "language", "format"),
    **columns_of_type("bigint", "version", "copy_variant"),
    **columns_of_type("string", "creator", "spend_tier"),
    "reliable": "boolean",
}

ADS_WITH_COPY_SCHEMA = {
    **ADS_MASTER_SCHEMA,
    "creative_id": "string",
    "created_time": "date",
    **columns_of_type(
        "string", "copy_body", "copy_title", "call_to_action_type", "object_type"
    ),
    **columns_of_type("string", "creative_name", "creative_status"),
    "has_copy": "boolean",
    "copy_len": "bigint",
}

COPIES_SCHEMA = {
    **columns_of_type("string", "copy_id", "copy_key"),
    "first_seen": "date",
    "n_ads": "bigint",
    "spend": "double",
    **columns_of_type("bigint", "impressions", "clicks", "orders"),
    "revenue": "double",
    **columns_of_type("string", "offering_type", "language", "fmt", "cta", "title"),
    **columns_of_type("double", "ctr", "roas"),
}

BUYER_QUARTERS_SCHEMA = {
    "user_id": "bigint",
    **columns_of_type("string", "first_quarter", "first_social_quarter"),
}

USER_SEGMENTS_SCHEMA = {
    **columns_of_type("bigint", "user_id", "n_orders"),
    **columns_of_type(
        "double", "total_amount", "med_amount", "puja_share", "ig_share", "reels_share"
    ),
    "state": "string",
    "has_topics": "boolean",
    "topics": "array<double>",
    **columns_of_type("int", "k", "segment"),
}

REFRESHED_AD_TOTALS_SCHEMA = {
    **columns_of_type("string", "ad_id", "change"),
    "n_rows": "bigint",
    "spend": "double",
    **columns_of_type("bigint", "impressions", "link_clicks", "orders"),
    **columns_of_type("double", "revenue", "ctr"),
    "reliable": "boolean",
}

AD_MAP_FIELDS = {
    **columns_of_type("string", "ad_id", "ad_name", "creative_id"),
    "created_time": "date",
    "account_id": "string",
}

CREATIVE_FIELDS = {
    **columns_of_type(
        "string", "id", "name", "object_type", "body", "title", "call_to_action_type"
    ),
    **columns_of_type("string", "video_id", "image_url", "link_url", "status"),
}

PERSONAS_SCHEMA = {
    **columns_of_type("string", "id", "name", "segment"),
    **columns_of_type("decimal(9,6)", "weight_users", "weight_revenue"),
    "creative_lifts": "map<string,int>",
}

PAIR_SIDE_TYPE = "struct<copy:string,title:string,language:string,format:string>"

RAW_SCHEMAS: Mapping[str, Schema] = {
    "ad_insights_raw": {
        **_AD_DAY_FIELDS,
        "json": "string",
        "deleted_at": "timestamp_ntz",
    },
    "orders_raw": {**ORDERS_SCHEMA, "deleted_at": "timestamp_ntz"},
    "ad_creative_map": {"seq": "bigint", **AD_MAP_FIELDS},
    "creatives": {"seq": "bigint", **CREATIVE_FIELDS},
    "ad_entity_exports": {
        "export_id": "bigint",
        **columns_of_type("string", "file_name", "account_id", "content"),
    },
    "creative_exports": {
        "export_id": "bigint",
        **columns_of_type("string", "file_name", "content"),
    },
    "personas": PERSONAS_SCHEMA,
    "panel_pairs": {
        **columns_of_type("string", "pair_id", "offering_type"),
        **columns_of_type(PAIR_SIDE_TYPE, "side_a", "side_b"),
    },
    "panel_vote_files": columns_of_type("string", "file_name", "content"),
    "copy_drafts": {
        "draft_id": "bigint",
        "group_id": "string",
        "position": "int",
        **columns_of_type("string", "label", "copy", "offering_type"),
    },
}

STAGED_SCHEMAS: Mapping[str, Schema] = {
    "ad_daily": AD_DAILY_SCHEMA,
    "orders_attributed": ORDERS_SCHEMA,
    "ads_master": ADS_MASTER_SCHEMA,
    "ads_with_copy": ADS_WITH_COPY_SCHEMA,
    "copies": {**COPIES_SCHEMA, "recovered_ads": "bigint"},
    "user_segments": USER_SEGMENTS_SCHEMA,
    "buyer_quarters": BUYER_QUARTERS_SCHEMA,
}
