"""Streaming aggregations of lifetime totals per ad and per buyer."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adprism.operators.ad_totals import running_ad_totals
from adprism.operators.buyers import SHARE_CONDITIONS, buyer_totals
from adprism.operators.extraction import extract_orders
from adprism.operators.orders import tag_orders
from adprism.sources.keyed_table import KeyedTable
from adprism.sources.schemas import RAW_SCHEMAS, columns_of_type
from adprism.streaming.runner import (
    BATCH_BYTES,
    read_landing_stream,
    start,
    build_upsert_writer,
)

_AD_TOTALS_SCHEMA = {
    **columns_of_type("string", "ad_id", "ad_name"),
    "n_rows": "bigint",
    **columns_of_type("date", "first_date", "last_date"),
    "spend": "double",
    **columns_of_type("bigint", "impressions", "link_clicks", "orders"),
    **columns_of_type("double", "revenue", "ctr", "roas"),
    "reliable": "boolean",
}
_BUYER_TOTALS_SCHEMA = {
    **columns_of_type("bigint", "user_id", "n_orders"),
    **columns_of_type("double", "total_amount", *SHARE_CONDITIONS),
    "first_quarter": "string",
}


def ad_totals_table(output_dir: str) -> KeyedTable:
    """Return the output table of `start_ad_totals`."""
    return KeyedTable(f"{output_dir}/live_ad_totals", "ad_id", _AD_TOTALS_SCHEMA)


def buyer_totals_table(output_dir: str) -> KeyedTable:
    """Return the output table of `start_buyer_totals`."""
    return KeyedTable(
        f"{output_dir}/live_buyer_totals", "user_id", _BUYER_TOTALS_SCHEMA
    )


def start_ad_totals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert each ad's totals, latest name and reliability flag as `ad_insights_raw` rows arrive."""
    totals = running_ad_totals(
        read_landing_stream(
            spark, landing_dir, RAW_SCHEMAS["ad_insights_raw"], batch_bytes
        )
    )
    return start(
        spark,
        build_upsert_writer(totals, ad_totals_table(output_dir)),
        output_dir,
        "ad_totals",
        interval,
    )


def start_buyer_totals(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Upsert each buyer's order count, spend, shares and first quarter as `orders_raw` rows arrive."""
    totals = buyer_totals(
        tag_orders(
            extract_orders(
                read_landing_stream(
                    spark, landing_dir, RAW_SCHEMAS["orders_raw"], batch_bytes
                )
            )
        )
    )
    return start(
        spark,
        build_upsert_writer(totals, buyer_totals_table(output_dir)),
        output_dir,
        "buyer_totals",
        interval,
    )
