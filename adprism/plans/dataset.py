"""Tables derived from a directory of raw tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.operators import ads, extraction
from adprism.operators.copies import (
    CATEGORIES,
    TemporalSplit,
    attach_copy,
    rollup_copies,
    temporal_split,
)
from adprism.operators.orders import tag_orders
from adprism.sources.logs import HarvestLog
from adprism.sources.tables import read_raw, stage_table
from adprism.workspace import materialize, new_run_folder

# Columns that the model jobs read from the staged tables. Staging only these avoids parsing any JSON payload.
_AD_COLUMNS = (
    "ad_id",
    "first_date",
    "spend",
    "orders",
    "revenue",
    "copy_body",
    "has_copy",
)
_RANKING_AD_COLUMNS = (
    *_AD_COLUMNS,
    "impressions",
    "link_clicks",
    "copy_title",
    *CATEGORIES.values(),
)
_AUDIENCE_AD_COLUMNS = (*_AD_COLUMNS, "ad_name", "campaign")
AUDIENCE_ORDER_COLUMNS = (
    "id",
    "user_id",
    "created_date",
    "order_type",
    "total_amount",
    "adname",
    "ad_platform",
    "placement",
    "stateinfo",
)


@dataclass(frozen=True)
class Dataset:
    """Exposes derived tables as lazy DataFrames, so column pruning limits each query to the raw columns it needs."""

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def ad_daily(self) -> DataFrame:
        return extraction.extract_ad_days(self.raw("ad_insights_raw"))

    @property
    def ads_master(self) -> DataFrame:
        return ads.ads_master(self.ad_daily)

    @property
    def ads_with_copy(self) -> DataFrame:
        return attach_copy(
            self.ads_master, self.raw("ad_creative_map"), self.raw("creatives")
        )

    @property
    def copies(self) -> DataFrame:
        return rollup_copies(self.ads_with_copy)

    @property
    def orders_attributed(self) -> DataFrame:
        return extraction.extract_orders(self.raw("orders_raw"))

    @property
    def tagged_orders(self) -> DataFrame:
        return tag_orders(self.orders_attributed)

    def split_copies(self, *extra_columns: str) -> TemporalSplit:
        """Materialize the copies with only the given extra columns and return their temporal train/test split."""
        return temporal_split(
            materialize(self.copies.select("copy_id", "first_seen", *extra_columns))
        )

    def stage(self, *logs: HarvestLog, **tables: DataFrame) -> str:
        """Stage the harvest logs and tables in a new run directory, in the layout the jobs expect, and return its path."""
        run_dir = new_run_folder(self.spark)
        run_concurrently(
            self.spark,
            *(partial(log.import_once, self.raw(log.name), run_dir) for log in logs),
            *(
                partial(stage_table, table, run_dir, name)
                for name, table in tables.items()
            ),
        )
        return run_dir

    def stage_for_ranking(self) -> str:
        return self.stage(ads_with_copy=self.ads_with_copy.select(*_RANKING_AD_COLUMNS))

    def stage_for_audience(self) -> str:
        return self.stage(
            ads_with_copy=self.ads_with_copy.select(*_AUDIENCE_AD_COLUMNS),
            orders_attributed=self.orders_attributed.select(*AUDIENCE_ORDER_COLUMNS),
        )
