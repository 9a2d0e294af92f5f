"""Fact tables partitioned by month, so that reads and late-arriving rows touch only the relevant partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adprism.functions.dates import month_label
from adprism.functions.sql import columns
from adprism.operators.extraction import extract_ad_days, extract_orders
from adprism.sources.schemas import STAGED_SCHEMAS
from adprism.sources.tables import empty_table, read_staged, stage_table, staged_path


@dataclass(frozen=True)
class MonthlyFactTable:
    """A staged `table` built from `raw_table` by `extract`, partitioned by the month of `moment` ('unknown' if null)."""

    dataset: str
    table: str
    raw_table: str
    extract: Callable[[DataFrame], DataFrame]
    moment: str
    revenue: str

    def with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumns(columns(month=month_label(f"date({self.moment})")))

    def read(
        self, spark: SparkSession, folder: str, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table with its `month` column. If `months` is given, all other partitions are pruned."""
        df = read_staged(
            spark, folder, self.table, {**STAGED_SCHEMAS[self.table], "month": "string"}
        )
        return df if months is None else df.filter(F.col("month").isin(*months))

    def stage(self, df: DataFrame, folder: str) -> DataFrame:
        """Atomically replace the whole table and return the stored rows."""
        return stage_table(
            self.with_month(df), folder, self.table, partition_by=["month"]
        ).drop("month")

    def replace_months(
        self, df: DataFrame, folder: str, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the month partitions present in `df` and truncate those in `emptied`. Others are left untouched."""
        spark = df.sparkSession
        path = staged_path(spark, folder, self.table)
        writer = (
            self.with_month(df)
            .write.partitionBy("month")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(path, mode="overwrite")
        for month in emptied:
            empty_table(spark, STAGED_SCHEMAS[self.table]).write.parquet(
                f"{path}/month={month}", mode="overwrite"
            )


AD_DAY_FACTS = MonthlyFactTable(
    "ad_daily", "ad_daily", "ad_insights_raw", extract_ad_days, "date", "revenue"
)
ORDER_FACTS = MonthlyFactTable(
    "orders",
    "orders_attributed",
    "orders_raw",
    extract_orders,
    "created_date",
    "total_amount",
)
