"""Incremental sync of the staged ad days and orders, overwriting only month partitions that differ from the source.

Raw rows are immutable apart from deletion, so a partition is up to date if it contains the expected ids. A row count
and checksum verify this without shuffling the rows, and partitions that differ are re-extracted. The sync keeps no
state outside the tables, so a run interrupted at any point is completed by the next one.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adprism.concurrency import run_concurrently
from adprism.functions.money import sum_money
from adprism.functions.sql import literal, aliased_columns
from adprism.operators.extraction import snapshot_by_arrival
from adprism.sources.database import read_source
from adprism.sources.metered import ObservedFrame
from adprism.sources.monthly import AD_DAY_FACTS, ORDER_FACTS, MonthlyFactTable
from adprism.sources.schemas import columns_of_type
from adprism.sources.tables import is_staged, create_small_df, write_report

_CHANGE_REPORT_SCHEMA = {
    **columns_of_type("string", "dataset", "month"),
    **columns_of_type("bigint", "rows_before", "added", "removed", "rows_after"),
    "rewritten": "boolean",
    "revenue": "double",
}
_EMPTY_MONTH_STATS = Row(n_rows=0, signature=None, revenue=0.0)


def sync_monthly_facts(
    spark: SparkSession,
    insights_source: str | DataFrame,
    orders_source: str | DataFrame,
    table_dir: str,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Apply new, late-arriving and deleted rows to the month partitions of `ad_daily` and `orders_attributed`.

    Each source is the full raw table or a directory containing it. With `as_of`, the tables are synced to their state
    at the start of that day. Returns a summary of the changes to each month.
    """
    sources = {AD_DAY_FACTS: insights_source, ORDER_FACTS: orders_source}
    raw_dfs = {
        facts: read_source(spark, source, facts.raw_table)
        for facts, source in sources.items()
    }
    ad_day_changes_df, order_changes_df = run_concurrently(
        spark,
        *(
            partial(sync_facts, facts, raw_dfs[facts], table_dir, as_of)
            for facts in raw_dfs
        ),
    )
    return ad_day_changes_df.union(order_changes_df)


def sync_facts(
    facts: MonthlyFactTable,
    raw: DataFrame,
    table_dir: str,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Sync one fact table (see `sync_monthly_facts`) and record its write metrics in the `<table>_sync` report."""
    spark = raw.sparkSession
    source_df = facts.with_month(
        facts.extract(
            raw if as_of is None else snapshot_by_arrival(raw, facts.moment, as_of)
        )
    )
    target_df = (
        facts.read(spark, table_dir)
        if is_staged(spark, table_dir, facts.table)
        else None
    )
    target_stats, source_stats = run_concurrently(
        spark,
        partial(_collect_monthly_stats, target_df, facts),
        partial(_collect_monthly_stats, source_df, facts),
    )
    stats_by_month = {
        month: (
            target_stats.get(month, _EMPTY_MONTH_STATS),
            source_stats.get(month, _EMPTY_MONTH_STATS),
        )
        for month in target_stats | source_stats
    }
    if None in stats_by_month:
        raise ValueError(
            f"{facts.table} in {table_dir} is not stored by month; extract it again first"
        )
    changed_months = [
        month
        for month, (old, new) in stats_by_month.items()
        if old.signature != new.signature
    ]

    replacement_df = _filter_to_months(
        source_df,
        [source_stats[month] for month in changed_months if month in source_stats],
        facts.moment,
    )
    retained_counts = (
        _count_common_rows(facts.read(spark, table_dir, changed_months), replacement_df)
        if target_stats and changed_months
        else {}
    )
    observed = ObservedFrame(replacement_df, [_build_write_metrics(facts)])
    if target_df is None:
        facts.stage(observed.frame, table_dir)
    elif changed_months:
        facts.replace_months(
            observed.frame,
            table_dir,
            emptied=[month for month in changed_months if month not in source_stats],
        )
    if target_df is None or changed_months:
        write_report(observed.report(), table_dir, f"{facts.table}_sync")

    def build_report_row(month: str, old: Row, new: Row) -> dict[str, object]:
        n_retained = (
            retained_counts.get(month, 0) if month in changed_months else old.n_rows
        )
        counts = (
            old.n_rows,
            new.n_rows - n_retained,
            old.n_rows - n_retained,
            new.n_rows,
        )
        return dict(
            zip(
                _CHANGE_REPORT_SCHEMA,
                (facts.dataset, month, *counts, month in changed_months, new.revenue),
                strict=True,
            )
        )

    return create_small_df(
        spark,
        [
            build_report_row(month, *stats_by_month[month])
            for month in sorted(stats_by_month)
        ],
        _CHANGE_REPORT_SCHEMA,
    )


def _collect_monthly_stats(
    rows: DataFrame | None, facts: MonthlyFactTable
) -> dict[str, Row]:
    """Collect per-month statistics to the driver. The result is one row per month, regardless of table size."""
    agg_cols = aliased_columns(
        n_rows="count(*)",
        signature="array(count(*), bit_xor(xxhash64(id)))",
        revenue=sum_money(facts.revenue),
        earliest=f"string(min({facts.moment}))",
        latest=f"string(max({facts.moment}))",
    )
    return (
        {}
        if rows is None
        else {row.month: row for row in rows.groupBy("month").agg(*agg_cols).collect()}
    )


def _filter_to_months(
    rows: DataFrame, month_stats: Sequence[Row], time_col: str
) -> DataFrame:
    """Filter to the given months, adding a range filter on the raw time column to enable predicate pushdown."""
    bounds = sorted(
        bound
        for stats in month_stats
        for bound in (stats.earliest, stats.latest)
        if bound
    )
    filtered_df = rows.filter(
        F.col("month").isin(*(stats.month for stats in month_stats))
    )
    if not bounds or not bounds[0][0].isdigit():
        return filtered_df
    return filtered_df.filter(
        f"{time_col} IS NULL OR {time_col} >= {literal(bounds[0])} AND {time_col} <= {literal(bounds[-1])}"
    )


def _count_common_rows(left_df: DataFrame, right_df: DataFrame) -> dict[str, int]:
    return dict(
        left_df.join(right_df, ["month", "id"], "left_semi")
        .groupBy("month")
        .count()
        .collect()
    )


def _build_write_metrics(facts: MonthlyFactTable) -> dict[str, str]:
    date_expr = f"date({facts.moment})"
    date_range_aggs = {
        "first_date": f"min({date_expr})",
        "last_date": f"max({date_expr})",
    }
    return {
        "n_rows": "count(*)",
        "revenue": sum_money(facts.revenue),
        **date_range_aggs,
    }
