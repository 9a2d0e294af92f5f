"""Exact running totals, ranks and quantiles for groups of any size.

A window sends a whole group to one task, and `percentile` holds a group's values in memory. Here the
rows are range-partitioned instead, so a large group spans many partitions. Each partition is processed
independently and then offset by the group's totals from the other partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.operators.keys import null_safe_left_join
from adprism.workspace import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weights: Mapping[str, str],
) -> DataFrame:
    """Add a running total and a group total for each NAME: expression in `weights`.

    NAME is the cumulative sum in `order`, including the current row; NAME_overall covers the whole group. Rows that
    tie in `order` share a partition and are summed in nondeterministic order, so the sort key should be unique.
    """
    # Range bounds are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = ["_slice", *by]
    partition_window = Window.partitionBy(*partition_keys)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    total_cols = []
    for name, weight in weights.items():
        weight_sum = F.expr(f"sum({weight})")
        total_cols.append(
            (
                weight_sum.over(running_window)
                + F.expr(f"coalesce(_earlier_{name}, 0)")
            ).alias(name)
        )
        total_cols.append(
            F.coalesce(f"_overall_{name}", weight_sum.over(partition_window)).alias(
                f"{name}_overall"
            )
        )
    # Safe to broadcast: only a partition's first and last group can span partitions, so at most two rows each.
    offsets = F.broadcast(_cross_slice_totals(partitioned, by, weights))
    return null_safe_left_join(partitioned, offsets, partition_keys).select(
        *df.columns, *total_cols
    )


def _cross_slice_totals(
    partitioned: DataFrame, by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """For each partition of a group that spans several, sum the group's weights over preceding and all partitions."""
    subtotal_aggs = aliased_columns(
        **{f"_{name}": f"sum({weight})" for name, weight in weights.items()}
    )
    subtotals = partitioned.groupBy("_slice", *by).agg(*subtotal_aggs)
    group_window = f"PARTITION BY {', '.join(by)}" if by else ""
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    total_exprs = {"_pieces": f"count(*) OVER ({group_window})"}
    for name in weights:
        total_exprs[f"_earlier_{name}"] = f"sum(_{name}) OVER ({preceding_window})"
        total_exprs[f"_overall_{name}"] = f"sum(_{name}) OVER ({group_window})"
    return (
        subtotals.select("_slice", *by, *aliased_columns(**total_exprs))
        .filter("_pieces > 1")
        .drop("_pieces")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as NAME, and the group size as NAME_overall."""
    return running_totals(df, by, order, {name: "1L"})


def value_ranks(
    df: DataFrame, by: Sequence[str], value: str, weight: str = "1L"
) -> DataFrame:
    """Rank each group's distinct non-null values in ascending order. Each input row counts `weight` times.

    `ties` is the row count for the value, `through` the cumulative count including it, and `group_size`
    the group's total. `mean_rank` is the average rank of the tied rows and `dense_rank` numbers
    the group's `distinct_values`; both are 1-based.
    """
    counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*by, value)
        .agg(*aliased_columns(ties=f"sum({weight})"))
    )
    ranked = running_totals(
        counts, by, [value], {"through": "ties", "dense_rank": "1L"}
    )
    derived_cols = aliased_columns(
        group_size="through_overall",
        distinct_values="dense_rank_overall",
        mean_rank="through - (ties - 1) / 2",
    )
    return ranked.select(*by, value, "ties", "through", "dense_rank", *derived_cols)


def quantiles(
    df: DataFrame, by: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values, one column per keyword argument.

    Groups without values are omitted. If `by` is empty, the result always has one row.
    """
    return quantiles_from_ranks(value_ranks(df, by, value), by, value, **fractions)


def quantiles_from_ranks(
    ranks: DataFrame, by: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute `quantiles` from the output of `value_ranks`."""
    quantile_exprs = {}
    for name, fraction in fractions.items():
        position = f"({fraction!r}BD * (group_size - 1))"
        lower = f"double(min({value}) FILTER (WHERE through > floor({position})))"
        upper = f"double(min({value}) FILTER (WHERE through > ceil({position})))"
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * double(max({position} % 1))"
        )
    return ranks.groupBy(*by).agg(*aliased_columns(**quantile_exprs))


def with_report_rank(
    report: DataFrame, name: str, *order: str | Column, top: int | None = None
) -> DataFrame:
    """Add a global 1-based row number. Use on small reports, or pass `top` to rank the top rows of any table."""
    if top is not None:
        report = report.orderBy(*order).limit(top)
    return report.withColumn(name, F.row_number().over(Window.orderBy(*order)))
