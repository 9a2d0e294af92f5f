"""Aggregates with fixed-size buffers, so that hot keys are partially aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from adprism.functions.numbers import ratio
from adprism.functions.sql import array, struct

# Rows of a small table-level summary report. Each row maps column names to aggregate expressions.
MetricRows = Sequence[Mapping[str, str]]


def collect_report_rows(metric_rows: MetricRows) -> str:
    """Combine all report rows into a single aggregate expression that yields an array of structs."""
    return array(
        struct(f"{value} AS `{name}`" for name, value in row.items())
        for row in metric_rows
    )


def total(count: str) -> str:
    """Return the sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({count}), 0)"


def fraction_where(condition: str) -> str:
    """Return the fraction of rows that satisfy a condition, treating null as false."""
    return ratio(f"count_if({condition})", "count(*)")


def first_non_null(value: str, order: str) -> str:
    """Return the first non-null value when sorted by `order`."""
    return f"min_by({value}, if({value} IS NULL, NULL, {order}))"


def last_non_null(value: str, order: str) -> str:
    """Return the last non-null value when sorted by `order`."""
    return f"max_by({value}, if({value} IS NULL, NULL, {order}))"


def mean_vector(vector: str, size: int) -> str:
    """Return the element-wise mean of the non-null arrays, or null if there are none."""
    means = ", ".join(f"avg({vector}[{index}])" for index in range(size))
    return f"if(count({vector}) > 0, array({means}), NULL)"


def weighted_mean(value: str, weight: str, divisor: int = 1) -> str:
    """Return the weighted mean of `value / divisor`, or null if the weights sum to zero.

    Decimal weights are scaled to integers first, so that rounding occurs only in the final division.
    """
    return ratio(
        f"sum({weight} * {value}) * 1000000", f"sum({weight}) * {divisor * 1_000_000}"
    )
