"""Two-dimensional dominance counting without materializing pairs.

Two unequal non-negative integers have one most significant differing bit, where the greater has a 1. Bucketing by bit
position and higher-bit prefix therefore puts each lower point and higher corner in the same bucket exactly once. A
running total along the other axis then counts the pairs in each bucket. Each row is sorted for about half of its bits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adprism.functions.sql import columns, aliased_columns
from adprism.operators.ordering import running_totals


def count_dominated_pairs(
    points: DataFrame,
    corners: DataFrame,
    by: Sequence[str],
    labels: Sequence[str],
    top_level: int,
) -> DataFrame:
    """Count the `pairs` in which a corner dominates a point in its group, per combination of the corners' `labels`.

    Both inputs have the `by` columns, a `spot` coordinate, an integer `level` from 0 to `top_level`, and a row count
    `n`. A corner dominates a point if the point has a lower level and a lower spot (or an equal spot, if the corner
    is `inclusive`). Label combinations with no pairs may be missing from the result.
    """

    def assign_buckets(df: DataFrame, bit_value: int, tiebreaker: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(0, {max(top_level.bit_length() - 1, 0)})) AS bit"
        )
        matching_bits = exploded.filter(f"bit_get(bigint(level), bit) = {bit_value}")
        return matching_bits.withColumns(
            columns(pool="shiftright(bigint(level), bit + 1)", turn=tiebreaker)
        )

    events = assign_buckets(corners, 1, "if(inclusive, 1, -1)").unionByName(
        assign_buckets(points, 0, "0"), allowMissingColumns=True
    )
    bucket_cols = [*by, "bit", "pool"]
    order_cols = ["spot", "turn"]
    event_counts = events.groupBy(*bucket_cols, *order_cols, *labels).agg(
        *aliased_columns(n="sum(n)")
    )
    cumulative = running_totals(
        event_counts, bucket_cols, order_cols, {"under": "if(turn = 0, n, 0)"}
    )
    return (
        cumulative.filter("turn <> 0")
        .groupBy(*labels)
        .agg(*aliased_columns(pairs="sum(CAST(n AS decimal(16, 0)) * under)"))
    )
