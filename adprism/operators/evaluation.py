"""Ranking metrics that compare predicted scores with actual values.

Input rows have non-null `score` and `actual` columns. Metrics are computed separately for each group of the `by`
columns, e.g. per target and model. The number of groups is assumed to be small, but a group can be any size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from adprism.functions.numbers import (
    differs_by_margin,
    clip,
    max_below_margin,
    ratio,
    to_bigint,
)
from adprism.functions.sampling import seeded_hash
from adprism.functions.sql import array, columns, aliased_columns, struct
from adprism.operators.keys import salted_join
from adprism.operators.ordering import (
    quantiles_from_ranks,
    with_row_numbers,
    running_totals,
    value_ranks,
)
from adprism.settings import CLEAR_GAP
from adprism.workspace import materialize

# Prevents two near-zero actual values from being treated as differing by the margin.
_EPSILON = 1e-9
_AXES = ("score", "actual")


class RankedScores(NamedTuple):
    """Row counts `n` per distinct (score, actual) pair in `cells`, and the `value_ranks` of both axes in `ranks`.

    If all groups share the same actuals, only one group stores their ranks and `shared_results` is their distinct count.
    """

    cells: DataFrame
    ranks: DataFrame
    by: Sequence[str]
    shared_results: int | None = None


def rank_scores(
    scored: DataFrame, by: Sequence[str], results_as_in: str | None = None
) -> RankedScores:
    """Aggregate, rank and materialize the scored rows once for reuse by all exact metrics.

    If every group scores the same rows, the predicate `results_as_in` can select one group to rank the actuals for all.
    """
    cells = materialize(scored.groupBy(*by, *_AXES).agg(*aliased_columns(n="count(*)")))
    values = cells.unpivot([*by, "n"], list(_AXES), "axis", "value")
    if results_as_in is not None:
        values = values.filter(f"axis = 'score' OR ({results_as_in})")
    ranks = materialize(value_ranks(values, [*by, "axis"], "value", weight="n"))
    return RankedScores(
        cells,
        ranks,
        by,
        None if results_as_in is None else ranks.filter("axis = 'actual'").count(),
    )


def _select_axis_ranks(scores: RankedScores, axis: str, **rank_exprs: str) -> DataFrame:
    return scores.ranks.filter(f"axis = '{axis}'").select(
        *scores.by, *aliased_columns(**{axis: "value"}, **rank_exprs)
    )


def _with_rank(scores: RankedScores, axis: str, **rank_exprs: str) -> DataFrame:
    axis_ranks = _select_axis_ranks(scores, axis, **rank_exprs)
    if axis == "actual" and scores.shared_results is not None:
        return salted_join(
            scores.cells,
            axis_ranks.drop(*scores.by),
            [axis],
            struct(_AXES),
            table_rows=scores.shared_results,
        )
    return salted_join(
        scores.cells, axis_ranks, [*scores.by, axis], spread_by=struct(_AXES)
    )


def spearman(scores: RankedScores) -> DataFrame:
    """Compute the Spearman rank correlation with ties averaged. It is null if either variable is constant."""
    centred_rank = "mean_rank - (group_size + 1) / 2"
    score_keys = [*scores.by, "score"]
    moments = aliased_columns(n="sum(n)", y="sum(n * y)", yy="sum(n * y * y)")
    by_score = (
        _with_rank(scores, "actual", y=centred_rank)
        .filter("actual IS NOT NULL")
        .groupBy(*score_keys)
        .agg(*moments)
    )
    joined = by_score.join(
        _select_axis_ranks(scores, "score", x=centred_rank), score_keys
    )
    correlation = ratio("sum(x * y)", "sqrt(sum(n * x * x) * sum(yy))")
    return joined.groupBy(*scores.by).agg(
        *aliased_columns(n="sum(n)", spearman=clip(correlation, -1, 1))
    )


def top_quartile_precision(scores: RankedScores) -> DataFrame:
    """Compute the share of rows scored at or above the 75th percentile whose actual is also in the top quartile."""
    cells, ranks, by, shared_results = scores
    thresholds = (
        quantiles_from_ranks(ranks, [*by, "axis"], "value", p75=0.75)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                **{
                    f"{axis}_p75": f"max(p75) FILTER (WHERE axis = '{axis}')"
                    for axis in _AXES
                }
            )
        )
    )
    if shared_results is not None:
        thresholds = thresholds.withColumns(
            columns(actual_p75="max(actual_p75) OVER ()")
        )
    is_top_score = "score >= score_p75"
    with_thresholds = salted_join(cells, thresholds, by, spread_by=struct(_AXES))
    counts = with_thresholds.groupBy(*by, "score_p75", "actual_p75").agg(
        *aliased_columns(
            picked=f"sum(if({is_top_score}, n, 0))",
            hits=f"sum(if({is_top_score} AND actual >= actual_p75, n, 0))",
        )
    )
    return counts.withColumns(columns(top_quartile_precision=ratio("hits", "picked")))


def pairwise_win_rate(scores: RankedScores, min_gap: float = CLEAR_GAP) -> DataFrame:
    """Compute the share of correctly ranked pairs among ordered pairs whose actuals differ by the `min_gap` margin.

    A pair with tied scores wins in one of its two orders. The count is exact but never materializes pairs.
    Rows are assigned to buckets, and within each bucket a running total over the actual values gives, for
    each "better" row, the number of "worse" rows below it by the margin:

    * one bucket of all rows counts the total pairs;
    * one bucket per score counts the pairs with tied scores;
    * the ranks of two unequal scores have one most significant differing bit, so one bucket per bit and
      prefix, where rows with the bit set are the "better" ones, counts each concordant pair once.

    The cost is that of sorting n log2(distinct scores) narrow rows.
    """
    by = scores.by
    ranked = _with_rank(
        scores, "score", level="dense_rank - 1", bits="length(bin(distinct_values - 1))"
    )
    with_bounds = ranked.withColumns(
        columns(reach=max_below_margin("actual", min_gap, _EPSILON))
    )

    all_rows_kind, tied_score_kind = -2, -1
    fixed_buckets = array(
        f"struct({kind} AS kind, {bucket} AS pool, {is_better} AS better)"
        for kind, bucket in ((all_rows_kind, "0L"), (tied_score_kind, "level"))
        for is_better in (False, True)
    )
    bit_bucket = "struct(bit AS kind, shiftright(level, bit + 1) AS pool, bit_get(level, bit) = 1 AS better)"
    bit_buckets = f"transform(sequence(0, bits - 1), bit -> {bit_bucket})"
    events = with_bounds.selectExpr(
        "*", f"inline(concat({fixed_buckets}, {bit_buckets}))"
    )
    sort_key = aliased_columns(spot="if(better, reach, actual)")
    event_counts = events.groupBy(*by, "kind", "pool", "better", *sort_key).agg(
        *aliased_columns(n="sum(n)")
    )
    cumulative = running_totals(
        event_counts,
        [*by, "kind", "pool"],
        ["spot", "better"],
        {"below": "if(better, 0, n)"},
    )

    def count_unordered_pairs(kind_filter: str) -> str:
        return (
            f"sum(if(better AND {kind_filter}, CAST(n AS decimal(16, 0)) * below, 0))"
        )

    pairs = f"2 * {count_unordered_pairs(f'kind = {all_rows_kind}')}"
    wins = f"2 * {count_unordered_pairs('kind >= 0')} + {count_unordered_pairs(f'kind = {tied_score_kind}')}"
    return cumulative.groupBy(*by).agg(
        *aliased_columns(
            pairs=to_bigint(pairs), wins=to_bigint(wins), win_rate=ratio(wins, pairs)
        )
    )


def sampled_win_rate(
    scored: DataFrame,
    by: Sequence[str],
    key: str,
    draws: int = 4000,
    seed: int = 0,
    min_gap: float = CLEAR_GAP,
) -> DataFrame:
    """Estimate `pairwise_win_rate` from seeded, independent draws of two distinct rows."""
    numbered = materialize(
        with_row_numbers(scored.select(*by, key, *_AXES), by, [key], name="row")
    )
    group_sizes = numbered.filter("row = 1 AND row_overall > 1").select(
        *by, *aliased_columns(n="row_overall")
    )
    first_index = f"pmod({seeded_hash(seed, 'draw', *by, '0')}, n)"
    second_index = (
        f"({first_index} + 1 + pmod({seeded_hash(seed, 'draw', *by, '1')}, n - 1)) % n"
    )
    sampled_rows = group_sizes.selectExpr(
        "*", f"explode(sequence(1, {draws})) AS draw"
    ).selectExpr(
        *by,
        "draw",
        f"posexplode(array({first_index} + 1, {second_index} + 1)) AS (seat, row)",
    )
    pairs = (
        numbered.join(sampled_rows, [*by, "row"])
        .groupBy(*by, "draw")
        .agg(
            *aliased_columns(
                i="min_by(struct(score, actual), seat)",
                j="max_by(struct(score, actual), seat)",
            )
        )
    )
    is_comparable = differs_by_margin("i.actual", "j.actual", min_gap, _EPSILON)
    is_win = f"{is_comparable} AND (i.score > j.score) = (i.actual > j.actual)"
    return pairs.groupBy(*by).agg(
        *aliased_columns(
            draws="count(*)",
            kept=f"count_if({is_comparable})",
            win_rate=ratio(f"count_if({is_win})", f"count_if({is_comparable})"),
        )
    )
