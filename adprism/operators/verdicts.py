"""Measure verdict accuracy: how often the copy with a clear, lean or close score margin actually wins.

Each candidate pair is counted from its higher-CTR copy. The copies it pairs with fall below two upper bounds on the CTR
axis, and the score differences are bucketed by a few thresholds on the score axis. Each bound and threshold define one
query point for `count_dominated_pairs`, and the per-band counts are differences of those cumulative totals.
"""

import itertools
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adprism.functions.numbers import max_below_margin, ratio
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.operators.dominance import count_dominated_pairs
from adprism.operators.validation import WIDE_GAP_RATIO
from adprism.settings import CLEAR_GAP, NO_VERDICT, VERDICT_MARGINS
from adprism.sources.schemas import columns_of_type
from adprism.sources.tables import create_small_df
from adprism.workspace import materialize

_GAP_BANDS = ("wide", "narrow")
_REPORT_SCHEMA = {
    **columns_of_type("string", "verdict", "gap_band"),
    **columns_of_type("bigint", "band_pairs", "pairs", "decided", "correct"),
}


def compute_verdict_accuracy(scored_copies: DataFrame) -> DataFrame:
    """Run `compute_accuracy_by_margin` for the three verdicts assigned to drafts."""
    return compute_accuracy_by_margin(scored_copies, {**VERDICT_MARGINS, NO_VERDICT: 0})


def compute_accuracy_by_margin(
    scored_copies: DataFrame,
    verdict_margins: Mapping[str, float],
    min_gap: float = CLEAR_GAP,
) -> DataFrame:
    """Compute accuracy over the candidate pairs of copies (offering_type, ctr, combined), by verdict and CTR gap band.

    `verdict_margins` maps each verdict to its minimum score margin; one of the margins must be 0.
    A pair is `decided` if its copies differ in both score and CTR, and `correct` if both rank the same copy higher.
    Copies without a score are excluded. The counts are exact.
    """
    quantized = scored_copies.filter("combined IS NOT NULL").withColumns(
        columns(tenths="bigint(rint(10 * combined))")
    )
    histogram = materialize(
        quantized.groupBy("offering_type", "ctr", "tenths").agg(
            *aliased_columns(n="count(*)")
        )
    )
    margins_desc = sorted(verdict_margins.items(), key=lambda item: -item[1])
    min_margins = {
        verdict: math.ceil(round(10 * score_margin, 6))
        for verdict, score_margin in margins_desc
    }
    thresholds = sorted(
        {
            -math.inf,
            *min_margins.values(),
            *(1 - min_margin for min_margin in min_margins.values()),
        }
    )
    cumulative_counts = _count_pairs_by_margin(histogram, thresholds, min_gap)

    pairs = Counter()
    decided = Counter()
    correct = Counter()
    double_counted_ties = Counter()
    for threshold, next_threshold in itertools.pairwise([*thresholds, math.inf]):
        margin = max(threshold, 1 - next_threshold)
        verdict = next(
            name for name, min_margin in min_margins.items() if margin >= min_margin
        )
        n_wide_gap, n_min_gap, n_lower, n_lower_or_equal = (
            cumulative_counts[ctr_range, threshold]
            - cumulative_counts[ctr_range, next_threshold]
            for ctr_range in ("far", "apart", "under", "through")
        )
        for band, count in zip(
            _GAP_BANDS, (n_wide_gap + n_lower, n_min_gap - n_wide_gap), strict=True
        ):
            pairs[verdict, band] += count
            decided[verdict, band] += count if margin > 0 else 0
            correct[verdict, band] += count if threshold > 0 else 0
        # A pair with equal CTRs is counted twice, once from each copy.
        double_counted_ties[verdict, "wide"] += n_lower_or_equal - n_lower
    pairs.update({key: count // 2 for key, count in double_counted_ties.items()})

    band_pairs = {
        band: sum(pairs[verdict, band] for verdict in min_margins)
        for band in _GAP_BANDS
    }
    keys = itertools.product(min_margins, _GAP_BANDS)
    rows = (
        (*key, band_pairs[key[1]], pairs[key], decided[key], correct[key])
        for key in keys
    )
    report = create_small_df(
        scored_copies.sparkSession,
        [dict(zip(_REPORT_SCHEMA, row, strict=True)) for row in rows],
        _REPORT_SCHEMA,
    )
    return report.withColumns(columns(accuracy=ratio("correct", "decided")))


def _count_pairs_by_margin(
    histogram: DataFrame, thresholds: Sequence[float], min_gap: float
) -> Counter:
    """Count ordered pairs of distinct copies by CTR range and minimum score difference (first minus second, in tenths).

    If the first CTR is positive, the second is lower by the minimum gap ('apart') or also by a wide gap ('far'). Any two
    non-positive CTRs form a wide pair, so there the second is strictly lower ('under') or lower or equal ('through').
    """
    stats = histogram.selectExpr(
        "min(tenths)", "max(tenths) - min(tenths)", "sum(if(ctr > 0, 0, n))"
    )
    min_score, score_range, self_pairs = stats.first()
    if min_score is None:
        return Counter()

    def build_bounds_array(**upper_bounds: str) -> str:
        struct_template = "struct('{}' AS reach, {} AS spot, {} AS inclusive)"
        return array(
            struct_template.format(ctr_range, bound, ctr_range != "under")
            for ctr_range, bound in upper_bounds.items()
        )

    points = histogram.withColumns(columns(level=f"tenths - {min_score}", spot="ctr"))
    bounded = points.drop("spot").withColumns(
        columns(bound=max_below_margin("ctr", min_gap, floor=0.0))
    )
    positive_bounds = build_bounds_array(
        far=f"least(ctr / {WIDE_GAP_RATIO}, bound)", apart="bound"
    )
    non_positive_bounds = build_bounds_array(under="ctr", through="ctr")
    offsets = literal([max(threshold, -score_range) for threshold in thresholds])
    query_points = (
        bounded.selectExpr(
            "*", f"inline(if(ctr > 0, {positive_bounds}, {non_positive_bounds}))"
        )
        .selectExpr("*", f"posexplode({offsets}) AS (step, shift)")
        .withColumns(
            columns(level=f"greatest(least(level - shift, {score_range}) + 1, 0)")
        )
    )
    # Collects only one row per CTR range and threshold.
    totals = count_dominated_pairs(
        points, query_points, ["offering_type"], ["reach", "step"], score_range + 1
    ).collect()
    counts = Counter(
        {
            (ctr_range, thresholds[index]): int(pairs)
            for ctr_range, index, pairs in totals
        }
    )
    counts.subtract(
        {
            ("through", threshold): self_pairs
            for threshold in thresholds
            if threshold <= 0
        }
    )
    return counts
