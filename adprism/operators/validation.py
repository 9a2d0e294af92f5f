"""Evaluate panel and model predictions against the actual winners of blind pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.aggregates import fraction_where
from adprism.functions.numbers import clip, ratio
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.operators.keys import fill_missing_groups
from adprism.operators.ordering import with_report_rank
from adprism.operators.pairs import join_pair_copies
from adprism.operators.votes import PANEL_METHODS, winning_side_expr

GAP_BANDS = ("wide", "narrow", "all")
ALL_METHODS = (*PANEL_METHODS, "ml", "ensemble")

# At or above this ratio between two CTRs, the difference exceeds the noise from the video and the auction.
WIDE_GAP_RATIO = 2


def join_predictions_with_truth(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Inner join predictions with the ground truth, adding the `actual` winner and a `wide` CTR gap flag."""
    is_wide_gap = f"greatest(ctr_a, ctr_b) >= {WIDE_GAP_RATIO} * least(ctr_a, ctr_b)"
    return truth.select(
        "pair_id", *aliased_columns(actual="winner", wide=is_wide_gap)
    ).join(predictions, "pair_id")


def with_model_predictions(
    predictions: DataFrame, issued_pairs: DataFrame, scored_copies: DataFrame
) -> DataFrame:
    """Add the model and ensemble predictions for pairs in which both copies have a `score`.

    The ensemble sums two signals, each scaled to [-1, 1]: the panel's user-weighted vote share and the
    score difference, which saturates at a quarter of the percentile scale.
    """
    scored_pairs = join_pair_copies(issued_pairs, scored_copies, ["score"])
    score_diffs = scored_pairs.select(
        "pair_id", *aliased_columns(ml_diff="a.score - b.score")
    )
    ensemble_score = f"2 * (share_users - 0.5) + {clip('4 * ml_diff', -1, 1)}"
    joined = predictions.join(score_diffs, "pair_id", "left").withColumns(
        columns(has_model="ml_diff IS NOT NULL")
    )
    return joined.withColumns(
        columns(
            ml=f"if(has_model, {winning_side_expr('ml_diff > 0')}, NULL)",
            ensemble=f"if(has_model, {winning_side_expr(f'{ensemble_score} > 0')}, NULL)",
        )
    )


def _explode_gap_bands(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "*", "explode(array(if(wide, 'wide', 'narrow'), 'all')) AS gap_band"
    )


def compute_accuracy_by_gap(
    predictions: DataFrame, methods: Sequence[str] = PANEL_METHODS
) -> DataFrame:
    """Compute each method's accuracy over its non-null predictions, overall and per gap band."""
    method_structs = array(
        f"struct({literal(method)} AS method, {method} AS call)" for method in methods
    )
    counts = (
        _explode_gap_bands(predictions)
        .selectExpr("gap_band", "actual", f"inline({method_structs})")
        .groupBy("method", "gap_band")
        .agg(*aliased_columns(pairs="count(call)", correct="count_if(call = actual)"))
    )
    filled_counts = fill_missing_groups(
        counts, zeros=["pairs", "correct"], method=methods, gap_band=GAP_BANDS
    )
    return filled_counts.withColumns(columns(accuracy=ratio("correct", "pairs")))


def compare_panel_and_model(predictions: DataFrame) -> DataFrame:
    """Compare panel, model and ensemble accuracy per gap band, using only pairs with a model prediction."""
    accuracies = (
        _explode_gap_bands(predictions.filter("has_model"))
        .groupBy("gap_band")
        .agg(
            *aliased_columns(
                pairs="count(*)",
                panel_accuracy=fraction_where("panel_users = actual"),
                ml_accuracy=fraction_where("ml = actual"),
                ensemble_accuracy=fraction_where("ensemble = actual"),
            )
        )
    )
    return fill_missing_groups(accuracies, zeros=["pairs"], gap_band=GAP_BANDS)


def persona_accuracy(
    votes: DataFrame, truth: DataFrame, personas: DataFrame
) -> DataFrame:
    """Rank personas by how often their choice exactly matches the actual winner."""
    agg_exprs = aliased_columns(votes="count(*)", correct="count_if(choice = winner)")
    counts = votes.join(truth, "pair_id").groupBy("persona_id").agg(*agg_exprs)
    all_persona_counts = (
        personas.select(*aliased_columns(persona_id="id"))
        .join(counts, "persona_id", "left")
        .fillna(0)
    )
    report = all_persona_counts.withColumns(columns(accuracy=ratio("correct", "votes")))
    return with_report_rank(
        report, "accuracy_rank", F.desc_nulls_last("accuracy"), "persona_id"
    )
