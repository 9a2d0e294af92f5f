"""Holdout evaluation on the later copies in `ads_with_copy`, using a ranker trained only on the earlier ones."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.jobs.ranking import read_copies
from adprism.models import importance
from adprism.models.ranker import (
    MIN_COPIES,
    CopyRanker,
    RankerSpec,
    holdout_scores,
    with_model_percentile,
)
from adprism.operators.copies import TARGETS, TemporalSplit, temporal_split
from adprism.operators.offerings import win_rates_by_offering
from adprism.operators.panel import with_panel_scores
from adprism.operators.verdicts import compute_verdict_accuracy
from adprism.sources.files import read_personas
from adprism.sources.tables import stage_table, write_report


def _fit_holdout_ranker(split: TemporalSplit, seed: int) -> CopyRanker | None:
    return (
        CopyRanker.fit(split.train, split.n_train, seed=seed)
        if split.n_train >= MIN_COPIES
        else None
    )


def backtest_draft_verdicts(
    spark: SparkSession,
    input_dir: str,
    personas_path: str,
    output_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Score the holdout copies as drafts and measure how often each verdict type predicts the actual winner.

    Scores are written to `verdict_scores`. If the training set is too small to fit a ranker, only the panel is used.
    """
    split = temporal_split(read_copies(spark, input_dir))
    drafts_df = split.test.select(
        "*", *aliased_columns(draft_id="copy_id", copy="copy_key", sold="offering_type")
    )
    predicted_df = with_model_percentile(drafts_df, _fit_holdout_ranker(split, seed))
    combined_df = with_panel_scores(
        predicted_df,
        "copy",
        read_personas(spark, personas_path),
        model_score="ml_percentile",
    )
    copy_cols = aliased_columns(copy_id="draft_id", offering_type="sold")
    scores_df = combined_df.select(
        *copy_cols, "ctr", "panel_users", "ml_percentile", "combined"
    )
    accuracy_df = compute_verdict_accuracy(
        stage_table(scores_df, output_dir, "verdict_scores")
    )
    write_report(accuracy_df.coalesce(1), output_dir, "verdict_accuracy")
    return accuracy_df


def holdout_within_offering_win_rate(
    spark: SparkSession,
    input_dir: str,
    personas_path: str,
    output_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Compute pairwise win rates for the ranker and the panel on holdout copies of the same offering type.

    Scores are written to `holdout_scores` and win rates to `offering_win_rates`.
    """
    predicted_df = holdout_scores(
        temporal_split(read_copies(spark, input_dir)),
        {"model_score": RankerSpec()},
        seed=seed,
    )
    combined_df = with_panel_scores(
        predicted_df, "copy_key", read_personas(spark, personas_path)
    )
    scores_df = combined_df.select(
        "copy_id",
        "offering_type",
        *TARGETS,
        *aliased_columns(panel_score="combined"),
        "model_score",
    )
    win_rates_df = win_rates_by_offering(
        stage_table(scores_df, output_dir, "holdout_scores"), ["panel", "model"]
    )
    return stage_table(win_rates_df, output_dir, "offering_win_rates")


def explain_copy_ranker(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = 0,
    shuffles: int = 5,
) -> DataFrame:
    """Compute the permutation importance of each of the ranker's feature groups on the holdout copies.

    Per-copy scores for each permutation are written to `shuffled_scores`, and the result to `feature_importance`.
    """
    if shuffles < 1:
        raise ValueError("at least one shuffle is needed")
    split = temporal_split(read_copies(spark, input_dir))
    if (ranker := _fit_holdout_ranker(split, seed)) is None:
        null_score_cols = aliased_columns(
            score="double(NULL)",
            **importance.BASELINE_TRIAL,
            shuffled_score="double(NULL)",
        )
        scores_df = split.test.select("copy_id", "ctr", *null_score_cols)
    else:
        encoded_df = ranker.encoder.transform(split.test, split.n_test)
        scores_df = importance.shuffled_scores(
            encoded_df, ranker.trees, ranker.encoder.feature_groups, shuffles, seed
        )
    importance_df = importance.permutation_importance(
        stage_table(scores_df, output_dir, "shuffled_scores")
    )
    report_df = importance_df.select(
        "feature_group",
        *aliased_columns(n_test=f"{split.n_test}L"),
        *importance_df.columns[1:],
    )
    return stage_table(report_df, output_dir, "feature_importance")
