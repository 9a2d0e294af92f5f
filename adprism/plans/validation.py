"""Queries that validate the persona panel against historical results, on blind pairs and by scoring all past copies."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.jobs import holdout
from adprism.jobs import ranking as ranking_jobs
from adprism.jobs import validation as jobs
from adprism.operators import evaluation, pairs, validation, votes
from adprism.operators.copies import TARGETS
from adprism.operators.keys import fill_missing_groups
from adprism.operators.panel import with_panel_scores
from adprism.operators.verdicts import compute_accuracy_by_margin
from adprism.plans.dataset import Dataset
from adprism.sources.files import write_personas
from adprism.workspace import materialize, new_run_folder

_BY_TARGET = ["target"]
# Lower bound of each score margin bucket, in points. Includes the verdict thresholds.
_MARGIN_THRESHOLDS = (0, 1, 3, 5, 8, 12)


def candidate_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each held-out copy's eligible blind test pairs and how many of them it wins."""
    test_df = Dataset(spark, data_dir).split_copies("offering_type", "ctr").test
    return pairs.count_candidate_partners(test_df).select(
        "copy_id", "offering_type", "ctr", "partners", "beats"
    )


def export_blind_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 50 held-out pairs for a blind panel test and return them with their outcomes."""
    folder = Dataset(spark, data_dir).stage_for_ranking()
    return ranking_jobs.export_blind_pairs(spark, folder, folder)


def load_panel_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one vote per pair and persona from each pair's latest record."""
    return jobs.load_votes(
        Dataset(spark, data_dir).raw("panel_vote_files"), new_run_folder(spark)
    )


def panel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's predicted winner of each pair by majority, user weight, revenue weight and confidence."""
    dataset = Dataset(spark, data_dir)
    folder = new_run_folder(spark)
    return jobs.predict_pair_winners(
        jobs.load_votes(dataset.raw("panel_vote_files"), folder),
        dataset.raw("personas"),
        folder,
    )


def panel_pair_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth for each issued pair: the side with the higher actual CTR."""
    dataset = Dataset(spark, data_dir)
    return pairs.pair_ground_truth(dataset.raw("panel_pairs"), dataset.copies)


def _votes(dataset: Dataset) -> DataFrame:
    return votes.get_current_votes(
        votes.parse_vote_records(dataset.raw("panel_vote_files"))
    )


def panel_accuracy_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each panel voting method, overall and for wide and narrow CTR gaps."""
    dataset = Dataset(spark, data_dir)
    predictions = votes.compute_panel_predictions(
        _votes(dataset), dataset.raw("personas")
    )
    return validation.compute_accuracy_by_gap(
        validation.join_predictions_with_truth(
            predictions, panel_pair_truth(spark, data_dir)
        )
    )


def persona_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the personas by the accuracy of their individual votes."""
    dataset = Dataset(spark, data_dir)
    return validation.persona_accuracy(
        _votes(dataset), panel_pair_truth(spark, data_dir), dataset.raw("personas")
    )


def _run_pair_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = Dataset(spark, data_dir).stage_for_ranking()
    return jobs.validate_panel_against_model(spark, folder, data_dir, folder)


def validate_panel_against_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel, held-out ranker and ensemble predictions alongside each pair's actual winner."""
    return _run_pair_validation(spark, data_dir).drop("wide")


def model_accuracy_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranker, panel and ensemble accuracy on the same pairs, overall and for wide and narrow CTR gaps."""
    return validation.compare_panel_and_model(_run_pair_validation(spark, data_dir))


def _score_historical_copies(
    spark: SparkSession, data_dir: str, *labels: str
) -> DataFrame:
    """Return each historical copy's panel score and actual result, unpivoted to one row per target."""
    dataset = Dataset(spark, data_dir)
    scored = with_panel_scores(
        dataset.copies, "copy_key", dataset.raw("personas")
    ).withColumnRenamed("combined", "score")
    id_columns = ["copy_id", "score", *labels]
    materialized = materialize(scored.select(*id_columns, *TARGETS))
    return materialized.filter("score IS NOT NULL").unpivot(
        id_columns, list(TARGETS), "target", "actual"
    )


def panel_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of the panel score with historical CTR and ROAS."""
    scored = _score_historical_copies(spark, data_dir)
    report = evaluation.spearman(evaluation.rank_scores(scored, _BY_TARGET))
    return fill_missing_groups(
        report.withColumnRenamed("n", "copies"), zeros=["copies"], target=TARGETS
    )


def panel_pairwise_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the panel picks the winner across all historical pairs with clearly different results."""
    scored = _score_historical_copies(spark, data_dir)
    report = evaluation.pairwise_win_rate(evaluation.rank_scores(scored, _BY_TARGET))
    return fill_missing_groups(report, zeros=["pairs", "wins"], target=TARGETS)


def within_offering_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise win rate within each offering type, to control for differences between products."""
    group_columns = ["target", "offering_type"]
    scored = _score_historical_copies(spark, data_dir, "offering_type").fillna(
        "unknown", ["offering_type"]
    )
    return evaluation.pairwise_win_rate(evaluation.rank_scores(scored, group_columns))


def sampled_pairwise_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise win rate from 4,000 random pairs."""
    report = evaluation.sampled_win_rate(
        _score_historical_copies(spark, data_dir), _BY_TARGET, key="copy_id"
    )
    return fill_missing_groups(report, zeros=["draws", "kept"], target=TARGETS)


def panel_top_quartile_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of the panel's predicted top quartile against the actual top quartile."""
    scored = _score_historical_copies(spark, data_dir)
    report = evaluation.top_quartile_precision(
        evaluation.rank_scores(scored, _BY_TARGET)
    )
    return fill_missing_groups(report, zeros=["picked", "hits"], target=TARGETS)


def recalibrate_persona_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each persona using earlier pairs, and evaluate the original and reweighted panels on later pairs."""
    folder = Dataset(spark, data_dir).stage_for_ranking()
    return jobs.recalibrate_persona_panel(spark, folder, data_dir, folder)


def panel_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute panel accuracy on historical pairs by score margin. The verdict thresholds are based on this."""
    dataset = Dataset(spark, data_dir)
    scored = with_panel_scores(dataset.copies, "copy_key", dataset.raw("personas"))
    accuracy_df = compute_accuracy_by_margin(
        scored, {str(margin): margin for margin in _MARGIN_THRESHOLDS}
    )
    return accuracy_df.select(
        *aliased_columns(min_lead="int(verdict)"),
        "gap_band",
        "pairs",
        "decided",
        "correct",
        "accuracy"
    )


def backtest_draft_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of clear, lean and too-close verdicts on pairs of held-out copies."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.stage_for_ranking()
    return holdout.backtest_draft_verdicts(
        spark, folder, write_personas(dataset.raw("personas"), folder), folder
    )


def holdout_within_offering_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise win rates of the ranker and the panel on held-out copies of the same offering type."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.stage_for_ranking()
    return holdout.holdout_within_offering_win_rate(
        spark, folder, write_personas(dataset.raw("personas"), folder), folder
    )
