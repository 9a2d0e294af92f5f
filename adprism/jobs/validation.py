"""Jobs that validate the persona panel and the ranker against the actual winners of the exported blind pairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.sql import literal, aliased_columns
from adprism.jobs.ranking import read_copies
from adprism.models.ranker import RankerSpec, holdout_scores
from adprism.operators import calibration, validation
from adprism.operators.copies import temporal_split
from adprism.operators.pairs import pair_ground_truth
from adprism.operators.records import get_rejected_records
from adprism.operators.votes import (
    PANEL_METHODS,
    get_current_votes,
    compute_panel_predictions,
    get_unknown_persona_votes,
    parse_vote_records,
)
from adprism.sources.files import (
    read_blind_pairs,
    read_personas,
    read_vote_files,
    write_personas,
)
from adprism.sources.tables import read_raw, stage_table, write_json_lines, write_report
from adprism.workspace import materialize

PREDICTION_COLUMNS = (
    "pair_id",
    "actual",
    *PANEL_METHODS,
    "share_users",
    "has_model",
    "ml_diff",
    "ml",
    "ensemble",
    "wide",
)

_PANEL_TABLES = ("panel_pairs", "panel_vote_files", "personas")


def load_votes(vote_files_df: DataFrame, output_dir: str) -> DataFrame:
    """Return one vote per pair and persona. Malformed files and records without a pair id go to `rejected/`."""
    records_df = materialize(parse_vote_records(vote_files_df))
    write_json_lines(
        get_rejected_records(records_df), f"{output_dir}/rejected", "vote_records"
    )
    return get_current_votes(records_df)


def predict_pair_winners(
    votes_df: DataFrame, personas_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return the panel's four predictions for each pair. Votes from unknown personas are rejected and counted."""
    unknown_votes_df = write_json_lines(
        get_unknown_persona_votes(votes_df, personas_df),
        f"{output_dir}/rejected",
        "unknown_votes",
    )
    write_report(
        unknown_votes_df.groupBy("persona_id").agg(*aliased_columns(votes="count(*)")),
        output_dir,
        "unknown_voters",
    )
    return compute_panel_predictions(votes_df, personas_df)


def validate_panel_against_model(
    spark: SparkSession, input_dir: str, panel_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Evaluate the panel, a ranker fitted only on the training copies, and their ensemble against the actual winners.

    `input_dir` contains `ads_with_copy`; `panel_dir` contains `panel_pairs`, `panel_vote_files` and `personas`.
    """
    panel_dfs = (read_raw(spark, panel_dir, name) for name in _PANEL_TABLES)
    return _validate(*panel_dfs, input_dir, output_dir, seed)


def validate_vote_files(
    spark: SparkSession,
    input_dir: str,
    pairs_path: str,
    votes_path: str,
    personas_path: str,
    output_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Validate the panel from standalone files: exported blind pairs, a glob of vote files and a persona file."""
    panel_dfs = (
        read_blind_pairs(spark, pairs_path),
        read_vote_files(spark, votes_path),
        read_personas(spark, personas_path),
    )
    return _validate(*panel_dfs, input_dir, output_dir, seed)


def _validate(
    pairs_df: DataFrame,
    vote_files_df: DataFrame,
    personas_df: DataFrame,
    input_dir: str,
    output_dir: str,
    seed: int,
) -> DataFrame:
    spark = pairs_df.sparkSession

    def compute_votes_and_predictions() -> tuple[DataFrame, DataFrame]:
        votes_df = materialize(load_votes(vote_files_df, output_dir))
        return votes_df, predict_pair_winners(votes_df, personas_df, output_dir)

    def compute_ground_truth_and_scores() -> tuple[DataFrame, DataFrame]:
        copies_df = read_copies(spark, input_dir)
        ground_truth_df = materialize(pair_ground_truth(pairs_df, copies_df))
        return ground_truth_df, holdout_scores(
            temporal_split(copies_df), {"score": RankerSpec()}, seed=seed
        )

    (votes_df, panel_predictions_df), (ground_truth_df, scores_df) = run_concurrently(
        spark, compute_votes_and_predictions, compute_ground_truth_and_scores
    )
    combined_df = validation.with_model_predictions(
        validation.join_predictions_with_truth(panel_predictions_df, ground_truth_df),
        pairs_df,
        scores_df,
    )
    predictions_df = materialize(combined_df.select(*PREDICTION_COLUMNS))
    accuracy_df = validation.compute_accuracy_by_gap(
        predictions_df, validation.ALL_METHODS
    )
    run_concurrently(
        spark,
        partial(write_report, predictions_df, output_dir, "pair_calls"),
        partial(write_report, accuracy_df, output_dir, "method_accuracy"),
        partial(
            write_report,
            validation.persona_accuracy(votes_df, ground_truth_df, personas_df),
            output_dir,
            "persona_accuracy",
        ),
    )
    return predictions_df


def recalibrate_persona_panel(
    spark: SparkSession, input_dir: str, panel_dir: str, output_dir: str
) -> DataFrame:
    """Reweight the personas by their accuracy on the earlier pairs, and evaluate the new panel on the later ones.

    Takes the same directories as `validate_panel_against_model`. Writes the personas that perform better than chance
    to `recalibrated_personas.json`, the test pair predictions to `recalibrated_calls`, and both panels' accuracies
    with 95% confidence intervals to the `recalibration` report.
    """
    pairs_df, vote_files_df, personas_df = (
        read_raw(spark, panel_dir, name) for name in _PANEL_TABLES
    )
    votes_df, copies_df = run_concurrently(
        spark,
        lambda: materialize(load_votes(vote_files_df, output_dir)),
        partial(read_copies, spark, input_dir),
    )
    split = calibration.split_pairs(
        pairs_df, copies_df, predict_pair_winners(votes_df, personas_df, output_dir)
    )
    reweighted_df = materialize(
        calibration.reweight_personas(personas_df, votes_df, split)
    )
    panel_df = calibration.select_panel(reweighted_df)
    write_personas(panel_df, output_dir, "recalibrated_personas")

    predictions_df = stage_table(
        calibration.repredict_pairs(split.test, votes_df, panel_df),
        output_dir,
        "recalibrated_calls",
    )
    accuracy_df = materialize(calibration.prediction_accuracy(predictions_df))
    write_report(accuracy_df, output_dir, "recalibration")
    accuracy_exprs = {
        f"{row.panel}_accuracy": f"double({literal(row.accuracy)})"
        for row in accuracy_df.collect()
    }
    result_cols = aliased_columns(
        new_weight="double(new_weight)", test_pairs=f"{split.n_test}L", **accuracy_exprs
    )
    return reweighted_df.select(
        *aliased_columns(persona_id="id"), *calibration.VOTE_COUNT_COLUMNS, *result_cols
    )
