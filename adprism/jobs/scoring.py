"""Batch scoring of new drafts with the persona panel and the saved ranker."""

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.models.ranker import CopyRanker, with_model_percentile
from adprism.operators import panel
from adprism.operators.copy_text import with_scoring_attributes
from adprism.sources.files import read_personas
from adprism.sources.tables import read_raw, stage_table
from adprism.workspace import materialize

_VERDICT_COLUMNS = (
    *("draft_id", "group_id", "label", "panel_users", "panel_revenue"),
    *("ml_percentile", "combined", "draft_rank", "gap", "verdict"),
)


def score_drafts_with_model(
    spark: SparkSession, drafts_dir: str, model_dir: str
) -> DataFrame:
    """Predict the CTR percentile of every draft in `copy_drafts`. Predictions are null if no ranker has been saved."""
    drafts_df = materialize(
        panel.submitted_drafts(read_raw(spark, drafts_dir, "copy_drafts"))
    )
    predicted_df = with_model_percentile(drafts_df, CopyRanker.load(spark, model_dir))
    return predicted_df.select("draft_id", "offering_type", "ml_percentile")


def judge_copy_drafts(
    spark: SparkSession,
    drafts_dir: str,
    personas_path: str,
    model_dir: str,
    output_dir: str,
) -> DataFrame:
    """Rank `copy_drafts` within each group and flag decisive score gaps. Uses only the panel if no ranker is saved.

    Writes `draft_verdicts`, along with the explanation tables `draft_attributes` and `draft_appeals`.
    """
    drafts_df = materialize(
        panel.submitted_drafts(read_raw(spark, drafts_dir, "copy_drafts"))
    )
    personas_df = read_personas(spark, personas_path)

    def stage_verdicts() -> DataFrame:
        predicted_df = with_model_percentile(
            drafts_df, CopyRanker.load(spark, model_dir)
        )
        combined_df = panel.with_panel_scores(
            predicted_df, "copy", personas_df, model_score="ml_percentile"
        )
        scored_df = materialize(combined_df.drop("copy"))
        return stage_table(
            panel.rank_drafts(scored_df).select(*_VERDICT_COLUMNS),
            output_dir,
            "draft_verdicts",
        )

    def stage_explanations() -> None:
        texts_df = drafts_df.select("draft_id", "copy")
        stage_table(
            with_scoring_attributes(texts_df, "copy").drop("copy"),
            output_dir,
            "draft_attributes",
        )
        _stage_appeals(drafts_df, personas_df, output_dir)

    verdicts_df, _ = run_concurrently(spark, stage_verdicts, stage_explanations)
    return verdicts_df


def pick_drafts_by_segment(
    spark: SparkSession, drafts_dir: str, personas_path: str, output_dir: str
) -> DataFrame:
    """Select the top draft in `copy_drafts` per group and audience segment, and write `segment_picks`.

    The underlying appeal scores are written to `draft_appeals`.
    """
    drafts_df = materialize(
        panel.submitted_drafts(read_raw(spark, drafts_dir, "copy_drafts"))
    )
    personas_df = read_personas(spark, personas_path)
    top_drafts_df, _ = run_concurrently(
        spark,
        lambda: stage_table(
            panel.get_top_draft_per_segment(drafts_df, personas_df),
            output_dir,
            "segment_picks",
        ),
        lambda: _stage_appeals(drafts_df, personas_df, output_dir),
    )
    return top_drafts_df


def _stage_appeals(
    drafts_df: DataFrame, personas_df: DataFrame, output_dir: str
) -> None:
    appeals_df = panel.compute_persona_appeals(
        drafts_df, personas_df, persona_name="name", persona_segment="segment"
    )
    stage_table(appeals_df, output_dir, "draft_appeals")
