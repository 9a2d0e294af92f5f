"""Queries that score and rank new drafts."""

from pyspark.sql import DataFrame, SparkSession

from adprism.functions.sql import aliased_columns
from adprism.jobs import scoring
from adprism.jobs.ranking import fit_and_save
from adprism.operators import panel, segments
from adprism.operators.buyers import buyer_totals
from adprism.operators.copy_text import with_scoring_attributes
from adprism.plans.dataset import Dataset
from adprism.sources.files import write_personas
from adprism.workspace import materialize, new_run_folder


def draft_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven attributes used in persona scoring from each draft."""
    drafts = Dataset(spark, data_dir).raw("copy_drafts").select("draft_id", "copy")
    return with_scoring_attributes(drafts, "copy").drop("copy").distinct()


def persona_draft_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the appeal score for each draft and persona."""
    dataset = Dataset(spark, data_dir)
    return panel.compute_persona_appeals(
        panel.submitted_drafts(dataset.raw("copy_drafts")), dataset.raw("personas")
    )


def rank_drafts_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drafts in each group by panel appeal alone, with a verdict for each score gap."""
    dataset = Dataset(spark, data_dir)
    scored_drafts = panel.score_drafts(
        dataset.raw("copy_drafts"), dataset.raw("personas")
    ).drop("best_segment")
    return panel.rank_drafts(scored_drafts).drop("position")


def score_drafts_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each draft's CTR percentile with a ranker trained on the full history."""
    model_dir = new_run_folder(spark)
    fit_and_save(materialize(Dataset(spark, data_dir).copies), model_dir)
    return scoring.score_drafts_with_model(spark, data_dir, model_dir)


def judge_copy_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drafts in each group by combined panel and ranker score, with a verdict for each score gap."""
    dataset = Dataset(spark, data_dir)
    run_dir = new_run_folder(spark)
    personas_path = write_personas(dataset.raw("personas"), run_dir)
    fit_and_save(materialize(dataset.copies), f"{run_dir}/ranker")
    return scoring.judge_copy_drafts(
        spark, data_dir, personas_path, f"{run_dir}/ranker", run_dir
    )


def score_drafts_with_measured_personas(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Score each draft with a panel of personas derived from the habit segments' orders."""
    dataset = Dataset(spark, data_dir)
    segmented = segments.with_habit_segment(buyer_totals(dataset.tagged_orders))
    buyers = materialize(segmented.select("user_id", "segment", "total_amount"))
    lift = segments.compute_creative_lift(
        dataset.tagged_orders, dataset.ads_with_copy, buyers
    )
    personas = materialize(segments.build_measured_personas(buyers, lift))
    write_personas(personas, new_run_folder(spark))
    scored_drafts = panel.score_drafts(dataset.raw("copy_drafts"), personas)
    best_segment = aliased_columns(best_segment="int(best_segment)")
    return scored_drafts.select(
        "draft_id", "group_id", "panel_users", "panel_revenue", *best_segment
    )


def pick_drafts_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best draft per group and audience segment, and report how decisive each selection is."""
    run_dir = new_run_folder(spark)
    personas_path = write_personas(Dataset(spark, data_dir).raw("personas"), run_dir)
    return scoring.pick_drafts_by_segment(spark, data_dir, personas_path, run_dir)
