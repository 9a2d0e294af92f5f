"""Jobs that backtest and train the copy ranker and sample blind pairs for the panel. All read `ads_with_copy`."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adprism.concurrency import run_concurrently
from adprism.functions.sampling import seeded_uniform
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.models.ranker import MIN_COPIES, CopyRanker, RankerSpec, holdout_scores
from adprism.operators import evaluation, pairs
from adprism.operators.copies import (
    TARGETS,
    rollup_copies,
    temporal_split,
    with_percentile_labels,
)
from adprism.operators.keys import fill_missing_groups
from adprism.sources.tables import (
    next_version_name,
    read_staged,
    stage_table,
    write_figures,
    write_json_lines,
)
from adprism.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

# Maps each backtest model to whether it uses text n-gram features. Random scores are the baseline.
_USES_TEXT_BY_MODEL = {"metadata": False, "metadata_text": True}
BACKTEST_MODELS = (*_USES_TEXT_BY_MODEL, "random")


def read_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the staged `ads_with_copy` into the copy table, materialized so it is computed only once."""
    return materialize_as_parquet(
        rollup_copies(read_staged(spark, input_dir, "ads_with_copy"))
    )


def backtest_copy_ranker(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Train on the earlier copies and evaluate CTR and ROAS ranking quality on the later ones.

    Per-copy test scores are written to `backtest_scores`, and the resulting metrics to `backtest_metrics`.
    """
    split = temporal_split(read_copies(spark, input_dir))
    ranker_specs = {
        f"{target}_{model}": RankerSpec(target, uses_text)
        for target in TARGETS
        for model, uses_text in _USES_TEXT_BY_MODEL.items()
    }
    baseline_exprs = {
        f"{target}_random": seeded_uniform(seed, literal(target), "copy_id")
        for target in TARGETS
    }
    score_structs = array(
        f"struct('{target}' AS target, '{model}' AS model, {target}_{model} AS score, {target} AS actual)"
        for target in TARGETS
        for model in BACKTEST_MODELS
    )
    wide_df = holdout_scores(split, ranker_specs, seed=seed).withColumns(
        columns(**baseline_exprs)
    )
    scores_df = stage_table(
        wide_df.selectExpr("copy_id", f"inline({score_structs})"),
        output_dir,
        "backtest_scores",
    )

    group_cols = ["target", "model"]
    eval_df = (
        scores_df
        if min(split.n_train, split.n_test) >= MIN_COPIES
        else scores_df.filter("false")
    )
    metrics_df = fill_missing_groups(
        _evaluate(eval_df, group_cols), target=TARGETS, model=BACKTEST_MODELS
    )
    split_cols = aliased_columns(
        cutoff=f"date({literal(split.cutoff)})",
        n_train=f"{split.n_train}L",
        n_test=f"{split.n_test}L",
    )
    report_df = metrics_df.select(
        *group_cols, *split_cols, "spearman", "win_rate", "top_quartile_precision"
    )
    return stage_table(report_df, output_dir, "backtest_metrics")


def _evaluate(scores_df: DataFrame, group_cols: list[str]) -> DataFrame:
    ranked = evaluation.rank_scores(scores_df, group_cols)
    correlations_df, win_rates_df, precisions_df = run_concurrently(
        scores_df.sparkSession,
        lambda: materialize(evaluation.spearman(ranked)),
        lambda: evaluation.pairwise_win_rate(ranked),
        lambda: materialize(evaluation.top_quartile_precision(ranked)),
    )
    return correlations_df.join(win_rates_df, group_cols).join(
        precisions_df, group_cols
    )


def fit_and_save(copies_df: DataFrame, model_dir: str, seed: int = 0) -> int:
    """Fit and save a ranker if there are at least `MIN_COPIES` copies, and return the number of copies."""
    n_copies = copies_df.count()
    if n_copies >= MIN_COPIES:
        CopyRanker.fit(copies_df, n_copies, seed=seed).save(
            copies_df.sparkSession, model_dir
        )
    else:
        logger.warning(
            "no ranker saved: only %d copies clear the exposure bar", n_copies
        )
    return n_copies


def train_copy_ranker(
    spark: SparkSession, input_dir: str, model_dir: str, seed: int = 0
) -> DataFrame:
    """Fit and save the CTR ranker on the full history. Return each copy's label and the reloaded model's score."""
    copies_df = read_copies(spark, input_dir)
    n_copies = fit_and_save(copies_df, model_dir, seed)
    if n_copies >= MIN_COPIES:
        scored_df = CopyRanker.load(spark, model_dir).score(copies_df, n_copies)
    else:
        scored_df = copies_df.withColumns(columns(score="double(NULL)"))
    labels_df = with_percentile_labels(copies_df.select("copy_id", "ctr"), "ctr")
    return labels_df.join(scored_df.select("copy_id", "score"), "copy_id").select(
        "copy_id", *aliased_columns(n_copies=f"{n_copies}L", label="ctr_label"), "score"
    )


def export_blind_pairs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    count: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Sample holdout copy pairs for a blind test, writing the blinded pairs and their outcomes to separate files.

    Both files share a new version, so the outcomes of pairs still awaiting panel votes are preserved. Outcomes are
    written first, so a completed version of the pairs always has matching outcomes.
    """
    split = temporal_split(read_copies(spark, input_dir))
    partner_counts_df = materialize(pairs.count_candidate_partners(split.test))
    n_candidates = pairs.count_candidates(partner_counts_df)
    sampled_df = materialize(
        pairs.sample_pairs(split.test, partner_counts_df, n_candidates, count, seed)
    )
    outcomes_df = pairs.pair_outcomes(sampled_df).withColumns(
        columns(ctr_a="bround(ctr_a, 5)", ctr_b="bround(ctr_b, 5)")
    )
    version = next_version_name(spark, f"{output_dir}/pair_outcomes.json")
    ground_truth_df = write_json_lines(
        outcomes_df, output_dir, "pair_outcomes", version
    )
    blind_pairs_df, _ = run_concurrently(
        spark,
        partial(
            write_json_lines,
            pairs.blind_pairs(sampled_df),
            output_dir,
            "blind_pairs",
            version,
        ),
        partial(
            write_figures,
            spark,
            output_dir,
            "blind_pairs",
            test_copies=split.n_test,
            candidates=n_candidates,
        ),
    )
    fields = ("copy", "title", "language", "format")
    flattened_cols = {
        f"{field}_{side}": f"side_{side}.{field}"
        for side in pairs.SIDES
        for field in fields
    }
    return blind_pairs_df.select(
        "pair_id", "offering_type", *aliased_columns(**flattened_cols)
    ).join(ground_truth_df, "pair_id")
