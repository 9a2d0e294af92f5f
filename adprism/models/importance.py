"""Permutation importance: the drop in a ranker's Spearman correlation when a feature group is randomly permuted.

Each permutation joins two row numberings of the copies, one ordered by id and the other by a seeded hash. This gives
an exact, uniform permutation of all copies without loading them into a single task. Row numbers are computed on the
ids only, and the features are joined afterwards.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sampling import seeded_hash
from adprism.functions.sql import columns, literal, aliased_columns
from adprism.models.boosting import (
    Ensemble,
    predict_column,
    predict_with_swapped_features,
)
from adprism.models.copy_features import FEATURE_GROUPS
from adprism.operators import evaluation
from adprism.operators.keys import fill_missing_groups
from adprism.operators.ordering import with_report_rank, with_row_numbers
from adprism.workspace import materialize

_TRIAL_COLUMNS = ["feature_group", "shuffle"]
BASELINE_TRIAL = {"feature_group": "'none'", "shuffle": "0"}


def shuffled_scores(
    encoded_df: DataFrame,
    ensemble: Ensemble,
    feature_groups: Mapping[str, range],
    shuffles: int,
    seed: int,
) -> DataFrame:
    """Return each copy's `shuffled_score` per `feature_group` and `shuffle` (numbered from 1).

    `encoded_df` must be materialized and contain `copy_id`, `ctr` and `features`. Every output row also has the
    copy's unpermuted `score`, which is repeated as the baseline trial: shuffle 0 of group 'none'.
    """
    scored_df = materialize(
        encoded_df.select(
            "copy_id", "ctr", "features", predict_column(ensemble).alias("score")
        )
    )
    original_order_df = with_row_numbers(
        scored_df.select("copy_id"), [], ["copy_id"], "seat"
    )
    replicated_df = scored_df.selectExpr(
        "copy_id", f"explode(sequence(1, {shuffles})) AS shuffle"
    )
    hashed_df = replicated_df.withColumns(
        columns(lot=seeded_hash(seed, "shuffle", "copy_id"))
    )
    permuted_order_df = with_row_numbers(
        hashed_df, ["shuffle"], ["lot", "copy_id"], "seat"
    )
    donors_df = permuted_order_df.join(scored_df, "copy_id").select(
        "shuffle", "seat", *aliased_columns(dealt="features")
    )

    predictions_col = predict_with_swapped_features(
        ensemble, "features", "dealt", list(feature_groups.values())
    )
    trials_df = (
        original_order_df.join(scored_df, "copy_id")
        .join(donors_df, "seat")
        .withColumn("predictions", predictions_col)
    )
    exploded_df = trials_df.selectExpr(
        "*", "posexplode_outer(predictions) AS (place, shuffled_score)"
    )
    group_col = aliased_columns(feature_group=f"{literal(list(feature_groups))}[place]")
    rescored_df = exploded_df.select(
        "copy_id", "ctr", "score", *group_col, "shuffle", "shuffled_score"
    )
    return scored_df.select(
        "copy_id",
        "ctr",
        "score",
        *aliased_columns(**BASELINE_TRIAL, shuffled_score="score"),
    ).union(rescored_df)


def permutation_importance(scores_df: DataFrame) -> DataFrame:
    """Return the baseline `spearman` and its drop per feature group, given materialized `shuffled_scores` output.

    A permutation that makes all scores equal counts as zero correlation. Drops are null if the baseline is undefined.
    """
    trials_df = scores_df.filter("score IS NOT NULL").select(
        *_TRIAL_COLUMNS, *aliased_columns(score="shuffled_score", actual="ctr")
    )
    correlations_df = materialize(
        evaluation.spearman(
            evaluation.rank_scores(
                trials_df, _TRIAL_COLUMNS, results_as_in="shuffle = 0"
            )
        )
    )
    baseline_expr = f"double({literal(correlations_df.filter('shuffle = 0').agg(F.max('spearman')).first()[0])})"

    change_flags_df = (
        scores_df.filter("shuffle > 0")
        .groupBy(*_TRIAL_COLUMNS)
        .agg(*aliased_columns(moved="bool_or(shuffled_score <> score)"))
    )
    drop_expr = f"if(moved, {baseline_expr} - coalesce(spearman, 0), {baseline_expr} - {baseline_expr})"
    drops_df = (
        change_flags_df.join(correlations_df, _TRIAL_COLUMNS)
        .groupBy("feature_group")
        .agg(
            *aliased_columns(
                mean_drop=f"avg({drop_expr})", std_drop=f"stddev_samp({drop_expr})"
            )
        )
    )
    all_groups_df = fill_missing_groups(drops_df, feature_group=FEATURE_GROUPS)
    report_df = all_groups_df.select(
        "feature_group",
        *aliased_columns(spearman=baseline_expr),
        "mean_drop",
        "std_drop",
    )
    return with_report_rank(
        report_df, "importance_rank", F.desc_nulls_last("mean_drop"), "feature_group"
    )
