"""Reweight the persona panel by its accuracy on earlier pairs, and evaluate the new weights on later pairs.

For independent voters, a majority vote weighted by the log-odds of being correct is optimal (Nitzan and Paroush, 1982).
"""

from statistics import NormalDist

from pyspark.sql import DataFrame

from adprism.functions.numbers import clip, ratio
from adprism.functions.sql import array, columns, literal, aliased_columns
from adprism.operators.copies import TemporalSplit, temporal_split
from adprism.operators.pairs import join_pair_copies
from adprism.operators.votes import compute_panel_predictions, winning_side_expr
from adprism.workspace import materialize

VOTE_COUNT_COLUMNS = ("train_votes", "train_correct", "test_votes", "test_correct")


def split_pairs(
    issued_pairs: DataFrame, copies: DataFrame, predictions: DataFrame
) -> TemporalSplit:
    """Add `winner` and `old_call` to the predicted pairs, and split them by the later `first_seen` of their two copies."""
    pair_copies = join_pair_copies(
        issued_pairs, copies.filter("first_seen IS NOT NULL"), ["ctr", "first_seen"]
    )
    outcome_cols = aliased_columns(
        first_seen="greatest(a.first_seen, b.first_seen)",
        winner=winning_side_expr("a.ctr > b.ctr"),
    )
    old_predictions = predictions.select(
        "pair_id", *aliased_columns(old_call="panel_users")
    )
    return temporal_split(
        materialize(
            pair_copies.select("pair_id", *outcome_cols).join(
                old_predictions, "pair_id"
            )
        )
    )


def reweight_personas(
    personas: DataFrame, votes: DataFrame, pairs: TemporalSplit
) -> DataFrame:
    """Add `VOTE_COUNT_COLUMNS` and `new_weight`, the log-odds of a correct vote on the training set, floored at 0.

    Laplace (add-one) smoothing keeps the weight finite for personas with few votes or no errors.
    """
    aggregates = {}
    for split in ("train", "test"):
        aggregates[f"{split}_votes"] = f"count_if(split = '{split}')"
        aggregates[f"{split}_correct"] = (
            f"count_if(split = '{split}' AND choice = winner)"
        )
    vote_counts = (
        votes.join(pairs.dated, "pair_id")
        .groupBy(*aliased_columns(id="persona_id"))
        .agg(*aliased_columns(**aggregates))
    )
    log_odds = "ln((train_correct + 1) / (train_votes - train_correct + 1))"
    weight = columns(new_weight=f"CAST(greatest({log_odds}, 0) AS decimal(9, 6))")
    return (
        personas.join(vote_counts, "id", "left")
        .fillna(0, list(VOTE_COUNT_COLUMNS))
        .withColumns(weight)
    )


def select_panel(reweighted_personas: DataFrame) -> DataFrame:
    """Keep the personas that performed better than chance, and set `weight_users` to their new weight."""
    return reweighted_personas.filter("new_weight > 0").withColumns(
        columns(weight_users="new_weight")
    )


def repredict_pairs(pairs: DataFrame, votes: DataFrame, panel: DataFrame) -> DataFrame:
    """Return each pair's `winner`, `old_call` and `new_call`, the prediction of `panel` ('B' if no member voted)."""
    new_predictions = compute_panel_predictions(votes, panel).select(
        "pair_id", "panel_users"
    )
    joined = pairs.join(new_predictions, "pair_id", "left")
    return joined.select(
        "pair_id",
        "winner",
        "old_call",
        *aliased_columns(new_call="coalesce(panel_users, 'B')"),
    )


def prediction_accuracy(predictions: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the accuracy of the 'old' and 'new' panels, with Wilson score interval bounds in `low` and `high`."""
    panels = array(
        f"struct('{panel}' AS panel, count(*) AS pairs, count_if({panel}_call = winner) AS correct)"
        for panel in ("old", "new")
    )
    counts = predictions.agg(*aliased_columns(panels=panels)).selectExpr(
        "inline(panels)"
    )
    z_squared = literal(NormalDist().inv_cdf((1 + confidence) / 2) ** 2)
    centre = f"(correct + {z_squared} / 2)"
    margin = f"sqrt({z_squared} * (accuracy * (pairs - correct) + {z_squared} / 4))"
    low, high = (
        clip(f"({centre} {sign} {margin}) / (pairs + {z_squared})", 0, 1)
        for sign in "-+"
    )
    return counts.withColumns(columns(accuracy=ratio("correct", "pairs"))).withColumns(
        columns(low=low, high=high)
    )
