"""Win rates within each offering type. Products differ so much that comparing across types inflates any score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.numbers import ratio
from adprism.functions.sql import array, columns, aliased_columns
from adprism.operators import evaluation
from adprism.operators.copies import TARGETS
from adprism.operators.keys import fill_missing_groups
from adprism.operators.ordering import with_row_numbers


def win_rates_by_offering(copies: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Compute the `pairwise_win_rate` of each SCORER_score column of the stored copies, per target and offering type.

    `size_rank` ranks the types by descending size, with null treated as its own type. Rank 0 is the total row.
    A scorer with missing scores has null wins.
    """
    keyed_copies = copies.withColumns(columns(offering="struct(offering_type)"))
    score_structs = array(
        f"struct('{target}' AS target, '{name}' AS scorer, coalesce({name}_score, 0) AS score, {target} AS actual)"
        for target in TARGETS
        for name in scorers
    )
    scored = keyed_copies.selectExpr("offering", f"inline({score_structs})")
    ranked = evaluation.rank_scores(scored, ["target", "offering", "scorer"])
    win_aggs = {
        f"{name}_wins": f"max(wins) FILTER (WHERE scorer = '{name}')"
        for name in scorers
    }
    win_counts = (
        evaluation.pairwise_win_rate(ranked)
        .groupBy("target", "offering")
        .agg(*aliased_columns(pairs="max(pairs)", **win_aggs))
    )

    has_scores = {
        f"has_{name}": f"bool_and({name}_score IS NOT NULL)" for name in scorers
    }
    sizes = keyed_copies.groupBy("offering", "offering_type").agg(
        *aliased_columns(copies="count(*)", **has_scores)
    )
    masked_wins = columns(
        **{f"{name}_wins": f"if(has_{name}, {name}_wins, NULL)" for name in scorers}
    )
    size_order = [F.desc("copies"), F.asc_nulls_last("offering_type")]
    per_type = with_row_numbers(
        win_counts.join(sizes, "offering").withColumns(masked_wins),
        ["target"],
        size_order,
        "place",
    )

    count_cols = ["copies", "pairs", *win_aggs]
    totals = fill_missing_groups(
        per_type.groupBy("target").agg(
            *aliased_columns(**{c: f"sum({c})" for c in count_cols})
        ),
        target=TARGETS,
    )
    overall = totals.select(
        "target",
        *aliased_columns(
            place="0L", **{c: f"if(copies IS NULL, 0, {c})" for c in count_cols}
        ),
    )
    metric_exprs = {}
    for name in scorers:
        metric_exprs |= {
            f"{name}_wins": f"{name}_wins",
            f"{name}_win_rate": ratio(f"{name}_wins", "pairs"),
        }
    report = per_type.unionByName(overall, allowMissingColumns=True)
    return report.select(
        "target",
        *aliased_columns(size_rank="int(place)"),
        "offering_type",
        "copies",
        "pairs",
        *aliased_columns(**metric_exprs),
    )
