"""Sample pairs of copies for blind comparison and derive their ground truth from historical CTR.

Two copies are a candidate pair when they sell the same offering and their CTRs differ by a minimum fraction of the
larger one. The number of candidates is quadratic in the copies, so they are counted and sampled but never enumerated:
in CTR order, a copy's lower-ranked partners are a prefix of its offering's copies.
"""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.numbers import max_below_margin
from adprism.functions.sql import array, columns, aliased_columns
from adprism.functions.text import digest
from adprism.operators.keys import salted_join
from adprism.operators.ordering import with_report_rank, running_totals
from adprism.operators.votes import winning_side_expr
from adprism.settings import CLEAR_GAP

SIDES = ("a", "b")

# The pair count overflows a bigint at about four billion copies.
_PAIR_COUNT_TYPE = "decimal(28, 0)"


def count_candidate_partners(
    copies: DataFrame, min_gap: float = CLEAR_GAP
) -> DataFrame:
    """Count each copy's candidate `partners` and how many of them it `beats`.

    `place` is the copy's 1-based position within its offering in CTR order, and its `earlier_partners` are
    the copies at positions 1 to that count. A copy without a positive CTR is a partner of every other copy.
    """
    # Sweep line over CTR: each copy emits an event for itself and a probe event that counts the copies it beats.
    # `turn` breaks ties: a probe sorts after the copies at the same CTR only if it beats them.
    copy_event = "struct(ctr AS spot, 0 AS turn)"
    max_beaten_ctr = max_below_margin("ctr", min_gap, floor=0.0)
    probe_event = f"struct(if(ctr > 0, {max_beaten_ctr}, ctr) AS spot, if(ctr > 0, 1, -1) AS turn)"
    events = copies.selectExpr(
        "copy_id", "offering_type", "ctr", f"inline(array({copy_event}, {probe_event}))"
    )
    running_counts = running_totals(
        events,
        ["offering_type"],
        ["spot", "turn", "copy_id"],
        {"copies": "int(turn = 0)", "probes": "int(turn = 1)"},
    )
    counts = running_counts.groupBy("copy_id", "offering_type", "ctr").agg(
        *aliased_columns(
            place="max(copies) FILTER (WHERE turn = 0)",
            beats="max(copies) FILTER (WHERE turn <> 0)",
            beaten_by="max(probes_overall - probes) FILTER (WHERE turn = 0)",
            others="max(copies_overall) - 1",
        )
    )
    partner_cols = aliased_columns(
        partners="if(ctr > 0, beats + beaten_by, others)",
        earlier_partners="if(ctr > 0, beats, place - 1)",
    )
    return counts.select(
        "copy_id", "offering_type", "ctr", "beats", "place", *partner_cols
    )


def count_candidates(partners: DataFrame) -> int:
    """Return the total number of candidate pairs from the output of `count_candidate_partners`."""
    return int(
        partners.agg(
            F.expr(f"coalesce(sum(CAST(earlier_partners AS {_PAIR_COUNT_TYPE})), 0)")
        ).first()[0]
    )


def _sample_pair_indices(population: int, count: int, seed: int) -> dict[int, bool]:
    """Uniformly sample distinct indices below `population`, mapping each to a random boolean for side assignment."""
    rng = random.Random(seed)
    samples: dict[int, bool] = {}
    while len(samples) < min(count, population):
        samples.setdefault(rng.randrange(population), rng.random() < 0.5)
    return samples


def sample_pairs(
    copies: DataFrame,
    partners: DataFrame,
    n_candidates: int,
    count: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Sample candidate pairs uniformly without replacement, returning `pair_id` and the copies as structs `a` and `b`.

    A running total over the copies assigns every candidate pair an index, and only the sampled indices are
    resolved to copies.
    """
    samples = _sample_pair_indices(n_candidates, count, seed)
    sample_structs = array(
        f"struct({index}BD, {is_side_a})" for index, is_side_a in samples.items()
    )
    sample_array = f"CAST({sample_structs} AS array<struct<number: {_PAIR_COUNT_TYPE}, heads: boolean>>)"
    indexed = running_totals(
        partners,
        [],
        ["copy_id"],
        {"through": f"CAST(earlier_partners AS {_PAIR_COUNT_TYPE})"},
    )
    sampled = indexed.withColumns(
        columns(start="through - earlier_partners")
    ).selectExpr(
        "offering_type",
        "place",
        "start",
        f"inline(filter({sample_array}, t -> t.number >= start AND t.number < through))",
    )
    anchor_side = "struct(place AS at, heads AS is_a)"
    partner_side = "struct(bigint(number - start) + 1 AS at, NOT heads AS is_a)"
    both_sides = array([anchor_side, partner_side])
    side_positions = sampled.selectExpr(
        "number", "offering_type", f"inline({both_sides})"
    ).select(
        "number", "is_a", *aliased_columns(seat="struct(offering_type, at AS place)")
    )

    # Both broadcast tables are small: two rows per sampled pair.
    side_ids = partners.select(
        "copy_id", *aliased_columns(seat="struct(offering_type, place)")
    ).join(F.broadcast(side_positions), "seat")
    side_copies = copies.selectExpr("copy_id", "struct(*) AS copy").join(
        F.broadcast(side_ids), "copy_id"
    )
    pairs = side_copies.groupBy("number").agg(
        *aliased_columns(a="max_by(copy, is_a)", b="min_by(copy, is_a)")
    )
    text_order = [
        F.expr(f"{func}(a.copy_key, b.copy_key)") for func in ("least", "greatest")
    ]
    return with_report_rank(pairs, "place", *text_order).select(
        *aliased_columns(pair_id="format_string('pair_%02d', place - 1)"), *SIDES
    )


def blind_pairs(pairs: DataFrame) -> DataFrame:
    """Project sampled pairs to the `panel_pairs` schema, keeping texts and labels but hiding outcomes from the panel."""
    side_exprs = {
        f"side_{s}": f"struct({s}.copy_key AS copy, coalesce({s}.title, '') AS title, {s}.language, {s}.fmt AS format)"
        for s in SIDES
    }
    return pairs.select(
        "pair_id", *aliased_columns(offering_type="a.offering_type", **side_exprs)
    )


def pair_outcomes(pairs: DataFrame) -> DataFrame:
    """Return the winner, CTRs and impressions of pairs whose copies are the structs `a` and `b`."""
    return pairs.select(
        "pair_id",
        *aliased_columns(
            winner=winning_side_expr("a.ctr > b.ctr"), ctr_a="a.ctr", ctr_b="b.ctr"
        ),
        *aliased_columns(impr_a="a.impressions", impr_b="b.impressions"),
    )


def join_pair_copies(
    issued_pairs: DataFrame, copies: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the issued pairs whose texts both match `copies`, with the copies' `value_cols` as structs `a` and `b`."""
    text_hashes = array(digest(f"side_{s}.copy") for s in SIDES)
    sides = issued_pairs.selectExpr(
        "pair_id", f"posexplode({text_hashes}) AS (side, text)"
    )
    copy_lookup = copies.select(
        *aliased_columns(text=digest("copy_key")), F.struct(*value_cols).alias("copy")
    )
    matched = salted_join(
        sides, copy_lookup, ["text"], spread_by="pair_id", how="inner"
    ).groupBy("pair_id")
    pairs = matched.agg(
        *aliased_columns(
            found="count(*)", a="min_by(copy, side)", b="max_by(copy, side)"
        )
    )
    return pairs.filter("found = 2").drop("found")


def pair_ground_truth(issued_pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Return which side of each issued pair had the higher CTR. Pairs with an unmatched text are dropped."""
    return pair_outcomes(join_pair_copies(issued_pairs, copies, ["ctr", "impressions"]))
