"""Score texts with the persona panel and rank the drafts that were submitted together.

A persona's score depends only on which of the seven attributes a text has. The 128 possible combinations are
therefore scored once and looked up by bitmask, which avoids a cross join of texts and personas.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.aggregates import weighted_mean
from adprism.functions.numbers import round_ratio
from adprism.functions.sql import columns, case_when, literal, aliased_columns
from adprism.functions.text import has_text
from adprism.operators.copy_text import ATTRIBUTES, with_scoring_attributes
from adprism.operators.keys import salted_join
from adprism.operators.ordering import with_row_numbers
from adprism.settings import NO_VERDICT, SCORING_CUES, VERDICT_MARGINS
from adprism.workspace import materialize

# Steepness of the logistic curve that maps a persona's summed lifts to an appeal from 0 to 100.
APPEAL_SLOPE = 1.2

_N_ATTRIBUTE_COMBINATIONS = 2 ** len(ATTRIBUTES)
# The exact numerator and denominator of the user-weighted mean appeal.
_USER_WEIGHTED_SUMS = {
    "_points": "CAST(sum(weight_users * tenths) AS decimal(24, 12))",
    "_weight": "CAST(sum(weight_users) AS decimal(20, 12))",
}


def submitted_drafts(drafts: DataFrame) -> DataFrame:
    """Return the drafts that have text, deduplicated by `draft_id`."""
    return drafts.filter(has_text("copy")).dropDuplicates(["draft_id"])


def _with_attribute_bitmask(
    df: DataFrame, text_col: str, cues: Mapping[str, str]
) -> DataFrame:
    """Add the `combination` bitmask, in which bit N is set if the text has attribute N."""
    bitmask = " + ".join(
        f"if({attribute}, {2**bit}, 0)" for bit, attribute in enumerate(ATTRIBUTES)
    )
    return with_scoring_attributes(df, text_col, cues).select(
        *df.columns, *aliased_columns(combination=bitmask)
    )


def _build_appeal_lookup(personas: DataFrame) -> DataFrame:
    """Compute each persona's appeal for each combination, in integer tenths so that later arithmetic is exact."""
    total_lift = " + ".join(
        f"bit_get(combination, {bit}) * coalesce(creative_lifts[{literal(attribute)}], 0L)"
        for bit, attribute in enumerate(ATTRIBUTES)
    )
    combinations = personas.selectExpr(
        "*", f"explode(sequence(0, {_N_ATTRIBUTE_COMBINATIONS - 1})) AS combination"
    )
    appeal = f"100 / (1 + exp(-{literal(APPEAL_SLOPE)} * (({total_lift}) / 100)))"
    return combinations.withColumns(columns(tenths=f"int(rint(10 * ({appeal})))"))


def compute_persona_appeals(
    drafts: DataFrame,
    personas: DataFrame,
    cues: Mapping[str, str] = SCORING_CUES,
    **extra_cols: str,
) -> DataFrame:
    """Return one row per submitted draft and persona, with the `appeal` and its rank among the personas.

    `extra_cols` maps output names to additional persona columns to include.
    """
    appeal_lookup = _build_appeal_lookup(personas).select(
        "combination",
        *aliased_columns(persona_id="id", **extra_cols, appeal="tenths / 10"),
        *aliased_columns(
            appeal_rank="row_number() OVER (PARTITION BY combination ORDER BY tenths DESC, id)"
        ),
    )
    encoded_drafts = _with_attribute_bitmask(
        drafts.select("draft_id", "copy"), "copy", cues
    )
    n_lookup_rows = _N_ATTRIBUTE_COMBINATIONS * personas.count()
    appeals = salted_join(
        encoded_drafts,
        appeal_lookup,
        ["combination"],
        spread_by="draft_id",
        how="inner",
        table_rows=n_lookup_rows,
    )
    return appeals.drop("combination", "copy")


def with_panel_scores(
    df: DataFrame,
    text_col: str,
    personas: DataFrame,
    model_score: str | None = None,
    cues: Mapping[str, str] = SCORING_CUES,
) -> DataFrame:
    """Add the panel's weighted mean appeals, the segment of the highest-scoring persona, and `combined`.

    `combined` is `panel_users`, averaged with the `model_score` column where that is given and not
    null, and rounded exactly to one decimal. Also supports streaming DataFrames.
    """
    return _score_attribute_bitmasks(
        _with_attribute_bitmask(df, text_col, cues), personas, model_score
    ).drop("combination")


def _score_attribute_bitmasks(
    df: DataFrame, personas: DataFrame, model_score: str | None = None
) -> DataFrame:
    score_lookup = (
        _build_appeal_lookup(personas)
        .groupBy("combination")
        .agg(
            *aliased_columns(
                panel_users=weighted_mean("tenths", "weight_users", divisor=10),
                panel_revenue=weighted_mean("tenths", "weight_revenue", divisor=10),
                best_segment="min_by(segment, struct(-tenths, id))",
                **_USER_WEIGHTED_SUMS,
            )
        )
    )
    score_tenths = round_ratio("_points", "_weight")
    if model_score is not None:
        blended = round_ratio(
            f"_points + _weight * int(rint(10 * {model_score}))", "2 * _weight"
        )
        score_tenths = f"coalesce({blended}, {score_tenths})"
    # Safe to broadcast: one row per combination, regardless of panel size.
    scored = df.join(F.broadcast(score_lookup), "combination", "left")
    combined = aliased_columns(combined=f"{score_tenths} / 10")
    return scored.select(
        *df.columns, "panel_users", "panel_revenue", "best_segment", *combined
    )


def score_drafts(drafts: DataFrame, personas: DataFrame) -> DataFrame:
    """Compute panel scores for each draft that has text. Deduplication runs last to avoid shuffling the text."""
    texts = drafts.filter(has_text("copy")).select(
        "draft_id", "group_id", "position", "label", "copy"
    )
    return (
        with_panel_scores(texts, "copy", personas)
        .drop("copy")
        .dropDuplicates(["draft_id"])
    )


def rank_drafts(
    scored: DataFrame, verdict_margins: Mapping[str, float] = VERDICT_MARGINS
) -> DataFrame:
    """Rank each group's drafts by `combined` and assign a verdict based on each draft's margin over the next.

    Unlabelled drafts are named 'Copy A' to 'Copy Z' by their position in the submission.
    """
    order = [F.desc_nulls_last("combined"), "position", "draft_id"]
    ranked = with_row_numbers(scored, ["group_id"], order, name="place")
    next_draft_cols = aliased_columns(
        place="place - 1", next_draft_id="draft_id", next_combined="combined"
    )
    next_drafts = ranked.select("group_id", *next_draft_cols)
    gap = "rint(10 * (combined - next_combined)) / 10"
    verdicts_by_margin = sorted(verdict_margins, key=verdict_margins.get, reverse=True)
    verdict_cases = [
        (f"{gap} >= {verdict_margins[verdict]}", verdict)
        for verdict in verdicts_by_margin
    ]
    with_verdicts = ranked.join(next_drafts, ["group_id", "place"], "left").select(
        *scored.columns,
        *aliased_columns(draft_rank="int(place)"),
        "next_draft_id",
        *aliased_columns(
            gap=gap,
            verdict=case_when([*verdict_cases, (f"{gap} IS NOT NULL", NO_VERDICT)]),
        ),
    )
    default_label = "if(position BETWEEN 0 AND 25, concat('Copy ', char(ascii('A') + position)), NULL)"
    return with_verdicts.withColumns(columns(label=f"coalesce(label, {default_label})"))


def get_top_draft_per_group(scored: DataFrame) -> DataFrame:
    """Return each group's size and the draft that `rank_drafts` would rank first. Supports batch and streaming input."""
    return scored.groupBy("group_id").agg(
        *aliased_columns(
            drafts="count(*)",
            best_draft_id="min_by(draft_id, struct(combined IS NULL, -combined, position, draft_id))",
            best_score="max(combined)",
        )
    )


def get_top_draft_per_segment(
    drafts: DataFrame, personas: DataFrame, cues: Mapping[str, str] = SCORING_CUES
) -> DataFrame:
    """Return the draft with the highest weighted appeal for each group of submitted drafts and each segment.

    `gap` and `verdict` compare it with the runner-up, `top_persona` is the segment's persona that scores it highest, and
    `differs` is true if the whole panel prefers another draft. Segments with zero weight are omitted.
    """
    segment_sums = (
        _build_appeal_lookup(personas)
        .groupBy("combination", "segment")
        .agg(
            *aliased_columns(
                **_USER_WEIGHTED_SUMS, top_persona="min_by(name, struct(-tenths, id))"
            )
        )
    )
    appeal = aliased_columns(combined=f"{round_ratio('_points', '_weight')} / 10")
    segment_lookup = segment_sums.filter("_weight <> 0").select(
        "combination", "segment", "top_persona", *appeal
    )

    texts = drafts.select("draft_id", "group_id", "position", "copy")
    encoded_drafts = materialize(
        _with_attribute_bitmask(texts, "copy", cues).drop("copy")
    )
    panel_top_drafts = get_top_draft_per_group(
        _score_attribute_bitmasks(encoded_drafts, personas)
    ).withColumnRenamed("best_draft_id", "panel_pick")
    max_lookup_rows = _N_ATTRIBUTE_COMBINATIONS * personas.count()
    segment_scores = salted_join(
        encoded_drafts,
        segment_lookup,
        ["combination"],
        spread_by="draft_id",
        how="inner",
        table_rows=max_lookup_rows,
    )

    ranked = rank_drafts(
        segment_scores.withColumns(
            columns(group_id="struct(group_id, segment)", label="string(NULL)")
        )
    )
    top_drafts = (
        ranked.filter("draft_rank = 1")
        .withColumns(columns(group_id="group_id.group_id"))
        .join(panel_top_drafts, "group_id")
    )
    top_draft_cols = aliased_columns(best_draft_id="draft_id", appeal="combined")
    differs = aliased_columns(differs="draft_id <> panel_pick")
    return top_drafts.select(
        "group_id",
        "segment",
        "drafts",
        *top_draft_cols,
        "gap",
        "verdict",
        "top_persona",
        *differs,
    )
