"""Panel scoring and voting tests. All personas, drafts and votes are synthetic."""

import json
from decimal import Decimal

import pytest

from adprism.jobs.validation import predict_pair_winners, load_votes
from adprism.operators import panel, validation
from adprism.operators.votes import PANEL_METHODS
from tests.support import collect_by_key, raw_table, read_report, table


def make_personas_df(spark, *weights_and_lifts):
    rows = [
        {
            "id": f"p{n}",
            "weight_users": Decimal(weight),
            "weight_revenue": Decimal(weight),
            "creative_lifts": lifts,
        }
        for n, (weight, lifts) in enumerate(weights_and_lifts)
    ]
    return raw_table(spark, "personas", *rows)


def make_vote_files_df(spark, **records_by_file):
    rows = [
        {"file_name": name, "content": json.dumps(records)}
        for name, records in records_by_file.items()
    ]
    return raw_table(spark, "panel_vote_files", *rows)


def test_appeal_is_logistic_function_of_matched_lifts(spark):
    personas_df = make_personas_df(
        spark,
        ("1", {"urgency": -50}),
        ("1", {"urgency": 60, "price_mention": 40}),
        ("1", None),
    )
    appeals_df = panel.compute_persona_appeals(
        table(spark, "draft_id int, copy string", [(1, "Hurry, ₹51")]), personas_df
    )
    assert collect_by_key(appeals_df, "persona_id", "appeal", "appeal_rank") == {
        "p0": (35.4, 3),
        "p1": (76.9, 1),
        "p2": (50.0, 2),
    }


def test_combined_scores_round_half_to_even(spark):
    personas_df = make_personas_df(spark, ("0.3", {"urgency": 100}), ("0.3", {}))
    cases = [
        (0, "hurry", None),
        (1, "plain", 50.1),
        (2, "plain", 50.3),
        (3, "hurry", 10.0),
    ]
    texts_df = table(spark, "id int, copy string, model double", cases)
    scores = collect_by_key(
        panel.with_panel_scores(texts_df, "copy", personas_df, "model"),
        "id",
        "panel_users",
        "combined",
    )
    assert [scores[case][1] for case in range(4)] == [63.4, 50.0, 50.2, 36.7]
    assert scores[0][0] == 63.45


def test_zero_weight_panel_gives_null_scores(spark):
    scored_df = panel.with_panel_scores(
        table(spark, "copy string", [["x"]]), "copy", make_personas_df(spark, ("0", {}))
    )
    assert collect_by_key(scored_df, "copy", "panel_users", "combined") == {
        "x": (None, None)
    }


@pytest.mark.usefixtures("as_if_large")
def test_verdicts_compare_adjacent_drafts_in_exact_tenths(spark):
    scores = [None, 29.3, 32.3, 40.3, 29.3]
    rows = [
        ("g", 10 + position, position, None, score)
        for position, score in enumerate(scores)
    ]
    drafts_df = table(
        spark,
        "group_id string, draft_id bigint, position int, label string, combined double",
        rows,
    )
    assert collect_by_key(
        panel.rank_drafts(drafts_df),
        "draft_rank",
        "label",
        "next_draft_id",
        "gap",
        "verdict",
    ) == {
        1: ("Copy D", 12, 8.0, "clear"),
        2: ("Copy C", 11, 3.0, "lean"),
        3: ("Copy B", 14, 0.0, "too close to call"),
        4: ("Copy E", 10, None, None),
        5: ("Copy A", None, None, None),
    }


def test_last_record_in_lexicographic_file_order_fully_replaces_earlier_records(
    spark, folder
):
    files_df = make_vote_files_df(
        spark,
        votes_10=[
            {"pair_id": "x", "votes": {"p0": {"choice": "A"}}},
            {"pair_id": "y", "votes": {"p0": {}}},
        ],
        votes_2=[
            {"pair_id": "x", "votes": {"p1": {"choice": "B", "conf": "sure"}}},
            {"pair_id": "y"},
            {"votes": {}},
        ],
    )
    assert [tuple(vote) for vote in load_votes(files_df, folder).collect()] == [
        ("x", "p1", "B", None, "votes_2")
    ]
    assert spark.read.json(f"{folder}/rejected/vote_records.json").first().position == 2


def test_duplicate_voter_key_keeps_last_vote(spark, folder):
    content = (
        '[{"pair_id": "x", "votes": {"p0": {"choice": "A"}, "p0": {"choice": "B"}}}]'
    )
    files_df = raw_table(
        spark, "panel_vote_files", {"file_name": "f", "content": content}
    )
    assert collect_by_key(load_votes(files_df, folder), "persona_id", "choice") == {
        "p0": "B"
    }


def test_ties_resolve_to_b_and_unknown_voters_are_excluded(spark, folder):
    personas_df = make_personas_df(
        spark, ("0.1", {}), ("0.2", {}), ("0.3", {}), ("0", {})
    )
    choices = {
        "p0": ("A", 0.1),
        "p1": ("A", 0.2),
        "p2": ("a", 0.3),
        "p3": (None, None),
        "guest": ("A", 5),
    }
    votes = {
        voter: {"choice": choice, "conf": conf}
        for voter, (choice, conf) in choices.items()
    }
    predictions_df = predict_pair_winners(
        load_votes(
            make_vote_files_df(spark, f=[{"pair_id": "x", "votes": votes}]), folder
        ),
        personas_df,
        folder,
    )
    assert collect_by_key(
        predictions_df, "pair_id", "n_votes", "share_users", *PANEL_METHODS
    ) == {"x": (4, 0.5, "B", "B", "B", "B")}
    assert read_report(folder, "unknown_voters").values.tolist() == [["guest", 1]]


def test_ensemble_blends_panel_share_with_clipped_score_difference(spark):
    cases = {
        "model": (0.1, "top", "low"),
        "panel": (0.9, "mid", "top"),
        "mute": (None, "top", "low"),
    }
    cases["unscored"] = (0.9, "top", "other")
    vote_shares_df = table(
        spark,
        "pair_id string, share_users double",
        [(pair_id, case[0]) for pair_id, case in cases.items()],
    )
    pair_rows = [
        {"pair_id": pair_id, "side_a": {"copy": a}, "side_b": {"copy": b}}
        for pair_id, (_, a, b) in cases.items()
    ]
    scores_df = table(
        spark,
        "copy_key string, score double",
        [("top", 0.9), ("mid", 0.8), ("low", 0.1)],
    )
    predictions_df = validation.with_model_predictions(
        vote_shares_df, raw_table(spark, "panel_pairs", *pair_rows), scores_df
    )
    assert collect_by_key(predictions_df, "pair_id", "has_model", "ml", "ensemble") == {
        "model": (True, "A", "A"),
        "panel": (True, "B", "A"),
        "mute": (True, "A", "B"),
        "unscored": (False, None, None),
    }
