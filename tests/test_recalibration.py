"""Tests for persona panel recalibration. All votes are synthetic."""

import datetime
import json
import math
from decimal import Decimal

import pytest

from adprism.jobs.validation import recalibrate_persona_panel
from adprism.operators.calibration import prediction_accuracy
from tests.support import (
    collect_by_key,
    read_table,
    stage_rows,
    table,
    write_raw_tables,
)

# One choice per pair; A always wins. The six earliest pairs form the training set, and "-" marks a missing vote.
PERSONA_CHOICES = {
    "sharp": "AAAAAAAAB-",
    "fair": "AAAABaBAA-",
    "coin": "AAABBBBBBA",
    "wrong": "BBBBBBBBBA",
    "silent": "-" * 10,
}


def run_recalibration(spark, tmp_path, choices):
    folder = str(tmp_path)
    start_date = datetime.date(2026, 1, 1)
    ad_defaults = {"has_copy": True, "spend": 1000.0, "impressions": 3000}
    dates = (start_date + datetime.timedelta(10 * n) for n in range(10))
    ads = [
        {"copy_body": f"text {n}", "first_date": day, "link_clicks": 60}
        for n, day in enumerate(dates)
    ]
    ads += [
        {"copy_body": "weak", "first_date": start_date, "link_clicks": 3},
        {"copy_body": "undated", "link_clicks": 9},
    ]
    stage_rows(
        spark,
        folder,
        "ads_with_copy",
        *({"ad_id": ad["copy_body"], **ad_defaults, **ad} for ad in ads),
    )

    texts = {str(n): f"text {n}" for n in range(10)} | {"dropped": "undated"}
    records = [
        {
            "pair_id": str(n),
            "votes": {
                name: {"choice": votes[n]}
                for name, votes in choices.items()
                if votes[n] != "-"
            },
        }
        for n in range(10)
    ]
    records.append(
        {
            "pair_id": "dropped",
            "votes": {"silent": {"choice": "A"}, "stranger": {"choice": "A"}},
        }
    )
    weights = dict.fromkeys(("weight_users", "weight_revenue"), Decimal("0.2"))
    panel_tables = {
        "panel_pairs": [
            {"pair_id": n, "side_a": {"copy": texts[n]}, "side_b": {"copy": "weak"}}
            for n in texts
        ],
        "panel_vote_files": [
            {"file_name": "1", "content": json.dumps(records)},
            {"file_name": "2", "content": "[{"},
        ],
        "personas": [
            {"id": name, "name": name.title(), "segment": "all", **weights}
            for name in choices
        ],
    }
    return recalibrate_persona_panel(
        spark, folder, write_raw_tables(tmp_path / "panel", panel_tables), folder
    )


def test_holdout_votes_do_not_affect_weights(spark, tmp_path):
    result = run_recalibration(
        spark,
        tmp_path,
        {name: votes[:6] + "AAAA" for name, votes in PERSONA_CHOICES.items()},
    )
    weights = {
        "sharp": 1.94591,
        "fair": 0.510826,
        "coin": 0.0,
        "wrong": 0.0,
        "silent": 0.0,
    }
    assert collect_by_key(result, "persona_id", "new_weight", "new_accuracy") == {
        name: (w, 1.0) for name, w in weights.items()
    }


def test_confidence_intervals_match_published_values_and_are_null_without_pairs(spark):
    # Newcombe (1998) gives 0.2553 to 0.3662 for 81 of 263.
    rows = [("A", "A", "B")] * 81 + [("A", "B", "B")] * 182
    predictions_df = table(
        spark, "winner string, old_call string, new_call string", rows
    )
    assert collect_by_key(
        prediction_accuracy(predictions_df), "panel", "low", "high"
    ) == {
        "old": pytest.approx((0.2553, 0.3662), abs=1e-4),
        "new": pytest.approx((0, 1.96**2 / (263 + 1.96**2)), abs=1e-5),
    }
    assert set(
        collect_by_key(
            prediction_accuracy(predictions_df.limit(0)),
            "panel",
            "pairs",
            "low",
            "high",
        ).values()
    ) == {(0, None, None)}
