import datetime
import json

import pytest

from adprism.functions.ad_names import NAME_ATTRIBUTES
from adprism.operators import copy_text
from adprism.operators.ads import ads_master, with_name_attributes
from adprism.operators.copies import (
    attach_copy,
    rollup_copies,
    temporal_split,
    with_percentile_labels,
)
from adprism.operators.extraction import extract_ad_days
from tests.support import collect_by_key, raw_table, table


def january_date(day):
    return datetime.date(2024, 1, day)


def build_ads_master(spark, *rows):
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows)]
    return ads_master(
        extract_ad_days(raw_table(spark, "ad_insights_raw", *rows_with_ids))
    )


def test_purchases_fall_back_to_omni_purchase_only_when_missing_or_zero(spark):
    cases = [
        ([("purchase", "2"), ("omni_purchase", "3")], 2.0),
        ([("purchase", "0"), ("omni_purchase", "3")], 3.0),
        ([("purchase", "0")], None),
        ([("purchase", "x"), ("purchase", "4")], None),
        ([("omni_purchase", 0)], 0.0),
    ]
    rows = [
        {
            "id": row_id,
            "json": json.dumps(
                {
                    "actions": [
                        {"action_type": action_type, "value": n}
                        for action_type, n in actions
                    ]
                }
            ),
        }
        for row_id, (actions, _) in enumerate(cases)
    ]
    purchases = collect_by_key(
        extract_ad_days(raw_table(spark, "ad_insights_raw", *rows)),
        "id",
        "purchases_meta",
    )
    assert purchases == {row_id: expected for row_id, (_, expected) in enumerate(cases)}


def test_parses_ad_name_attributes(spark):
    expected = {
        "Spring sale-Asha-video-Ravi-Hindi-v2": (
            "Spring sale",
            "hindi",
            "video",
            2,
            None,
            "Ravi",
        ),
        "Offer_hindi_video_v3": ("Offer", None, None, None, None, None),
        "X-Hindi-English - Copy": ("X", "english", None, None, None, "Copy"),
        "Asha | version ३ | photocopy 12": ("Asha", None, None, 3, 12, None),
        "पूजाv1 | éreel | v" + "9" * 30: ("पूजाv1", None, None, 1, None, None),
        "| " + "🙏" * 90: ("🙏" * 80, None, None, None, None, None),
        "- | -": (None,) * 6,
        None: (None,) * 6,
    }
    names_df = table(spark, "ad_name string", [[name] for name in expected])
    assert (
        collect_by_key(with_name_attributes(names_df), "ad_name", *NAME_ATTRIBUTES)
        == expected
    )


def test_ads_master_keeps_latest_non_null_name_and_does_not_sum_reach(spark):
    ad_days = [
        (january_date(2), "b", 9),
        (january_date(3), None, 2),
        (january_date(1), "a", 5),
        (None, "undated", None),
        (january_date(1), "a", 1),
    ]
    ads_df = build_ads_master(
        spark,
        *(
            {"ad_id": "1", "date": date, "ad_name": name, "reach": reach}
            for date, name, reach in ad_days
        ),
    )
    assert collect_by_key(
        ads_df, "ad_id", "ad_name", "reach", "active_days", "ctr"
    ) == {"1": ("b", 9, 3, None)}


def test_spend_tiers_include_upper_bound(spark):
    expected = {
        "-1": None,
        "0": "<500",
        "500": "<500",
        "500.01": "500-2k",
        "50000": "10k-50k",
        "1e9": "50k+",
    }
    ads_df = build_ads_master(
        spark, *({"ad_id": spend, "spend": spend} for spend in expected)
    )
    assert collect_by_key(ads_df, "ad_id", "spend_tier") == expected


def test_exposure_threshold_applies_after_grouping_by_trimmed_text(spark):
    ad_names = {"9": "x-hindi", "10": "x-english"}
    ads_df = build_ads_master(
        spark,
        *(
            {"ad_id": ad, "ad_name": ad_names[ad], "spend": "500", "impressions": 1500}
            for ad in ad_names
        ),
    )
    ad_map_df = raw_table(
        spark,
        "ad_creative_map",
        *({"seq": int(ad), "ad_id": ad, "creative_id": ad} for ad in ad_names),
    )
    creatives_df = raw_table(
        spark,
        "creatives",
        {"seq": 1, "id": "9", "body": "Om", "title": "T"},
        {"seq": 2, "id": "10", "body": "Om\n"},
    )
    copies_df = rollup_copies(attach_copy(ads_df, ad_map_df, creatives_df))
    assert collect_by_key(
        copies_df, "copy_key", "copy_id", "n_ads", "language", "title"
    ) == {"Om": ("10", 2, "english", "T")}


@pytest.mark.parametrize(
    ("days", "cutoff", "n_train"),
    [([1, 4], 2, 1), ([1, 6], 4, 1), ([5, 5, 5], 5, 0), ([1, 2, 3, 4, 5, 6], 4, 3)],
)
def test_temporal_split_cutoff_is_floor_of_interpolated_date(
    spark, days, cutoff, n_train
):
    split = temporal_split(
        table(
            spark, "first_seen date", [[None], *([january_date(day)] for day in days)]
        )
    )
    assert (split.cutoff, split.n_train, split.n_dated) == (
        january_date(cutoff),
        n_train,
        len(days),
    )
    assert (split.train.count(), split.test.count()) == (split.n_train, split.n_test)


def test_percentile_labels_average_ties(spark):
    copies_df = table(
        spark, "copy_id int, ctr double", list(enumerate([1.0, 2.0, 2.0, 3.0]))
    )
    labels = collect_by_key(
        with_percentile_labels(copies_df, "ctr"), "copy_id", "ctr_label"
    )
    assert labels == {0: 0.25, 1: 0.625, 2: 0.625, 3: 1.0}


def test_model_profile_and_scoring_cues_differ_as_expected(spark):
    trailing_cue_text = "x" * 20_000 + " hurry"
    texts_df = table(
        spark, "text string", [["50people"], ["peace"], [None], [trailing_cue_text]]
    )
    model_cues = collect_by_key(
        copy_text.with_structure_features(texts_df, "text"),
        "text",
        "has_social_proof",
        "has_urgency",
    )
    profile_cues = collect_by_key(
        copy_text.with_cue_flags(texts_df, "text"),
        "text",
        "social_proof",
        "benefit_frame",
    )
    scoring_cues = collect_by_key(
        copy_text.with_scoring_attributes(texts_df, "text"), "text", "fired"
    )
    assert model_cues == {
        "50people": (0, 0),
        "peace": (0, 0),
        None: (0, 0),
        trailing_cue_text: (0, 1),
    }
    assert [profile_cues[text] for text in ("50people", "peace", None)] == [
        (True, False),
        (False, False),
        (None, None),
    ]
    assert [scoring_cues[text] for text in ("peace", None, trailing_cue_text)] == [
        "benefit_frame",
        "none",
        "urgency,long_copy",
    ]
