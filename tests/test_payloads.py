"""Payload parsing tests. All payloads and vote files are synthetic and intentionally malformed."""

import json

from adprism.operators.extraction import extract_ad_days
from adprism.operators.votes import get_current_votes, parse_vote_records
from tests.support import collect_by_key, raw_table


def test_invalid_element_affects_only_itself_but_trailing_text_invalidates_payload(
    spark,
):
    expected = {
        '{"video_play_actions":[{"value":"5"},"x"],"cpm":"2"}': (5, None, 2),
        '{"video_play_actions":["{\\"value\\":4}",{"value":"5"}]}': (None, None, None),
        '{"actions":[{"action_type":"purchase","value":"3"},"junk"]}': (None, 3, None),
        '{"actions":[7,[],null,{"action_type":"omni_purchase","value":4}],"cpm":1}': (
            None,
            4,
            1,
        ),
        '{"cpm":"2"},"x":1': (None, None, None),
    }
    rows = [
        {"id": i, "ad_name": payload, "json": payload}
        for i, payload in enumerate(expected)
    ]
    ad_days_df = extract_ad_days(raw_table(spark, "ad_insights_raw", *rows))
    assert (
        collect_by_key(ad_days_df, "ad_name", "video_plays", "purchases_meta", "cpm")
        == expected
    )


def test_parses_records_and_votes_only_from_objects_in_well_formed_files(spark):
    vote = {"choice": "A", "conf": 3}
    stringified_record = json.dumps({"pair_id": "spelled", "votes": {"p1": vote}})
    contents = [
        json.dumps([{"pair_id": "trailed", "votes": {"p1": vote}}]) + ',"x":1',
        json.dumps(
            [
                stringified_record,
                {"pair_id": "real", "votes": {"{p1}": vote, "p2": json.dumps(vote)}},
            ]
        ),
    ]
    files_df = raw_table(
        spark,
        "panel_vote_files",
        *({"file_name": text, "content": text} for text in contents)
    )
    votes = collect_by_key(
        get_current_votes(parse_vote_records(files_df)),
        "persona_id",
        "pair_id",
        "choice",
        "conf",
    )
    assert votes == {"{p1}": ("real", "A", 3), "p2": ("real", None, None)}
