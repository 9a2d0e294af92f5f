"""Generate a small advertiser dataset that covers the edge cases the schemas allow.

All data is synthetic, and the malformed files and payloads are intentional. Values are drawn from short
lists to produce many ties, and one hot key accounts for about a third of each table.
"""

import datetime
import json
import random
from collections.abc import Sequence
from decimal import Decimal

_PHRASES = [
    "Book NOW, only 3 seats!",
    "Don’t miss the blessing 🙏",
    "1,250 devotees joined",
    "50people came\nand ५५ log too",
    "Rs. 501/- for peace?",
    "आज ही शत्रु संकट से मुक्ति पाएं और धन पाएं",
    "✅ name and gotra • jaldi",
    "remove every obstacle",
    "a quiet evening lamp " * 36,
    "café or café",
]
_MALFORMED_FILE_CONTENTS = [
    None,
    "",
    "[1, 2",
    '{"error": "try later"}',
    '"text"',
    "{} trailing",
]
_AD_NAME_TEMPLATES = [
    "Wealth | Video | Asha | Hindi | V{n}",
    "shani_reel_v{n}",
    "Vivah-UGC-Tamil - Copy {n}",
    " - |{n}",
]
_N_ADS, _N_CREATIVES, _N_PAIRS = 150, 110, 30


class _RandomDataGenerator(random.Random):
    def hot(self, n_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(n_keys)

    def mostly(self, value: object, *edge_cases: object) -> object:
        return value if self.random() < 0.88 else self.choice([None, *edge_cases])

    def moment(self) -> datetime.datetime:
        return datetime.datetime(2025, 6, 1) + datetime.timedelta(
            days=73 * self.randrange(7), hours=self.hot(24)
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    texts = [" ".join(rng.sample(_PHRASES, rng.randint(1, 3))) for _ in range(90)]
    return {
        "ad_insights_raw": [_make_insight(rng, i) for i in range(900)],
        "orders_raw": [_make_order(rng, i) for i in range(700)],
        "ad_creative_map": [_make_ad_mapping(rng, i) for i in range(190)],
        "creatives": [
            {"seq": 3 * i, **_make_creative(rng, str(i % 100), texts)}
            for i in range(120)
        ],
        "ad_entity_exports": _make_export_files(
            rng, "ad_entities", [_make_ad_entity(rng) for _ in range(120)]
        ),
        "creative_exports": _make_export_files(
            rng,
            "ad_creatives",
            [
                _make_creative(rng, rng.mostly(str(95 + rng.hot(20)), ""), texts)
                for _ in range(120)
            ],
        ),
        "personas": _make_personas(),
        "panel_pairs": [_make_pair(rng, i, texts) for i in range(_N_PAIRS)],
        "panel_vote_files": [_make_vote_file(rng, i) for i in range(24)],
        "copy_drafts": _with_duplicates(
            rng, [_make_draft(rng, i, texts) for i in range(70)]
        ),
    }


def _with_duplicates(rng: _RandomDataGenerator, rows: list[dict]) -> list[dict]:
    return rows + [rows[rng.hot(len(rows))] for _ in range(len(rows) // 2)]


def _make_ad_name(ad_id: int) -> str:
    return _AD_NAME_TEMPLATES[ad_id % len(_AD_NAME_TEMPLATES)].format(n=ad_id % 120)


def _make_insight(rng: _RandomDataGenerator, row_id: int) -> dict:
    ad_id = rng.hot(_N_ADS)

    def make_actions(*action_types: str) -> list[dict]:
        return [
            {
                "action_type": action_type,
                "value": rng.choice(["0", "4", 2.5, "n/a", None]),
            }
            for action_type in action_types
        ]

    payload = {
        "objective": rng.mostly("SALES"),
        "frequency": rng.choice(["1.5", 2, "1,5", "NaN"]),
        "actions": make_actions(
            *rng.sample(
                ["purchase", "omni_purchase", "like", "purchase"], rng.randrange(4)
            )
        ),
        "video_play_actions": rng.mostly(make_actions("view", "view"), [], "many"),
        "video_p25_watched_actions": make_actions("view"),
    }
    return {
        "id": row_id,
        "ad_id": rng.mostly(str(ad_id), ""),
        "ad_name": rng.mostly(_make_ad_name(ad_id), "", "Renamed | English"),
        "campaign": rng.mostly("Health drive", "Court case"),
        "date": rng.mostly(rng.moment().date() + datetime.timedelta(days=ad_id % 20)),
        "type": rng.mostly(["pooja", "chadhaava", None][ad_id % 3], "Pooja"),
        "offering_id": rng.mostly("p1"),
        "account_id": rng.mostly("1"),
        "spend": rng.mostly(
            rng.choice(["500", "333.3", "166.7", " 1e3 "]),
            "n/a",
            "-40",
            "0",
            "1,200.00",
            "1d",
        ),
        "revenue": rng.mostly(rng.choice(["0", "800", "1000"]), "Infinity", "-3000"),
        "impressions": rng.choice([1000] * 9 + [0, None]),
        "reach": rng.mostly(-5, 7),
        "link_click": [0, 8, 10, 20, 25, -4, 0][ad_id % 7],
        "orders": rng.mostly(rng.randrange(3)),
        "json": rng.mostly(
            json.dumps(payload),
            json.dumps([payload]),
            json.dumps(payload)[:-1],
            *_MALFORMED_FILE_CONTENTS,
        ),
        "deleted_at": rng.moment() if ad_id % 25 == 24 or rng.random() < 0.08 else None,
    }


def _make_order(rng: _RandomDataGenerator, order_id: int) -> dict:
    return {
        "id": order_id,
        "user_id": rng.mostly(rng.hot(200)),
        "created_date": rng.mostly(rng.moment()),
        "order_type": rng.mostly(
            rng.choice(["puja", "chadawa", "chadhawa"]), "Puja", "unknown"
        ),
        "total_amount": rng.mostly(
            rng.choice([151.0, 991.5, 2100.0]), float("nan"), float("inf"), -50.0, 0.0
        ),
        "is_repeat_order": rng.choice([True, False, None]),
        "adname": rng.mostly(_make_ad_name(rng.hot(_N_ADS)), "", "{{ad.name}}"),
        "ad_platform": rng.mostly(
            rng.choice(["fb", "Facebook", "IG", "instagram"]), "google", " fb"
        ),
        "placement": rng.mostly(
            rng.choice(["Mobile_Feed", "reels", "mobile_mobile_reels"]),
            "instagram_reels",
        ),
        "stateinfo": rng.mostly(f"State {rng.hot(16)}", "", "O'Land ${x}"),
        "wish": rng.choice(['a "quoted"\nwish', "", None]),
        "deleted_at": rng.moment() if rng.random() < 0.05 else None,
    }


def _make_ad_mapping(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "seq": 1000 - 5 * index,
        "ad_id": str(index % 135),
        "creative_id": (
            None if index == 7 else rng.mostly(str(rng.hot(_N_CREATIVES)), "")
        ),
        "created_time": rng.mostly(rng.moment().date()),
        "account_id": "without creatives" if index == 7 else str(rng.hot(4)),
    }


def _make_creative(
    rng: _RandomDataGenerator, creative_id: object, texts: Sequence[str]
) -> dict:
    text = rng.choice(texts)
    return {
        "id": creative_id,
        "body": rng.mostly(text, " \x1c\n", f"　{text}\n", text.upper(), "ok"),
        "title": rng.choice(["Title", "", None]),
        "call_to_action_type": rng.mostly(f"ACTION_{rng.randrange(12)}"),
    }


def _make_ad_entity(rng: _RandomDataGenerator) -> dict:
    return {
        "id": rng.mostly(str(125 + rng.hot(40)), ""),
        "name": rng.mostly("नया ad"),
        "creative_id": rng.mostly(str(rng.randrange(_N_CREATIVES)), ""),
        "created_time": rng.mostly(
            f"{rng.moment().isoformat()}+0530", "2026-02-30", "2026-1-5", "pending"
        ),
    }


def _make_export_files(
    rng: _RandomDataGenerator, key: str, records: list[dict]
) -> list[dict]:
    files = []
    for i in range(30):
        file_records = records[4 * i : 4 * i + rng.randrange(5)]
        content = json.dumps(
            {key: rng.choice([file_records, json.dumps(file_records)]), "paging": {}},
            indent=rng.choice([None, 1]),
        )
        if i % 5 == 4:
            content = rng.choice(
                [
                    *_MALFORMED_FILE_CONTENTS,
                    content[:-3],
                    json.dumps({key: json.dumps(file_records)[:-1]}),
                ]
            )
        files.append(
            {
                "export_id": 10 * i,
                "file_name": f"{i}.json",
                "account_id": "2",
                "content": content,
            }
        )
    return _with_duplicates(rng, files)


def _make_personas() -> list[dict]:
    lifts = [
        {"urgency": 100, "long_copy": -50, "unheard_of": 9},
        {"fear_frame": 77, "price_mention": None, "hindi_script": -81},
        {"social_proof": 30, "benefit_frame": 30},
        {},
        None,
    ]
    weights = ["0.1", "0.2", "0.3", "0.2", "0"]
    return [
        {
            "id": f"p{i}",
            "name": f"Persona {i}",
            "segment": "made up",
            "weight_users": Decimal(weight),
            "weight_revenue": Decimal(weights[-1 - i]),
            "creative_lifts": lift,
        }
        for i, (lift, weight) in enumerate(zip(lifts, weights, strict=True))
    ]


def _make_pair(rng: _RandomDataGenerator, index: int, texts: Sequence[str]) -> dict:
    sides = {
        side: rng.mostly({"copy": rng.choice(texts)}, {"copy": None})
        for side in ("side_a", "side_b")
    }
    return {"pair_id": f"pair_{index}", **sides}


def _make_vote_file(rng: _RandomDataGenerator, index: int) -> dict:
    def make_record() -> dict:
        voters = rng.sample(["p0", "p1", "p2", "p4", "stranger"], rng.randrange(6))
        votes = {
            voter: {
                "choice": rng.mostly(rng.choice("AB"), "a"),
                "conf": rng.choice([0.1, 0.2, 0.3, "high", None]),
            }
            for voter in voters
        }
        return {
            "pair_id": rng.mostly(f"pair_{rng.hot(_N_PAIRS + 3)}", ""),
            "votes": rng.mostly(votes),
        }

    content = json.dumps([make_record() for _ in range(rng.randrange(9))])
    return {
        "file_name": f"panel_votes_{index}.json",
        "content": rng.mostly(content, content[:-1], *_MALFORMED_FILE_CONTENTS),
    }


def _make_draft(rng: _RandomDataGenerator, draft_id: int, texts: Sequence[str]) -> dict:
    return {
        "draft_id": draft_id,
        "group_id": f"group {rng.hot(14)}",
        "position": rng.choice([0, 1, 2, 25, 26, -1]),
        "label": rng.choice([None, None, "Mine", ""]),
        "copy": rng.mostly(texts[rng.hot(len(texts))], " \n"),
        "offering_type": rng.mostly("pooja", "retreat"),
    }
