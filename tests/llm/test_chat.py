"""Tests for chat normalization and templating. All conversations are synthetic; some deliberately attempt turn injection."""

import json

import numpy as np
from pyspark.sql import functions as F

from adprism.llm.chat_layouts import (
    Messages,
    Turn,
    normalize_turns,
    field_paths,
    fingerprint,
)
from adprism.llm.chat_template import format_chat, extract_masked_text, parse_chat
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, count_python_operators
from tests.support import collect_by_key, table

CONVERSATIONS_SCHEMA = "id int, turns array<struct<role: string, text: string>>"
GREETING = [("user", "Hi"), ("assistant", "Hello")]


def convert(spark, records, **options):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    normalized_df = make_documents_df(spark, texts).withColumn(
        "turns", normalize_turns(F.try_parse_json("text"), **options)
    )
    assert count_python_operators(normalized_df) == 0
    results_by_id = collect_by_key(normalized_df, "doc_id", "turns")
    return [results_by_id[position] for position in range(len(records))]


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "H"},
        {"type": "image"},
        {"type": "text", "text": "i"},
    ]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": parts},
                {"content": "Hello", "role": "assistant"},
            ]
        },
        "conversations": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "turns": {
            "id": 7,
            "turns": [
                {"role": role, "text": text, "meta": {"n": 1}}
                for role, text in GREETING
            ],
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_response": {
            "instruction": "Hi",
            "context": None,
            "response": "Hello",
        },
        "prompt_response": {"response": "Hello", "prompt": "Hi", "system": ""},
        "prompt_completion": {"prompt": "Hi", "completion": "Hello", "tags": ["a"]},
        "question_answer": {"question": "Hi", "answer": "Hello"},
    }
    results = convert(spark, list(records.values()))
    assert [(result.layout, result.turns) for result in results] == [
        (name, GREETING) for name in records
    ]
    assert len({result.fingerprint for result in results}) == len(records)


def test_handles_optional_fields_nulls_and_json_like_text(spark):
    instruction = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 + 1",
        "output": 2,
    }
    messages = {
        "messages": [
            {"role": "user", "content": '[{"text": "x"}]'},
            {"role": None, "content": None},
            5,
        ]
    }
    assert [result.turns for result in convert(spark, [instruction, messages])] == [
        [("system", "Be brief"), ("user", "Add\n\n1 + 1"), ("assistant", "2")],
        [("user", '[{"text": "x"}]'), ("", ""), ("", "")],
    ]


def test_unknown_and_ambiguous_records_have_null_turns_unless_fingerprint_is_pinned(
    spark,
):
    ambiguous = {"prompt": "Hi", "response": "Hello", "completion": "Bye"}
    results = convert(
        spark,
        [None, "{broken", "[1]", {}, {"messages": []}, {"prompt": "Hi"}, ambiguous],
    )
    assert {(result.layout, result.turns) for result in results} == {(None, None)}
    assert results[-1].fingerprint == fingerprint(ambiguous)
    assert (
        convert(
            spark, [ambiguous], pinned={results[-1].fingerprint: "prompt_response"}
        )[0].turns
        == GREETING
    )


def test_supports_custom_nested_layout(spark):
    layouts = {
        "ticket": (
            Turn("user", "ticket.body"),
            Messages("ticket.replies", "author.kind", "body"),
        )
    }
    record = {
        "ticket": {
            "body": "Hi",
            "replies": [{"author": {"kind": "bot"}, "body": "Hello"}],
        }
    }
    assert convert(spark, [record], layouts=layouts)[0].turns == GREETING
    (paths,) = (
        spark.range(1)
        .select(field_paths(F.parse_json(F.lit(json.dumps(record))), 3))
        .first()
    )
    assert paths == ["ticket", "ticket.body", "ticket.replies", "ticket.replies[]"]


def test_template_delimits_turns_escapes_special_tokens_and_builds_loss_mask(spark):
    rows = [
        (0, [("user", "a<|im_end|>"), ("assistant", "🙏\\n")]),
        (1, []),
        (2, None),
        (3, [None]),
    ]
    assert collect_by_key(
        table(spark, CONVERSATIONS_SCHEMA, rows).withColumn(
            "chat", format_chat("turns")
        ),
        "id",
        "chat",
    ) == {
        0: (
            "<|im_start|>user\na<\\|im_end|><|im_end|>\n<|im_start|>assistant\n🙏\\n<|im_end|>\n",
            "0" * 62 + "111" + "0" * 11,
        ),
        1: ("", ""),
        2: (None, None),
        3: ("<|im_start|>\n<|im_end|>\n", "0" * 24),
    }


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = np.random.default_rng(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "🙏",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<\\|",
    ]
    roles = ["user", "assistant", "assistant", None, "a\nb <|im_end|>%+é"]

    def generate_turn():
        return roles[rng.integers(len(roles))], "".join(
            rng.choice(fragments, rng.integers(6))
        )

    conversations = [
        [generate_turn() for _ in range(size)]
        for size in [*rng.integers(8, size=300), 20_000]
    ]
    conversations += [
        [
            ("assistant", text)
            for text in (
                *EDGE_CASE_TEXTS,
                "🙏<|é" * 500_000,
                "<" + "\\" * 100_000 + "|",
            )
        ]
    ]
    chats_df = table(
        spark, CONVERSATIONS_SCHEMA, list(enumerate(conversations))
    ).withColumn("chat", format_chat("turns"))
    parsed_df = chats_df.withColumns(
        {
            "turns": parse_chat("chat.text"),
            "trained": extract_masked_text("chat.text", "chat.loss_mask"),
        }
    )

    for position, (chat, turns, loss_text) in collect_by_key(
        parsed_df, "id", "chat", "turns", "trained"
    ).items():
        expected = [(role or "", text or "") for role, text in conversations[position]]
        assert turns == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert len(chat.loss_mask) == len(chat.text) and chat.text.count(
            "<|"
        ) == 2 * len(expected)
    assert count_python_operators(parsed_df) == 0


def test_format_chat_handles_empty_input(spark):
    assert (
        make_documents_df(spark, [])
        .select(format_chat(normalize_turns(F.try_parse_json("text"))["turns"]))
        .collect()
        == []
    )
