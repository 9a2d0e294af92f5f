import hashlib
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adprism.llm import queries
from adprism.llm.byte_bpe import ByteBpe
from adprism.llm.prefix_bpe import PrefixEncoder, load_bpe_ranks
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_python_operators,
)
from tests.support import collect_by_key, table

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@cache
def unsplit_encoders() -> tuple[PrefixEncoder, tiktoken.Encoding]:
    ranks = load_bpe_ranks(queries.tokenizer_path(queries.BYTE_RANKS))
    reference = tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return PrefixEncoder(ranks), reference


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, queries.tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encode():
    return brute_force.byte_encoding(queries.BYTE_RANKS).encode_ordinary


def generate_random_strings(count: int) -> list[str]:
    rng = np.random.default_rng(0)
    alphabet = [*"aeht's 01.\n\t\u00a0\u2003\x85\x1cé中🙏”", "  ", " the", "'ll"]
    return ["".join(rng.choice(alphabet, rng.integers(40))) for _ in range(count)]


@settings(deadline=None, max_examples=300)
@given(st.text("aeinst =.é中", min_size=1, max_size=40))
def test_incremental_encoding_matches_tiktoken_for_every_prefix(text):
    encoder, reference = unsplit_encoders()
    last_tokens = []
    for end, character in enumerate(text, 1):
        assert encoder.tokens(
            encoder.extend(last_tokens, character.encode())
        ) == reference.encode_ordinary(text[:end])


def test_equal_ranks_merge_leftmost_first_and_unmergeable_tokens_match_only_whole_pieces():
    encoder = PrefixEncoder(BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    assert list(encoder.encode_all([b"aaa", b"xyz", b"xyzz"])) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


def test_rejects_token_ranked_before_its_parts():
    with pytest.raises(ValueError, match="rank after"):
        PrefixEncoder(BYTE_VOCAB | {b"abc": 256, b"ab": 257})


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1500),
        generate_text(np.random.default_rng(0), 50_000) * 15,
    ]
    encoded_df = make_documents_df(spark, texts).withColumn("ids", codec.encode("text"))
    actual = collect_by_key(
        encoded_df.withColumn("decoded", codec.decode("ids").cast("string")),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == {
        position: (encode(text or ""), text or "")
        for position, text in enumerate(texts)
    }


def test_decode_skips_null_and_unknown_ids(spark, codec, encode):
    df = table(
        spark,
        "id int, ids array<int>",
        [(0, None), (1, []), (2, [None, -1, *encode("ok"), 10**6])],
    )
    assert collect_by_key(df.withColumn("text", codec.decode("ids")), "id", "text") == {
        0: b"",
        1: b"",
        2: b"ok",
    }


def test_edit_and_append_match_full_reencoding(spark, codec, encode):
    rng = np.random.default_rng(1)
    texts = generate_random_strings(600)
    edits = [
        (
            position,
            encode(text),
            *sorted(rng.integers(len(text) + 3, size=2).tolist()),
            other[:4],
        )
        for position, (text, other) in enumerate(
            zip(texts, reversed(texts), strict=True)
        )
    ]
    df = table(
        spark,
        "id int, ids array<int>, start int, stop int, new string",
        [*edits, (-1, *[None] * 4)],
    )
    edited_df = df.withColumn("edit", codec.edit("ids", "start", "stop", "new"))
    result_df = edited_df.withColumn("append", codec.append("ids", "new"))
    assert collect_by_key(result_df, "id", "edit", "append") == {-1: ([], [])} | {
        position: (
            encode(text[:start] + new_text + text[stop:]),
            encode(text + new_text),
        )
        for text, (position, _, start, stop, new_text) in zip(texts, edits, strict=True)
    }


def test_round_trip_handles_empty_input(spark, codec):
    assert make_documents_df(spark, []).select(codec.round_trip("text")).collect() == []


def test_query_hashes_every_document_with_one_python_operator(
    spark, sample_dir, encode
):
    def compute_expected_row(text):
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: compute_expected_row(text) for doc_id, text in texts.items()
    }
    assert count_python_operators(result_df) == 1
