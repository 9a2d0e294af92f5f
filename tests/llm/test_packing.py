import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adprism.llm import queries
from adprism.llm.packing import build_sequences, assign_to_sequences, plan_packing
from adprism.llm.pieces import ID_TYPE, tokenize_and_chunk
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_python_operators,
)
from tests.support import collect_by_key, table, to_pandas


@given(st.lists(st.integers(1, 4) | st.integers(1, 16), max_size=80))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        expected_sizes.sort()
        if expected_sizes and expected_sizes[0] + length <= 16:
            expected_sizes[0] += length
        else:
            expected_sizes.append(length)

    sequence_sizes = Counter()
    assigned_counts = Counter()
    for slots in plan_packing(Counter(lengths), 16):
        assert slots.first_rank == assigned_counts[slots.length]
        assigned_counts[slots.length] += slots.pieces
        for chunk_index in range(slots.pieces):
            sequence_index, slot_index = divmod(chunk_index, slots.per_sequence)
            assert (
                sequence_sizes[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            sequence_sizes[slots.first_sequence + sequence_index] += slots.length
    assert assigned_counts == Counter(lengths)
    assert sorted(sequence_sizes.values()) == sorted(expected_sizes)


def test_plan_size_does_not_grow_with_chunk_count():
    plan = list(plan_packing({3000: 10**9, 100: 10**12}, 4096))
    assert len(plan) <= 4
    assert sum(slots.pieces for slots in plan) == 10**9 + 10**12


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, as_if_large, name, by_word
):
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["hot"] * 50,
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, size) for size in (*range(40), 9000)),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, texts), queries.tokenizer_path(name), 2, 64, by_word
    )
    assert count_python_operators(chunks_df) == 1

    segments = {}
    for sequence in build_sequences(
        assign_to_sequences(chunks_df, 64), 64, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.segments:
            segments[doc_id, start] = ids[offset : offset + length]
    reconstructed = [[] for _ in texts]
    for (doc_id, start), ids in sorted(segments.items()):
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += ids
    assert reconstructed == [[*ids, 2] for ids in brute_force.token_ids(name, texts)]


def test_assigns_duplicate_and_null_id_chunks_and_preserves_columns(spark):
    chunks_df = table(
        spark,
        "doc_id long, start long, length long",
        [(None, 0, 3), (1, 0, 3), (1, 0, 3)],
    )
    conflicting_df = chunks_df.withColumns(
        {name: F.lit("mine") for name in ("rank", "piece", "pieces", "offset")}
    )
    assigned = (
        assign_to_sequences(conflicting_df, 6)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [(row.doc_id, row.sequence_id, row.offset) for row in assigned] == [
        (None, 0, 0),
        (1, 0, 3),
        (1, 1, 0),
    ]
    assert {(row.rank, row.piece, row.pieces) for row in assigned} == {("mine",) * 3}


@pytest.mark.parametrize("length", [None, 0, 7])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 to 6 tokens"):
        assign_to_sequences(
            table(spark, "doc_id long, start long, length long", [(1, 0, length)]), 6
        )


def test_empty_input_produces_empty_manifest(spark):
    assert (
        queries.packing_manifest(
            make_documents_df(spark, []), queries.tokenizer_path(queries.WORD_TOKENIZER)
        ).count()
        == 0
    )


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    texts = collect_by_key(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = dict(
        zip(
            texts,
            brute_force.token_ids(queries.WORD_TOKENIZER, texts.values()),
            strict=True,
        )
    )
    chunks = to_pandas(queries.packed_pieces(spark, sample_dir)).sort_values(
        ["sequence_id", "offset"]
    )

    for chunk in chunks.itertuples():
        tokens = np.array([*ids_by_doc[chunk.doc_id], 2], ID_TYPE)
        assert chunk.doc_tokens == len(tokens)
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.start : chunk.start + chunk.length]
        )
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) + 1 for doc_id, ids in ids_by_doc.items()
    }
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        chunks.offset + chunks.length == end_offsets
    ).all() and end_offsets.max() <= 4096
    assert chunks.length.sum() > 0.99 * 4096 * chunks.sequence_id.nunique()
