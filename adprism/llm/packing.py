"""Shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths alone, so its size depends on the sequence length
rather than the corpus size. Each piece is then matched to a slot by its rank among pieces of the same length.
"""

import heapq
from array import array
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.pieces import ID_TYPE
from adprism.operators.keys import salted_join
from adprism.operators.ordering import with_row_numbers
from adprism.workspace import materialize_as_parquet

# Ranks within each length are bucketed into this many ranges, which turns the slot lookup into an equi-join.
_RANK_RANGES = 32


class Slots(NamedTuple):
    """Slot assignments for `pieces` pieces of the same `length`, with ranks starting at `first_rank`.

    Consecutive sequences each receive `per_sequence` of these pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _PackingPattern(NamedTuple):
    """A run of consecutive sequences with the same piece lengths so far, each holding `filled` tokens."""

    filled: int
    first_sequence: int
    sequences: int


def plan_packing(histogram: Mapping[int, int], max_length: int) -> Iterator[Slots]:
    """Assign pieces in descending length order to the shortest packs, opening new packs when they no longer fit."""
    patterns: list[_PackingPattern] = []
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            if patterns and patterns[0].filled + length <= max_length:
                filled, first_sequence, n_available = heapq.heappop(patterns)
                # Add pieces to the shortest packs until they are full or no longer the shortest.
                next_shortest = patterns[0].filled if patterns else max_length
                max_per_sequence = min(
                    (max_length - filled) // length,
                    (next_shortest - filled) // length + 1,
                )
                per_sequence = max(1, min(max_per_sequence, n_remaining // n_available))
                n_used = min(n_available, n_remaining // per_sequence)
                if n_used < n_available:
                    heapq.heappush(
                        patterns,
                        _PackingPattern(
                            filled, first_sequence + n_used, n_available - n_used
                        ),
                    )
            else:
                filled = 0
                first_sequence = n_sequences
                per_sequence = min(max_length // length, n_remaining)
                n_used = n_remaining // per_sequence
                n_sequences += n_used
            heapq.heappush(
                patterns,
                _PackingPattern(filled + per_sequence * length, first_sequence, n_used),
            )
            yield Slots(
                length,
                n_assigned,
                n_used * per_sequence,
                first_sequence,
                filled,
                per_sequence,
            )
            n_assigned += n_used * per_sequence


def assign_to_sequences(pieces: DataFrame, max_length: int = 4096) -> DataFrame:
    """Assign each piece (doc_id, start, length) a `sequence_id` and an `offset`, leaving no gaps between pieces.

    Other columns are passed through, but existing `sequence_id` and `offset` columns are overwritten. Ties are broken
    by `doc_id` and `start`, nulls first, and duplicate rows each get their own slot. Raises ValueError if a length is
    null or outside 1 to `max_length`.
    """
    rows = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), "length"
        )
    )
    is_invalid_length = f"length IS NULL OR length NOT BETWEEN 1 AND {max_length}"
    histogram = dict(
        rows.groupBy(F.expr(f"if({is_invalid_length}, 0, length)")).count().collect()
    )
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {max_length} tokens")

    plan = _plan_by_rank_range(histogram, max_length)
    numbered = with_row_numbers(
        rows, ["length"], ["piece.doc_id", "piece.start"], "number"
    )
    rank_columns = aliased_columns(
        rank="number - 1",
        rank_range=f"(number - 1) div (number_overall div {_RANK_RANGES} + 1)",
    )
    ranked = numbered.select("piece", "length", *rank_columns)
    slots = pieces.sparkSession.createDataFrame(plan)
    matched = salted_join(
        ranked, slots, ["length", "rank_range"], "rank", "inner", table_rows=len(plan)
    )
    assignment_columns = aliased_columns(
        sequence_id="first_sequence + (rank - first_rank) div per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )
    return matched.filter("rank - first_rank BETWEEN 0 AND pieces - 1").select(
        "piece.*", *assignment_columns
    )


def assign_to_sequences_with_ids(
    pieces: DataFrame, max_length: int = 4096
) -> DataFrame:
    """Run `assign_to_sequences` on pieces with an `ids` column, dropping it for the ranking and joining it back once."""
    numbered = materialize_as_parquet(
        pieces.withColumn("_piece", F.monotonically_increasing_id())
    )
    assigned = assign_to_sequences(numbered.drop("ids"), max_length)
    return assigned.join(numbered.select("_piece", "ids"), "_piece").drop("_piece")


def _plan_by_rank_range(histogram: Mapping[int, int], max_length: int) -> pa.Table:
    """Return the packing plan with one row for each `Slots` entry and each rank range that it overlaps."""
    plan = array("q")
    for slots in plan_packing(histogram, max_length):
        range_size = histogram[slots.length] // _RANK_RANGES + 1
        first_range, last_range = (
            slots.first_rank // range_size,
            (slots.first_rank + slots.pieces - 1) // range_size,
        )
        plan.extend(
            value
            for rank_range in range(first_range, last_range + 1)
            for value in (*slots, rank_range)
        )
    column_names = [*Slots._fields, "rank_range"]
    return pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def build_sequences(
    assigned_pieces: DataFrame, max_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per `sequence_id`.

    `ids` uses the same encoding as the pieces and holds `n_tokens` token ids, padded to `max_length`. `segments`
    (offset, length, doc_id, start) gives the boundaries for attention masking.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, length, doc_id, start, ids)))",
        )
    )
    concatenated_ids = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
        *aliased_columns(
            ids=f"rpad({concatenated_ids}, {max_length * ID_TYPE.itemsize}, X'{pad_hex}')"
        ),
    )
