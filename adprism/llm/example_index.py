"""TF-IDF index over labelled examples, with one term per distinct word.

A word's weight is (1 + ln tf) * (1 + ln((1 + N) / (1 + df))) * scale, with N and df taken from the examples. A few
insults would barely affect a cosine similarity over all words, so each word's scale is learned from the labels: it is
large if the word or one of its stems indicates toxicity, and decreases as more examples show the word to be benign.
Out-of-vocabulary words have a scale of 1.

Words are sharded by prefix, so all the evidence for a stem is available within a single task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.functions.sql import aliased_columns
from adprism.llm.batches import (
    to_list_array,
    get_binary_buffers,
    sizes_to_offsets,
    parent_indices,
    find_run_starts,
    text_slices,
)
from adprism.llm.block_max import BlockMaxIndex, SparseRows
from adprism.llm.mapped import MappedValues, broadcast_mapped
from adprism.llm.words import WHITESPACE_AND_PUNCTUATION, find_words, hash_ranges
from adprism.workspace import materialize_as_parquet

STEM_LENGTHS = range(3, 9)

_EXAMPLES_PER_SHARD = 250


@dataclass(frozen=True)
class TermScaling:
    """Parameters for label-based term scaling.

    `prior_odds` are the prior odds that a word or stem is informative. If it is, `toxic_share` of the texts containing
    it are toxic. With p the maximum posterior over a word and its stems, the word's scale is
    p * `boost` + (1 - p) / sqrt(1 + df / `harmless_at`).
    """

    prior_odds: float = 1e-4
    toxic_share: float = 0.9
    boost: float = 10.0
    harmless_at: float = 10.0


class Labels(NamedTuple):
    """The fraction of `toxic` labels and the evidence `weight` of each example, indexed by example number."""

    toxic: np.ndarray
    weight: np.ndarray


def count_words(texts: pa.Array) -> tuple[pa.StringArray, SparseRows]:
    """Return the vocabulary of `texts` and a sparse term-frequency matrix with one row per text.

    Texts are split on ASCII whitespace and punctuation. Words are lowercased and reduced to their letters and digits.
    """
    tokens = find_words(texts, WHITESPACE_AND_PUNCTUATION)
    encoded_tokens = tokens.strings().dictionary_encode()
    lowered = pc.utf8_lower(encoded_tokens.dictionary)
    has_symbols = pc.invert(pc.utf8_is_alnum(lowered))
    stripped = pc.replace_substring_regex(
        lowered.filter(has_symbols), r"[^\pL\pM\pN]+", ""
    )
    words = pc.replace_with_mask(lowered, has_symbols, stripped).dictionary_encode()

    word_ids = words.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
    is_word = pc.binary_length(words.dictionary).to_numpy()[word_ids] > 0
    text_word_pairs, counts = np.unique(
        (parent_indices(tokens.offsets) << 32 | word_ids)[is_word], return_counts=True
    )
    offsets = np.searchsorted(text_word_pairs, np.arange(len(texts) + 1) << 32)
    return words.dictionary, SparseRows(text_word_pairs & 0xFFFFFFFF, counts, offsets)


def broadcast_postings(
    examples: DataFrame, labels: Labels, scaling: TermScaling
) -> MappedValues:
    """Build posting lists from a bounded table of examples (number, text) and broadcast them to the executors."""
    shard_expr = f"pmod(hash(left(word, {STEM_LENGTHS[0]})), {len(labels.toxic) // _EXAMPLES_PER_SHARD + 1})"
    postings = examples.select("number", "text").mapInArrow(
        _postings, "word string, number int, count int"
    )
    grouped = postings.select("*", *aliased_columns(shard=shard_expr)).groupBy("shard")
    shards = materialize_as_parquet(
        grouped.applyInArrow(
            lambda rows: _serialize_posting_lists(rows, labels, scaling),
            "shard int, lists binary",
        )
    )
    return broadcast_mapped(
        shards, shards.agg(F.sum(F.length("lists"))).first()[0] or 0
    )


class ExampleIndex:
    """Inverted index of examples, built inside a task from the shards returned by `broadcast_postings`."""

    def __init__(self, shards: Iterable[memoryview], n_examples: int) -> None:
        hashes = [np.zeros(0, np.uint64)]
        term_weights = [np.zeros(0)]
        sizes = [np.zeros(0, np.int32)]
        shard_batches = [
            pa.ipc.open_stream(shard).read_next_batch() for shard in shards
        ]
        shard_offsets = sizes_to_offsets(
            [len(posting_lists["numbers"].values) for posting_lists in shard_batches]
        )
        example_ids = np.empty(shard_offsets[-1], np.min_scalar_type(n_examples))
        weights = np.empty(shard_offsets[-1])
        shard_slices = list(map(slice, shard_offsets, shard_offsets[1:]))
        squared_norms = np.zeros(n_examples)
        idf = partial(_inverse_document_frequency, n_examples)
        for posting_lists, shard_slice in zip(shard_batches, shard_slices, strict=True):
            hashes.append(posting_lists["hash"].to_numpy())
            sizes.append(posting_lists["numbers"].value_lengths().to_numpy())
            term_weights.append(idf(sizes[-1]) * posting_lists["scale"].to_numpy())
            example_ids[shard_slice] = posting_lists["numbers"].values
            weights[shard_slice] = (
                1 + np.log(posting_lists["counts"].values)
            ) * np.repeat(term_weights[-1], sizes[-1])
            squared_norms += np.bincount(
                example_ids[shard_slice], weights[shard_slice] ** 2, n_examples
            )
        for shard_slice in shard_slices:
            weights[shard_slice] /= np.sqrt(squared_norms)[example_ids[shard_slice]]

        self._index = BlockMaxIndex(
            SparseRows(example_ids, weights, sizes_to_offsets(np.concatenate(sizes))),
            n_examples,
        )
        # Append a sentinel term for out-of-vocabulary words. It comes last by both term id and hash.
        hashes = np.concatenate([*hashes, [np.uint64(2**64 - 1)]])
        self._term_weights = np.concatenate([*term_weights, [idf(0)]])
        self._terms = np.argsort(hashes, kind="stable").astype(np.int32)
        self._hashes = hashes[self._terms]

    def search(self, texts: pa.Array, k: int) -> SparseRows:
        """Return the numbers and cosine similarities of each text's k nearest examples. Words match by 64-bit hash."""
        words, counts = count_words(texts)
        hashes = _hashes(words)
        word_to_term = np.empty(len(words), np.int64)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        word_to_term[order] = np.where(
            self._hashes[positions] == hashes[order], self._terms[positions], -1
        )

        text_ids = parent_indices(counts.offsets)
        term_ids = word_to_term[counts.columns]
        weights = (1 + np.log(counts.weights)) * self._term_weights[term_ids]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        in_vocab = np.flatnonzero(term_ids >= 0)
        return self._index.search(
            SparseRows(
                term_ids[in_vocab],
                weights[in_vocab],
                np.searchsorted(in_vocab, counts.offsets),
            ),
            k,
        )


def _inverse_document_frequency(
    n_examples: int, frequency: np.ndarray | int
) -> np.ndarray:
    return 1 + np.log((1 + n_examples) / (1 + frequency))


def _hashes(words: pa.StringArray) -> np.ndarray:
    data, offsets = get_binary_buffers(words)
    return hash_ranges(data.tobytes(), offsets[:-1], np.diff(offsets))


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words, (word_ids, counts, offsets) = count_words(batch["text"])
        example_ids = batch["number"].take(parent_indices(offsets))
        yield pa.record_batch(
            {
                "word": words.take(word_ids),
                "number": example_ids,
                "count": counts.astype(np.int32),
            }
        )


def _serialize_posting_lists(
    postings: pa.Table, labels: Labels, scaling: TermScaling
) -> pa.Table:
    words = postings["word"].combine_chunks().dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    example_ids = postings["number"].to_numpy()
    order = np.argsort(word_ids << 32 | example_ids)
    offsets = sizes_to_offsets(np.bincount(word_ids))
    posteriors = _informative_posteriors(
        words.dictionary, word_ids, example_ids, labels, scaling
    )
    posting_lists = pa.record_batch(
        {
            "hash": _hashes(words.dictionary),
            "scale": posteriors * scaling.boost
            + (1 - posteriors) / np.sqrt(1 + np.diff(offsets) / scaling.harmless_at),
            "numbers": to_list_array(example_ids[order], offsets),
            "counts": to_list_array(postings["count"].to_numpy()[order], offsets),
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, posting_lists.schema) as writer:
        writer.write_batch(posting_lists)
    return pa.table(
        {"shard": postings["shard"][:1], "lists": [sink.getvalue().to_pybytes()]}
    )


def _informative_posteriors(
    words: pa.StringArray,
    word_ids: np.ndarray,
    example_ids: np.ndarray,
    labels: Labels,
    scaling: TermScaling,
) -> np.ndarray:
    """Return each word's posterior probability of being informative, as the maximum over the word and its stems."""
    base_rate = (labels.weight @ labels.toxic + 1) / (labels.weight.sum() + 2)
    informative_rate = max(scaling.toxic_share, (1 + base_rate) / 2)
    toxic_llr = math.log(informative_rate / base_rate)
    clean_llr = math.log((1 - informative_rate) / (1 - base_rate))
    log_likelihood_ratios = labels.weight * (
        labels.toxic * toxic_llr + (1 - labels.toxic) * clean_llr
    )

    evidence = np.bincount(word_ids, log_likelihood_ratios[example_ids])
    for length in STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        # Deduplicate (stem, example) pairs so an example counts once per stem, even if several of its words share it.
        pairs = np.sort(stem_ids[word_ids] << 32 | example_ids)
        pairs = pairs[find_run_starts(pairs)]
        evidence = np.maximum(
            evidence,
            np.bincount(pairs >> 32, log_likelihood_ratios[pairs & 0xFFFFFFFF])[
                stem_ids
            ],
        )
    return (1 + np.tanh((evidence + math.log(scaling.prior_odds)) / 2)) / 2
