"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. Every n-gram
in the training texts is counted, with no frequency cutoff. Unigram counts are stored exactly, keyed by 63-bit
hashes; the far more numerous higher-order n-grams take about two bytes each in the filter.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adprism.llm.batches import sizes_to_offsets, concat_ranges, sanitize_text
from adprism.llm.bloom import LogFrequencyFilter
from adprism.llm.key_counts import (
    KeyCounts,
    count_keys,
    encode_exact_summary,
    read_exact_counts,
    total_text_bytes,
)
from adprism.llm.words import chain, find_words

# Maximum size that each executor memory-maps off-heap. This fits the trigrams of about a gigabyte of text.
MAX_BROADCAST_BYTES = 512 << 20

_MIN_BYTES_PER_WORD = 2


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation down to a unigram model with `pseudo_count` added to every count.

    The estimate from a context seen c times has the weight `context_weight` * c / (c + `half_trust_count`).
    """

    pseudo_count: float = 0.1
    context_weight: float = 0.3
    half_trust_count: float = 10.0


class _Ngrams(NamedTuple):
    """The n-gram keys of a batch of texts.

    `keys` holds all unigrams (even keys), followed by all bigrams and each higher order (odd keys).
    `ends[n - 2]` holds the index of each n-gram's last token.
    """

    keys: np.ndarray
    ends: list[np.ndarray]
    offsets: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    counts: KeyCounts
    tokens: int
    distinct_tokens: int

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Score each row of `docs` (doc_id, text). A null text is treated as empty, so it has only the end token.

        `score` is the log10 probability of the text under the full model, and `base_score` under the exact unigram
        model alone. `n_known` is how many of the `n_tokens` tokens were seen in training. The filter is broadcast if
        it fits in `max_broadcast_bytes`; otherwise the lookup keys are shuffled to it, with the same result. Long
        texts are not truncated.
        """
        total = self.tokens + smoothing.pseudo_count * (self.distinct_tokens + 1)
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        output_schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double"
        return self.counts.apply(
            texts,
            partial(_score_batch, smoothing, total),
            output_schema,
            max_broadcast_bytes,
        )


def fit_ngram_model(
    docs: DataFrame, order: int = 3, layout: LogFrequencyFilter = LogFrequencyFilter()
) -> NgramModel:
    """Fit a model by counting the n-grams of up to `order` tokens in every `text`. Rows are not deduplicated.

    With an empty input, the vocabulary contains only the unknown token, which then has probability 1.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    total_bytes = total_text_bytes(texts)
    counts = count_keys(
        texts,
        total_bytes,
        partial(
            _extract_ngrams,
            order,
            layout.key_mask((order - 1) * total_bytes // _MIN_BYTES_PER_WORD),
        ),
        partial(_summarise_counts, layout),
        partial(_read_counts, layout),
        "summary binary, tokens long, distinct_tokens long",
    )
    tokens, distinct_tokens = counts.table.agg(
        F.sum("tokens"), F.sum("distinct_tokens")
    ).first()
    return NgramModel(counts, tokens or 0, distinct_tokens or 0)


def _extract_ngrams(order: int, key_mask: np.uint64, texts: pa.Array) -> _Ngrams:
    words = find_words(texts)
    sizes = np.diff(words.offsets) + 1
    offsets = sizes_to_offsets(sizes)
    end_token = 2
    tokens = np.full(offsets[-1], end_token, np.uint64)
    tokens[concat_ranges(offsets[:-1], sizes - 1)] = words.hashes() >> 1 << 1

    keys, ends, ngram_hashes = [tokens], [], tokens
    for context_length in range(1, order):
        ngram_hashes = chain(np.roll(ngram_hashes, 1), tokens)
        ends.append(
            concat_ranges(
                offsets[:-1] + context_length, np.maximum(sizes - context_length, 0)
            )
        )
        keys.append(ngram_hashes[ends[-1]] & key_mask | 1)
    return _Ngrams(np.concatenate(keys), ends, offsets)


def _summarise_counts(
    layout: LogFrequencyFilter, keys: np.ndarray, counts: np.ndarray
) -> dict[str, object]:
    is_unigram = keys & 1 == 0
    vocabulary = encode_exact_summary(keys[is_unigram], counts[is_unigram])
    filter_cells = layout.build(keys[~is_unigram], counts[~is_unigram])
    return {
        "summary": len(vocabulary).to_bytes(8) + vocabulary + filter_cells.tobytes(),
        "tokens": int(counts[is_unigram].sum()),
        "distinct_tokens": int(is_unigram.sum()),
    }


def _read_counts(
    layout: LogFrequencyFilter, summary: bytes | memoryview, keys: np.ndarray
) -> np.ndarray:
    filter_start = 8 + int.from_bytes(summary[:8])
    is_unigram = keys & 1 == 0
    counts = np.empty(len(keys), np.int64)
    counts[is_unigram] = read_exact_counts(
        memoryview(summary)[8:filter_start], keys[is_unigram]
    )
    counts[~is_unigram] = layout.read(
        np.frombuffer(summary, np.uint64, offset=filter_start), keys[~is_unigram]
    )
    return counts


def _score_batch(
    smoothing: Smoothing,
    total: float,
    batch: pa.RecordBatch,
    ngrams: _Ngrams,
    counts: np.ndarray,
) -> pa.RecordBatch:
    bounds = np.cumsum([ngrams.offsets[-1], *map(len, ngrams.ends)])
    token_counts, *higher_order_counts = np.split(counts, bounds[:-1])
    unigram_probability = (token_counts + smoothing.pseudo_count) / total

    probability = unigram_probability.copy()
    lower_order_counts = token_counts
    for ends, estimated_counts in zip(ngrams.ends, higher_order_counts):
        context_counts = lower_order_counts[ends - 1]
        # An n-gram is never more frequent than its prefix or suffix, so capping corrects many filter false positives.
        capped_counts = np.minimum(
            estimated_counts, np.minimum(context_counts, lower_order_counts[ends])
        )
        weight_per_count = smoothing.context_weight / (
            context_counts + smoothing.half_trust_count
        )
        probability[ends] += weight_per_count * (
            capped_counts - context_counts * probability[ends]
        )
        lower_order_counts = np.zeros_like(token_counts)
        lower_order_counts[ends] = capped_counts

    starts = ngrams.offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probability), starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )
